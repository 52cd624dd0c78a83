"""End-to-end tests for rebuilding, resuming, publishing, refreshing and exporting."""

from datetime import date

import pytest

from starloom.models.facts import fact_sales
from starloom.plans.build import (
    MARTS,
    VIEWS,
    build_from_sources,
    read_build_log,
    build_star_schema,
    fact_sales_by_lookup,
    open_models,
    with_dependants,
)
from starloom.plans.extract import sales_wide_extract
from starloom.plans.publish import publish_audited_marts
from starloom.plans.refresh import refresh
from tests.comparing import (
    assert_matches_definition,
    assert_no_dangling_keys,
    assert_same_rows,
)
from tests.samples import (
    CSV_HEADER,
    TRUNCATED_LINE,
    add_rows,
    csv_line,
    sale,
    write_csv,
)


def test_build_replaces_all_models_in_catalog(spark, warehouse, data, awkward_data):
    build_from_sources(warehouse, data(sale_report=[sale(1)]))
    build_star_schema(spark, awkward_data, warehouse)

    for name in (*VIEWS, *MARTS):
        table = spark.catalog.getTable(warehouse.qualified(name))
        assert (table.tableType == "VIEW") == (name in VIEWS)
        assert_matches_definition(
            spark.table(warehouse.qualified(name)), name, awkward_data
        )
    columns = spark.catalog.listColumns(warehouse.qualified("fact_sales"))
    assert all(column.description for column in columns)


def test_open_models_registers_selected_marts_from_storage(spark, warehouse, data):
    build_from_sources(warehouse, data(sale_report=[sale(1)]), select=["dim_date"])
    spark.sql(f"DROP VIEW {warehouse.qualified('int_sales')}")
    spark.sql(f"DROP TABLE {warehouse.qualified('dim_date')}")

    assert set(open_models(warehouse)) == {"sale_report", *VIEWS, "dim_date"}
    for name in (*VIEWS, "dim_date"):
        assert spark.table(warehouse.qualified(name)).count() == 1


def test_selecting_unknown_mart_raises(warehouse, empty_data):
    with pytest.raises(ValueError, match="dim_weather"):
        build_from_sources(warehouse, empty_data, select=["dim_weather"])


def test_fact_only_build_uses_stored_dimensions(spark, warehouse, data):
    data_dir = data(sale_report=[sale(1)])
    product_files = build_from_sources(warehouse, data_dir)["dim_product"].inputFiles()
    add_rows(data_dir, "sale_report", [sale(2, sku="new")])

    def build_fact_only(spark, data_dir, target):
        return build_from_sources(target, data_dir, select=["fact_sales"])["fact_sales"]

    for job in (build_fact_only, fact_sales, fact_sales_by_lookup):
        fact_df = job(spark, data_dir, warehouse).selectExpr(
            "order_id", "product_sk IS NOT NULL"
        )
        assert_same_rows(fact_df, [("O1", True), ("O2", False)])
        assert_no_dangling_keys(warehouse)
        assert warehouse.read("dim_product").inputFiles() == product_files


def test_partial_build_fans_out_only_on_stored_statuses(warehouse, data):
    data_dir = data(sale_report=[sale(1, courier_status=None)])
    build_from_sources(warehouse, data_dir)
    add_rows(
        data_dir,
        "sale_report",
        [sale(2, sku="new", ship_city="New", courier_status="Unknown")],
    )

    build_from_sources(warehouse, data_dir, select=with_dependants(["dim_product"]))

    key_checks = [
        f"{name}_sk IS NOT NULL" for name in ("product", "location", "order_status")
    ]
    fact_df = warehouse.read("fact_sales").selectExpr("order_id", *key_checks)
    assert_same_rows(fact_df, [("O1", True, True, True), ("O2", True, False, True)])
    assert_no_dangling_keys(warehouse)


def test_interrupted_build_resumes_from_original_snapshot(warehouse, data, stopping_at):
    data_dir = data(sale_report=[sale(1), sale(2, ship_city="Birch")])
    with stopping_at("dim_location"):
        build_from_sources(warehouse, data_dir, threads=1)
    assert not warehouse.table("dim_location").exists()
    product_files = warehouse.read("dim_product").inputFiles()
    add_rows(data_dir, "sale_report", [sale(3, sku="not in the finished dimension")])

    build_from_sources(warehouse, data_dir, resume=True)

    assert warehouse.read("dim_product").inputFiles() == product_files
    assert_same_rows(
        read_build_log(warehouse), zip(MARTS, [1, 1, 1, 2, 2, 2], [1, 1, 1, 2, 1, 2])
    )


def test_resume_rebuilds_stale_marts_from_previous_build(warehouse, data, stopping_at):
    build_from_sources(warehouse, data(sale_report=[sale(1)]))
    data_dir = data(sale_report=[sale(2)])
    with stopping_at("fact_sales"):
        build_from_sources(warehouse, data_dir)
    assert warehouse.read("fact_sales").first().order_id == "O1"

    build_from_sources(warehouse, data_dir, resume=True)
    assert warehouse.read("fact_sales").first().order_id == "O2"


def test_failed_audit_blocks_publishing_of_dimension_and_fact(spark, warehouse, data):
    first_audit_df = publish_audited_marts(
        spark, data(sale_report=[sale(1)]), warehouse
    )
    assert_same_rows(first_audit_df, [(name, 1, 0, True, 1) for name in MARTS])

    report = [sale(1), sale(2, ship_service_level="Same Day", ship_city="Birch")]
    second_audit_df = publish_audited_marts(spark, data(sale_report=report), warehouse)
    assert_same_rows(
        second_audit_df.where("built_rows = 2"),
        [
            ("dim_location", 2, 0, True, 2),
            ("dim_channel", 2, 1, False, 1),
            ("fact_sales", 2, 0, False, 1),
        ],
    )


def test_extract_is_overwritten_and_partitioned_by_year_and_month(
    spark, warehouse, data
):
    sales_wide_extract(spark, data(sale_report=[sale(1)]), warehouse)
    report = [sale(2, order_date=date(2024, 12, 1)), sale(3, order_date=None)]
    extract_df = sales_wide_extract(spark, data(sale_report=report), warehouse)

    assert_same_rows(
        extract_df.select("order_id", "year"), [("O2", 2024), ("O3", None)]
    )
    assert any("/year=2024/month=12/" in file for file in extract_df.inputFiles())


def test_refresh_loads_files_builds_marts_and_runs_data_tests(warehouse, tmp_path):
    rows = [sale(1, ship_state="mh"), sale(2), sale(2, qty=5), sale(3, currency="USD")]
    path = write_csv(
        tmp_path / "sales.csv", [CSV_HEADER, *map(csv_line, rows * 2), TRUNCATED_LINE]
    )

    default_run = refresh(warehouse, path)
    assert_same_rows(
        default_run.models["fact_sales"].select("order_id"), [("O1",), ("O3",)]
    )
    assert (
        default_run.models["dim_location"].where("ship_state = 'maharashtra'").count()
        == 1
    )
    assert not default_run.tests.passed
    failed_df = default_run.tests.results.where("NOT passed")
    assert_same_rows(failed_df.select("column_name"), [("currency",)] * 3)

    custom_run = refresh(
        warehouse, path, write_csv(tmp_path / "states.csv", ["NORTH,Far North"])
    )
    assert_same_rows(
        custom_run.models["dim_location"].select("ship_state"),
        [("mh",), ("Far North",)],
    )
