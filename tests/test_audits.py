"""Tests for mart and feed audits, using handwritten rows and brute-force reference results."""

from datetime import date

from starloom import jobs
from starloom.audits.changes import MART_KEY_COLUMNS, compare_marts
from starloom.definitions import load_sql_definition
from starloom.models.facts import build_marts
from starloom.models.lines import read_lines_with_states
from starloom.plans.build import MARTS
from starloom.quality.declared import get_rules_for_models
from tests import awkward
from tests.comparing import assert_same_rows, connect_duckdb
from tests.samples import at_hour, notice, sale


def test_data_dictionary_documents_every_mart_column(spark, awkward_data):
    dictionary_df = jobs.describe_marts(spark, awkward_data)

    expected = []
    for model in MARTS:
        mart = connect_duckdb(awkward_data).sql(load_sql_definition(model))
        for position, (name, *values) in enumerate(
            zip(mart.columns, *mart.fetchall()), start=1
        ):
            expected.append((model, name, position, len(values), values.count(None)))
    assert_same_rows(dictionary_df.drop("data_type", "description", "tests"), expected)
    assert dictionary_df.where("description IS NULL").isEmpty()
    assert_same_rows(
        dictionary_df.selectExpr("model", "column_name", "explode(tests)"),
        [(rule.model, rule.column, rule.name) for rule in get_rules_for_models(*MARTS)],
    )


def test_missing_value_is_imputed_only_by_majority_of_related_rows(spark, data):
    report = [
        sale(1, order_id="A", sku="a", ship_postal_code=None, order_date=None),
        sale(2, order_id="A", sku="b"),
        sale(3, order_id="A", sku="c", order_date=date(2025, 1, 1)),
        sale(4, order_id=None, sku="a", size=None, fulfilment=None),
        sale(5, order_id=None, sku="d"),
    ]
    assert_same_rows(
        jobs.suggest_gap_repairs(spark, data(sale_report=report)),
        [(1, "ship_postal_code", "110001.0", 1.0), (4, "size", "M", 1.0)],
    )


def test_distinguishes_duplicate_resent_and_late_feed_rows(spark, data):
    feed = [notice(1, 0), notice(5, 2), notice(5, 2), notice(4, 1, 7), notice(6, 3, 7)]
    assert_same_rows(
        jobs.feed_batch_audit(spark, data(sale_report=[sale(1)], report_feed=feed)),
        [
            (1, 2, 1, 1, 0, at_hour(0), at_hour(2)),
            (7, 2, 0, 0, 1, at_hour(1), at_hour(3)),
        ],
    )


def test_row_in_report_index_gap_is_new_and_lateness_uses_all_prior_batches(
    spark, data
):
    batches = {1: [3, 5, 10, 20], 2: [11], 3: [12], 4: [21]}
    feed = [
        notice(row_index, batch_no=batch)
        for batch in batches
        for row_index in batches[batch]
    ]
    data_dir = data(sale_report=[sale(1), sale(5)], report_feed=feed)
    audit_df = jobs.feed_batch_audit(spark, data_dir).select(
        "batch_no", "resent_rows", "late_rows"
    )
    assert_same_rows(audit_df, [(1, 1, 0), (2, 0, 1), (3, 0, 1), (4, 0, 0)])


def test_preview_includes_feed_row_in_report_index_gap(spark, data):
    data_dir = data(
        sale_report=[sale(1), sale(5)], report_feed=[notice(3), notice(3), notice(5)]
    )
    fact_diff_df = jobs.preview_rebuild(spark, data_dir).where("model = 'fact_sales'")
    assert_same_rows(fact_diff_df, [("fact_sales", 2, 0, 1, 0)])


def test_preview_shows_new_lines_and_renamed_states(spark, data):
    data_dir = data(
        sale_report=[sale(1), sale(2, ship_state="FN")],
        report_feed=[
            notice(2, qty=9),
            notice(3, order_id="O1", qty=9),
            notice(4, sku="new"),
        ],
        state_mapping_csv=[{"line_no": 1, "line_text": "FN,far north"}],
    )
    assert_same_rows(
        jobs.preview_rebuild(spark, data_dir),
        [
            *(
                (name, 1, 0, 0, 0)
                for name in ("dim_date", "dim_channel", "dim_order_status")
            ),
            ("dim_product", 1, 0, 1, 0),
            ("dim_location", 1, 0, 1, 1),
            ("fact_sales", 1, 1, 1, 0),
        ],
    )


def test_hash_based_mart_diff_matches_row_comparison(spark, data, awkward_data):
    def load_rows_by_key(name: str, data_dir: str) -> dict[str, str]:
        mart = connect_duckdb(data_dir).sql(load_sql_definition(name))
        key_indices = [mart.columns.index(column) for column in MART_KEY_COLUMNS[name]]
        return {
            repr([row[index] for index in key_indices]): repr(row)
            for row in mart.fetchall()
        }

    tables, expected = awkward.tables(), []
    data_dirs = awkward_data, data(
        **tables | {"sale_report": tables["sale_report"][::2]}
    )
    for name in MARTS:
        old, new = (load_rows_by_key(name, data_dir) for data_dir in data_dirs)
        matched = len(old.keys() & new.keys())
        unchanged = len(old.items() & new.items())
        expected.append(
            (
                name,
                unchanged,
                matched - unchanged,
                len(new) - matched,
                len(old) - matched,
            )
        )

    builds = [
        build_marts(read_lines_with_states(spark, data_dir)) for data_dir in data_dirs
    ]
    assert_same_rows(compare_marts(spark, *builds), expected)
