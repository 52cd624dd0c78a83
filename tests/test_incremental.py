"""Tests that incremental jobs store the same tables regardless of step size, failures or reruns."""

from datetime import date

import pytest

from starloom import jobs
from starloom.incremental.star import CurrentStar
from starloom.models.dimensions import DIMENSIONS, PRODUCT
from starloom.storage.tables import Table
from tests import awkward
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.samples import DELIVERED, add_rows, at_hour, notice, sale

# Maps each job to the last table it writes.
FINAL_TABLE_BY_JOB = {
    "append_new_lines": "appended_lines",
    "upsert_fact_sales": "current_fact_sales",
    "merge_product_dimension": "merged_dim_product",
    "order_status_history": "status_history",
    "restate_changed_months": "daily_sales",
}


@pytest.mark.parametrize("name", FINAL_TABLE_BY_JOB)
def test_job_resumes_after_interruption_and_is_idempotent(
    spark, warehouse, data, stopping_at, name
):
    job = getattr(jobs, name)
    tables = awkward.tables()
    feed = tables.pop("report_feed")
    # Only the append job's result is meant to depend on batch order.
    first_batch = 1 if name == "append_new_lines" else 3
    data_dir = data(
        **tables, report_feed=[row for row in feed if row["batch_no"] == first_batch]
    )
    job(spark, data_dir, warehouse)

    add_rows(data_dir, "report_feed", feed)
    with stopping_at(FINAL_TABLE_BY_JOB[name]):
        job(spark, data_dir, warehouse, batches_per_step=2)
    assert_matches_definition(
        job(spark, data_dir, warehouse, batches_per_step=2), name, data_dir
    )

    latest_version = warehouse.table(FINAL_TABLE_BY_JOB[name]).published()
    job(spark, data_dir, warehouse)
    assert warehouse.table(FINAL_TABLE_BY_JOB[name]).published() == latest_version


def test_appended_line_is_not_replaced_by_lower_row_id_in_later_batch(spark, data):
    feed = [
        notice(9, batch_no=1, order_id="N"),
        notice(5, batch_no=2, order_id="N"),
        notice(1),
    ]
    lines_df = jobs.append_new_lines(
        spark, data(sale_report=[sale(1)], report_feed=feed)
    )
    assert_same_rows(lines_df.select("row_id", "added_in_batch"), [(1, None), (9, 1)])


def test_upsert_preserves_referential_integrity_and_unique_natural_keys(
    spark, warehouse, awkward_data
):
    fact_rows = jobs.upsert_fact_sales(spark, awkward_data, warehouse).collect()
    for dimension in DIMENSIONS:
        dimension_df = CurrentStar(warehouse).dimension(dimension).read()
        keys = {key for (key,) in dimension_df.select(dimension.key).collect()}
        assert {row[dimension.key] for row in fact_rows} <= keys | {None}
        assert (
            dimension_df.groupBy(*dimension.natural_key)
            .count()
            .where("count > 1")
            .isEmpty()
        )


def test_late_arriving_record_splits_history_version(spark, warehouse, data):
    on_time_records = [notice(10, 1, order_id="O1"), notice(12, 3, order_id="O1")]
    data_dir = data(
        sale_report=[sale(1, status="Pending")], report_feed=on_time_records
    )
    assert jobs.order_status_history(spark, data_dir, warehouse).count() == 2

    add_rows(
        data_dir, "report_feed", [notice(11, 2, 2, order_id="O1", status=DELIVERED)]
    )
    history_df = jobs.order_status_history(spark, data_dir, warehouse)

    assert_same_rows(
        history_df.select(
            "version", "order_status", "valid_from", "valid_to", "is_current"
        ),
        [
            (1, "pending", None, at_hour(1), False),
            (2, "shipped", at_hour(1), at_hour(2), False),
            (3, "delivered", at_hour(2), at_hour(3), False),
            (4, "shipped", at_hour(3), None, True),
        ],
    )


def test_restatement_does_not_rewrite_unchanged_partitions(spark, warehouse, data):
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    data_dir = data(
        sale_report=[sale(1, order_date=january), sale(2, order_date=february)]
    )
    before_df = jobs.restate_changed_months(spark, data_dir, warehouse)

    add_rows(
        data_dir, "report_feed", [notice(3, order_id="O2", order_date=march, qty=2)]
    )
    after_df = jobs.restate_changed_months(spark, data_dir, warehouse)

    assert_same_rows(
        after_df, [(january, 1, 1, 100.0, False), (march, 1, 2, 200.0, True)]
    )
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "month=202501" in unchanged_file


@pytest.mark.parametrize("unfinished", ["daily_sales", "daily_sales_lines"])
def test_line_redated_again_after_interrupted_restatement_is_counted_once(
    spark, warehouse, data, stopping_at, unfinished
):
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    date_updates = [notice(2, order_id="O1", order_date=february)]
    data_dir = data(sale_report=[sale(1, order_date=january)])
    jobs.restate_changed_months(spark, data_dir, warehouse)
    add_rows(data_dir, "report_feed", date_updates)
    with stopping_at(unfinished):
        jobs.restate_changed_months(spark, data_dir, warehouse)

    add_rows(
        data_dir,
        "report_feed",
        [notice(3, batch_no=2, order_id="O1", order_date=march)],
    )
    totals_df = jobs.restate_changed_months(spark, data_dir, warehouse)

    assert_same_rows(totals_df.select("order_date", "line_count"), [(march, 1)])


@pytest.mark.parametrize("batches_per_step", [1, 2, 3])
def test_intermediate_month_of_redated_line_is_not_flagged_as_restated(
    spark, data, batches_per_step
):
    january, february, march, april = (date(2025, month, 1) for month in (1, 2, 3, 4))
    report = [
        sale(1, order_date=january),
        sale(2, order_date=february),
        sale(3, order_date=january),
    ]
    date_updates = enumerate([april, february, march], start=1)
    feed = [
        notice(10 + i, batch_no=i, order_id="O1", order_date=day)
        for i, day in date_updates
    ]
    totals_df = jobs.restate_changed_months(
        spark,
        data(sale_report=report, report_feed=feed),
        batches_per_step=batches_per_step,
    )
    restated_flags = {january: True, february: False, march: True}
    assert_same_rows(
        totals_df, [(day, 1, 1, 100.0, flag) for day, flag in restated_flags.items()]
    )


def test_restatement_reads_only_affected_partitions(
    spark, warehouse, data, monkeypatch
):
    data_dir = data(
        sale_report=[
            sale(month, order_date=date(2025, month, 1)) for month in (1, 2, 3)
        ]
    )
    jobs.restate_changed_months(spark, data_dir, warehouse)
    add_rows(data_dir, "report_feed", [notice(9, order_id="O3", qty=2)])
    replace_partitions = Table.replace_partitions
    input_files = []

    def spy_replace_partitions(table, df, *args):
        input_files.extend(df.inputFiles())
        replace_partitions(table, df, *args)

    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    jobs.restate_changed_months(spark, data_dir, warehouse)
    assert input_files and all(
        "month=202503" in file or "bookings" in file for file in input_files
    )


@pytest.mark.parametrize("batches_per_step", [1, 2])
def test_upserted_dimension_members_do_not_depend_on_step_size(
    spark, warehouse, data, batches_per_step
):
    feed = [
        notice(5, batch_no=1, order_id="A", size="S", asin="first"),
        notice(4, batch_no=2, order_id="B", size="S", asin="late"),
        notice(6, batch_no=2, order_id="A", size="L"),
    ]
    jobs.upsert_fact_sales(spark, data(report_feed=feed), warehouse, batches_per_step)
    dimension_df = CurrentStar(warehouse).dimension(PRODUCT).read()
    assert_same_rows(dimension_df.select("size", "asin"), [("S", "first"), ("L", "L1")])


def test_hot_key_records_are_excluded_from_buckets(spark, warehouse, data, as_if_huge):
    statuses = enumerate(["Pending", "Shipped"] * 30, start=10)
    feed = [notice(i, i, order_id="O1", status=status) for i, status in statuses]
    data_dir = data(
        sale_report=[sale(1)],
        report_feed=[*feed, notice(5, 99, 2, order_id="O1", status=DELIVERED)],
    )
    history_df = jobs.order_status_history(
        spark, data_dir, warehouse, batches_per_step=1
    )
    assert_same_rows(
        history_df.where("is_current").select("version", "order_status"),
        [(62, "delivered")],
    )
    assert warehouse.read("status_records").count() == 1
