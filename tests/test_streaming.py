"""Tests that streaming and batch results match regardless of arrival order, batch size or restarts."""

import random
from datetime import date

import pytest

from starloom import jobs
from starloom.storage.tables import Table
from starloom.streaming import loading
from starloom.streaming.jobs import read_feed_stream
from starloom.streaming.monitor import (
    BITMAPS_TABLE,
    MONITOR_TABLE,
    create_quality_monitor_job,
)
from tests import awkward
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.samples import (
    CSV_HEADER,
    TRUNCATED_LINE,
    DELIVERED,
    add_rows,
    at_hour,
    csv_line,
    notice,
    sale,
    write_csv,
)

# Maps each job to the table it writes last.
FINAL_TABLE_BY_JOB = {
    "stream_clean_lines": "live_lines",
    "stream_location_dimension": "live_dim_location",
    "stream_daily_sales": "live_daily_sales_lines",
    "stream_quality_monitor": "live_quality",
    "stream_delivery_times": "live_delivery_times",
    "stream_stalled_lines": "live_stalled_lines",
}


@pytest.fixture
def after(spark, warehouse, data):
    """Return a helper that appends rows to the same feed on each call, then runs a job on it."""
    data_dir = data()

    def append_and_run(job, *rows: dict):
        add_rows(data_dir, "report_feed", rows)
        return job(spark, data_dir, warehouse)

    return append_and_run


@pytest.mark.parametrize("name", FINAL_TABLE_BY_JOB)
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, warehouse, data, stopping_at, name
):
    job = getattr(jobs, name)
    tables = awkward.tables()
    feed = tables.pop("report_feed")
    random.Random(3).shuffle(feed)
    data_dir = data(**tables, report_feed=feed[:150])
    assert_matches_definition(job(spark, data_dir, warehouse), name, data_dir)

    add_rows(data_dir, "report_feed", feed[100:300])
    add_rows(data_dir, "report_feed", feed[300:])
    with stopping_at(FINAL_TABLE_BY_JOB[name]):
        job(spark, data_dir, warehouse, files_per_trigger=1)
    assert_matches_definition(
        job(spark, data_dir, warehouse, files_per_trigger=1), name, data_dir
    )


def test_updated_line_exactly_retracts_its_previous_contribution(after):
    job = jobs.stream_daily_sales
    next_day = date(2025, 3, 4)
    amounts = {1: 0.1, 2: 0.2, 3: float("inf")}
    after(
        job,
        *(notice(row_index, amount=amount) for row_index, amount in amounts.items()),
    )
    totals_df = after(
        job,
        notice(4, order_id="O1", status="Cancelled"),
        notice(5, order_id="O2", status="Cancelled"),
        notice(6, order_id="O3", order_date=next_day),
    )
    expected = [
        (date(2025, 3, 3), "webshop", 2, 2, 0, 0.0),
        (next_day, "webshop", 1, 0, 1, 100.0),
    ]
    assert_same_rows(totals_df, expected)


def test_late_shipping_event_recomputes_transit_time(after):
    def ingest_and_get_transit_hours(*rows: dict) -> list[float]:
        deliveries_df = after(
            jobs.stream_delivery_times, *(row | {"order_id": "O"} for row in rows)
        )
        return [row.transit_hours for row in deliveries_df.collect()]

    assert ingest_and_get_transit_hours(notice(1, 400, status=DELIVERED)) == []
    assert ingest_and_get_transit_hours(notice(2, 400 - 14 * 24)) == [14 * 24]
    assert ingest_and_get_transit_hours(notice(3, 0)) == []


def test_advancing_event_time_raises_alert_and_late_event_retracts_it(after):
    job = jobs.stream_stalled_lines
    assert after(job, notice(1, 0, status="Pending"), notice(2, 48)).isEmpty()
    alerts_df = after(job, notice(3, 49, order_id=None))
    assert_same_rows(alerts_df, [("O1", "T1-M", at_hour(0), None, True)])
    assert after(job, notice(4, 48, order_id="O1")).isEmpty()


def test_quality_monitor_distinguishes_boundary_row_indexes_and_deduplicates(after):
    rows = [
        notice(row_index)
        for row_index in (-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1)
    ]
    after(jobs.stream_quality_monitor, *rows[:7], *rows[:7])
    assert after(jobs.stream_quality_monitor, *rows[3:]).first().row_count == len(rows)


@pytest.mark.parametrize(
    ("name", "table", "rows"),
    [
        ("stream_quality_monitor", BITMAPS_TABLE, 2),
        ("stream_clean_lines", "live_lines", 128),
        ("stream_location_dimension", "live_dim_location", 128),
        ("stream_stalled_lines", "live_stalled_lines", 128),
    ],
)
def test_equal_sized_batches_emit_constant_row_count_without_lookups(
    spark, warehouse, data, monkeypatch, name, table, rows
):
    first_batch, *remaining_batches = (
        [
            notice(i, status="Pending", ship_city=f"C{i}")
            for i in range(start, start + 128)
        ]
        for start in range(0, 512, 128)
    )
    data_dir = data(report_feed=first_batch)
    for batch in remaining_batches:
        add_rows(data_dir, "report_feed", batch)
    monkeypatch.delattr(Table, "rows_for")
    getattr(jobs, name)(spark, data_dir, warehouse, files_per_trigger=1)
    assert warehouse.table(table).published().added_rows[-3:] == [rows] * 3


def test_shipping_event_between_deliveries_matches_next_delivery(after):
    job = jobs.stream_delivery_times
    after(
        job,
        *(notice(hour, hour, order_id="O", status=DELIVERED) for hour in (1, 20, 30)),
    )
    assert after(job, notice(2, 5, order_id="O")).first().transit_hours == 15


def test_running_stream_ingests_new_files(spark, warehouse, data):
    data_dir = data(report_feed=[notice(1)])
    query = create_quality_monitor_job(
        warehouse, read_feed_stream(spark, data_dir, None)
    ).start(every="1 second")
    try:
        query.processAllAvailable()
        add_rows(
            data_dir, "report_feed", [notice(1), notice(2, 5.9, sku=None), notice(3, 6)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    windows_df = warehouse.read(MONITOR_TABLE).select(
        "window_start", "row_count", "failing_rows"
    )
    assert_same_rows(windows_df, [(at_hour(0), 2, 1), (at_hour(6), 1, 0)])


def test_export_files_are_loaded_exactly_once_across_restart(
    warehouse, tmp_path, stopping_at
):
    landing_dir = tmp_path / "landing"
    day = date(2025, 3, 3)
    write_csv(
        landing_dir / "a.csv",
        [CSV_HEADER, csv_line(sale(1)), csv_line(sale(1)), TRUNCATED_LINE],
    )
    loading.load_landed_files(warehouse, str(landing_dir))

    write_csv(
        landing_dir / "b.csv", [CSV_HEADER, csv_line(sale(2, qty=-4)), TRUNCATED_LINE]
    )
    write_csv(landing_dir / "c.csv", [CSV_HEADER])
    with stopping_at(loading.LOG_TABLE):
        loading.load_landed_files(warehouse, str(landing_dir))
    log_df = loading.load_landed_files(warehouse, str(landing_dir))

    assert_same_rows(
        log_df, [("a.csv", 2, 1, 2, day, day), ("b.csv", 1, 1, -4, day, day)]
    )
    assert_same_rows(
        warehouse.read(loading.REPORT_TABLE).select("row_index"), [(1,), (1,), (2,)]
    )
    assert warehouse.read(loading.REJECTED_TABLE).count() == 2
