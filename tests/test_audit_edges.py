"""Edge-case tests for audits, failure lists and feed reports, with hand-computed expectations.

Unless overridden, each sale is one unit at 100 on 3 March 2025 and passes all data tests.
"""

from datetime import date, timedelta
from hashlib import md5

import pytest

from starloom import jobs
from tests.comparing import assert_same_rows
from tests.samples import DELIVERED, notice, states

DAY = date(2025, 3, 3)
MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)

# Each row also joins to the other's status dimension row, so both are duplicated in the fact table.
UNKNOWN_COURIER_STATUSES = ({"courier_status": None}, {"courier_status": "Unknown"})


def key(text: str) -> str:
    return md5(text.encode()).hexdigest()


def test_profile_counts_code_points_and_distinguishes_empty_from_null(result_of):
    cities = ["", None, "é😀 ", "a", "A"]
    profile_df = result_of(
        jobs.profile_report_columns, *({"ship_city": city} for city in cities)
    )
    assert_same_rows(
        profile_df.where("position IN (1, 17, 24)"),
        [
            ("row_index", 1, "bigint", 5, 0, 5, None, None),
            ("ship_city", 17, "string", 5, 1, 4, 3, 1),
            ("unnamed_22", 24, "string", 5, 5, 0, None, 0),
        ],
    )


def test_status_mapping_ignores_case_but_not_whitespace(result_of):
    status_classes = {
        "CANCELLED": "cancelled",
        "Cancelled ": "unknown",
        f"{DELIVERED} ": "shipped",
    }
    result_df = result_of(
        jobs.status_mapping_audit,
        *({"status": status} for status in status_classes),
        *(
            {"status": None, "order_id": "A", "order_date": day}
            for day in (APRIL, None, MARCH)
        ),
    )
    expected = [(*pair, 1, DAY, DAY) for pair in status_classes.items()]
    assert_same_rows(result_df, [*expected, (None, "unknown", 3, MARCH, APRIL)])


def test_dropped_duplicates_list_differing_columns_in_schema_order(result_of):
    overrides = [{}, {"unnamed_22": "False"}, {"qty": None, "status": "shipped"}]
    result_df = result_of(
        jobs.dropped_duplicate_lines,
        *({"order_id": None, **values} for values in overrides),
    )
    assert_same_rows(
        result_df, [(2, 1, None, "T1-M", ""), (3, 1, None, "T1-M", "status,qty")]
    )


def test_zero_and_empty_string_need_no_correction(result_of):
    result_df = result_of(
        jobs.cleaning_corrections,
        {
            "qty": 0,
            "amount": 0.0,
            "currency": "",
            "promotion_ids": "",
            "fulfilled_by": "",
        },
        {
            "order_date": None,
            "qty": -1,
            "amount": -1.0,
            "ship_state": "a/b",
            "ship_city": None,
        },
        {
            "order_date": None,
            "qty": None,
            "amount": None,
            "status": "Cancelled",
            "courier_status": None,
        },
    )
    assert_same_rows(
        result_df, [(MARCH, 1, *[0] * 9), (None, 2, 2, 1, 1, 1, 0, 1, 1, 2, 2)]
    )


def test_state_code_is_ambiguous_only_with_multiple_distinct_names(result_of):
    result_df = result_of(
        jobs.state_resolution_audit,
        *({"ship_state": state} for state in ("A", "A", "b/A", "/A", None)),
        state_mapping=states(
            ("A", "Ash"), ("A", "ash"), ("B", None), ("B", "Bay"), ("B", "Bay")
        ),
    )
    assert_same_rows(
        result_df,
        [
            ("A", "a", "Ash", 2, True, 2),
            ("b/A", "b", "b", 3, False, 1),
            ("/A", "", "", 0, False, 1),
            (None, "unknown", "unknown", 0, False, 1),
        ],
    )


def test_suggests_states_within_edit_distance_two_and_breaks_ties_by_name(result_of):
    result_df = result_of(
        jobs.suggest_state_mappings,
        *(
            {"ship_state": state}
            for state in ("Sorth", "nor", "no", "SOUTH", "n", None)
        ),
        state_mapping=states(("S", "south"), ("N", " North ")),
    )
    assert_same_rows(
        result_df,
        [("sorth", 1, "north", 1), ("nor", 1, "north", 2), ("no", 1, None, None)],
    )


def test_state_repair_requires_strict_majority_and_minimum_support(result_of):
    votes = {1.0: ["a", "A", "b", None], 2.0: ["a", "a", "b", "c"], 3.0: ["a", "a", ""]}
    result_df = result_of(
        jobs.repair_state_from_postal_code,
        *(
            {"ship_postal_code": code, "ship_state": state}
            for code in votes
            for state in votes[code]
        ),
    )
    assert_same_rows(
        result_df, [(3, 1.0, "b", "a", 2 / 3), (4, 1.0, "unknown", "a", 2 / 3)]
    )


def test_case_change_in_state_mapping_remaps_lines(result_of):
    revised_lines = enumerate(["A,Ash", "B,Bay", "UNKNOWN,nowhere"])
    result_df = result_of(
        jobs.mapping_revision_impact,
        *({"ship_state": "a", "ship_postal_code": code} for code in (1.0, None, None)),
        {"ship_state": "b"},
        {"ship_state": None},
        state_mapping=states(("A", "ash"), ("B", "Bay")),
        state_mapping_csv=[
            {"line_no": line_no, "line_text": line} for line_no, line in revised_lines
        ],
    )
    assert_same_rows(
        result_df, [("ash", "Ash", 3, 2, 300.0), ("unknown", "nowhere", 1, 1, 100.0)]
    )


def test_attribute_conflicts_count_null_as_distinct_value(result_of):
    result_df = result_of(
        jobs.dimension_attribute_conflicts, {"asin": None}, {"category": "TUNIC"}, {}
    )
    assert_same_rows(result_df, [("asin", 1, None, 2, 3, 2)])


def test_null_city_does_not_cause_missing_foreign_key(result_of):
    result_df = result_of(
        jobs.fact_key_gaps,
        {"ship_city": None, "ship_state": None},
        {"size": None, "style": None, "ship_postal_code": None, "qty": 2},
        {"order_date": None, "fulfilment": None, "status": "Cancelled"},
    )
    assert_same_rows(
        result_df,
        [
            *((MARCH, name, 1, 200.0, 0.5) for name in ("product_sk", "location_sk")),
            *((None, name, 1, 100.0, 1.0) for name in ("date_sk", "channel_sk")),
        ],
    )


def test_layer_reconciliation_reports_dropped_and_duplicated_rows(result_of):
    duplicate = {"order_id": "O1", "order_date": APRIL, "qty": -2}
    assert_same_rows(
        result_of(jobs.layer_reconciliation, *UNKNOWN_COURIER_STATUSES, duplicate),
        [
            (MARCH, 2, 2, 2, 2, 200.0, 4, 4, 400.0, 0, 2),
            (APRIL, 1, -2, 0, 0, 0.0, 0, 0, 0.0, 1, 0),
        ],
    )


@pytest.mark.parametrize(
    ("last_days", "alert"), [([1], None), ([4], None), ([5], "high"), ([0, 1], "low")]
)
def test_volume_alert_thresholds_are_exclusive(result_of, last_days, alert):
    daily_counts = enumerate([2] * 28 + last_days)
    days = [
        MARCH + timedelta(offset)
        for offset, count in daily_counts
        for _ in range(count)
    ]
    result_df = result_of(
        jobs.daily_volume_alerts,
        *({"order_date": day} for day in (*days, date(1999, 12, 31))),
    )
    assert_same_rows(
        result_df, [(date(2025, 3, 29), last_days[0], 2.0, alert)] if alert else []
    )


def test_distinguishes_key_collisions_from_duplicated_lines(result_of):
    result_df = result_of(
        jobs.unique_failing_values,
        *UNKNOWN_COURIER_STATUSES,
        {"order_id": "a-b", "sku": "c"},
        {"order_id": "a", "sku": "b-c"},
    )
    natural_key_counts = {"O1-T1-M": 1, "O2-T1-M": 1, "a-b-c": 2}
    assert_same_rows(
        result_df,
        [
            ("fact_sales", key(text), 2, count)
            for text, count in natural_key_counts.items()
        ],
    )


def test_accepted_values_failures_are_counted_per_model(result_of):
    invalid_row = {"order_id": "A", "currency": "inr", "ship_service_level": "Same Day"}
    result_df = result_of(
        jobs.accepted_values_failures,
        invalid_row | UNKNOWN_COURIER_STATUSES[0],
        invalid_row | {"ship_country": "IN "},
        UNKNOWN_COURIER_STATUSES[1] | {"currency": None},
    )
    assert_same_rows(
        result_df,
        [
            ("sale_report", "currency", "inr", 2),
            ("sale_report", "ship_country", "IN ", 1),
            ("int_sales", "currency", "inr", 1),
            ("fact_sales", "currency", "inr", 2),
            ("dim_channel", "ship_service_level", "same day", 1),
        ],
    )


def test_orphan_check_ignores_null_keys_but_not_null_courier_status(result_of):
    april_row = notice(3, batch_no=4, order_date=APRIL, size=None)
    feed = [
        april_row,
        april_row,
        notice(4, batch_no=2, order_date=APRIL),
        notice(5, courier_status=None),
    ]
    assert_same_rows(
        result_of(jobs.relationship_orphans, {}, report_feed=feed),
        [
            ("dim_date", key("2025-04-01"), 2, 2),
            (
                "dim_order_status",
                key("shipped-_dbt_utils_surrogate_key_null_-false"),
                1,
                1,
            ),
        ],
    )


def test_failing_fact_row_lists_all_failed_tests(result_of):
    (row,) = result_of(
        jobs.failing_fact_rows, {}, {"currency": "USD", "order_date": None}
    ).collect()
    assert row[:3] == (key("O2-T1-M"), "O2", key("shipped-shipped-false"))
    assert row.failed_tests == ["currency accepted_values", "date_sk not_null"]


def test_change_set_ignores_differences_removed_by_cleaning(result_of):
    feed = [
        notice(10, order_id="O1", status="SHIPPED", amount=-100.0),
        notice(12, order_id="O2", qty=2),
        notice(11, batch_no=2, order_id="O2", status="Pending"),
        notice(13, order_id="N"),
    ]
    assert_same_rows(
        result_of(jobs.feed_change_set, {}, {}, report_feed=feed),
        [
            (
                "O2",
                "T1-M",
                "update",
                "quantity,order_value",
                "shipped",
                "shipped",
                100.0,
                200.0,
            ),
            ("N", "T1-M", "insert", None, None, "shipped", None, 100.0),
        ],
    )


def test_transition_duration_is_measured_from_start_of_previous_status(result_of):
    events = [(1, "Pending"), (2, "Shipped"), (5, "Shipped"), (9.5, DELIVERED)]
    feed = [
        notice(20 - i, hour, order_id="O1", status=status)
        for i, (hour, status) in enumerate(events)
    ]
    feed.append(notice(30, 3, order_id="O2", status="Cancelled"))
    assert_same_rows(
        result_of(jobs.status_transitions, {"status": "Pending"}, {}, report_feed=feed),
        [
            ("pending", "shipped", 1, 1.0, None),
            ("shipped", "delivered", 1, 0.5, 7.5),
            ("shipped", "cancelled", 1, 0.5, None),
        ],
    )


def test_daily_snapshot_ends_before_midnight_and_skips_days_without_exports(result_of):
    feed = [
        notice(11, 1, order_id="O1", status="Pending"),
        notice(10, 23.9, order_id="O1", status=DELIVERED, qty=3),
        notice(12, 48, order_id="N", qty=5),
    ]
    april_3 = date(2025, 4, 3)
    assert_same_rows(
        result_of(jobs.status_as_of_day, {}, {}, report_feed=feed),
        [
            (APRIL, "shipped", 1, 1),
            (APRIL, "delivered", 1, 3),
            (april_3, "shipped", 2, 6),
            (april_3, "delivered", 1, 3),
        ],
    )
