"""Test each report on a few edge-case rows against hand-calculated results.

Unless a test says otherwise, a sale is one unit at 100 on Monday, 3 March 2025.
"""

from datetime import date

from starloom import jobs
from tests.comparing import assert_same_rows
from tests.samples import DELIVERED, states

CANCELLED = {"status": "CANCELLED"}
JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2025, month, 1) for month in range(1, 6))


def test_calendar_rollup_counts_distinct_orders_at_each_level(result_of):
    result_df = result_of(
        jobs.calendar_rollup,
        {"order_id": "A", "sku": "a", "order_date": date(2025, 2, 28)},
        {"order_id": "A", "sku": "b", "order_date": MARCH, "qty": 2},
        {"order_id": None, "order_date": APRIL, "status": None, "amount": -5.0},
        {"order_date": None},
        CANCELLED,
    )
    assert_same_rows(
        result_df,
        [
            ("month", 2025, 1, 2, 1, 1, 1, 100.0, 0.0),
            ("month", 2025, 1, 3, 1, 1, 2, 200.0, 200.0),
            ("month", 2025, 2, 4, 1, 0, 1, 5.0, 0.0),
            ("quarter", 2025, 1, None, 2, 1, 3, 300.0, 200.0),
            ("quarter", 2025, 2, None, 1, 0, 1, 5.0, 0.0),
            ("year", 2025, None, None, 3, 1, 4, 305.0, 200.0),
            ("total", None, None, None, 3, 1, 4, 305.0, 200.0),
        ],
    )


def test_daily_trend_lookback_uses_calendar_days(result_of):
    days = [
        date(2024, 3, 4),
        date(2025, 2, 24),
        date(2025, 2, 25),
        date(2025, 3, 3),
        date(2025, 3, 4),
    ]
    result_df = result_of(
        jobs.daily_sales_trend,
        *({"order_date": day, "amount": 2.0**i} for i, day in enumerate(days)),
    )
    assert_same_rows(
        result_df,
        [
            (days[0], 1, 1.0, 1.0, 1.0, None),
            (days[1], 1, 2.0, 2.0, 2.0, None),
            (days[2], 1, 4.0, 6.0, 6.0, None),
            (days[3], 1, 8.0, 12.0, 8.0, 1.0),
            (days[4], 1, 16.0, 24.0, 24.0, None),
        ],
    )


def test_growth_requires_consecutive_months_and_uses_product_category(result_of):
    result_df = result_of(
        jobs.category_monthly_growth,
        {"category": "Shirt", **CANCELLED},
        {"order_date": JANUARY},
        {"order_date": FEBRUARY, "qty": 3},
        {"order_date": FEBRUARY, "size": None},
        {"order_date": APRIL, "amount": None},
        {"order_date": MAY},
    )
    assert_same_rows(
        result_df,
        [
            (JANUARY, "shirt", 1, 100.0, 1.0, None),
            (FEBRUARY, "shirt", 3, 300.0, 0.75, 3.0),
            (FEBRUARY, None, 1, 100.0, 0.25, None),
            (APRIL, "shirt", 1, 0.0, None, None),
            (MAY, "shirt", 1, 100.0, 1.0, None),
        ],
    )


def test_cube_distinguishes_null_values_from_subtotals(result_of):
    cube_rows = result_of(
        jobs.channel_performance_cube,
        {"order_id": "A", "sku": "a"},
        {"order_id": "A", "sku": "b", "sales_channel": None, **CANCELLED},
    ).collect()
    assert len(cube_rows) == 8 * 2 + 8
    assert_same_rows(
        [row for row in cube_rows if row.grouping_mask in (7, 14, 15)],
        [
            (7, "webshop", None, None, None, 1, 1, 100.0, 0.0),
            (7, None, None, None, None, 1, 1, 0.0, 1.0),
            (14, None, None, None, False, 2, 1, 100.0, 0.5),
            (15, None, None, None, None, 2, 1, 100.0, 0.5),
        ],
    )


def test_geography_shares_are_relative_to_parent_level(result_of):
    result_df = result_of(
        jobs.geography_rollup,
        {"ship_state": "fn/x"},
        {"ship_state": "FN", "ship_city": None, "qty": 3},
        {"ship_state": "Far", "qty": -1},
        state_mapping=states(("FN", "Far"), ("FN", "Farther")),
    )
    assert_same_rows(
        result_df,
        [
            ("state", "Far", None, 2, 4, 400.0, 1.0),
            ("city", "Far", "alder", 1, 1, 100.0, 0.25),
            ("city", "Far", "unknown", 1, 3, 300.0, 0.75),
            ("state", "far", None, 1, 0, 0.0, 0.0),
            ("city", "far", "alder", 1, 0, 0.0, None),
        ],
    )


def test_unrecognized_sizes_count_as_other(result_of):
    units_by_size = {"m": 1, "M ": 2, None: 4, "FREE": 8}
    result_df = result_of(
        jobs.size_mix_by_category,
        *({"size": size, "qty": units} for size, units in units_by_size.items()),
        {"size": "XS", "category": None, "order_date": None},
        CANCELLED,
    )
    assert_same_rows(
        result_df,
        [
            ("tunic", JANUARY, 0, 0, 1, 0, 0, 0, 0, 0, 8, 6, 15),
            (None, None, 1, *[0] * 9, 1),
        ],
    )


def test_return_rates_are_relative_to_dispatched_lines(result_of):
    statuses = ["Shipped - Returned to Seller", DELIVERED, "Cancelled", "Pending"]
    result_df = result_of(
        jobs.style_outcome_rates,
        *({"style": "A", "status": status} for status in statuses),
        {"style": "B", "status": "Shipped - Damaged"},
        {"style": "B"},
        {"style": None, "status": None},
    )
    assert_same_rows(
        result_df,
        [
            ("A", 4, 1, 1, 1, 0, 0.25, 0.5, 2.0),
            ("B", 2, 0, 0, 0, 1, 0.0, 0.0, 0.0),
            (None, 1, 0, 0, 0, 0, 0.0, None, None),
        ],
    )


def test_next_abc_class_starts_when_preceding_share_reaches_80_or_95_percent(result_of):
    units_by_sku = {"a": 40, "B": 40, "c": 15, "d": 5, "e": 0, None: 9}
    result_df = result_of(
        jobs.product_abc_classes,
        *({"sku": sku, "qty": qty} for sku, qty in units_by_sku.items()),
    )
    assert_same_rows(
        result_df,
        [
            ("B", 40, 1, 0.4, "A"),
            ("a", 40, 2, 0.8, "A"),
            ("c", 15, 3, 0.95, "B"),
            ("d", 5, 4, 1.0, "C"),
        ],
    )


def test_order_summary_does_not_treat_nulls_as_conflicts(result_of):
    result_df = result_of(
        jobs.order_summary,
        {
            "order_id": "A",
            "sku": "a",
            "order_date": None,
            "ship_postal_code": None,
            "style": None,
        },
        {"order_id": "A", "sku": "b", "order_date": MAY, "b2b": True, **CANCELLED},
        {"order_id": "A ", "sku": "a", "order_date": MAY, "b2b": None, **CANCELLED},
        {"order_id": "A ", "sku": "b", "order_date": APRIL, "b2b": None, **CANCELLED},
        {"order_id": None},
    )
    assert_same_rows(
        result_df,
        [
            ("A", MAY, 2, 1, 2, 200.0, 100.0, "partial", True, False),
            ("A ", APRIL, 2, 1, 2, 200.0, 0.0, "full", False, True),
        ],
    )


def test_duplicate_promotion_codes_on_a_line_count_as_a_single_code(result_of):
    result_df = result_of(
        jobs.promotion_code_performance,
        {"promotion_ids": "A, A ,,"},
        {"promotion_ids": "A,a", "order_id": None, **CANCELLED},
        {"promotion_ids": " , "},
    )
    assert_same_rows(result_df, [("A", 2, 1, 1, 100.0, 0.5), ("a", 1, 0, 0, 0.0, 1.0)])


def test_style_pairs_require_minimum_support_of_three_baskets(result_of):
    baskets = {"1": "aab", "2": "abc", "3": "abc", "4": "a", "5": "d", None: "ac"}
    lines = [
        {"order_id": order_id, "sku": str(i), "style": style}
        for order_id, styles in baskets.items()
        for i, style in enumerate(styles)
    ]
    result_df = result_of(
        jobs.styles_bought_together,
        *lines,
        {"order_id": "4", "style": "c", **CANCELLED},
    )
    assert_same_rows(result_df, [("a", "b", 3, 4, 3, 0.75, 1.25)])


def test_price_history_spans_missing_months_and_breaks_ties_by_higher_price(result_of):
    prices = [
        (JANUARY, 10.0),
        (MARCH, -10.0),
        (MARCH, 9.0),
        (APRIL, 12.0),
        (MAY, 0.0),
        (None, 7.0),
    ]
    result_df = result_of(
        jobs.sku_price_history,
        *({"order_date": day, "amount": price} for day, price in prices),
    )
    assert_same_rows(
        result_df,
        [
            ("T1-M", JANUARY, MARCH, 10.0, None, 3),
            ("T1-M", APRIL, APRIL, 12.0, 10.0, 1),
        ],
    )


def test_exactly_four_times_the_lower_median_is_not_an_outlier(result_of):
    result_df = result_of(
        jobs.price_outlier_lines,
        *({"amount": price} for price in (24.0, 25.0, 100.0, 200.0, 400.0, -401.0)),
        *({"sku": "rare", "amount": price} for price in (1.0, 1.0, 1.0, 99.0, 0.0)),
    )
    assert_same_rows(
        result_df, [(1, "T1-M", 24.0, 100.0, 0.24), (6, "T1-M", 401.0, 100.0, 4.01)]
    )
