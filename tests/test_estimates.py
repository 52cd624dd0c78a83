"""Tests that sketch-based estimates are within tolerance of the exact values."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from starloom import jobs
from tests.comparing import get_expected_rows, collect_rows


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def near(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_orders_and_products(spark, data_dir):
    def get_expected_counts(lines) -> list:
        return [len(lines), near(lines.order_id.nunique()), near(lines.sku.nunique())]

    dated_lines = get_expected_rows("int_sales", data_dir).dropna(subset="order_date")
    month = dated_lines.order_date.map(lambda day: day.replace(day=1))
    expected = {
        group: get_expected_counts(lines)
        for group, lines in dated_lines.groupby(["ship_state", month])
    }
    expected |= {
        (state, None): get_expected_counts(lines)
        for state, lines in dated_lines.groupby("ship_state")
    }

    actual = collect_rows(jobs.approx_distinct_orders(spark, data_dir))
    assert {(state, month): counts for state, month, *counts in actual} == expected


def test_rolling_reach(spark, data_dir):
    sold_lines = get_expected_rows("sold_lines", data_dir)[
        ["order_date", "sku", "ship_postal_code"]
    ]
    lines_by_day = (
        sold_lines.dropna(subset="order_date").set_index("order_date").sort_index()
    )
    expected = {}
    for day in lines_by_day.index.unique():
        window_lines = lines_by_day[day - timedelta(days=27) : day]
        expected[day] = [len(window_lines), *map(near, window_lines.nunique())]

    actual = collect_rows(jobs.approx_rolling_reach(spark, data_dir))
    assert {day: counts for day, *counts in actual} == expected


def test_value_quantiles(spark, data_dir):
    values_by_group = {}
    for line in get_expected_rows("int_sales", data_dir).itertuples():
        if 0 < line.order_value < np.inf:
            values_by_group.setdefault((line.category, line.b2b), []).append(
                line.order_value
            )

    for category, b2b, count, *estimates in collect_rows(
        jobs.approx_value_quantiles(spark, data_dir)
    ):
        group_values = np.array(values_by_group.pop((category, b2b)))
        assert count == len(group_values) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            assert (group_values < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (group_values <= estimate).sum() >= (quantile - 0.005) * count - 1
    assert not values_by_group


def test_frequent_keys(spark, data_dir):
    rows = get_expected_rows("stg_sales", data_dir)
    exact_counts = Counter(("sku", sku) for sku in rows.sku.dropna())
    exact_counts.update(("ship_city", city.lower()) for city in rows.ship_city.dropna())

    actual = jobs.approx_frequent_keys(spark, data_dir).collect()

    frequent_keys = {
        key for key, count in exact_counts.items() if count >= 0.005 * len(rows)
    }
    assert frequent_keys <= {(row.key_name, row.key_value) for row in actual}
    for name, value, estimate, total in actual:
        assert total == len(rows) and exact_counts[name, value] >= 0.004 * total
        assert abs(estimate - exact_counts[name, value]) <= 0.001 * total
