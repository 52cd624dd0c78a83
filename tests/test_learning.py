"""Tests that the ML models beat simple baselines on holdout data without data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, when

from starloom import jobs
from starloom.learning import segments
from starloom.learning.cancellations import FIRST_SCORED_DAY
from starloom.learning.demand import LAST_HISTORY_DAY
from starloom.learning.prices import HOLDOUT_DAY
from starloom.learning.segments import SHARE_CONDITIONS, k_means
from starloom.operators.frames import create_literal_df
from tests import awkward
from tests.comparing import assert_same_rows, get_expected_rows
from tests.samples import sale


@pytest.fixture(scope="module")
def lines(medium_data) -> pd.DataFrame:
    return get_expected_rows("int_sales", medium_data).dropna(subset="order_date")


@pytest.fixture
def altered(data):
    """Write the edge-case report, overriding values in dated rows that match a predicate."""

    def write_report(predicate, **overrides) -> str:
        rows = awkward.tables()["sale_report"]
        for row in rows:
            if row["order_date"] and predicate(row):
                row.update(overrides)
        return data(sale_report=rows)

    return write_report


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positive_count = labels.sum()
    return (scores.rank()[labels].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


def test_risk_is_calibrated_and_beats_historical_rate_auc(spark, medium_data, lines):
    group_key = lines.category.astype(str) + "/" + lines.fulfilment.astype(str)
    is_train = lines.order_date < FIRST_SCORED_DAY
    train_labels = lines.is_cancelled[is_train]
    test_labels = lines.is_cancelled[~is_train]
    baseline_rates = (
        group_key[~is_train]
        .map(train_labels.groupby(group_key).mean())
        .fillna(train_labels.mean())
    )

    scored = jobs.cancellation_risk_model(spark, medium_data).toPandas()

    assert sorted(scored.row_id) == sorted(lines.row_id[~is_train])
    assert scored.risk.mean() == pytest.approx(test_labels.mean(), abs=0.03)
    assert area_under_curve(scored.risk, scored.is_cancelled) > area_under_curve(
        baseline_rates, test_labels
    )


def test_risk_model_has_no_leakage_from_post_order_fields(spark, awkward_data, altered):
    outcome = {"status": "Cancelled", "courier_status": None, "qty": 0, "amount": None}
    altered_dir = altered(
        lambda row: row["order_date"] >= FIRST_SCORED_DAY, currency=None, **outcome
    )
    scored_df, altered_df = (
        jobs.cancellation_risk_model(spark, data_dir)
        for data_dir in (awkward_data, altered_dir)
    )

    assert scored_df.toPandas().risk.between(0, 1).all()
    assert_same_rows(scored_df.drop("is_cancelled"), altered_df.drop("is_cancelled"))


def test_estimated_prices_beat_category_median(spark, medium_data, lines):
    priced_lines = lines[lines.amount > 0]
    is_holdout = priced_lines.order_date.map(lambda day: day.day == HOLDOUT_DAY)
    category = priced_lines.category.astype(str)
    medians = category[is_holdout].map(
        priced_lines.amount[~is_holdout].groupby(category).median()
    )
    baseline_error = (medians / priced_lines.amount[is_holdout] - 1).abs().median()

    estimates_df = jobs.estimate_missing_amounts(spark, medium_data)

    holdout = estimates_df.where("role = 'holdout'").toPandas()
    model_error = (holdout.estimated_price / holdout.actual_price - 1).abs().median()
    assert sorted(holdout.row_id) == sorted(priced_lines.row_id[is_holdout])
    assert model_error < 0.6 * baseline_error


def test_missing_prices_are_imputed_without_holdout_leakage(
    spark, awkward_data, altered
):
    def is_holdout(row: dict) -> bool:
        return row["order_date"].day == HOLDOUT_DAY and row["amount"] in (100.0, 120.5)

    estimates_df = jobs.estimate_missing_amounts(spark, awkward_data)
    altered_df = jobs.estimate_missing_amounts(
        spark, altered(is_holdout, amount=7777.0)
    )

    estimates = estimates_df.toPandas()
    assert set(estimates.role) == {"missing", "holdout"}
    assert estimates.estimated_price.between(0, np.inf, "neither").all()
    assert_same_rows(estimates_df.drop("actual_price"), altered_df.drop("actual_price"))


def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(
    spark, medium_data, lines
):
    sold_lines = lines[~lines.is_cancelled]
    recent_lines = sold_lines[
        sold_lines.order_date.between(
            LAST_HISTORY_DAY - timedelta(days=27), LAST_HISTORY_DAY
        )
    ]
    daily_units = sold_lines.groupby(["category", "order_date"]).quantity.sum()

    forecast = jobs.category_demand_forecast(spark, medium_data).toPandas()

    assert (
        len(forecast)
        == 28 * sold_lines.category[sold_lines.order_date <= LAST_HISTORY_DAY].nunique()
    )
    actual = [
        daily_units.get(key, 0)
        for key in zip(forecast.category, forecast.forecast_date)
    ]
    assert list(forecast.actual_units) == actual
    baseline = forecast.category.map(
        recent_lines.groupby("category").quantity.sum() / 28
    ).fillna(0)
    assert (forecast.forecast_units - actual).abs().sum() <= 1.1 * (
        baseline - actual
    ).abs().sum()


def test_forecast_has_no_lookahead_bias(spark, awkward_data, altered):
    cutoff_date = date(2025, 1, 31)
    altered_dir = altered(lambda row: row["order_date"] > cutoff_date, qty=5000)
    forecast_df = jobs.category_demand_forecast(spark, awkward_data, cutoff_date)
    altered_df = jobs.category_demand_forecast(spark, altered_dir, cutoff_date)

    assert forecast_df.toPandas().forecast_units.between(0, np.inf, "left").all()
    assert_same_rows(forecast_df.drop("actual_units"), altered_df.drop("actual_units"))


def test_segments_converge_and_beat_quadrant_baseline(spark, medium_data):
    postal_areas = jobs.postal_area_segments(spark, medium_data).toPandas()
    points = postal_areas[list(SHARE_CONDITIONS)]

    def compute_inertia(groups) -> float:
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(postal_areas.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    above_mean = points > points.mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) + 1 == postal_areas.segment).mean() >= 0.98
    assert compute_inertia(postal_areas.segment) <= compute_inertia(
        [above_mean.expedited_share, above_mean.promotion_share]
    )


def test_k_means_reseeds_empty_cluster_even_for_single_point(spark):
    points_df = create_literal_df(
        spark, zip([0.0] * 500 + [1.0] * 500 + [1.25]), "x double"
    )
    segment_col = k_means(points_df, ["x"], when(col("x") < 0.5, 1).otherwise(2), 3)
    assert_same_rows(
        points_df.groupBy(segment_col).count(), [(1, 500), (2, 500), (3, 1)]
    )


def test_k_means_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_PASSES", 1)
    points_df = create_literal_df(spark, zip(map(float, range(100))), "x double")
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(points_df, ["x"], when(col("x") < 1, 1).otherwise(2), 2)


def test_postal_codes_with_equal_features_share_segment_and_low_volume_codes_are_excluded(
    spark, data
):
    postal_codes = [1.0] * 10 + [2.0] * 10 + [3.0] * 9 + [None] * 10
    report = [
        sale(i, ship_postal_code=code, promotion_ids="" if i % 2 else None, status=None)
        for i, code in enumerate(postal_codes)
    ]
    first, second = sorted(
        jobs.postal_area_segments(spark, data(sale_report=report)).collect()
    )
    assert first[:5] == (1.0, 10, 0.0, 0.5, 0.0)
    assert first[1:] == second[1:]


def test_injected_anomalies_score_highest_with_correct_reason(spark, data):
    anomalies = {
        "price": {"amount": 10_000.0},
        "quantity": {"qty": 90},
        "product": {"category": "Shirt"},
        "channel": {"fulfilled_by": "Own Van"},
        "destination": {"ship_postal_code": 990001.0},
    }
    report = [sale(i, amount=95.0 + i % 10, qty=1 + i % 2) for i in range(300)]
    report += [
        sale(-i, order_id=name, **anomalies[name])
        for i, name in enumerate(anomalies, start=1)
    ]

    scored = jobs.score_unusual_lines(spark, data(sale_report=report)).toPandas()

    top_scored = scored.nlargest(len(anomalies), "score")
    assert dict(zip(top_scored.order_id, top_scored.main_reason)) == {
        name: name for name in anomalies
    }


def test_line_without_peer_group_is_scored_against_global_baseline(result_of):
    unseen_values = dict.fromkeys(("sku", "style", "category", "ship_city"), "unseen")
    scored_df = result_of(
        jobs.score_unusual_lines, unseen_values | {"amount": 1e7}, *[{}] * 300
    )
    first, second = scored_df.orderBy(desc("score")).take(2)
    assert first.row_id == 1 and second.score == 0
    assert min(first.price_score, first.product_score, first.destination_score) > 8


def test_most_anomalies_injected_into_existing_lines_rank_in_top_five_percent(
    spark, data, medium_data, lines
):
    # Synthetic anomalies for this test.
    anomaly_generators = [
        lambda row: {"amount": 1000 * row["amount"]},
        lambda row: {"qty": 400},
        lambda row: {"category": "Footwear"},
        lambda row: {"fulfilled_by": "Pigeon"},
        lambda row: {"amount": 1e7}
        | dict.fromkeys(("sku", "style"), f"new {row['row_index']}"),
    ]
    sampled_ids = (
        lines[lines.amount > 0].sort_values("row_id").row_id.sample(50, random_state=1)
    )
    generator_by_row_id = dict(zip(sampled_ids, anomaly_generators * 10))
    report = pq.read_table(f"{medium_data}/sale_report.parquet").to_pylist()
    report = [
        row | generator_by_row_id.get(row["row_index"], dict)(row) for row in report
    ]

    scored = jobs.score_unusual_lines(spark, data(sale_report=report)).toPandas()

    assert (
        sampled_ids.isin(scored.nlargest(len(scored) // 20, "score").row_id).mean()
        >= 0.9
    )


def test_every_line_gets_a_finite_score(spark, awkward_data):
    scored = jobs.score_unusual_lines(spark, awkward_data).toPandas()
    assert sorted(scored.row_id) == sorted(
        get_expected_rows("int_sales", awkward_data).row_id
    )
    assert scored.score.between(0, np.inf, "left").all()
