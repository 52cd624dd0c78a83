"""Segmentation of postal codes by buyer behaviour, using k-means clustering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from starloom.models.lines import first_rows
from starloom.registry import job
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize

# SQL predicates selecting the raw order lines that count towards each share.
SHARE_CONDITIONS = {
    "expedited_share": "lower(ship_service_level) = 'expedited'",
    "promotion_share": "promotion_ids IS NOT NULL",
    "cancel_share": "lower(status) = 'cancelled'",
}

# K-means has converged once at most this fraction of the points would be reassigned.
CONVERGENCE_TOLERANCE = 0.005
MAX_PASSES = 200

# Squared distances below this are treated as rounding errors.
DISTANCE_EPSILON = 1e-20


def k_means(
    points: DataFrame, feature_cols: Sequence[str], start: Column, segment_count: int
) -> Column:
    """Run Lloyd's algorithm from the initial assignment `start` and return 1-based segment ids.

    No iteration increases the within-cluster variance, so a good initial assignment bounds the
    result, unlike the random initialization of MLlib's KMeans. Each iteration is one aggregation
    returning a row per segment. An empty segment is reseeded at the point farthest from all centroids.
    """
    features = array(*feature_cols)
    mean = array(*map(avg, feature_cols)).alias("mean")
    centroids = dict(points.groupBy(start).agg(mean).collect())
    if not centroids:
        return start
    segment, reseeded = start, False
    for _ in range(MAX_PASSES):
        nearest = _nearest_centroid(feature_cols, centroids)
        reassigned_count = count_if(nearest["segment"] != segment).alias("moved")
        farthest = F.max(struct(nearest["distance"], features)).alias("farthest")
        stats = points.groupBy(nearest["segment"].alias("segment"))
        stats = stats.agg(
            mean, count("*").alias("size"), reassigned_count, farthest
        ).collect()

        distance, outlier = max(row.farthest for row in stats)
        converged = sum(row.moved for row in stats) <= CONVERGENCE_TOLERANCE * sum(
            row.size for row in stats
        )
        if (
            converged
            and not reseeded
            and (len(centroids) == segment_count or distance < DISTANCE_EPSILON)
        ):
            return segment
        segment = nearest["segment"]
        centroids = {row.segment: row.mean for row in stats}
        empty_segments = set(range(1, segment_count + 1)) - set(centroids)
        reseeded = bool(empty_segments) and distance >= DISTANCE_EPSILON
        if reseeded:
            centroids[min(empty_segments)] = outlier
    raise RuntimeError(f"the segments have not settled after {MAX_PASSES} passes")


def _nearest_centroid(
    feature_cols: Sequence[str], centroids: dict[int, list[float]]
) -> Column:
    """Return a struct of the squared distance to the nearest centroid and its segment id."""
    candidates = []
    for segment_id, centroid in centroids.items():
        distance = " + ".join(
            f"pow({feature} - {coord!r}D, 2)"
            for feature, coord in zip(feature_cols, centroid)
        )
        candidates.append(
            f"named_struct('distance', {distance}, 'segment', {segment_id})"
        )
    return expr(f"array_min(array({', '.join(candidates)}))")


@job
def postal_area_segments(
    spark: SparkSession, data_dir: str, min_lines: int = 10
) -> DataFrame:
    """Cluster postal codes into four segments by expedited shipping, promotion and cancellation rates."""
    flags = {name: expr(condition) for name, condition in SHARE_CONDITIONS.items()}
    lines = first_rows(
        read_source(spark, data_dir, "sale_report").withColumns(flags), "row_index"
    )
    shares = [(count_if(name) / count("*")).alias(name) for name in SHARE_CONDITIONS]
    postal_stats = lines.groupBy("ship_postal_code").agg(
        count("*").alias("line_count"), *shares
    )
    postal_stats = postal_stats.where(
        isnotnull("ship_postal_code") & (col("line_count") >= min_lines)
    )
    postal_stats = materialize(postal_stats, "postal-shares")

    avg_expedited, avg_promotion = postal_stats.agg(
        avg("expedited_share"), avg("promotion_share")
    ).first()
    quadrant = when(col("expedited_share") > lit(avg_expedited), 3).otherwise(1) + when(
        col("promotion_share") > lit(avg_promotion), 1
    ).otherwise(0)
    return postal_stats.withColumn(
        "segment",
        k_means(postal_stats, list(SHARE_CONDITIONS), quadrant, 4).cast("bigint"),
    )
