"""Clustering of city name spelling variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, struct

from starloom.models.lines import read_raw_lines
from starloom.operators.components import connected_components
from starloom.operators.lookup import lookup
from starloom.operators.spelling import find_one_edit_edges
from starloom.registry import job
from starloom.storage.scratch import materialize


def cluster_city_spellings(lines: DataFrame) -> DataFrame:
    """Return the canonical_city and cluster_size of each city spelling in the raw order lines.

    Two spellings are linked if they are one edit apart and share a postal code. Clusters are the
    connected components of that graph, and the most frequent spelling in each is canonical.
    """
    lines_with_city = lines.where("ship_city IS NOT NULL")
    spelling_counts = lines_with_city.groupBy(
        lower("ship_city").alias("spelling"), "ship_postal_code"
    ).count()
    spelling_counts = materialize(spelling_counts, "spellings")
    with_postal_code = spelling_counts.where("ship_postal_code IS NOT NULL")
    edges = materialize(
        find_one_edit_edges(with_postal_code, "spelling", ["ship_postal_code"]), "links"
    )

    spellings = (
        spelling_counts.groupBy("spelling")
        .agg(F.sum("count").alias("line_count"))
        .join(
            connected_components(edges).toDF("spelling", "cluster"), "spelling", "left"
        )
        .withColumn("cluster", coalesce("cluster", "spelling"))
    )
    spellings = materialize(spellings, "clustered-spellings")
    most_frequent = F.min(struct(-col("line_count"), "spelling"))["spelling"]
    clusters = spellings.groupBy("cluster").agg(
        most_frequent.alias("canonical_city"), count("*").alias("cluster_size")
    )
    enriched = lookup(spellings, clusters, ["cluster"], spread=["spelling"])
    return enriched.select("spelling", "canonical_city", "cluster_size", "line_count")


@job
def city_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants of each city to one canonical name."""
    return cluster_city_spellings(read_raw_lines(spark, data_dir))
