"""Product identity resolution across reissued SKUs and ASINs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    substr,
    when,
)

from starloom.models.lines import read_order_lines
from starloom.operators.components import connected_components
from starloom.operators.lookup import lookup
from starloom.registry import job
from starloom.storage.scratch import materialize

# Node ID prefixes that prevent collisions between a SKU and an ASIN with the same value.
SKU_MARK, LISTING_MARK = "s", "l"


def cluster_skus(lines: DataFrame) -> DataFrame:
    """Cluster SKUs by shared ASINs and return each SKU with its cluster's minimum SKU and size.

    ASINs are also graph nodes, so an ASIN with many SKUs adds one edge per SKU rather than one
    per pair. Lines without an ASIN add a self-loop on their SKU.
    """
    sku_node = concat(lit(SKU_MARK), "sku")
    neighbor_node = coalesce(concat(lit(LISTING_MARK), "asin"), sku_node)
    counts = lines.where("sku IS NOT NULL").groupBy("sku", "asin").count()
    edges = materialize(
        counts.select(sku_node.alias("a"), neighbor_node.alias("b"), "count"), "links"
    )

    nodes = connected_components(edges.select("a", "b")).withColumn(
        "sku", when(col("node").startswith(SKU_MARK), substr("node", lit(2)))
    )
    line_counts = edges.groupBy(col("a").alias("node")).agg(
        F.sum("count").alias("line_count")
    )
    clusters = (
        nodes.join(line_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("sku").alias("group_sku"),
            count("sku").alias("sku_count"),
            count_if(isnull("sku")).alias("asin_count"),
            F.sum("line_count").alias("line_count"),
        )
    )
    skus = nodes.select("sku", "component").dropna()
    clustered_skus = lookup(
        skus, materialize(clusters, "groups"), ["component"], spread=["sku"]
    )
    return clustered_skus.drop("component")


@job
def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs that identify the same product, following reissued codes transitively."""
    return cluster_skus(read_order_lines(spark, data_dir))
