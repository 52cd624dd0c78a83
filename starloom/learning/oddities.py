"""Anomaly detection for order lines whose values are individually valid but unusual in combination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log2,
    lower,
    rint,
    when,
)

from starloom.functions.values import row_hash
from starloom.models.lines import POSTAL_REGION, is_priced, read_order_lines
from starloom.operators.lookup import lookup
from starloom.operators.ordered import compute_lower_medians
from starloom.registry import job
from starloom.storage.scratch import materialize

# Each entry is (facet, peer group columns, columns compared within the peer group).
# The product facet is evaluated per SKU, per style and across the whole shop.
COMPARISONS = (
    ("product", ("sku",), ("style", "size", "category")),
    ("product", ("style",), ("category",)),
    ("product", (), ("category",)),
    ("price", ("b2b",), ("price_band",)),
    ("quantity", ("b2b", "is_cancelled"), ("quantity_band",)),
    (
        "channel",
        ("fulfilment",),
        ("sales_channel", "ship_service_level", "fulfilled_by"),
    ),
    ("destination", ("ship_city",), ("postal_region", "ship_country")),
)
FACETS = tuple(dict.fromkeys(facet for facet, _, _ in COMPARISONS))

# A price is compared with the median of the first of these groups that has enough prices to keep
# a single bad value from becoming the median.
PRICE_GROUPS = ("style", "category", "shop")
MIN_PRICES = 3


def score_lines(lines: DataFrame) -> DataFrame:
    """Compute each cleaned line's total and per-facet anomaly scores, and its `main_reason`.

    Each comparison scores log2 of how many times rarer the line's values are than its peer group's
    mode: 0 for the mode, 10 for values a thousand times rarer. Counts are leave-one-out, and a line
    with no peers is scored by the rarity of singleton groups. A facet's score is the maximum over
    its comparisons, and `score` is the sum over facets.
    """
    scored = lines = _with_comparison_hashes(lines)
    rarity_scores = materialize(_compute_rarity_scores(lines), "rarities")
    rarities_by_facet = {facet: [lit(0.0)] for facet in FACETS}
    for i, (facet, _, _) in enumerate(COMPARISONS):
        rarity_lookup = rarity_scores.where(f"no = {i}").selectExpr(
            f"cell AS cell_{i}", f"rarity AS rarity_{i}"
        )
        scored = lookup(
            scored, rarity_lookup, [f"cell_{i}"], spread=["row_id"], sized_by=lines
        )
        rarities_by_facet[facet].append(col(f"rarity_{i}"))

    scores = {
        facet: greatest(*rarities) for facet, rarities in rarities_by_facet.items()
    }
    max_score = greatest(*scores.values())
    reasons = [
        when((score == max_score) & (score > 0), facet)
        for facet, score in scores.items()
    ]
    return scored.select(
        "row_id",
        "order_id",
        "sku",
        sum(scores.values()).alias("score"),
        coalesce(*reasons).alias("main_reason"),
        *[score.alias(f"{facet}_score") for facet, score in scores.items()],
    )


def _with_comparison_hashes(lines: DataFrame) -> DataFrame:
    """Add peer group and cell hashes per comparison, binning price and quantity on a log2 scale."""
    derived_columns = {
        "price": when(is_priced(), col("amount")),
        "quantity_band": ceil(log2(col("quantity") + 1.0)),
        "size": lower("size"),
        "fulfilled_by": lower("fulfilled_by"),
        "postal_region": expr(POSTAL_REGION),
        "shop": lit(""),
    }
    compared_columns = {
        name
        for _, peer_key, value_columns in COMPARISONS
        for name in (*peer_key, *value_columns)
    }
    required_columns = [
        "row_id",
        "order_id",
        "price",
        "shop",
        *sorted(compared_columns - {"price_band"}),
    ]
    lines = materialize(
        lines.withColumns(derived_columns).select(*required_columns), "lines"
    )

    prices = lines.unpivot("price", list(PRICE_GROUPS), "level", "group").dropna()
    medians = compute_lower_medians(prices, ["level", "group"], "price")
    medians = materialize(
        medians.where(col("value_count") >= MIN_PRICES), "usual-prices"
    )
    enriched = lines
    for group in PRICE_GROUPS:
        group_medians = medians.where(col("level") == group).select("group", "median")
        group_medians = group_medians.toDF(group, f"{group}_price")
        enriched = lookup(
            enriched, group_medians, [group], spread=["row_id"], sized_by=lines
        )
    median_price = coalesce(*[f"{group}_price" for group in PRICE_GROUPS])
    # A missing price is not an outlier, and the declared data quality tests already count those.
    price_band = coalesce(rint(log2("price") - log2(median_price)), lit(0.0)).cast(
        "int"
    )
    hashes = {}
    for i, (_, peer_key, value_columns) in enumerate(COMPARISONS):
        hashes |= {
            f"peers_{i}": row_hash(*peer_key),
            f"cell_{i}": row_hash(*peer_key, *value_columns),
        }
    return enriched.withColumn("price_band", price_band).withColumns(hashes)


def _compute_rarity_scores(lines: DataFrame) -> DataFrame:
    """Compute the leave-one-out rarity of each cell (value combination), omitting non-rare cells."""
    stack_args = [f"{i}, peers_{i}, cell_{i}" for i in range(len(COMPARISONS))]
    stacked = lines.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (no, peers, cell)"
    )
    cell_counts = materialize(stacked.groupBy(stacked.columns).count(), "cell-counts")
    peer_stats = cell_counts.groupBy("no", "peers").agg(
        F.sum("count").alias("lines"),
        F.max("count").alias("most"),
        expr(
            "max(struct(count, cell)).cell != min(struct(-count, cell)).cell AS is_tied"
        ),
    )
    peer_stats = materialize(peer_stats, "peer-groups")
    singleton_rarity = peer_stats.groupBy("no").agg(
        expr("try_divide(sum(lines), count_if(lines = 1)) AS alone")
    )
    joined = lookup(cell_counts, peer_stats, ["no", "peers"], spread=["cell"])
    rare_cells = joined.where("count < most OR is_tied OR lines = 1").join(
        broadcast(singleton_rarity), "no"
    )
    return rare_cells.selectExpr(
        "no", "cell", "log2(if(lines = 1, alone, (most + 1) / count)) AS rarity"
    )


@job
def score_unusual_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every line for anomalies in product, price, quantity, channel and destination."""
    return score_lines(read_order_lines(spark, data_dir))
