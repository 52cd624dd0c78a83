"""Item pair co-occurrence counts for market basket analysis."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom.operators.lookup import lookup
from starloom.storage.scratch import materialize

ITEMS_PER_BLOCK = 256

# An item's membership in the largest baskets is stored in one signed 64-bit bitmask.
MAX_LARGE_BASKETS = 63


@dataclass(frozen=True)
class FrequentPairsResult:
    """`pairs` contains item_a, item_b, their shared_count and the per-item count_a and count_b."""

    pairs: DataFrame
    basket_count: int


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = ITEMS_PER_BLOCK
) -> FrequentPairsResult:
    """Find all item pairs that co-occur in at least `min_baskets` baskets, with exact counts.

    `basket_items` must contain distinct, non-null (basket, item) rows. Candidates are pruned
    before pair generation, and large baskets are split across tasks:

    - Items in fewer than `min_baskets` baskets cannot form a frequent pair and are dropped first.
    - A frequent pair must also occur outside the `min_baskets - 1` largest baskets, so those
      generate no candidates and only add to the counts of pairs found elsewhere.
    - Other large baskets are split into blocks of about `block_size` items, processed pairwise.
    """
    basket_items = materialize(basket_items.select("basket", "item"), "basket-contents")
    basket_sizes = materialize(basket_items.groupBy("basket").count(), "basket-sizes")
    large_baskets = basket_sizes.where(col("count") > block_size)
    top_baskets = large_baskets.orderBy(desc("count")).take(
        min(min_baskets - 1, MAX_LARGE_BASKETS)
    )
    top_basket_ids = [row.basket for row in top_baskets]
    frequent_items = materialize(
        _find_frequent_items(basket_items, top_basket_ids, min_baskets),
        "frequent-items",
    )

    entries = basket_items.where(~col("basket").isin(top_basket_ids))
    entries = lookup(
        entries, frequent_items.drop("count"), ["item"], spread=["basket"], how="inner"
    )
    block_counts = large_baskets.select(
        "basket", ceil(col("count") / block_size).alias("blocks")
    )
    entries = lookup(
        entries, block_counts, ["basket"], spread=["item"], sized_by=basket_items
    )

    shared_count = (count("*") + F.max("shared_giants")).alias("shared_count")
    pair_counts = (
        _generate_item_pairs(entries).groupBy("item_a", "item_b").agg(shared_count)
    )
    pairs = frequent_pairs = materialize(
        pair_counts.where(col("shared_count") >= min_baskets), "item-pairs"
    )
    for side, other_side in ("ab", "ba"):
        item_counts = frequent_items.selectExpr(
            f"item AS item_{side}", f"count AS count_{side}"
        )
        pairs = lookup(
            pairs,
            item_counts,
            [f"item_{side}"],
            spread=[f"item_{other_side}"],
            sized_by=frequent_pairs,
        )
    return FrequentPairsResult(pairs, basket_sizes.count())


def _find_frequent_items(
    basket_items: DataFrame, top_basket_ids: list, min_baskets: int
) -> DataFrame:
    """Return frequent items with their `count` and a membership bitmask over `top_basket_ids`."""
    bits = [
        when(col("basket") == basket, 1 << i) for i, basket in enumerate(top_basket_ids)
    ]
    item_counts = basket_items.groupBy("item").agg(
        count("*").alias("count"), bit_or(coalesce(*bits, lit(0))).alias("giants")
    )
    return item_counts.where(col("count") >= min_baskets)


def _generate_item_pairs(entries: DataFrame) -> DataFrame:
    """Emit each pair (item_a < item_b) once per shared basket, with its shared_giants count."""
    num_blocks = coalesce("blocks", lit(1))
    replicated = entries.select(
        "basket",
        struct("item", "giants").alias("entry"),
        pmod(xxhash64("item"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )
    block_pairs = replicated.groupBy(
        "basket", least("block", "other"), greatest("block", "other")
    ).agg(
        collect_list(expr("if(block <= other, entry, NULL)")).alias("firsts"),
        collect_list(expr("if(block > other, entry, NULL)")).alias("seconds"),
        bool_or(expr("block != other")).alias("apart"),
    )
    return (
        block_pairs.where("apart OR size(firsts) > 1")
        .selectExpr(
            "apart", "if(apart, seconds, firsts) AS partners", "explode(firsts) AS x"
        )
        .selectExpr("apart", "x", "explode(partners) AS y")
        .where("apart OR x.item < y.item")
        .selectExpr(
            "least(x.item, y.item) AS item_a",
            "greatest(x.item, y.item) AS item_b",
            "bit_count(x.giants & y.giants) AS shared_giants",
        )
    )
