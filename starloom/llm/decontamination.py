"""Benchmark decontamination of training documents, using only built-in Spark functions.

An item has leaked into a document if a sliding window with the item's word count has a SimHash
within a Hamming radius of the item's and passes an exact similarity check. Candidates come from a
multi-index search on fingerprint blocks, which has no false negatives within the radius.

All windows of every item size are considered. Fingerprinting them all would take one corpus scan
per size, so passages with no window that could pass verification are pruned: a matching window must
contain an anchor (highest-weight) shingle of some item of its size. Pruning does not affect results.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from starloom.llm.simhash import (
    BITS,
    compute_window_fingerprints,
    find_pairs_within_radius,
)
from starloom.operators.lookup import lookup
from starloom.operators.membership import filter_by_keys
from starloom.storage.scratch import materialize

# A word is a run of letters and digits, or one CJK character, as those scripts do not use spaces.
CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
WORD_PATTERN = rf"[{CJK_RANGES}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{CJK_RANGES}]]+"


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for treating a window as a near-duplicate of a benchmark item.

    Their fingerprints must differ in at most `radius` of 64 bits, and the weighted Jaccard similarity
    of their shingles must be at least `threshold`. Shingles are weighted by character length, which
    downweights stock phrases of short words. The defaults detect a 14-word item with one word
    replaced. `blocks` only trades index size against the number of candidates.
    """

    shingle_words: int = 3
    threshold: float = 0.5
    radius: int = 14
    blocks: int = 5

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and 2 <= self.blocks <= BITS
        ):
            raise ValueError(f"not a usable likeness: {self}")

    def shingles(self, words: Column) -> Column:
        starts = sequence(lit(1), size(words) - self.shingle_words + 1)
        return array_distinct(
            transform(
                starts,
                lambda start: concat_ws(" ", F.slice(words, start, self.shingle_words)),
            )
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return one row per doc_id and leaked item_id, given (doc_id, text) and (item_id, text) rows.

    Each row describes the most similar window, with ties broken by earliest position: `first_word`
    (0-based), `n_words`, Hamming `distance` and `similarity`. Case, punctuation and whitespace are
    ignored.

    A document shorter than the item is treated as one window. Texts that are null, empty or shorter
    than a shingle never match. Rows sharing an id, including null, count as one document or item
    with several texts. Other columns are ignored. If either input is empty, so is the result.
    """
    items = benchmark.select("item_id", extract_words("text").alias("words"))
    items = items.withColumn("size", size("words")).where(
        col("size") >= config.shingle_words
    )
    items = materialize(_with_passage_key(items), "items")
    passages = materialize(
        _with_passage_key(_find_candidate_passages(documents, items, config)),
        "stretches",
    )
    distinct_items, distinct_passages = [
        df.select("passage", "size", "words").dropDuplicates(["passage"])
        for df in (items, passages)
    ]
    candidates = find_pairs_within_radius(
        materialize(compute_window_fingerprints(distinct_passages), "window-prints"),
        materialize(compute_window_fingerprints(distinct_items), "item-prints"),
        config.radius,
        config.blocks,
    )
    verified = _verified(
        materialize(candidates, "candidates"), distinct_passages, distinct_items, config
    )
    item_ids = items.select(col("passage").alias("match"), "item_id").distinct()
    matches = lookup(verified, item_ids, ["match"], spread=["passage"], how="inner")

    leaks = lookup(
        passages.drop("words"), matches, ["passage"], spread=["doc_id"], how="inner"
    )
    sort_key = expr(
        "struct(-similarity AS rank, start + offset AS first_word, n_words, distance)"
    )
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(F.min(sort_key).alias("best"))
        .selectExpr(
            "doc_id",
            "item_id",
            "best.first_word",
            "best.n_words",
            "best.distance",
            "-best.rank AS similarity",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Drop rows whose doc_id is flagged by `find_leaks` and return the rest unchanged."""
    contaminated_ids = (
        find_leaks(documents, benchmark, config).select("doc_id").distinct()
    )
    keyed_docs = documents.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("hash")
    )
    clean_docs = lookup(
        keyed_docs,
        materialize(contaminated_ids, "leaked"),
        ["doc_id"],
        spread=["hash"],
        how="left_anti",
        nulls_match=True,
    )
    return clean_docs.select("row.*")


def extract_words(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _find_candidate_passages(
    documents: DataFrame, items: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the document passages that may contain a matching window.

    Each passage's `words` begin at `start` and cover up to `size` windows of `size` words.
    """
    keyed_docs = documents.select(
        "doc_id", "text", xxhash64("doc_id", "text").alias("row")
    )
    words = keyed_docs.select("row", extract_words("text").alias("words"))
    shingles = words.select(
        "*", posexplode_outer("words").alias("place", "word")
    ).select("row", "place", _shingle_hash(col("words"), col("place"), config))
    anchors = materialize(_select_anchor_shingles(items, config), "anchors")
    anchor_hits = filter_by_keys(
        shingles, anchors, ["shingle"], spread=["row", "place"]
    )

    min_start_sql = f"greatest(place + {config.shingle_words} - size, 0)"
    passage_indices = anchor_hits.select(
        "row", "place", explode("sizes").alias("size")
    ).selectExpr(
        "row",
        "size",
        f"explode(sequence({min_start_sql} div size, place div size)) AS number",
    )
    spans = passage_indices.groupBy("row").agg(
        collect_set(expr("struct(size, int(number * size) AS start)")).alias(
            "stretches"
        )
    )
    candidate_docs = filter_by_keys(
        keyed_docs, materialize(spans, "wanted"), ["row"], spread=["doc_id"]
    )
    tokenized_docs = candidate_docs.select(
        "doc_id", "stretches", extract_words("text").alias("words")
    )
    passages = tokenized_docs.select("doc_id", "words", inline("stretches"))
    passages = passages.withColumn("n_words", least("size", size("words")))
    valid_passages = passages.where(
        f"start + n_words <= size(words) AND n_words >= {config.shingle_words}"
    )
    return valid_passages.withColumn(
        "words", expr("slice(words, start + 1, 2 * size - 1)")
    )


def _select_anchor_shingles(items: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Select each item's highest-weight shingles, with the `sizes` of the items they anchor.

    This is prefix filtering: an item's other shingles make up less than `threshold` of its total
    weight, so a window containing none of its anchors cannot reach the similarity threshold.
    """
    distinct_items = items.select("passage", "size", "words").distinct()
    shingles = distinct_items.select(
        "passage", "size", explode(config.shingles(col("words")))
    )
    weight = length("col")
    item_window = Window.partitionBy("passage")
    cumulative_weight = F.sum(weight).over(item_window.orderBy(weight, "col"))
    shares = shingles.withColumn(
        "share", cumulative_weight / F.sum(weight).over(item_window)
    )
    return (
        shares.where(col("share") >= config.threshold)
        .groupBy(_shingle_hash(split("col", " "), lit(0), config))
        .agg(collect_set("size").alias("sizes"))
    )


def _verified(
    candidates: DataFrame,
    passages: DataFrame,
    items: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the candidates whose exact weighted Jaccard `similarity` meets the threshold."""

    def sum_weights(shingles: Column) -> Column:
        return length(array_join(shingles, ""))

    item_shingles = items.select(
        col("passage").alias("match"), config.shingles(col("words")).alias("item")
    )
    windows = candidates.join(passages, "passage").select(
        *candidates.columns, expr("slice(words, offset + 1, size)").alias("words")
    )
    pairs = lookup(
        windows,
        item_shingles,
        ["match"],
        spread=["passage"],
        how="inner",
        sized_by=candidates,
    ).withColumn("window", config.shingles(col("words")))
    intersection = array_intersect("window", "item")
    union = array_union("window", "item")
    scored = pairs.select(
        *candidates.columns,
        (sum_weights(intersection) / sum_weights(union)).alias("similarity"),
    )
    # Materialize before filtering, or predicate pushdown would recompute each window's shingles.
    return materialize(scored, "scored").where(col("similarity") >= config.threshold)


def _shingle_hash(words: Column, start: Column, config: SimilarityConfig) -> Column:
    word_cols = [get(words, start + offset) for offset in range(config.shingle_words)]
    return xxhash64(*word_cols).alias("shingle")


def _with_passage_key(df: DataFrame) -> DataFrame:
    """Add a content hash as the `passage` key, so duplicates are searched and verified once."""
    content = concat_ws(" ", "size", "words")
    return df.withColumn("passage", unhex(substring(sha2(content, 256), 1, 32)))
