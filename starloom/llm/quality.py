"""Document quality filtering by importance resampling.

Two hashed bag-of-n-grams models are fitted: one on the target (documents labelled good) and one on
the whole raw corpus. A document's importance weight is its likelihood ratio under the two models.
Taking the top k log weights after adding Gumbel noise samples without replacement in proportion to
the weights (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

The texts are scanned twice, to count and to score. Each task emits one table of bucket counts.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from starloom.llm.batches import map_slices, slices
from starloom.llm.columns import sanitize_utf8, uniform_draw
from starloom.llm.hashing import hash_strings, mix64, hash_shingles, split_words
from starloom.operators.lookup import lookup
from starloom.operators.ordered import WindowColumns
from starloom.storage.scratch import materialize

BUCKETS = 1 << 14

# Additive smoothing for both models, at the target's scale. Damps buckets with low counts.
SMOOTHING = 10.0

# Spacing of the candidate quality thresholds, in log ratio per n-gram.
THRESHOLD_STEP = 0.02

WEIGHT_TYPE = pa.struct({"n_grams": pa.int64(), "log_weight": pa.float64()})


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every n-gram and the index of its source text.

    The n-grams are unigrams and bigrams of both lowercased words and word shapes. A shape encodes
    the word's case, its surrounding punctuation, and whether it repeats the previous word.
    """
    tokens, text_indices = split_words(texts)
    vocab = tokens.dictionary
    token_ids = tokens.indices.to_numpy()
    stripped = pc.ascii_trim(vocab, string.punctuation)
    word_hashes = hash_strings(pc.utf8_lower(stripped))[token_ids]

    trailing_punct = pc.index_in(
        pc.utf8_slice_codeunits(vocab, -1), pa.array(list(string.punctuation))
    )
    punct_counts = pc.subtract(
        pc.binary_length(vocab), pc.binary_length(stripped)
    ).to_numpy()
    shapes = (trailing_punct.fill_null(-1).to_numpy() + 2) * 4 + np.minimum(
        punct_counts, 3
    )
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_alpha,
    ):
        shapes = shapes * 2 + predicate(stripped).to_numpy(zero_copy_only=False)
    is_same_text = text_indices[1:] == text_indices[:-1]
    shapes = shapes[token_ids].astype(np.uint64) * np.uint64(2)
    shapes[1:] += is_same_text & (word_hashes[1:] == word_hashes[:-1])
    shapes = mix64(shapes)

    bigrams = [
        hash_shingles(hashes, 2)[is_same_text] for hashes in (word_hashes, shapes)
    ]
    buckets = np.concatenate([word_hashes, shapes, *bigrams]).view(np.int64) & (
        BUCKETS - 1
    )
    return buckets, np.concatenate(
        [text_indices] * 2 + [text_indices[1:][is_same_text]] * 2
    )


def fit_log_ratios(texts: DataFrame) -> np.ndarray:
    """Fit each bucket's target-to-raw log probability ratio on all rows of `text` and `target`."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * BUCKETS, np.int64)
        for batch_slice in (
            batch_slice for batch in batches for batch_slice in slices(batch)
        ):
            buckets, text_indices = hash_ngrams(batch_slice["text"])
            in_target = batch_slice["target"].to_numpy(zero_copy_only=False)[
                text_indices
            ]
            counts += np.bincount(2 * buckets + in_target, minlength=len(counts))
        non_target, target = counts.reshape(-1, 2).T
        columns = {
            "bucket": np.arange(BUCKETS),
            "raw": non_target + target,
            "target": target,
        }
        yield pa.record_batch(columns).filter(columns["raw"] > 0)

    sanitized = texts.select(sanitize_utf8("text").alias("text"), "target")
    partial_counts = sanitized.mapInArrow(
        count_ngrams, "bucket long, raw long, target long"
    )
    totals = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    raw, target = np.zeros((2, BUCKETS))
    buckets, raw[buckets], target[buckets] = [
        column.to_numpy() for column in totals.columns
    ]
    expected = raw * target.sum() / max(raw.sum(), 1)
    return np.log(target + SMOOTHING) - np.log(expected + SMOOTHING)


def importance_weight(text: Column | str, log_ratios: np.ndarray) -> Column:
    """Return a struct of the full text's `n_grams` and `log_weight`, both 0 if it has no words."""

    def compute_weights(texts: pa.Array) -> pa.Array:
        buckets, text_indices = hash_ngrams(texts)
        ngram_counts = np.bincount(text_indices, minlength=len(texts))
        log_weights = np.bincount(text_indices, log_ratios[buckets], len(texts)).astype(
            np.float64
        )
        return pa.StructArray.from_arrays(
            [ngram_counts, log_weights], fields=list(WEIGHT_TYPE)
        )

    return map_slices(compute_weights, sanitize_utf8(text), WEIGHT_TYPE)


def gumbel_key(log_weight: Column, row_key: Column, seed: int) -> Column:
    """Add Gumbel noise to the log weight. The noise is deterministic given `row_key` and `seed`."""
    return log_weight - log(-log(uniform_draw(row_key, lit(seed))))


def is_in_top_k(df: DataFrame, key: Column, k: int) -> Column:
    """Return whether `key` is among the `k` largest in `df`, including ties. False for nulls."""
    key_counts = (
        df.select(key.alias("key")).where("key IS NOT NULL").groupBy("key").count()
    )
    ranked = WindowColumns([desc("key")], running={"through": col("count")}).in_slices(
        key_counts
    )
    (cutoff,) = ranked.where(expr("through - count") < k).agg(F.min("key")).first()
    return coalesce(key >= lit(cutoff).cast("double"), lit(False))


def classify_quality(
    documents: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Compute `text_hash`, `n_grams`, `log_weight` and a `keep` flag for each (doc_id, text) row.

    `labels` gives the `quality` of some doc_ids, 1 for good and 0 for bad. `k` rows are sampled. If
    `k` is omitted, it is the number of rows above the threshold on log ratio per n-gram that best
    separates the labels. Weights are then centred on that threshold, so that length favours texts
    above it and penalises texts below it.

    Null texts and texts without words are never kept. The rest cannot be separated by quality if
    there are no good labels, or if there are no bad labels and `k` is omitted. Null labels are
    ignored, and conflicting labels resolve to the lowest. Duplicate rows get the same noise and the
    same `keep` flag. Other columns are ignored, and empty input gives empty output.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = materialize(
        labels_by_doc.agg((F.min("quality").cast("int") > 0).alias("good")), "verdicts"
    )
    hashed_docs = documents.select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    labelled = lookup(hashed_docs, doc_labels, ["doc_id"], spread=["text_hash"])
    log_ratios = fit_log_ratios(
        labelled.withColumn("target", col("good").eqNullSafe(True))
    )

    weighted = hashed_docs.withColumn("weight", importance_weight("text", log_ratios))
    weighted = materialize(
        weighted.select("doc_id", "text_hash", "weight.*"), "weights"
    )
    threshold = 0.0
    if k is None:
        threshold, k = _find_best_threshold(
            lookup(weighted, doc_labels, ["doc_id"], spread=["text_hash"])
        )
    centred_weight = when(
        col("n_grams") > 0, col("log_weight") - threshold * col("n_grams")
    )
    sampling_key = gumbel_key(centred_weight, struct("doc_id", "text_hash"), seed)
    return weighted.withColumn("keep", is_in_top_k(weighted, sampling_key, k))


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows that `classify_quality` keeps, unchanged."""
    join_keys = ["doc_id", "text_hash"]
    rejected = (
        classify_quality(documents, labels, k, seed)
        .where("NOT keep")
        .select(join_keys)
        .distinct()
    )
    keyed_docs = documents.select(struct("*"), "doc_id", xxhash64("text")).toDF(
        "row", *join_keys
    )
    accepted = lookup(
        keyed_docs,
        rejected,
        join_keys,
        spread=join_keys,
        how="left_anti",
        nulls_match=True,
    )
    return accepted.select("row.*")


def _find_best_threshold(weighted: DataFrame) -> tuple[float, int]:
    """Return the threshold that misclassifies the fewest labels, and the row count above it.

    Ties resolve to the median threshold. The search uses a collected histogram, whose size is
    bounded by the range of the log ratios.
    """
    bin_id = floor(col("log_weight") / col("n_grams") / THRESHOLD_STEP)
    aggregates = [count("*"), count_if("good"), count_if(~col("good"))]
    histogram = np.array(
        weighted.where("n_grams > 0").groupBy(bin_id).agg(*aggregates).collect()
    )
    if not len(histogram):
        return 0.0, 0
    min_bin = histogram[:, 0].min()
    bin_counts = np.zeros((histogram[:, 0].max() - min_bin + 2, 3), np.int64)
    bin_counts[histogram[:, 0] - min_bin + 1] = histogram[:, 1:]
    rows_below, good_below, bad_below = bin_counts.cumsum(axis=0).T
    errors = good_below + bad_below[-1] - bad_below
    best_indices = np.flatnonzero(errors == errors.min())
    split_index = (
        best_indices[(len(best_indices) - 1) // 2]
        if good_below[-1] and bad_below[-1]
        else 0
    )
    return float((min_bin + split_index) * THRESHOLD_STEP), int(
        rows_below[-1] - rows_below[split_index]
    )
