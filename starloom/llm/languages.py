"""Language identification using logistic regression on TF-IDF weighted character n-grams.

Document frequencies are computed over all training texts. The classifier is fitted on a bounded
sample, collected to the driver as hashed counts, and its temperature is calibrated on a held-out
part of that sample. Prediction runs per row and needs no shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, map_from_arrays

from starloom.llm.batches import to_numpy_arrays, map_values, slices
from starloom.llm.columns import sanitize_utf8, uniform_draw
from starloom.llm.ftrl import Example, Ftrl, fit_temperature, log_softmax
from starloom.llm.hashing import find_runs

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS

# An odd number close to 2^32 divided by the golden ratio, for multiplicative hashing.
GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)

SAMPLE_SIZE = 4000

# Every Nth sampled text of each language is held out for calibration.
CALIBRATION_SHARE = 5

# Translation table that replaces non-letter ASCII bytes with spaces.
LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

COUNTS_TYPE = pa.struct(
    {"buckets": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
)
PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return the full text's distinct n-gram buckets and counts, empty if it has no letters."""
    if not text or not any(map(str.isalpha, text)):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    cleaned = f" {text} ".lower().encode().translate(LETTER_BYTES).decode()
    code_points = np.frombuffer(cleaned.encode("utf-32-le"), np.uint32)
    is_space = code_points == ord(" ")
    code_points = code_points[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    hashes = [code_points * GOLDEN_RATIO_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes.append(
            (hashes[-1][:-1] + code_points[offset:]) * GOLDEN_RATIO_MULTIPLIER
        )
    buckets = np.sort(
        (np.concatenate(hashes) >> np.uint32(32 - BUCKET_BITS)).view(np.int32)
    )
    starts, counts = find_runs(buckets)
    return buckets[starts], counts.astype(np.int32)


def tf_idf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF values with sublinear (logarithmic) term frequency."""
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return values / np.sqrt(values @ values)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    `rows` maps each bucket to its row in `weights`. Buckets with no non-zero weights share row 0,
    which is all zeros.
    """

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        sample_size: int = SAMPLE_SIZE,
        learner: Ftrl = Ftrl(),
    ) -> "LanguageModel":
        """Fit a model on (text, lang) rows, training the classifier on at most `sample_size`.

        Rows are sampled by a hash of the text, with about the same number for each language. Rows
        with a null lang or no letters are ignored, as are other columns. Duplicate rows are sampled
        once. If there is no usable training data, every prediction is "und".
        """
        texts = documents.select(sanitize_utf8("text").alias("text"), "lang")
        texts = texts.where("lang IS NOT NULL AND text RLIKE r'\\p{L}'")
        idf = _compute_idf(texts)
        sample = _sample_texts(texts, sample_size)
        row_map = np.zeros(BUCKETS, np.int32)
        if not sample:
            return cls([], idf, row_map, np.zeros((1, 0), np.float32), 1.0)

        languages = sorted({lang for lang, _, _ in sample})
        for _, buckets, _ in sample:
            row_map[buckets] = 1
        seen_buckets = np.flatnonzero(row_map)
        row_map[seen_buckets] = np.arange(len(seen_buckets))
        training, holdout, lang_counts = [], [], Counter()
        for lang, buckets, counts in sample:
            lang_counts[lang] += 1
            example = Example(
                row_map[buckets], tf_idf(buckets, counts, idf), languages.index(lang)
            )
            (training if lang_counts[lang] % CALIBRATION_SHARE else holdout).append(
                example
            )

        weights = learner.fit(training, len(seen_buckets), len(languages))
        logits = np.array(
            [example.values @ weights[example.features] for example in holdout]
        )
        temperature = fit_temperature(logits, [example.label for example in holdout])
        nonzero = weights.any(axis=1)
        row_map[seen_buckets] = nonzero * nonzero.cumsum()
        return cls(
            languages,
            idf,
            row_map,
            np.pad(weights[nonzero], [(1, 0), (0, 0)]),
            temperature,
        )

    def guess(self, text: str | None) -> tuple[str, float]:
        buckets, counts = ngram_counts(text)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0
        logits = tf_idf(buckets, counts, self.idf) @ self.weights.take(
            self.rows[buckets], axis=0
        )
        log_probs = log_softmax(logits.astype(np.float64) / self.temperature)
        return self.languages[log_probs.argmax()], float(np.exp(log_probs.max()))

    def predict(self, text: Column | str) -> Column:
        """Return a struct column of the most likely `lang` and its calibrated probability, `score`.

        Null text or text with no letters yields "und" with score 0. Ties go to the language that
        sorts first. The prediction uses the full text and no other columns.
        """
        return map_values(self.guess, sanitize_utf8(text), PREDICTION_TYPE)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each bucket. An extra final bucket holds the document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(BUCKETS + 1, np.int64)
        for chunk in (chunk for batch in batches for chunk in slices(batch["text"])):
            doc_freqs[BUCKETS] += len(chunk)
            for text in chunk.to_pylist():
                doc_freqs[ngram_counts(text)[0]] += 1
        seen_buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"bucket": seen_buckets, "texts": doc_freqs[seen_buckets]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "bucket long, texts long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("texts").toArrow().columns
    doc_freqs = np.zeros(BUCKETS + 1)
    doc_freqs[buckets.to_numpy()] = totals.to_numpy()
    return (1 + np.log((1 + doc_freqs[BUCKETS]) / (1 + doc_freqs[:BUCKETS]))).astype(
        np.float32
    )


def _sample_texts(
    texts: DataFrame, sample_size: int
) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Sample up to `sample_size` distinct rows as (lang, buckets, counts), stratified by lang."""
    with_draw = texts.withColumn("draw", uniform_draw("text"))
    stats = (
        with_draw.groupBy("lang")
        .agg(approx_count_distinct("draw"), F.min("draw"))
        .collect()
    )
    if not stats:
        return []
    cutoffs = {
        lang: max(sample_size / len(stats) / count, min_draw)
        for lang, count, min_draw in stats
    }
    cutoff = map_from_arrays(lit(list(cutoffs)), lit(list(cutoffs.values())))[
        col("lang")
    ]
    sampled = with_draw.where(col("draw") <= cutoff).distinct()
    features = sampled.select(
        "lang",
        (col("draw") / cutoff).alias("turn"),
        map_values(ngram_counts, "text", COUNTS_TYPE).alias("ngrams"),
    )
    table = (
        features.orderBy("turn", "lang")
        .limit(sample_size)
        .select("lang", "ngrams.*")
        .toArrow()
    )
    rows = zip(
        table["lang"].to_pylist(),
        to_numpy_arrays(table["buckets"]),
        to_numpy_arrays(table["counts"]),
    )
    return [row for row in rows if len(row[1])]
