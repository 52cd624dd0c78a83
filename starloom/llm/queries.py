"""Report queries that apply each operator to the full tables of a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from starloom.llm.bpe import Tokenizer, read_ranks
from starloom.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate, format_conversations
from starloom.llm.decontamination import find_leaks
from starloom.llm.extraction import extract_main_text
from starloom.llm.jaccard import cluster_near_duplicates
from starloom.llm.languages import LanguageModel
from starloom.llm.licenses import scan_licenses
from starloom.llm.neighbours import VectorIndex
from starloom.llm.pii import CORE_RECOGNISERS, detect_pii
from starloom.llm.quality import classify_quality
from starloom.llm.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's core PII span counts by kind, core span digest, and all spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_core_spans(kind: str) -> Column:
        return size(F.filter(core_spans, lambda span: span.kind == kind)).cast("bigint")

    documents = read_table(spark, data_dir, "documents")
    core_spans = F.filter("found", lambda span: span.core)
    return documents.select("doc_id", detect_pii("text").alias("found")).select(
        "doc_id",
        *[
            count_core_spans(recogniser.kind).alias(f"n_{recogniser.kind}")
            for recogniser in CORE_RECOGNISERS
        ],
        sha2(format_spans(core_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        coalesce(array_max("found.score"), lit(0.0)).alias("top_score"),
    )


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format conversations, parse the turns and loss text back out, and hash both."""
    formatted = format_conversations(turns, template)
    loss_segments = F.filter("segments", lambda segment: segment.loss)
    parsed = formatted.withColumns(
        {
            "turns": template.read_turns(col("text")),
            "loss_text": template.unescape(array_join(loss_segments["text"], "")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
        "valid",
        "complete",
        "first_invalid",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the item has leaked into the document."""
    documents = read_table(spark, data_dir, "documents")
    return find_leaks(documents, read_table(spark, data_dir, "benchmark"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 50, k: int = 5
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose ID is divisible by `query_stride`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.select(col("vec_id").alias("query_id"), "embedding")
    queries = queries.where(col("query_id") % query_stride == 0)
    return VectorIndex.build(embeddings).search(queries, k)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license marker positions, all labels, and highest confidence."""

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", scan_licenses("text").alias("scan")).select(
        "doc_id",
        "scan.n_words",
        size("scan.markers").cast("bigint").alias("n_base"),
        array_min("scan.markers.start").alias("first_word"),
        array_max("scan.markers.start").alias("last_word"),
        format_labels("scan.markers.label").alias("base_labels"),
        format_labels(concat("scan.markers.label", "scan.detections.label")).alias(
            "labels"
        ),
        coalesce(array_max("scan.detections.confidence"), lit(0.0)).alias("score"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a 0.85 Jaccard threshold."""
    documents = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, shingle_words=4, threshold=0.85).drop(
        "digest"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight and whether resampling keeps it."""
    documents = read_table(spark, data_dir, "documents")
    return classify_quality(documents, read_table(spark, data_dir, "labels")).drop(
        "text_hash"
    )


def default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return Tokenizer(
        spark, read_ranks(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token IDs and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    round_trip = default_tokenizer(spark, tokenizer_dir).round_trip("text")
    return documents.select("doc_id", round_trip.alias("trip")).selectExpr(
        "doc_id",
        "bigint(size(trip.token_ids)) AS n_tokens",
        "sha2(array_join(cast(trip.token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a quarter of them `held_out` from training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = LanguageModel.fit(documents.where(~held_out))
    predictions = documents.withColumns(
        {"held_out": held_out, "guess": model.predict("text")}
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )
