import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, log, max_by

from starloom.llm.quality import (
    BUCKETS,
    SMOOTHING,
    is_in_top_k,
    classify_quality,
    drop_low_quality,
    gumbel_key,
    hash_ngrams,
)
from starloom.llm.tables import read_table
from starloom.operators.frames import create_literal_df
from tests.llm.prose import (
    add_conflicting_columns,
    documents,
    generate_text,
    make_documents_df,
    words,
)


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


def junk(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return (
        "!! ".join(words(60, seed)).upper()
        if seed % 2
        else " ".join(words(1, seed) * 60)
    )


def make_mixed_quality_texts() -> list[str]:
    return [
        *(generate_text(20 + 5 * seed, seed) for seed in range(60)),
        *map(junk, range(20)),
    ]


def make_quality_labels() -> list[tuple[int, int]]:
    return [(doc_id, int(doc_id < 60)) for doc_id in range(0, 80, 3)]


def test_weights_are_likelihood_ratios_over_all_texts(spark):
    texts = make_mixed_quality_texts()
    counts = np.array(
        [np.bincount(hash_ngrams(pa.array([t]))[0], minlength=BUCKETS) for t in texts]
    )
    raw = counts.sum(axis=0)
    target = counts[0:60:3].sum(axis=0)
    ratios = (target + SMOOTHING) / (raw * target.sum() / raw.sum() + SMOOTHING)
    results = sorted(
        classify_quality(
            documents(spark, texts), labels(spark, make_quality_labels()), 25
        ).collect()
    )
    assert [row.log_weight for row in results] == pytest.approx(counts @ np.log(ratios))
    assert (
        sum(row.keep for row in results) == sum(row.keep for row in results[:60]) == 25
    )


def test_gumbel_max_samples_in_proportion_to_weight(spark):
    df = spark.range(30_000).selectExpr(
        "id", "id div 3 AS draw", "1 + id % 3 AS weight"
    )
    sampled_weight = max_by(
        "weight", gumbel_key(log("weight"), col("id"), seed=1)
    ).alias("weight")
    counts = dict(
        df.groupBy("draw").agg(sampled_weight).groupBy("weight").count().collect()
    )
    assert counts == pytest.approx(
        {weight: 10_000 * weight / 6 for weight in (1, 2, 3)}, rel=0.06
    )


@pytest.mark.parametrize(
    ("k", "kept"), [(0, []), (1, [9]), (2, [5, 5, 9]), (99, [1, 5, 5, 9])]
)
def test_top_k_includes_ties_at_cutoff(spark, k, kept):
    df = create_literal_df(spark, [(1.0,), (5.0,), (5.0,), (9.0,), (None,)], "x double")
    assert (
        sorted(row.x for row in df.where(is_in_top_k(df, col("x"), k)).collect())
        == kept
    )


def test_handles_edge_case_rows(spark):
    texts = make_mixed_quality_texts()
    extra_rows = [
        (0, texts[0]),
        (None, generate_text(50, 99)),
        (90, generate_text(200_000, 98)),
    ]
    input_rows = [
        *enumerate(texts),
        *extra_rows,
        (91, None),
        (92, ""),
        (93, " \n"),
        (None, junk(1)),
    ]
    df = add_conflicting_columns(make_documents_df(spark, input_rows))
    labels_df = labels(
        spark,
        [*make_quality_labels(), (63, 1), (1, None), (None, 1), (1000, 1), (91, 1)],
    )
    filtered_df = drop_low_quality(df, add_conflicting_columns(labels_df))
    assert filtered_df.columns == df.columns
    assert sorted((row.doc_id for row in filtered_df.collect()), key=str) == sorted(
        [*range(60), 0, 90, None], key=str
    )


@pytest.mark.parametrize("rated", [[], [(0, 1), (1, 1)], [(70, 0)]])
def test_keeps_all_texts_when_a_label_class_is_missing(spark, rated):
    assert (
        drop_low_quality(
            documents(spark, make_mixed_quality_texts()), labels(spark, rated)
        ).count()
        == 80
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(documents(spark, []), labels(spark, [(1, 1)])).collect() == []
    )


def test_accuracy_on_held_out_labels(spark, medium_data):
    train_labels_df = read_table(spark, medium_data, "labels").where("doc_id % 2 = 0")
    classified_df = classify_quality(
        read_table(spark, medium_data, "documents"), train_labels_df
    )
    keep_by_id = dict(classified_df.select("doc_id", "keep").collect())
    held_out = [
        row
        for row in pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
        if row["doc_id"] % 2
    ]
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in held_out if row["quality"]])
        >= 0.98
    )
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in held_out if not row["quality"]])
        <= 0.1
    )
