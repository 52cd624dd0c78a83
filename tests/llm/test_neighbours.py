import numpy as np
import pyarrow.parquet as pq
import pytest

from starloom.llm import neighbours
from starloom.llm.neighbours import CONFIDENCE, Quantiser, VectorIndex
from starloom.llm.queries import nearest_embeddings
from starloom.operators.frames import create_literal_df
from tests.llm.prose import add_conflicting_columns


def make_vectors_df(spark, rows):
    return create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")


def search_all(df, k):
    return (
        VectorIndex.build(df)
        .search(df.withColumnRenamed("vec_id", "query_id"), k)
        .collect()
    )


def recall(results, matrix: np.ndarray, query_ids) -> float:
    """Return recall@5 for `results`, asserting that their scores are exact cosine similarities."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    assert all(
        abs(row.score - cosines[row.query_id, row.vec_id]) < 1e-12 for row in results
    )
    np.fill_diagonal(cosines, -2)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }
    assert len(results) == len(expected)
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def test_estimates_are_unbiased_and_within_error_bounds():
    vectors = np.random.default_rng(1).normal(0.3, 1, (2000, 48))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantiser = Quantiser.around(unit_vectors.mean(axis=0), seed=0)
    codes = quantiser.encode(vectors)
    assert len(codes[0]["bits"].as_py()) == 32
    estimates, errors = map(np.array, zip(*quantiser.estimate(vectors[:50], codes)))
    residuals = estimates - unit_vectors[:50] @ unit_vectors.T
    assert abs(residuals.mean()) < 0.002 and errors.max() < 0.07
    assert (np.abs(residuals) > CONFIDENCE * errors).mean() < 0.005


def test_recall_over_many_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VALUES_PER_BLOCK", 20_000)
    matrix = np.random.default_rng(2).normal(1, 1, (2000, 32))
    results = search_all(make_vectors_df(spark, enumerate(matrix.tolist())), 5)
    assert recall(results, matrix, range(2000)) >= 0.99


def test_breaks_ties_by_smallest_id(spark):
    results = search_all(
        make_vectors_df(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(600)]), 3
    )
    assert sorted(row[1:3] for row in results if row.query_id == 1) == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1e200, 1e200]),
        (2, [1e200, 1e200]),
        (3, [-1e-200, 0.0]),
    ]
    rows += [(4, [1.0, 2.0, 3.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    results = sorted(
        search_all(add_conflicting_columns(make_vectors_df(spark, rows)), 5)
    )
    assert [row[:3] for row in results] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row.score for row in results[:2]] == pytest.approx([0.5**0.5, -1])
    assert search_all(make_vectors_df(spark, []), 5) == []


def test_report_has_high_recall_against_brute_force(spark, medium_data):
    table = pq.read_table(f"{medium_data}/embeddings.parquet").sort_by("vec_id")
    assert table["vec_id"].to_pylist() == list(range(len(table)))
    matrix = np.array(table["embedding"].to_pylist())
    results = nearest_embeddings(spark, medium_data).collect()
    assert recall(results, matrix, range(0, len(table), 50)) >= 0.98
