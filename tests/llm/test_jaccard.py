import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest

from starloom.llm import jaccard
from starloom.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from starloom.llm.queries import near_duplicate_classes
from tests.llm.prose import (
    add_conflicting_columns,
    documents,
    replace_words,
    generate_text,
    make_documents_df,
)


def cluster_brute_force(texts: dict, shingle_words: int, threshold: str) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(threshold) * len(shingles[a] | shingles[b]):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), len(clusters[doc_id]))
        for doc_id in texts
    )


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate near-duplicates over a small vocabulary by making small edits to earlier texts."""
    rng = random.Random(seed)
    texts = [rng.choices("abcdefgh", k=rng.randint(3, 70)) for _ in range(10)]
    while len(texts) < 400:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = rng.choices(
                "abcdefgh", k=rng.randrange(3)
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("length", "threshold"), [(4, "0.85"), (5, "0.8"), (2, "0.9")])
def test_clusters_match_brute_force(spark, monkeypatch, length, threshold):
    monkeypatch.setattr(jaccard, "CHUNK_BYTES", 10_000)
    texts = make_near_duplicate_texts(length)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), length, float(threshold)
    ).drop("digest")
    assert sorted(clusters_df.collect()) == cluster_brute_force(
        dict(enumerate(texts)), length, threshold
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = make_near_duplicate_texts(3)
    shingles = {
        texts.index(text): set(pairwise(text.split())) or {text}
        for text in texts
        if text
    }
    scored_pairs = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(shingles, 2)
    ]
    pairs_df = find_similar_pairs(
        documents(spark, texts), shingle_words=2, threshold=0.75
    )
    assert sorted(pairs_df.collect()) == [
        pair for pair in scored_pairs if pair[2] >= 0.75
    ]


def test_splitting_skewed_keys_preserves_clusters(spark, as_if_huge):
    texts = [*make_near_duplicate_texts(7), *[generate_text(50, 1)] * 200]
    clusters_df = cluster_near_duplicates(documents(spark, texts)).drop("digest")
    assert sorted(clusters_df.collect()) == cluster_brute_force(
        dict(enumerate(texts)), 5, "0.8"
    )


@pytest.mark.parametrize("quoted", [False, True])
def test_large_cluster_verifies_few_candidate_pairs(spark, monkeypatch, quoted):
    verify = jaccard._GroupJoin._verified
    pair_counts = []
    monkeypatch.setattr(
        jaccard._GroupJoin,
        "_verified",
        lambda join, pairs: pair_counts.append(pairs.count()) or verify(join, pairs),
    )
    original = generate_text(200, 1)
    boilerplate = generate_text(200, 2)
    near_duplicates = [
        replace_words(original, 1 + seed % 2, seed) for seed in range(1500)
    ]
    # The text quoting the original is the pivot for its shingles but matches no near-duplicate.
    other_texts = [
        f"{original} {boilerplate}",
        *(f"{boilerplate} {generate_text(99, seed)}" for seed in range(9, 2100)),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, near_duplicates + other_texts * quoted)
    )
    assert {
        row.component_id for row in clusters_df.where("doc_id < 1500").collect()
    } == {0}
    assert sum(pair_counts) < (40 if quoted else 10) * 1500


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, 2)
    numbers = [str(number) for number in range(46)]
    texts = [
        None,
        None,
        "",
        " \t\n",
        "Two Words",
        "two\vwords ",
        "two words more",
        "É",
        "é",
    ]
    texts += [long_text, replace_words(long_text, 100, 3)]
    # Sharing 17 of 20 shingles exactly meets the 0.85 threshold; 16 of 20 falls below it.
    texts += map(" ".join, (numbers[:23], numbers[:20], numbers[23:], numbers[23:42]))
    df = make_documents_df(
        spark, [*enumerate(texts), (6, texts[6]), (None, "É"), (None, "alone")]
    )
    actual = cluster_near_duplicates(add_conflicting_columns(df), 4, 0.85).collect()
    expected = [
        row[:3] for row in cluster_brute_force(dict(enumerate(texts)), 4, "0.85")
    ]
    assert [component for _, _, component in expected[-6:]] == [9, 9, 11, 11, 13, 14]
    expected += [(6, 1, 6), (None, 1, 7), (None, 1, None)]
    assert sorted((row[:3] for row in actual), key=str) == sorted(expected, key=str)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(100, 1)
    input_rows = [
        (4, text),
        (2, replace_words(text, 1, 1)),
        (2, replace_words(text, 1, 1)),
        (7, None),
        (8, ""),
        (9, "x"),
    ]
    df = add_conflicting_columns(make_documents_df(spark, input_rows))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == input_rows[2:]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_data):
    source = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    expected = cluster_brute_force(
        dict(zip(source["doc_id"], source["text"])), 4, "0.85"
    )
    assert sorted(near_duplicate_classes(spark, small_data).collect()) == expected
