import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from starloom.llm.decontamination import SimilarityConfig, drop_contaminated, find_leaks
from starloom.llm.queries import benchmark_leaks
from starloom.llm.simhash import compute_window_fingerprints, find_pairs_within_radius
from starloom.operators.frames import create_literal_df
from tests.llm.prose import (
    add_conflicting_columns,
    documents,
    replace_words,
    generate_text,
    make_documents_df,
)

SPARK_HASH_SEED = 42


def benchmark(spark, rows):
    return create_literal_df(spark, rows, "item_id bigint, text string")


def simhash(words: list[str]) -> np.ndarray:
    hashes = np.array(
        [xxh64_intdigest(word.encode(), SPARK_HASH_SEED) for word in words], np.uint64
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int)
    return np.array(list(map(len, words))) @ (2 * bits - 1) > 0


def find_leaks_brute_force(texts, items, config: SimilarityConfig) -> list[tuple]:
    def get_shingles(words):
        return {
            " ".join(ngram)
            for ngram in zip(
                *(words[offset:] for offset in range(config.shingle_words))
            )
        }

    def find_matching_windows(words, item_words):
        for start in range(max(len(words) - len(item_words), 0) + 1):
            window = words[start : start + len(item_words)]
            a = get_shingles(window)
            b = get_shingles(item_words)
            similarity = sum(map(len, a & b)) / sum(map(len, a | b))
            if similarity >= config.threshold:
                distance = int((simhash(window) != simhash(item_words)).sum())
                if distance <= config.radius:
                    yield start, len(window), distance, similarity

    return [
        (doc_id, item_id, *max(windows, key=lambda window: window[-1]))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (windows := list(find_matching_windows(text.split(), item.split())))
    ]


def make_contaminated_corpus() -> tuple[list[str], list[str]]:
    rng = random.Random(1)
    items = [
        generate_text(size, 1000 + index)
        for index, size in enumerate([5, 14, 14, 23, 40, 59])
    ]
    texts = []
    for seed in range(150):
        passage = replace_words(rng.choice(items), rng.randrange(6), seed).split()[
            rng.randrange(4) :
        ]
        padding = [
            generate_text(rng.choice([0, 3, 60]), seed + shift) for shift in (0, 500)
        ]
        texts.append(" ".join([padding[0], *passage, padding[1]]))
    return texts, items


def test_find_leaks_matches_brute_force(spark):
    texts, items = make_contaminated_corpus()
    expected = find_leaks_brute_force(texts, items, SimilarityConfig())
    assert 40 < len(expected) < 120
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, enumerate(items)))
    assert sorted(leaks_df.collect()) == expected


def test_custom_similarity_config_without_broadcast_joins(spark, as_if_huge):
    texts, items = make_contaminated_corpus()
    config = SimilarityConfig(shingle_words=2, threshold=0.3, radius=9, blocks=4)
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, enumerate(items)), config
    )
    assert sorted(leaks_df.collect()) == find_leaks_brute_force(texts, items, config)


def test_fingerprints_match_weighted_simhash_with_ties_and_long_words(spark):
    words = ["ab", "cd", "ef", "x" * 3_000_000, *generate_text(12, 1).split()]
    input_rows = [(size, size, words) for size in (1, 2, 7)]
    passages_df = create_literal_df(
        spark, input_rows, "passage int, size int, words array<string>"
    )
    expected = [
        (
            size,
            size,
            offset,
            np.packbits(simhash(words[offset : offset + size])).view(np.int64).item(),
        )
        for size, _, _ in input_rows
        for offset in range(len(words) - size + 1)
    ]
    assert sorted(compute_window_fingerprints(passages_df).collect()) == expected


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (14, 5)])
def test_index_finds_all_fingerprints_within_hamming_radius(spark, radius, blocks):
    rng = random.Random(radius)
    distances = [radius - 1, radius, radius + 1] * 300
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), distance))
        for distance in distances
    ]
    schema = "passage int, size int, offset int, fingerprint bigint"
    probes = [(probe_id, 1, 0, mask - 2**63) for probe_id, mask in enumerate(masks)]
    indexed_df = create_literal_df(
        spark, [(0, 1, 0, -(2**63)), (1, 2, 0, -(2**63))], schema
    )
    pairs_df = find_pairs_within_radius(
        create_literal_df(spark, probes, schema), indexed_df, radius, blocks
    )
    expected = [
        (probe_id, 0, 0, distance)
        for probe_id, distance in enumerate(distances)
        if distance <= radius
    ]
    assert sorted(pairs_df.collect()) == expected


def test_handles_edge_case_rows(spark):
    item = generate_text(20, 1)
    cjk_text = "这是一个为测试编造的问题"
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "ba de"),
        (5, cjk_text),
    ]
    input_rows = [
        (1, None),
        (2, ""),
        (3, "ba de ba de"),
        (4, f"{item} {item}"),
        (4, f"{item} {item}"),
        (5, f"{generate_text(200_000, 2)} {item}"),
        (6, f"前面{cjk_text}后面"),
        (None, item.upper().replace(" ", ",\n")),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, input_rows))
    benchmark_df = add_conflicting_columns(benchmark(spark, items))
    leak_offsets = {(4, 0), (5, 200_000), (None, 0)}
    expected = [
        (6, 5, 2),
        *(
            (doc_id, item_id, offset)
            for doc_id, offset in leak_offsets
            for item_id in (1, None)
        ),
    ]
    actual = [row[:3] for row in find_leaks(docs_df, benchmark_df).collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row[:2] for row in clean_df.collect()) == input_rows[:3]


def test_detects_leak_of_benchmark_item_missing_one_word(spark):
    words = generate_text(40, 1).split()
    texts = [
        " ".join(subset)
        for subset in (words[1:], words[:20] + words[21:], words[:5], words[:2])
    ]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, [(7, " ".join(words))])
    )
    assert sorted(row[:4] for row in leaks_df.collect()) == [
        (0, 7, 0, 39),
        (1, 7, 0, 39),
    ]


def test_empty_tables_return_no_leaks(spark):
    text = generate_text(20, 1)
    assert find_leaks(documents(spark, [text]), benchmark(spark, [])).collect() == []
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, text)])).collect() == []
    )


def test_report_matches_documents_containing_benchmark_items(spark, medium_data):
    def read_normalized(table_name: str) -> list[tuple[int, str]]:
        ids, texts = pq.read_table(f"{medium_data}/{table_name}.parquet").columns[:2]
        normalized = [
            " ".join(re.findall(r"\w+", text.lower())) for text in texts.to_pylist()
        ]
        return list(zip(ids.to_pylist(), normalized))

    items = read_normalized("benchmark")
    expected = {
        (doc_id, item_id)
        for doc_id, text in read_normalized("documents")
        for item_id, item in items
        if item in text
    }
    assert (
        expected
        and {row[:2] for row in benchmark_leaks(spark, medium_data).collect()}
        == expected
    )
