"""Test the operators against brute-force results on both small- and large-input code paths."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, grouping_id

from starloom.operators import membership
from starloom.operators.baskets import find_frequent_pairs
from starloom.operators.components import connected_components
from starloom.operators.dedupe import first_per_key
from starloom.operators.frames import create_literal_df
from starloom.operators.gathered import Gathered
from starloom.operators.lookup import lookup, measure_size
from starloom.operators.membership import filter_by_keys
from starloom.operators.ordered import WindowColumns, compute_lower_medians
from starloom.operators.rollups import distinct_count, preaggregate_for_rollup
from starloom.operators.skew import find_skewed_buckets
from starloom.operators.spelling import find_fuzzy_matches, find_one_edit_edges
from starloom.storage.scratch import materialize
from tests.brute_force import edit_distance, find_components_brute_force
from tests.comparing import assert_same_rows, get_query_plan, collect_rows


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


def skewed_rows(rng: random.Random) -> list[tuple]:
    """Generate (row number, key, value) rows with about a third on one key and many null keys."""
    keys = [*["hot"] * 12, *[None] * 4, *"abcdefghijklmnopqrst"]
    return [(i, rng.choice(keys), rng.randrange(1, 60)) for i in range(400)]


def words(rng: random.Random, count: int, max_length: int) -> list[str]:
    return sorted(
        {
            "".join(rng.choices("ab𝒜", k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def test_first_per_key_treats_nulls_as_one_key(spark):
    df = create_literal_df(
        spark, [(None, 2), (None, 1), ("a", 3), ("a ", 4)], "key string, no int"
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["no"]), [(None, 1), ("a", 3), ("a ", 4)]
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, draw, as_if_huge, how, nulls_match):
    df = create_literal_df(spark, skewed_rows(draw), "no int, key string, value int")
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("unused", 5)]
    lookup_df = create_literal_df(spark, lookup_rows, "key string, found int")
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key
    )

    result_df = lookup(
        df, lookup_df, ["key"], spread=["no"], how=how, nulls_match=nulls_match
    )

    assert "_salt" in get_query_plan(result_df)
    assert_same_rows(
        result_df, df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    )


def test_broadcast_check_uses_data_size_not_file_size(spark):
    long_text_df = materialize(
        spark.range(5_000).selectExpr("repeat('x', 10000) AS text"), "texts"
    )
    assert not measure_size(long_text_df).fits_broadcast()
    assert measure_size(spark.range(100_000)).fits_broadcast()


@pytest.mark.parametrize("filter_words", [1000, 10, 0], ids=["roomy", "full", "none"])
def test_membership_is_exact_with_any_bloom_filter(
    spark, as_if_huge, monkeypatch, filter_words
):
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", filter_words)
    df = spark.range(2000).selectExpr("id", "nullif(id % 1000, 0) AS key")
    keys_df = spark.range(0, 1200, 5).selectExpr("nullif(id, 0) AS key")

    matched_df = filter_by_keys(df, keys_df, ["key"], spread=["id"])

    assert ("bit_or" in get_query_plan(matched_df)) == (filter_words > 0)
    assert_same_rows(matched_df, df.where("id % 5 = 0"))


def test_only_hot_key_bucket_is_detected_as_skewed(spark):
    df = spark.range(600_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    assert find_skewed_buckets(df, ["id"]) == {}
    (num_splits,) = find_skewed_buckets(df, ["key"]).values()
    assert (
        200_000 / num_splits
        < 600_000 / int(spark.conf.get("spark.sql.shuffle.partitions")) / 2
    )


@pytest.mark.parametrize(
    "key, slices", [(["key"], None), (["key"], 3), (["key"], 25), ([], 7)]
)
def test_window_columns_are_independent_of_slice_count(
    spark, draw, as_if_huge, key, slices
):
    rows = skewed_rows(draw)
    groups = defaultdict(list)
    expected = []
    for row in rows:
        groups[row[1] if key else None].append(row)
    for group in groups.values():
        values = [value for _, _, value in group]
        prev_maxima = [None, *accumulate(values, max)]
        metrics = zip(
            [None, *values], [*values[1:], None], accumulate(values), prev_maxima
        )
        expected += [
            (*row, *cols, sum(values), prev_max)
            for row, (*cols, prev_max) in zip(group, metrics)
        ]

    value = col("value")
    df = create_literal_df(spark, rows, "no int, key string, value int")
    columns = WindowColumns(
        ["no"],
        previous={"before": value},
        following={"after": value},
        running={"so_far": value},
        total={"in_all": value},
        record={"best_before": value},
    )
    if slices:
        assert_same_rows(columns.in_slices(df, key, slices), expected)
    else:
        assert_same_rows(columns.per_key(Gathered.by(key, df)).rows(), expected)


def test_lower_medians_are_exact_when_a_key_is_split(spark, draw, as_if_huge):
    rows = skewed_rows(draw)
    values_by_key = defaultdict(list)
    for _, key, value in rows:
        values_by_key[key].append(value)
    df = create_literal_df(spark, rows, "no int, key string, value int")
    expected = [
        (key, median_low(values), len(values)) for key, values in values_by_key.items()
    ]
    assert_same_rows(compute_lower_medians(df, ["key"], "value"), expected)


def test_partitioning_by_key_preserves_rows_and_isolates_hot_key(
    spark, draw, as_if_huge
):
    rows = skewed_rows(draw)
    partitioned = Gathered.by(
        ["key"], create_literal_df(spark, rows, "no int, key string, value int")
    )
    assert (
        partitioned.ordinary.where("key = 'hot'").isEmpty()
        and not partitioned.ordinary.isEmpty()
    )
    assert_same_rows(partitioned.rows(), rows)


def test_preaggregated_cube_matches_direct_cube(spark, draw, as_if_huge):
    cells = [(draw.choice([1, 2, None]), draw.randrange(3)) for _ in range(200)]
    rows = [(*cell, draw.choice([None, *range(90), *[7] * 45])) for cell in cells]
    df = create_literal_df(spark, rows, "x int, y int, id int")
    preagg_df = preaggregate_for_rollup(
        Gathered.by(["id"], df), ["x", "y"], [F.count("*").alias("n")]
    )
    assert_same_rows(
        preagg_df.cube("x", "y").agg(grouping_id(), F.sum("n"), distinct_count()),
        df.cube("x", "y").agg(grouping_id(), F.count("*"), count_distinct("id")),
    )


@pytest.mark.parametrize("links_per_task", [10_000, 100])
def test_connected_components_handle_long_chains_and_large_stars(
    spark, draw, links_per_task
):
    chain = [f"n{i}" for i in draw.sample(range(300), 300)]
    star_edges = [("hub", f"leaf{i}") for i in range(150)]
    random_edges = {
        (f"s{draw.randrange(80)}", f"s{draw.randrange(80)}") for _ in range(40)
    }
    edges = [*zip(chain, chain[1:]), *star_edges, *sorted(random_edges), ("", "")]

    result_df = connected_components(
        create_literal_df(spark, edges, "a string, b string"), links_per_task
    )

    assert result_df.count() == len({node for edge in edges for node in edge})
    assert find_components_brute_force(
        collect_rows(result_df)
    ) == find_components_brute_force(edges)


@pytest.mark.parametrize("min_baskets, block_items", [(3, 256), (3, 4), (1, 4)])
def test_frequent_pairs_are_exact_with_large_baskets(
    spark, draw, min_baskets, block_items
):
    sizes = [40, 35, 30, 22, 9, *[draw.randint(1, 4) for _ in range(120)]]
    baskets = [sorted(draw.sample(range(45), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    df = create_literal_df(spark, rows, "basket int, item int")
    result = find_frequent_pairs(df, min_baskets, block_items)

    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert_same_rows(result.pairs, expected)
    assert result.basket_count == len(baskets)


def test_one_edit_edges_yield_same_components_as_brute_force(spark, draw):
    long_text = "a very long address " * 5
    groups = {group: words(draw, 25, 6) for group in range(6)}
    groups[6] = [long_text, long_text + "x", "b" + long_text[1:], long_text + "yz"]
    rows = [(group, f"{group}:{text}") for group in groups for text in groups[group]]
    one_edit_pairs = [
        (a, b)
        for (group_a, a), (group_b, b) in combinations(rows, 2)
        if group_a == group_b and edit_distance(a, b) == 1
    ]

    df = create_literal_df(spark, rows, "group int, text string")
    edges = collect_rows(find_one_edit_edges(df, "text", ["group"]))

    assert all(edit_distance(a, b) == 1 for a, b in edges)
    assert find_components_brute_force(edges) == find_components_brute_force(
        one_edit_pairs
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_fuzzy_matching_finds_all_pairs_within_max_distance(spark, draw, max_distance):
    texts = words(draw, 150, 9)
    names = words(draw, 60, 9)
    result_df = find_fuzzy_matches(
        create_literal_df(spark, zip(texts), "text string"),
        "text",
        create_literal_df(spark, zip(names), "name string"),
        "name",
        max_distance,
    )
    all_pairs = [
        (text, name, edit_distance(text, name)) for text in texts for name in names
    ]
    assert_same_rows(result_df, [pair for pair in all_pairs if pair[2] <= max_distance])
