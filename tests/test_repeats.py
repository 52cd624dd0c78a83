"""Test that large reports are deduplicated without shuffling lines whose key is unique."""

import pytest

from starloom.models.lines import read_lines_with_states
from starloom.operators import membership, repeats
from starloom.operators.frames import create_literal_df
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    count_shuffled_rows,
)
from tests.samples import sale


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    monkeypatch.setattr(repeats, "MIN_SIFTED_ROWS", 0)


def test_only_candidate_duplicates_are_shuffled(spark, data):
    duplicates = [sale(1000 + i, order_id=f"O{i}", qty=7) for i in range(20)]
    data_dir = data(sale_report=[*duplicates, *map(sale, range(1000))])
    lines_df = read_lines_with_states(spark, data_dir)

    assert sorted(line.row_id for line in lines_df.collect()) == list(range(1000))
    assert 0 < count_shuffled_rows(lines_df) < 100
    assert_matches_definition(lines_df, "int_sales", data_dir)


@pytest.mark.parametrize("keys_per_word", [membership.MAX_KEYS_PER_WORD, 0])
def test_removes_duplicates_and_keeps_keys_with_hash_collisions(
    spark, monkeypatch, keys_per_word
):
    monkeypatch.setattr(membership, "MAX_KEYS_PER_WORD", keys_per_word)
    # The hash function skips nulls, so the first two keys collide.
    expected = [
        ("a", None, 1),
        (None, "a", 2),
        (None, None, 3),
        ("b", "b", 4),
        ("c", "c", 5),
    ]
    df = create_literal_df(
        spark, [(None, None, 6), expected[3], *expected], "x string, y string, no int"
    )
    assert_same_rows(repeats.deduplicate_by_key(df, ["x", "y"], ["no"]), expected)


def test_keeps_all_rows_when_there_are_no_duplicates(spark):
    assert_same_rows(
        repeats.deduplicate_by_key(spark.range(50), ["id"], ["id"]), zip(range(50))
    )
