"""Tests for appending to a large report without shuffling it or the incoming batch twice."""

import pytest

from starloom import jobs
from starloom.incremental import lines
from starloom.operators import membership
from starloom.operators.frames import create_literal_df
from starloom.storage import tables
from tests import awkward
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    count_shuffled_rows,
)
from tests.samples import add_rows, notice, sale


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    monkeypatch.setattr(lines, "MIN_LOOSE_ROWS", 0)


def test_batch_is_shuffled_once_and_only_new_lines_are_bucketed(
    spark, data, monkeypatch
):
    write_buckets = tables.write_buckets
    write_stats = []

    def spy_write_buckets(df, *args) -> None:
        write_stats.append((len(df.collect()), count_shuffled_rows(df)))
        write_buckets(df, *args)

    monkeypatch.setattr(tables, "write_buckets", spy_write_buckets)
    data_dir = data(
        sale_report=map(sale, range(2000)), report_feed=map(notice, range(1980, 2300))
    )
    assert_matches_definition(
        jobs.append_new_lines(spark, data_dir), "append_new_lines", data_dir
    )
    assert [written_count for written_count, _ in write_stats] == [300]
    assert all(320 <= shuffled_count < 2 * 320 for _, shuffled_count in write_stats)


def test_append_resumes_after_interruption_and_is_idempotent(
    spark, warehouse, data, stopping_at
):
    sources = awkward.tables()
    feed = sources.pop("report_feed")
    data_dir = data(
        **sources, report_feed=[row for row in feed if row["batch_no"] == 1]
    )
    jobs.append_new_lines(spark, data_dir, warehouse)

    add_rows(data_dir, "report_feed", feed)
    with stopping_at(lines.APPENDED_TABLE):
        jobs.append_new_lines(spark, data_dir, warehouse, batches_per_step=2)
    for _ in range(2):
        appended_df = jobs.append_new_lines(
            spark, data_dir, warehouse, batches_per_step=2
        )
        assert_matches_definition(appended_df, "append_new_lines", data_dir)


@pytest.mark.parametrize("keys_per_word", [membership.MAX_KEYS_PER_WORD, 0])
def test_new_line_is_appended_despite_hash_collision(
    spark, data, monkeypatch, keys_per_word
):
    monkeypatch.setattr(membership, "MAX_KEYS_PER_WORD", keys_per_word)
    # The hash function skips nulls, so these two keys collide.
    existing_key = {"order_id": "A", "sku": None}
    new_key = {"order_id": None, "sku": "A"}
    feed = [
        notice(1, **existing_key),
        notice(8, **new_key),
        notice(8, **new_key),
        notice(2, batch_no=2, **new_key),
    ]
    appended_df = jobs.append_new_lines(
        spark, data(sale_report=[sale(5, **existing_key)], report_feed=feed)
    )
    assert_same_rows(
        appended_df.select("row_id", "added_in_batch"), [(5, None), (8, 1)]
    )


def test_lookup_finds_bucketed_and_unbucketed_rows_before_and_after_compaction(
    spark, warehouse
):
    table = warehouse.table("t", bucket_by=["key"])
    schema = "key string, value bigint"
    table.replace(
        create_literal_df(spark, [("a", 1), ("b", 2), (None, 3)], schema), loose=True
    )
    table.append(create_literal_df(spark, [("a", 4), ("c", 5)], schema))
    keys_df = create_literal_df(spark, zip(["a", "a", None, "d"]), "key string")
    assert_same_rows(table.rows_for(keys_df), [("a", 1), (None, 3), ("a", 4)])

    table.compact()

    assert table.published().loose_folders == 0
    assert_same_rows(table.rows_for(keys_df), [("a", 1), (None, 3), ("a", 4)])


def test_compaction_buckets_table_with_no_appends(spark, warehouse):
    table = warehouse.table("t", bucket_by=["id"])
    table.replace(spark.range(3), loose=True)
    table.compact()
    assert table.published().loose_folders == 0
    assert_same_rows(table.rows_for(spark.range(2, 5)), [(2,)])


def test_merge_table_rejects_unbucketed_writes(spark, warehouse):
    with pytest.raises(ValueError, match="in buckets"):
        warehouse.table("t", ["id"]).replace(spark.range(1), loose=True)
