"""Tests for atomic table updates and materializing intermediate results in the shared folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, input_file_name, lit

from starloom.operators.frames import create_literal_df
from starloom.storage import tables
from starloom.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_step,
    get_checkpoint_folder,
)
from starloom.storage.warehouse import resolve_target_schema
from tests.comparing import assert_same_rows, get_query_plan, count_shuffled_rows
from tests.settings import session_settings


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, "key string, value bigint")


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_replace_updates_catalog_table_and_preserves_existing_snapshots(
    spark, warehouse, pairs
):
    snapshot_df = warehouse.replace("t", pairs(("a", 1)))
    assert_same_rows(spark.table(warehouse.qualified("t")), [("a", 1)])

    warehouse.replace("t", pairs(("b", 2)))
    assert_same_rows(spark.table(warehouse.qualified("t")), [("b", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])

    warehouse.replace("t", pairs(("c", 3)).select("key"))
    assert_same_rows(spark.table(warehouse.qualified("t")), [("c",)])


def test_staged_and_failed_writes_are_not_visible_to_readers(spark, warehouse, pairs):
    table = warehouse.table("t")
    staged = table.stage(pairs(("a", 1)))
    with pytest.raises(FileNotFoundError):
        table.read()

    table.publish(staged)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.replace(
            spark.range(100).selectExpr("'b' AS key", "1 div (id - 99) AS value")
        )
    assert_same_rows(table.read(), [("a", 1)])


@pytest.mark.parametrize("limit, fit", [(0, []), (1, [("a",)]), (2, [("a",), ("b",)])])
def test_stage_where_stages_matching_rows_and_returns_all_rows(
    warehouse, pairs, limit, fit
):
    source_df = pairs(("a", 1), ("b", 2))
    staged, written_df = warehouse.table("t").stage_where(
        source_df, col("value") <= limit, ["key"]
    )
    assert_same_rows(warehouse.publish("t", staged), fit)
    assert_same_rows(written_df, source_df)


def test_publish_rejects_conflicting_concurrent_write(warehouse, pairs):
    table = warehouse.table("t")
    first = table.stage(pairs(("a", 1)))
    second = table.stage(pairs(("b", 2)))
    table.publish(first)
    with pytest.raises(FileExistsError):
        table.publish(second)
    assert_same_rows(table.read(), [("a", 1)])


def test_merge_upserts_and_deletes_by_key(warehouse, pairs, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_GROWTH", 2)
    table, expected = warehouse.table("t", ["key"]), {}
    for updates in [
        {"a": 1, "b": 2, None: 3},
        {"a": 0, None: 4},
        {"c": 5},
        {"b": 0},
        {"b": 6},
    ]:
        table.merge(pairs(*updates.items()), remove_where=col("value") == 0)
        expected = {key: value for key, value in (expected | updates).items() if value}
        assert_same_rows(table.read(), expected.items())

    assert len(table.published().folders) <= 3
    assert_same_rows(
        table.rows_for(pairs(("a", 0), (None, 0)).select("key")), [(None, 4)]
    )


def test_compact_preserves_rows_and_metadata_and_leaves_old_folders_unused(
    warehouse, pairs
):
    table = warehouse.table("t")
    table.append(pairs(("a", 1)), {"first": 1})
    table.append(pairs(("a", 1)), {"second": 2})
    old_folders = [table.path(folder) for folder in table.published().folders]
    assert table.unused_folders() == []

    table.compact()

    assert_same_rows(table.read(), [("a", 1), ("a", 1)])
    assert table.notes() == {"first": 1, "second": 2}
    assert table.unused_folders() == sorted(old_folders)


def test_replace_partitions_clears_listed_partition_with_no_new_rows(warehouse, pairs):
    table = warehouse.table("t")
    table.replace_partitions(pairs(("a", 1), ("b", 2), ("c", 3)), "key", [])
    table.replace_partitions(pairs(("a", 4)), "key", ["a", "b"])
    assert_same_rows(table.read(), [(4,), (3,)])


def test_replace_does_not_overwrite_managed_table_with_same_name(
    spark, warehouse, pairs
):
    spark.sql(f"CREATE SCHEMA {warehouse.schema}")
    pairs(("theirs", 1)).write.saveAsTable(warehouse.qualified("t"))
    with pytest.raises(ValueError, match="does not belong"):
        warehouse.replace("t", pairs(("ours", 2)))
    assert_same_rows(spark.table(warehouse.qualified("t")), [("theirs", 1)])


def test_custom_schema_overrides_default():
    assert resolve_target_schema(" marts ", "dev") == "marts"
    assert (
        resolve_target_schema(None, "dev") == resolve_target_schema(" ", "dev") == "dev"
    )
    with pytest.raises(ValueError):
        resolve_target_schema("../marts")


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_folder = get_checkpoint_folder(spark).removeprefix("file:")
    assert materialized_df.count() == 3
    assert all(checkpoint_folder in file for file in materialized_df.inputFiles())


def test_scratch_step_removes_only_its_own_intermediate_results(spark):
    files = materialize(spark.range(1).coalesce(1), "before").inputFiles()
    with scratch_step(spark):
        files += materialize(spark.range(1).coalesce(1), "within").inputFiles()
    files += materialize(spark.range(1).coalesce(1), "after").inputFiles()
    assert [Path(urlparse(file).path).exists() for file in files] == [True, False, True]


def test_cluster_session_requires_shared_folder_setting():
    assert (
        get_checkpoint_folder(mock_cluster_session({SHARED_FOLDER_SETTING: "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_checkpoint_folder(mock_cluster_session({}))


def test_failed_write_leaves_no_orphaned_folder(spark, warehouse):
    table = warehouse.table("t")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.replace(
            spark.range(100, numPartitions=1).selectExpr("1 div (id - 99) AS value")
        )
    assert table.unused_folders() == []


def test_forty_equal_sized_merges_keep_write_amplification_below_two(spark, warehouse):
    table = warehouse.table("t", ["id"])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        for start in range(0, 4000, 100):
            table.merge(spark.range(start, start + 100, numPartitions=1))

    rows_per_file_df = (
        spark.read.parquet(table.path("*")).groupBy(input_file_name()).count()
    )
    row_counts = [row_count for _, row_count in rows_per_file_df.collect()]
    assert max(row_counts) == 800 and sum(row_counts) < 2 * 4000
    assert table.published().number == 40 and len(table.published().folders) == 12
    assert_same_rows(table.read(), zip(range(4000)))


def test_appended_folders_are_auto_compacted(warehouse, pairs, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_GROWTH", 2)
    table = warehouse.table("t")
    for _ in range(5):
        table.append(pairs(("a", 1)))
    assert table.published().added_rows == [4]
    assert_same_rows(table.read(), [("a", 1)] * 5)


def test_reads_and_key_lookups_do_not_shuffle_stored_table(
    spark, warehouse, as_if_huge
):
    table = warehouse.table("t", ["id"])
    for size in (50_000, 1_000, 10):
        table.merge(spark.range(size).withColumn("size", lit(size)))

    assert "Exchange" not in get_query_plan(table.read())
    matched_df = table.rows_for(spark.range(9, 2009, 1000))
    assert sorted(matched_df.collect()) == [(9, 10), (1009, 50_000)]
    assert 0 < count_shuffled_rows(matched_df) < 20
    assert spark.catalog.listTables(pattern="starloom_*") == []


def test_hex_keys_are_compressed_on_disk(spark, warehouse):
    stored_df = warehouse.replace(
        "t", spark.range(20_000).selectExpr("md5(string(id)) AS key")
    )
    file_sizes = (
        stored_df.select("_metadata.file_path", "_metadata.file_size")
        .distinct()
        .collect()
    )
    assert sum(size for _, size in file_sizes) < 20_000 * 24
