"""Helpers for small files and folders on any Hadoop-compatible file system."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify `path` so that it resolves the same way in the catalog and in later runs."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of `path` relative to the root of its file system."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder in `parent` that is deleted when the application exits."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{parent}/{prefix}-{uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder in `parent` that is deleted when the context exits."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{parent}/{uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    try:
        yield hadoop_path.toString()
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def whole_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique folder name in `parent` to write to, and delete that folder on failure."""
    name = uuid4().hex[:16]
    try:
        yield name
    except BaseException:
        file_system, hadoop_path = _get_filesystem_and_path(spark, f"{parent}/{name}")
        file_system.delete(hadoop_path, True)
        raise


def read_latest_record(spark: SparkSession, folder: str) -> dict | None:
    """Return the record with the highest sequence number in `folder`, or None if there is none.

    Sequence numbers are contiguous from 1, so a binary search finds it without listing the folder.
    """

    def is_missing(sequence_no: int) -> bool:
        file_system, hadoop_path = _get_filesystem_and_path(
            spark, _record_path(folder, sequence_no)
        )
        return not file_system.exists(hadoop_path)

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest_no = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    if not latest_no:
        return None
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, _record_path(folder, latest_no)
    )
    stream = file_system.open(hadoop_path)
    try:
        text = _java_class(spark, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )
    finally:
        stream.close()
    return json.loads(text)


def add_record(
    spark: SparkSession, folder: str, sequence_no: int, record: dict
) -> None:
    """Atomically write a numbered JSON file. Raise FileExistsError if the number is in use."""
    path = _record_path(folder, sequence_no)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, f"{folder}/_{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(record), "utf-8"))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"another writer has added {path}")


def _record_path(folder: str, sequence_no: int) -> str:
    return f"{folder}/{sequence_no:010d}.json"
