"""Context managers that temporarily override Spark session and library settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from starloom.operators import lookup, skew


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def paths_for_huge_inputs(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on small inputs: disable broadcasts and split skewed keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        session_settings(spark, settings),
        patch.object(lookup, "BROADCAST_BYTES", -1),
        patch.object(skew, "MIN_TASK_ROWS", 3),
    ):
        yield
