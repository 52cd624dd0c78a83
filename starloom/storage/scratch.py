"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to the temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the application or enclosing `scratch_step` ends."""
    return f"{_step_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Scope intermediate results to this context so that they do not accumulate in a long run."""
    with files.short_lived_folder(spark, _application_folder(spark)) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write `df` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage. Unlike caching, it needs no executor memory or unpersist call, and
    downstream steps still benefit from column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_checkpoint_folder(spark))
    if cache_key not in _application_folders:
        _application_folders[cache_key] = files.make_temporary_folder(
            spark, cache_key[1], "starloom"
        )
    return _application_folders[cache_key]
