import os
from contextlib import contextmanager
from uuid import uuid4

import pytest

from starloom.session import start_session
from starloom.storage.scratch import SHARED_FOLDER_SETTING
from starloom.storage.tables import Table, Version
from starloom.storage.warehouse import Warehouse
from tests import awkward
from tests.samples import sale, write_tables
from tests.settings import paths_for_huge_inputs

# Test jobs are too short to benefit from the optimising JIT compiler or large memory pages.
TEST_SPARK_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-XX:+UseParallelGC -XX:MetaspaceSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **TEST_SPARK_SETTINGS,
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # This zone has a DST transition on 2025-04-25, within the feed's date range.
        # Results must not depend on it.
        "spark.sql.session.timeZone": "Africa/Cairo",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(tmp_path):
    """Return a factory that writes source tables (empty if omitted) and returns their directory."""
    return lambda **tables: write_tables(tmp_path / uuid4().hex, **tables)


@pytest.fixture
def result_of(spark, data):
    """Return a helper that runs a job on default sale rows with overrides, indexed from 1."""

    def run_job(job, *row_overrides: dict, **tables):
        report = [
            sale(row_index, **values)
            for row_index, values in enumerate(row_overrides, start=1)
        ]
        return job(spark, data(sale_report=report, **tables))

    return run_job


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"), f"test_{uuid4().hex}")


@pytest.fixture
def as_if_huge(spark):
    with paths_for_huge_inputs(spark):
        yield


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that injects a failure and expects the job to raise it.

    The failure occurs after the given table's files are written but before they are published.
    """

    @contextmanager
    def inject_publish_failure(table_name: str):
        original_publish = Table.publish

        def publish_or_fail(table: Table, version: Version) -> None:
            if table.folder.endswith(f"/{table_name}"):
                raise InterruptedError("stopped by the test")
            original_publish(table, version)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Table, "publish", publish_or_fail)
            yield

    return inject_publish_failure
