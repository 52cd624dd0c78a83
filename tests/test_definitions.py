"""Tests that every job with an exact result matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom import jobs
from starloom.definitions import list_definition_names
from tests.comparing import assert_matches_definition
from tests.settings import paths_for_huge_inputs

EXACT_JOBS = sorted(set(jobs.__all__) & list_definition_names())
JOBS_WITH_ROWS_PER_MART = {"describe_marts", "preview_rebuild"}
APPROXIMATE_JOBS = sorted(
    set(jobs.__all__) - list_definition_names() - JOBS_WITH_ROWS_PER_MART
)


@pytest.fixture(scope="class")
def comparisons(request, spark):
    """Run a class's selected comparisons concurrently, as one small job leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_definition(getattr(jobs, name)(spark, data_dir), name, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    data_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], data_dirs[case["tables"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
class TestAsGiven:
    @pytest.mark.parametrize("tables", ["awkward_data", "empty_data", "small_data"])
    def test_result_matches_sql_definition(self, comparisons, name, tables):
        comparisons[name, tables].result()


@pytest.fixture(scope="class")
def all_as_if_huge(spark):
    with paths_for_huge_inputs(spark):
        yield


@pytest.mark.usefixtures("all_as_if_huge")
@pytest.mark.parametrize("name", EXACT_JOBS)
class TestWithoutBroadcastsAndWithSplitKeys:
    @pytest.mark.parametrize("tables", ["awkward_data"])
    def test_result_matches_sql_definition(self, comparisons, name, tables):
        comparisons[name, tables].result()
