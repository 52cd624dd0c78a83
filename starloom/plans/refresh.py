"""End-to-end refresh, from CSV files to tested marts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.plans.build import build_models
from starloom.quality.suite import SuiteOutcome, run_suite
from starloom.session import DEFAULT_THREADS, run_concurrently
from starloom.sources.export import (
    LoadedExport,
    load_export,
    drop_duplicate_and_conflicting_rows,
)
from starloom.sources.layouts import load_by_header
from starloom.sources.state_list import load_state_list, read_state_mapping
from starloom.storage.warehouse import Warehouse

# The deduplicated report used as build input, with one row per row_index.
USABLE_TABLE = "usable_report"


@dataclass(frozen=True)
class RefreshResult:
    loaded: LoadedExport
    models: dict[str, DataFrame]
    tests: SuiteOutcome


def load_files(
    warehouse: Warehouse,
    export_path: str,
    state_list_path: str | None = None,
    *,
    guarded: bool = False,
    by_header: bool = False,
) -> LoadedExport:
    """Overwrite the raw report with the export, then overwrite the state list if one is given.

    See `load_export` for `guarded`. With `by_header`, each file's columns are mapped by name.
    """
    loaded = (load_by_header if by_header else load_export)(
        warehouse, export_path, guarded
    )
    steps = [
        lambda: warehouse.table(USABLE_TABLE).replace(
            drop_duplicate_and_conflicting_rows(loaded.report)
        )
    ]
    if state_list_path:
        steps.append(lambda: load_state_list(warehouse, state_list_path))
    run_concurrently(warehouse.spark, lambda step: step(), steps)
    return loaded


def build_from_loaded(warehouse: Warehouse, **options) -> dict[str, DataFrame]:
    """Run `build_models` on the tables written by `load_files`."""
    usable_table = warehouse.table(USABLE_TABLE)
    report_path = usable_table.path(*usable_table.published().folders)
    return build_models(
        warehouse, report_path, read_state_mapping(warehouse), **options
    )


def refresh(
    warehouse: Warehouse,
    export_path: str,
    state_list_path: str | None = None,
    threads: int = DEFAULT_THREADS,
    **load_options: bool,
) -> RefreshResult:
    """Load the files, build all models from them, and run the declared tests.

    Test failures are recorded but do not abort the run. `load_options` are passed to `load_files`.
    """
    loaded = load_files(warehouse, export_path, state_list_path, **load_options)
    models = build_from_loaded(warehouse, threads=threads)
    return RefreshResult(loaded, models, run_suite(warehouse, models))
