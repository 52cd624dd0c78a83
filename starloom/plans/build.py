"""Build the star schema in a target schema, and resume interrupted builds."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructType

from starloom.models.dimensions import (
    CHANNEL,
    DATE,
    LOCATION,
    ORDER_STATUS,
    PRODUCT,
    Dimension,
)
from starloom.models.facts import FACT, resolve_fact_keys, read_dimensions
from starloom.models.glossary import add_column_comments
from starloom.models.lines import clean_lines
from starloom.models.staging import stage, build_staging_sql
from starloom.operators.frames import create_literal_df, count_model_rows, union_all
from starloom.registry import job
from starloom.session import DEFAULT_THREADS, run_concurrently
from starloom.sources.export import REPORT_TABLE
from starloom.sources.tables import REPORT_SCHEMA, read_source, source_path
from starloom.storage import files
from starloom.storage.warehouse import Warehouse

VIEWS = ("stg_sales", "int_sales")
BUILD_ORDER = (DATE, PRODUCT, CHANNEL, LOCATION, ORDER_STATUS)
DIMENSION_NAMES = tuple(dimension.name for dimension in BUILD_ORDER)
MARTS = (*DIMENSION_NAMES, FACT)

# Backing table for the int_sales view.
LINES_TABLE = "int_sales_rows"


def build_models(
    warehouse: Warehouse,
    report_path: str,
    state_mapping: DataFrame,
    *,
    select: Collection[str] = MARTS,
    resume: bool = False,
    threads: int = DEFAULT_THREADS,
) -> dict[str, DataFrame]:
    """Build the two views and the marts in `select` from the Parquet report at `report_path`.

    The report is cleaned once and persisted, so all marts derive from the same lines and only that
    step shuffles them. Each table is replaced atomically, the fact last. Fact keys are resolved
    against the stored versions of unselected dimensions, so no foreign key is orphaned.

    With `resume`, the last build continues: its completed tables are kept, and the rest are built
    from the lines it persisted. Returns the source, the views and the marts by name.
    """
    if unknown := set(select) - set(MARTS):
        raise ValueError(f"no such mart: {', '.join(sorted(unknown))}")
    spark = warehouse.spark
    run = _start_run(warehouse, report_path, resume)

    def ensure_table(name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        if warehouse.table(name).notes().get("build") != run["build"]:
            return warehouse.replace(name, add_column_comments(build_df()), run)
        warehouse.register(name)
        return warehouse.read(name)

    def ensure_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        return dimension.name, ensure_table(
            dimension.name, lambda: dimension.build(lines)
        )

    report = _read_report(spark, run)
    lines = ensure_table(LINES_TABLE, lambda: clean_lines(report, state_mapping))
    _create_views(warehouse, run)
    dimensions = [dimension for dimension in BUILD_ORDER if dimension.name in select]
    marts = dict(run_concurrently(spark, ensure_dimension, dimensions, threads))
    if FACT in select:
        existing_dims = read_dimensions(warehouse, except_for=marts)
        marts[FACT] = ensure_table(
            FACT,
            lambda: resolve_fact_keys(
                lines, existing_dims, marts.get(ORDER_STATUS.name)
            ),
        )
    return {
        REPORT_TABLE: report,
        "stg_sales": stage(report),
        "int_sales": lines,
        **marts,
    }


def build_from_sources(
    warehouse: Warehouse, data_dir: str, **options
) -> dict[str, DataFrame]:
    """Run `build_models` on the report and state mapping in `data_dir`."""
    state_mapping = read_source(warehouse.spark, data_dir, "state_mapping")
    return build_models(
        warehouse, source_path(data_dir, REPORT_TABLE), state_mapping, **options
    )


def with_dependants(select: Collection[str]) -> list[str]:
    """Return the selected marts plus downstream marts. The fact depends on every dimension."""
    return sorted({*select, FACT}) if select else []


def open_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register previously built models in this session's catalog and return them by name."""
    run = warehouse.table(LINES_TABLE).published().notes
    table_names = [
        name for name in (LINES_TABLE, *MARTS) if warehouse.table(name).exists()
    ]
    for name in table_names:
        warehouse.register(name)
    _create_views(warehouse, run)
    report = _read_report(warehouse.spark, run)
    tables = {name: warehouse.read(name) for name in table_names}
    lines = tables.pop(LINES_TABLE)
    return {
        REPORT_TABLE: report,
        "stg_sales": stage(report),
        "int_sales": lines,
        **tables,
    }


def _start_run(warehouse: Warehouse, report_path: str, resume: bool) -> dict:
    """Record the start of a run, which either begins a new build or resumes the last one."""
    spark = warehouse.spark
    folder = warehouse.state_folder("builds")
    last_run = files.read_latest_record(spark, folder)
    number = last_run["number"] + 1 if last_run else 1
    if resume and last_run:
        run = {**last_run, "number": number, "run": last_run["run"] + 1}
    else:
        qualified_path = files.qualify_path(spark, report_path)
        run = {"number": number, "build": number, "run": 1, "report": qualified_path}
    files.add_record(spark, folder, number, run)
    return run


def _read_report(spark: SparkSession, run: Mapping) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(run["report"])


def _create_views(warehouse: Warehouse, run: Mapping) -> None:
    warehouse.attach("source_report", run["report"], StructType.fromDDL(REPORT_SCHEMA))
    warehouse.create_view(
        "stg_sales", build_staging_sql(warehouse.qualified("source_report"))
    )
    warehouse.create_view(
        "int_sales", f"SELECT * FROM {warehouse.qualified(LINES_TABLE)}"
    )


def collect_model_stats(warehouse: Warehouse) -> DataFrame:
    """Return each model's materialization, row count, and distinct count of its first column."""

    def compute_stats(name: str) -> DataFrame:
        df = warehouse.spark.table(warehouse.qualified(name))
        return df.agg(
            lit(name).alias("model"),
            lit("view" if name in VIEWS else "table").alias("materialization"),
            count("*").alias("row_count"),
            count_distinct(df.columns[0]).alias("distinct_keys"),
        )

    return union_all(map(compute_stats, (*VIEWS, *MARTS)))


def read_build_log(warehouse: Warehouse) -> DataFrame:
    """Return each mart's row count and which run of its build wrote it."""
    spark = warehouse.spark
    runs = [(name, warehouse.table(name).notes().get("run")) for name in MARTS]
    counts = count_model_rows({name: warehouse.read(name) for name in MARTS})
    return create_literal_df(spark, runs, "model string, built_in_run bigint").join(
        counts, "model"
    )


@job
def build_star_schema(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build all eight models into the target schema, and report the size of each."""
    warehouse = target or Warehouse.scratch(spark)
    build_from_sources(warehouse, data_dir)
    return collect_model_stats(warehouse)


@job
def fact_sales_by_lookup(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the fact by joining lines to the stored dimensions, building only the missing ones."""
    warehouse = target or Warehouse.scratch(spark)
    existing_dims = read_dimensions(warehouse)
    models = build_from_sources(
        warehouse, data_dir, select=set(DIMENSION_NAMES) - set(existing_dims)
    )
    return warehouse.replace(
        FACT, resolve_fact_keys(models["int_sales"], models | existing_dims)
    )
