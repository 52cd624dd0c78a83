"""Streaming jobs that maintain the cleaned order lines and the location dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, min_by, struct

from starloom.models.dimensions import LOCATION
from starloom.models.lines import (
    LINE_COLUMNS,
    LINE_KEY,
    clean_rows,
    read_lines_with_states,
)
from starloom.models.states import resolve_states
from starloom.registry import job
from starloom.sources.tables import read_source
from starloom.storage.warehouse import Warehouse
from starloom.streaming.jobs import StreamJob, read_feed_stream

LINES_TABLE = "live_lines"
LOCATIONS_TABLE = "live_dim_location"
INITIAL_TABLE = "live_dim_location_initial"


def create_line_cleaning_job(
    warehouse: Warehouse, feed_df: DataFrame, state_mapping_df: DataFrame
) -> StreamJob:
    """Create a job that deduplicates lines, keeping the lowest row_id even if it arrives late.

    The state store holds each line's first row, so batches upsert without reading any table.
    """
    table = warehouse.table(LINES_TABLE, LINE_KEY)
    value_struct = struct(*[name for name in LINE_COLUMNS if name not in LINE_KEY])
    cleaned_df = resolve_states(clean_rows(feed_df), state_mapping_df)
    deduped_df = cleaned_df.groupBy(*LINE_KEY).agg(
        min_by(value_struct, "row_id").alias("first")
    )
    lines_df = deduped_df.select(*LINE_KEY, "first.*").select(*LINE_COLUMNS)
    return StreamJob(
        warehouse,
        LINES_TABLE,
        lines_df,
        lambda batch: table.merge(batch.rows),
        "update",
    )


@job
def stream_clean_lines(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean and deduplicate the feed into a table that matches a batch build of the same rows."""
    feed_df = read_feed_stream(spark, data_dir, files_per_trigger)
    state_mapping_df = read_source(spark, data_dir, "state_mapping")
    return create_line_cleaning_job(
        target or Warehouse.scratch(spark), feed_df, state_mapping_df
    ).catch_up()


def create_location_dimension_job(
    warehouse: Warehouse,
    feed_df: DataFrame,
    state_mapping_df: DataFrame,
    initial_df: DataFrame,
) -> StreamJob:
    """Create a job that adds new locations to the dimension, leaving the initial ones unchanged.

    The first batch seeds the state store with the initial locations, so no batch reads a table.
    An earlier row that arrives late overwrites the attributes of an added location.
    """
    key = LOCATION.natural_key
    table = warehouse.table(LOCATIONS_TABLE, key)
    seed_table = warehouse.table(INITIAL_TABLE)
    if not table.exists():
        table.replace(
            initial_df.selectExpr(
                "*", "CAST(NULL AS timestamp_ntz) AS first_exported_at"
            )
        )
    if not seed_table.exists():
        seed_table.replace(table.read().select(*key, lit(True).alias("is_initial")))

    version = seed_table.published()
    seed_df = warehouse.spark.readStream.schema(version.struct).parquet(
        seed_table.path(*version.folders)
    )
    locations_df = (
        resolve_states(clean_rows(feed_df), state_mapping_df)
        .unionByName(seed_df, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            min_by("ship_country", "row_id").alias("ship_country"),
            F.min("exported_at").alias("first_exported_at"),
            bool_or("is_initial").alias("is_initial"),
        )
    )
    new_locations_df = LOCATION.describe(locations_df.where("is_initial IS NULL"))
    return StreamJob(
        warehouse,
        LOCATIONS_TABLE,
        new_locations_df,
        lambda batch: table.merge(batch.rows),
        "update",
    )


@job
def stream_location_dimension(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Update the report's location dimension with new locations from the feed."""
    stream_job = create_location_dimension_job(
        target or Warehouse.scratch(spark),
        read_feed_stream(spark, data_dir, files_per_trigger),
        read_source(spark, data_dir, "state_mapping"),
        LOCATION.build(read_lines_with_states(spark, data_dir)),
    )
    return stream_job.catch_up()
