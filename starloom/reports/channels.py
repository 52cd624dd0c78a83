"""Sales reports by channel and fulfilment method."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping_id

from starloom.models.lines import partition_lines_by_order
from starloom.operators.rollups import distinct_count, preaggregate_for_rollup
from starloom.registry import job
from starloom.reports.measures import (
    cancelled_lines,
    line_count,
    net_value,
    sum_measures,
)
from starloom.sources.tables import read_source

CUBE_COLUMNS = ("sales_channel", "fulfilment", "ship_service_level", "b2b")


@job
def channel_performance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value and cancellations over a cube of the four channel columns.

    grouping_mask sets a bit for each rolled-up column, with the first column as the highest bit.
    This distinguishes subtotals from groups where the column itself is null.
    """
    orders = partition_lines_by_order(read_source(spark, data_dir, "sale_report"))
    preaggregated_df = preaggregate_for_rollup(
        orders, CUBE_COLUMNS, [line_count(), cancelled_lines(), net_value()]
    )
    cube = preaggregated_df.cube(*CUBE_COLUMNS).agg(
        grouping_id().cast("bigint").alias("grouping_mask"),
        *sum_measures("line_count"),
        distinct_count().alias("order_count"),
        *sum_measures("net_value"),
        (F.sum("cancelled_lines") / F.sum("line_count")).alias("cancel_rate"),
    )
    return cube.selectExpr("grouping_mask", "* EXCEPT (grouping_mask)")
