"""Star schema audits: attribute conflicts, missing foreign keys and layer reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
)

from starloom.functions.dates import month_start
from starloom.functions.values import sum_where
from starloom.models.dimensions import (
    DATE,
    DIMENSIONS,
    ORDER_STATUS,
    Dimension,
    build_dimension_variants,
)
from starloom.models.facts import with_foreign_keys, with_status_matches
from starloom.models.lines import read_lines_with_states, read_order_lines
from starloom.operators.frames import union_all
from starloom.registry import job
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize


@job
def dimension_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members with conflicting attribute values, of which only one is kept."""
    dimensions_with_attributes = [
        dimension for dimension in DIMENSIONS if dimension.attributes
    ]
    variants = build_dimension_variants(
        read_lines_with_states(spark, data_dir), dimensions_with_attributes
    )
    return union_all(
        _find_attribute_conflicts(variants[dimension.name], dimension, attribute)
        for dimension in dimensions_with_attributes
        for attribute in dimension.attributes
    )


def _find_attribute_conflicts(
    variants: DataFrame, dimension: Dimension, attribute: str
) -> DataFrame:
    if len(dimension.attributes) > 1:
        variants = variants.groupBy(*dimension.natural_key, attribute).agg(
            F.min("row_id").alias("row_id"), F.sum("line_count").alias("line_count")
        )
    members = variants.groupBy(*dimension.natural_key).agg(
        lit(attribute).alias("attribute"),
        F.min("row_id").alias("first_row_id"),
        min_by(attribute, "row_id").alias("kept_value"),
        count("*").alias("distinct_values"),
        F.sum("line_count").alias("line_count"),
        (F.sum("line_count") - min_by("line_count", "row_id")).alias(
            "overridden_lines"
        ),
    )
    return members.where("distinct_values > 1").drop(*dimension.natural_key)


@job
def fact_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly count and value of lines missing each foreign key in the fact table."""
    gap_aggs = [
        struct(
            lit(dimension.key).alias("foreign_key"),
            count_if(~dimension.is_linked()).alias("gap_lines"),
            sum_where(~dimension.is_linked(), "order_value").alias("gap_value"),
        )
        for dimension in DIMENSIONS
    ]
    return (
        read_order_lines(spark, data_dir)
        .groupBy(_order_month())
        .agg(count("*").alias("line_count"), array(*gap_aggs).alias("gaps"))
        .select("order_month", "line_count", inline("gaps"))
        .where("gap_lines > 0")
        .withColumn("gap_share", expr("gap_lines / line_count"))
        .drop("line_count")
    )


def reconcile(
    report: DataFrame, lines: DataFrame, fact: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compare monthly row counts, units and value, aggregating each layer independently."""

    def build_measures(layer: str) -> list[Column]:
        return [
            count("*").alias(f"{layer}_rows"),
            F.sum("quantity").alias(f"{layer}_units"),
            F.sum("order_value").alias(f"{layer}_value"),
        ]

    raw_daily = report.groupBy("order_date").agg(
        count("*").alias("raw_rows"), F.sum("qty").alias("raw_units")
    )
    clean_daily = lines.groupBy("order_date").agg(*build_measures("clean"))
    fact_by_key = fact.groupBy(DATE.key).agg(*build_measures("fact"))
    fact_daily = fact_by_key.join(
        dim_date.select(DATE.key, "order_date"), DATE.key, "left"
    ).drop(DATE.key)

    daily_df = raw_daily.unionByName(clean_daily, allowMissingColumns=True)
    daily_df = daily_df.unionByName(fact_daily, allowMissingColumns=True)
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in daily_df.columns[1:]
    ]
    differences = {
        "dropped_rows": expr("raw_rows - clean_rows"),
        "multiplied_rows": expr("fact_rows - clean_rows"),
    }
    return daily_df.groupBy(_order_month()).agg(*totals).withColumns(differences)


@job
def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly totals across the raw report, the cleaned lines and the fact table."""
    required_columns = (
        "row_id",
        "quantity",
        "order_value",
        *DATE.inputs,
        *ORDER_STATUS.inputs,
    )
    lines = materialize(
        read_order_lines(spark, data_dir).select(*required_columns), "lines"
    )
    keyed_lines = with_foreign_keys(lines, [DATE, ORDER_STATUS])
    fact = with_status_matches(keyed_lines, ORDER_STATUS.build(lines))
    return reconcile(
        read_source(spark, data_dir, "sale_report"), lines, fact, DATE.build(lines)
    )


def _order_month() -> Column:
    return month_start("order_date").alias("order_month")
