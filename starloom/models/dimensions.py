"""The five star schema dimensions, each with one row per natural key in the order lines."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, when

from starloom.functions.dates import calendar_attributes
from starloom.functions.keys import plain_decimal_text, surrogate_key
from starloom.models.lines import read_lines_with_states, read_order_lines
from starloom.operators.dedupe import first_per_key
from starloom.registry import job
from starloom.storage.scratch import materialize
from starloom.storage.warehouse import Warehouse


def key_field(name: str) -> Column:
    """Prepare a key column for string conversion. The postal code is a double, so is formatted."""
    return plain_decimal_text(col(name)) if name == "ship_postal_code" else col(name)


@dataclass(frozen=True)
class Dimension:
    """Specification for building a dimension table from cleaned order lines.

    `attributes` are descriptive columns outside the natural key. When lines have conflicting
    values, the member's first line is used so that rebuilds are deterministic.
    """

    name: str
    key: str
    natural_key: tuple[str, ...]
    columns: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    derived: Callable[[], dict[str, Column]] = dict
    links_null_fields: bool = False

    @property
    def inputs(self) -> tuple[str, ...]:
        """The order line columns required to build the dimension."""
        return (*self.natural_key, *self.attributes)

    def member_key(self) -> Column:
        """Compute the surrogate key from a row's natural key."""
        return surrogate_key(*map(key_field, self.natural_key))

    def is_linked(self) -> Column:
        """Check whether a line gets a foreign key. By default, no natural key field may be null."""
        if self.links_null_fields:
            return lit(True)
        return reduce(and_, [col(name).isNotNull() for name in self.natural_key])

    def foreign_key(self) -> Column:
        return when(self.is_linked(), self.member_key())

    def variants(self, lines: DataFrame) -> DataFrame:
        """Group lines by natural key and attributes, with the minimum row_id and line_count."""
        return lines.groupBy(*self.inputs).agg(*_variant_aggregates())

    def build(self, lines: DataFrame) -> DataFrame:
        """Build the dimension. Lines are hash-aggregated first, so only variants are sorted."""
        return self.from_variants(self.variants(lines))

    def from_variants(self, variants: DataFrame) -> DataFrame:
        if self.attributes:
            variants = first_per_key(variants, self.natural_key, ["row_id"])
        return self.describe(variants).select(self.key, *self.columns)

    def describe(self, members: DataFrame) -> DataFrame:
        """Add the surrogate key and the columns derived from the natural key."""
        return members.withColumns({self.key: self.member_key(), **self.derived()})


DATE = Dimension(
    name="dim_date",
    key="date_sk",
    natural_key=("order_date",),
    columns=(
        "order_date",
        "year",
        "quarter",
        "month",
        "week_of_year",
        "day",
        "day_of_week",
        "day_name",
        "month_name",
        "is_weekday",
        "quarter_label",
    ),
    derived=lambda: calendar_attributes(col("order_date")),
)
PRODUCT = Dimension(
    name="dim_product",
    key="product_sk",
    natural_key=("sku", "style", "size"),
    attributes=("asin", "category"),
    columns=("sku", "style", "asin", "category", "size"),
)
LOCATION = Dimension(
    name="dim_location",
    key="location_sk",
    natural_key=("ship_city", "ship_state", "ship_postal_code"),
    attributes=("ship_country",),
    columns=("ship_city", "ship_state", "ship_postal_code", "ship_country"),
)
CHANNEL = Dimension(
    name="dim_channel",
    key="channel_sk",
    natural_key=("sales_channel", "fulfilment", "ship_service_level"),
    attributes=("fulfilled_by",),
    columns=("sales_channel", "fulfilment", "fulfilled_by", "ship_service_level"),
)
ORDER_STATUS = Dimension(
    name="dim_order_status",
    key="order_status_sk",
    natural_key=("order_status", "courier_status", "is_cancelled"),
    columns=("order_status", "courier_status", "is_cancelled"),
    links_null_fields=True,
)

# Ordered to match the foreign key columns of the fact table.
DIMENSIONS = (DATE, PRODUCT, LOCATION, CHANNEL, ORDER_STATUS)


def build_dimension_variants(
    lines: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[str, DataFrame]:
    """Return variants by dimension name, using one pass to avoid recomputing expensive input."""
    input_cols = [name for dimension in dimensions for name in dimension.inputs]
    name_exprs = [when(grouping(dim.inputs[0]) == 0, dim.name) for dim in dimensions]
    grouped = lines.groupingSets(
        [dimension.inputs for dimension in dimensions], *input_cols
    )
    variants = grouped.agg(
        coalesce(*name_exprs).alias("dimension"), *_variant_aggregates()
    )
    variants = materialize(variants, "variants")
    return {
        dim.name: variants.where(col("dimension") == dim.name) for dim in dimensions
    }


def build_dimensions(lines: DataFrame) -> dict[str, DataFrame]:
    """Build all five dimensions in one pass over the lines and return them by name."""
    variants = build_dimension_variants(lines)
    return {dim.name: dim.from_variants(variants[dim.name]) for dim in DIMENSIONS}


def _variant_aggregates() -> list[Column]:
    return [F.min("row_id").alias("row_id"), count("*").alias("line_count")]


def _rebuild_dimension(
    dimension: Dimension, lines: DataFrame, target: Warehouse | None
) -> DataFrame:
    warehouse = target or Warehouse.scratch(lines.sparkSession)
    return warehouse.replace(dimension.name, dimension.build(lines))


@job
def dim_date(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Rebuild the date dimension: the calendar attributes of each day that has an order line."""
    return _rebuild_dimension(DATE, read_order_lines(spark, data_dir), target)


@job
def dim_product(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Rebuild the product dimension: each SKU, style and size with its ASIN and category."""
    return _rebuild_dimension(PRODUCT, read_order_lines(spark, data_dir), target)


@job
def dim_location(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Rebuild the location dimension: each city, resolved state and postal code shipped to."""
    return _rebuild_dimension(LOCATION, read_lines_with_states(spark, data_dir), target)


@job
def dim_channel(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Rebuild the channel dimension: each sales channel, fulfilment and service level in use."""
    return _rebuild_dimension(CHANNEL, read_order_lines(spark, data_dir), target)


@job
def dim_order_status(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Rebuild the status dimension: each combination of order status and courier status."""
    return _rebuild_dimension(ORDER_STATUS, read_order_lines(spark, data_dir), target)
