"""The sales fact table: order line measures and foreign keys to the five dimensions."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from starloom.functions.keys import surrogate_key
from starloom.models.dimensions import (
    CHANNEL,
    DATE,
    DIMENSIONS,
    LOCATION,
    ORDER_STATUS,
    PRODUCT,
    Dimension,
)
from starloom.models.lines import LINE_KEY, UNKNOWN, read_lines_with_states
from starloom.operators.lookup import lookup
from starloom.registry import job
from starloom.storage.scratch import materialize
from starloom.storage.warehouse import Warehouse

FACT = "fact_sales"
FACT_KEY = "fact_sales_sk"
FACT_COLUMNS = (
    FACT_KEY,
    *(dimension.key for dimension in DIMENSIONS),
    "order_id",
    "promotion_id",
    "b2b",
    "currency",
    "order_value",
    "quantity",
    "amount",
)

# Product and location lookups may shuffle. This order keeps the shuffled rows narrow: channel and
# status strings are already pruned, and the date is not yet replaced by its much longer key.
LOOKUP_ORDER = (CHANNEL, ORDER_STATUS, PRODUCT, LOCATION, DATE)


def fact_key() -> Column:
    return surrogate_key(*LINE_KEY)


def with_foreign_keys(
    lines: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add a computed foreign key column for each dimension.

    A surrogate key is a hash of the natural key, which the line already contains. No join is
    needed, and each key exists in any dimension built from these lines.
    """
    return lines.withColumns(
        {dimension.key: dimension.foreign_key() for dimension in dimensions}
    )


def with_status_matches(lines: DataFrame, status_dim: DataFrame) -> DataFrame:
    """Return one row per order line and matching status dimension member.

    The join treats a null courier status as 'unknown'. If an order status occurs with both, its
    lines without a known courier status match both members and fan out to two rows. There are at
    most two such members for each of the seven order statuses, so broadcasting is always safe.
    """
    is_courier_unknown = _courier_or_unknown() == UNKNOWN
    members = status_dim.where(is_courier_unknown).select(
        col("order_status").alias("vague_status"),
        col(ORDER_STATUS.key).alias("matched_sk"),
    )
    join_condition = when(is_courier_unknown, col("order_status")) == col(
        "vague_status"
    )
    return (
        lines.join(broadcast(members), join_condition, "left")
        .withColumn(ORDER_STATUS.key, coalesce("matched_sk", ORDER_STATUS.key))
        .drop("vague_status", "matched_sk")
    )


def build_fact(lines: DataFrame, status_dim: DataFrame | None = None) -> DataFrame:
    """Build the fact table without shuffling the order lines.

    Pass `status_dim` to reuse a status dimension already built from these lines.
    """
    return resolve_fact_keys(lines, {}, status_dim)


def build_marts(lines: DataFrame) -> dict[str, DataFrame]:
    """Materialize the lines once and return the five dimensions, then the fact table, by name."""
    lines = materialize(lines, "lines")
    return {dim.name: dim.build(lines) for dim in DIMENSIONS} | {
        FACT: build_fact(lines)
    }


def resolve_fact_keys(
    lines: DataFrame,
    dimensions: Mapping[str, DataFrame],
    status_dim: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table, looking up foreign keys in `dimensions`, a mapping of name to table.

    Use this for dimensions not built from the same lines, such as curated tables or those from an
    earlier load. Unmatched lines are kept with a null key. Keys for dimensions that are not
    provided are computed, as in `build_fact`.
    """
    fact = lines
    for dimension in (dim for dim in LOOKUP_ORDER if dim.name in dimensions):
        members = dimensions[dimension.name].select(
            dimension.key, *dimension.natural_key
        )
        members, fact, lines = (
            normalize_natural_key(dimension, df) for df in (members, fact, lines)
        )
        fact = lookup(
            fact,
            members,
            dimension.natural_key,
            spread=["row_id"],
            sized_by=lines,
            reread=True,
        )
    # Add computed keys last so that the lookups do not shuffle them.
    fact = with_foreign_keys(
        fact, [dim for dim in DIMENSIONS if dim.name not in dimensions]
    )
    if ORDER_STATUS.name not in dimensions:
        status_dim = ORDER_STATUS.build(lines) if status_dim is None else status_dim
        fact = with_status_matches(fact, status_dim)
    return fact.withColumn(FACT_KEY, fact_key()).select(*FACT_COLUMNS)


def normalize_natural_key(dimension: Dimension, df: DataFrame) -> DataFrame:
    """Normalize the dimension's natural key in order lines or dimension rows before a join."""
    if dimension is ORDER_STATUS:
        return df.withColumn("courier_status", _courier_or_unknown())
    return df


def read_dimensions(
    warehouse: Warehouse, except_for: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Read the dimension tables that exist in the warehouse and return them by name."""
    names = [dim.name for dim in DIMENSIONS if dim.name not in except_for]
    return {
        name: warehouse.read(name) for name in names if warehouse.table(name).exists()
    }


def _courier_or_unknown() -> Column:
    return coalesce("courier_status", lit(UNKNOWN))


@job
def fact_sales(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Rebuild only the fact table, looking up foreign keys in the target's existing dimensions.

    Keys for missing dimensions are computed to match dimensions built from the same report.
    """
    warehouse = target or Warehouse.scratch(spark)
    unused_cols = [name for dimension in DIMENSIONS for name in dimension.attributes]
    lines = materialize(
        read_lines_with_states(spark, data_dir).drop(*unused_cols), "lines"
    )
    return warehouse.replace(FACT, resolve_fact_keys(lines, read_dimensions(warehouse)))
