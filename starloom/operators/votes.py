"""Select a value for each key by majority vote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by


def find_majority_values(
    df: DataFrame, key: Sequence[str], value_col: str, min_votes: int = 1
) -> DataFrame:
    """Return the `winner` and its `vote_share` for each key that has a strict majority value."""
    value_counts = df.groupBy(*key, value_col).count()
    top_values = value_counts.groupBy(*key).agg(
        max_by(value_col, "count").alias("winner"),
        F.max("count").alias("lead"),
        F.sum("count").alias("votes"),
    )
    majority_df = top_values.where(
        (col("votes") >= min_votes) & expr("2 * lead > votes")
    )
    return majority_df.select(*key, "winner", expr("lead / votes AS vote_share"))
