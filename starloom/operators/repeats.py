"""Deduplicate a large table in which most keys are unique."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from starloom.operators.dedupe import first_per_key
from starloom.operators.membership import fits_bloom_filter, split_by_bloom_filter
from starloom.storage.scratch import materialize

# Smaller inputs are shuffled in full, which takes one pass instead of three.
MIN_SIFTED_ROWS = 1_000_000


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like `first_per_key`, for wide rows that are cheap to rescan (e.g. a stored table).

    Key hashes are counted first. A row with a unique hash has a unique key, so it needs no sort
    or shuffle. The remaining rows are compared on the actual key, so hash collisions never drop a
    row. If there are more duplicate keys than a Bloom filter can hold, all rows are compared.
    """
    if rows.isStreaming or rows.count() < MIN_SIFTED_ROWS:
        return first_per_key(rows, key, order_by)
    hash_counts = rows.groupBy(xxhash64(*key).alias("hash")).count()
    duplicate_hashes = materialize(
        hash_counts.where("count > 1").select("hash"), "repeated-keys"
    )
    duplicate_count = duplicate_hashes.count()
    if not fits_bloom_filter(duplicate_count):
        return first_per_key(rows, key, order_by)
    candidate_df, unique_df = split_by_bloom_filter(
        rows, key, duplicate_hashes, duplicate_count
    )
    return unique_df.unionByName(first_per_key(candidate_df, key, order_by))
