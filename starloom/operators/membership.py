"""Filter a very large table by a much smaller set of keys.

Small key sets are broadcast directly. Up to 25 million keys are broadcast as a Bloom filter, so
that only candidate rows are shuffled for the exact join. Beyond that, all rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    expr,
    lit,
    pmod,
    xxhash64,
)

from starloom.operators.keyed import join_on
from starloom.operators.lookup import measure_size, shuffled_lookup

# The filter sets three bits per key, all in one 64-bit word, so a single join can test them.
MAX_FILTER_WORDS = 2**20
KEYS_PER_WORD = 4

# At this many keys per word, the false positive rate is about one third.
MAX_KEYS_PER_WORD = 24


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: Sequence[str], *, spread: Sequence[str]
) -> DataFrame:
    """Return the rows whose `key` is in `keys`, along with any extra columns of `keys`.

    `keys` must be distinct. The join is null-safe. See `lookup` for `spread`.
    """
    size = measure_size(keys)
    if size.fits_broadcast():
        return join_on(rows, broadcast(keys), key, "inner")
    if fits_bloom_filter(size.rows):
        rows, _ = split_by_bloom_filter(
            rows, key, keys.select(xxhash64(*key)), size.rows
        )
    return shuffled_lookup(
        rows, keys, key, spread=spread, how="inner", nulls_match=True
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows matching `keys`, possibly with false positives, without shuffling `rows`."""
    hashes = keys.select(xxhash64(*keys.columns).alias("hash"))
    (key_count,) = hashes.agg(approx_count_distinct("hash")).first()
    if fits_bloom_filter(key_count):
        rows, _ = split_by_bloom_filter(rows, keys.columns, hashes, key_count)
    return rows


def fits_bloom_filter(key_count: int) -> bool:
    return key_count <= MAX_FILTER_WORDS * MAX_KEYS_PER_WORD


def split_by_bloom_filter(
    rows: DataFrame, key: Sequence[str], hashes: DataFrame, hash_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for the xxhash64 key `hashes`.

    `rows` is not shuffled, and at most MAX_FILTER_WORDS words are broadcast.
    """
    word_count = min(hash_count // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
        for offset in (46, 52, 58)
    )
    bloom_columns = {
        "_word": pmod("_hash", lit(word_count)),
        "_bits": expr(bitmask_sql),
    }

    key_bits = hashes.toDF("_hash").withColumns(bloom_columns)
    bloom_filter = key_bits.groupBy("_word").agg(bit_or("_bits").alias("_set"))
    hashed = rows.withColumn("_hash", xxhash64(*key)).withColumns(bloom_columns)
    probed = hashed.join(broadcast(bloom_filter), "_word", "left")
    return (
        probed.where("(_set & _bits) = _bits").select(rows.columns),
        probed.where("(_set & _bits) IS DISTINCT FROM _bits").select(rows.columns),
    )
