"""Shingle sets ordered by ascending document frequency, for prefix filtering.

Shingles are counted across all texts without exploding to a row per shingle. The texts are
partitioned into chunks of bounded size. Each chunk's partial counts are packed and shuffled to
hash-range buckets, which return the shingles that occur more than once. This limits skew: a shingle
shared by a third of all texts adds only one entry per chunk to its bucket. For counting, a shingle
is identified by its bucket and a 32-bit key. A hash collision only inflates its frequency, equally
for every text, so no pair is missed.
"""

from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starloom.llm.batches import to_list_array, lengths_to_offsets, slices
from starloom.llm.hashing import hash_strings, find_runs, hash_shingles, split_words

HALF_BITS = np.uint64(32)
LOW_HALF_MASK = np.uint64(0xFFFFFFFF)

COUNTS_SCHEMA = "bucket int, chunk int, keys binary, counts binary"
FREQUENCY_SCHEMA = "chunk int, bucket int, keys binary, levels binary"
SETS_SCHEMA = "digest string, size bigint, prefix array<bigint>, shared array<bigint>"


def shingle_sets(texts: pa.ChunkedArray, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit word shingle hashes of each ASCII-lowercased text.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    sets = []
    for batch in (batch for chunk in texts.chunks for batch in slices(chunk)):
        words, text_indices = split_words(pc.ascii_lower(batch))
        hashes = hash_strings(words.dictionary)[words.indices.to_numpy()]
        shingles = hash_shingles(hashes, shingle_size)
        for start, end in pairwise(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(batch))).tolist()
        ):
            if end - start < shingle_size:
                sets.append(hash_shingles(hashes[start:end], max(end - start, 1)))
            else:
                text_shingles = np.sort(shingles[start : end - shingle_size + 1])
                sets.append(
                    text_shingles[
                        np.append(True, text_shingles[1:] != text_shingles[:-1])
                    ]
                )
    return sets


def build_ordered_sets(
    texts: DataFrame, num_chunks: int, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Compute the shingle set `size`, `prefix` and `shared` for each distinct `digest` and `text`.

    Two sets whose Jaccard similarity reaches `threshold` must share one of their rarest
    size - ceil(threshold * size) + 1 shingles. `prefix` holds these in order, excluding those
    unique to the text. `shared` holds all shingles that may occur in another text, and is empty
    if the prefix is empty.
    """

    def count_shingles(chunk_table: pa.Table) -> pa.Table:
        bucketed_keys = _to_bucketed_keys(
            np.concatenate(shingle_sets(chunk_table["text"], shingle_size)), num_chunks
        )
        bucketed_keys.sort()
        starts, counts = find_runs(bucketed_keys)
        bucketed_keys = bucketed_keys[starts]
        keys = bucketed_keys.astype(np.uint32)
        counts = counts.astype(np.uint32)
        buckets = (bucketed_keys >> HALF_BITS).astype(np.int32)
        bucket_starts, bucket_sizes = find_runs(buckets)
        return pa.table(
            {
                "bucket": buckets[bucket_starts],
                "chunk": pa.repeat(chunk_table["chunk"][0], len(bucket_starts)),
                "keys": _pack_arrays(keys, bucket_sizes),
                "counts": _pack_arrays(counts, bucket_sizes),
            }
        )

    def build_prefixes(chunk_table: pa.Table, frequencies: pa.Table) -> pa.Table:
        sets = shingle_sets(chunk_table["text"], shingle_size)
        repeated_keys, levels = _build_frequency_lookup(frequencies)
        prefixes, shared_sets = [], []
        for shingles in sets:
            bucketed_keys = _to_bucketed_keys(shingles, num_chunks)
            positions = np.searchsorted(repeated_keys, bucketed_keys)
            is_repeated = repeated_keys[positions] == bucketed_keys
            prefix_size = (
                np.count_nonzero(is_repeated) - ceil(threshold * len(shingles)) + 1
            )
            shared_shingles = shingles[is_repeated] if prefix_size > 0 else shingles[:0]
            prefix_indices = np.argsort(levels[positions[is_repeated]], kind="stable")[
                : max(prefix_size, 0)
            ]
            prefixes.append(shared_shingles[prefix_indices])
            shared_sets.append(shared_shingles)
        return pa.table(
            {
                "digest": chunk_table["digest"],
                "size": pa.array(map(len, sets), pa.int64()),
                "prefix": _to_hash_list_array(prefixes),
                "shared": _to_hash_list_array(shared_sets),
            }
        )

    # Chunk and bucket IDs are sequential, so they can be partitioned round-robin, not by hash.
    num_partitions = min(
        num_chunks, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    chunk_id = pmod(xxhash64("digest"), lit(num_chunks)).cast("int")
    texts_by_chunk = (
        texts.select(chunk_id.alias("chunk"), "digest", "text")
        .repartitionById(num_partitions, "chunk")
        .dropDuplicates(["chunk", "digest"])
        .groupBy("chunk")
    )
    partial_counts = texts_by_chunk.applyInArrow(
        count_shingles, COUNTS_SCHEMA
    ).repartitionById(num_partitions, "bucket")
    frequencies = partial_counts.groupBy("bucket").applyInArrow(
        _count_repeated_keys, FREQUENCY_SCHEMA
    )
    frequencies_by_chunk = frequencies.repartitionById(num_partitions, "chunk").groupBy(
        "chunk"
    )
    return texts_by_chunk.cogroup(frequencies_by_chunk).applyInArrow(
        build_prefixes, SETS_SCHEMA
    )


def _count_repeated_keys(rows: pa.Table) -> pa.Table:
    """Return each chunk's repeated keys in this bucket, with floor(log2(total)) as `levels`."""
    keys, sizes = _unpack_arrays(rows["keys"], np.uint32)
    counts, _ = _unpack_arrays(rows["counts"], np.uint32)
    # Sorting keys with their indices packed in the low bits is several times faster than argsort.
    indexed_keys = keys.astype(np.uint64) << HALF_BITS | np.arange(
        len(keys), dtype=np.uint64
    )
    indexed_keys.sort()
    order = indexed_keys.astype(np.uint32)
    starts, lengths = find_runs(indexed_keys >> HALF_BITS)
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    levels = np.empty(len(keys), np.uint8)
    levels[order] = np.repeat((np.frexp(totals)[1] - 1).astype(np.uint8), lengths)

    is_repeated = levels > 0
    repeated_per_chunk = np.add.reduceat(
        is_repeated, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    frequencies = {
        "chunk": rows["chunk"],
        "bucket": rows["bucket"],
        "keys": _pack_arrays(keys[is_repeated], repeated_per_chunk),
        "levels": _pack_arrays(levels[is_repeated], repeated_per_chunk),
    }
    return pa.table(frequencies).filter(repeated_per_chunk > 0)


def _build_frequency_lookup(frequencies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's repeated bucketed keys, sorted, and their levels, ending in a sentinel."""
    frequencies = frequencies.sort_by("bucket")
    keys, sizes = _unpack_arrays(frequencies["keys"], np.uint32)
    levels, _ = _unpack_arrays(frequencies["levels"], np.uint8)
    bucketed_keys = (
        np.repeat(frequencies["bucket"].to_numpy().astype(np.uint64), sizes)
        << HALF_BITS
        | keys
    )
    return np.append(bucketed_keys, ~np.uint64(0)), np.append(levels, np.uint8(0))


def _to_bucketed_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Encode shingles for counting: the bucket in the high 32 bits and the key in the low 32."""
    return ((shingles >> HALF_BITS) * np.uint64(num_buckets) & ~LOW_HALF_MASK) | (
        shingles & LOW_HALF_MASK
    )


def _pack_arrays(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    bounds = pairwise(lengths_to_offsets(sizes))
    return pa.array([values[start:end].tobytes() for start, end in bounds], pa.binary())


def _unpack_arrays(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return values, pc.binary_length(column).to_numpy() // values.itemsize


def _to_hash_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(arrays).view(np.int64), [len(hashes) for hashes in arrays]
    )
