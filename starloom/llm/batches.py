"""Helpers for running Python UDFs on small Arrow slices to keep task memory bounded."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 20


def slices(batch: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES) -> Iterator:
    """Yield consecutive slices of at most `max_bytes`. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        mid = len(batch) // 2
        yield from slices(batch.slice(0, mid), max_bytes)
        yield from slices(batch.slice(mid), max_bytes)
    elif len(batch):
        yield batch


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column | str, result_type: pa.DataType
) -> Column:
    """Apply `func` to `column` as an Arrow UDF, one slice at a time."""

    @arrow_udf(from_arrow_type(result_type))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch))

    return apply(column)


def map_values(
    func: Callable, column: Column | str, result_type: pa.DataType
) -> Column:
    """Apply `func` to `column` as an Arrow UDF, one Python value at a time."""

    def process_slice(batch: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in batch.to_pylist()], result_type)

    return map_slices(process_slice, column, result_type)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_numpy_arrays(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each list in an Arrow column to a NumPy array. The column must not contain nulls."""
    return [entry.values.to_numpy() for entry in lists]
