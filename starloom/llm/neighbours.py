"""Approximate nearest neighbour search by cosine similarity, using binary quantisation.

Each vector is normalised, centred on the centroid, randomly rotated and encoded as one sign bit per
dimension, plus three correction factors. These give an unbiased estimate of the cosine similarity
to any query and a bound on its error. Only vectors whose upper bound reaches the current top-k
scores are rescored exactly (Gao and Long, "RaBitQ", SIGMOD 2024).

The index is partitioned into shards and the queries into blocks, both of bounded size. Each task
searches one shard for one block and emits at most k rows per query, even with many similar vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.batches import map_slices
from starloom.llm.columns import uniform_draw

# Low-dimensional vectors are projected up to this size, as the error scales with 1 / sqrt(bits).
MIN_CODE_BITS = 256

# Error bound in standard deviations. At worst, about 1 in 1,000 true neighbours is missed.
CONFIDENCE = 3.0

# Top candidates per requested neighbour that are scored exactly to set the pruning threshold.
INITIAL_CANDIDATES = 8

CENTROID_SAMPLE_SIZE = 2048
VALUES_PER_BLOCK = 1 << 21
ESTIMATES_PER_STEP = 1 << 22

CODE_TYPE = pa.struct(
    {
        "bits": pa.binary(),
        "scale": pa.float32(),
        "offset": pa.float32(),
        "error": pa.float32(),
    }
)
NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Allows for float32 rounding error in the estimates.
ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors of a fixed dimension as binary codes. `rotation` has orthonormal rows."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, seed: int) -> "Quantiser":
        num_bits = max(MIN_CODE_BITS, 64 * ceil(len(centroid) / 64))
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, len(centroid)))
        )
        return cls(centroid, basis.T)

    def encode(self, vectors: np.ndarray) -> pa.StructArray:
        residuals = _l2_normalize(vectors) - self.centre
        rotated = residuals @ self.rotation
        num_bits = rotated.shape[1]
        norms = np.linalg.norm(residuals, axis=1)
        # Cosine between each residual and its sign vector. A vector at the centroid has no error.
        alignment = np.abs(rotated).sum(axis=1) / sqrt(num_bits)
        alignment = np.divide(
            alignment, norms, out=np.ones_like(alignment), where=norms > 0
        ).clip(max=1)
        corrections = [
            norms / (alignment * sqrt(num_bits)),
            residuals @ self.centre,
            norms * np.sqrt((1 - alignment**2) / (num_bits - 1)) / alignment,
        ]
        packed = pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary())
        columns = [
            packed,
            *(correction.astype(np.float32) for correction in corrections),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(CODE_TYPE))

    def estimate(
        self, queries: np.ndarray, codes: pa.StructArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated cosine similarity to every code, with standard errors."""
        scale, offset, error = [
            codes.field(name).to_numpy() for name in CODE_TYPE.names[1:]
        ]
        packed = np.frombuffer(b"".join(codes.field("bits").to_pylist()), np.uint8)
        signs = np.float32([-1, 1])[np.unpackbits(packed).reshape(len(codes), -1)]
        batch_size = max(ESTIMATES_PER_STEP // len(codes), 1)
        for start in range(0, len(queries), batch_size):
            unit_queries = _l2_normalize(queries[start : start + batch_size])
            residuals = unit_queries - self.centre
            products = (residuals @ self.rotation).astype(np.float32) @ signs.T
            norms = np.linalg.norm(residuals, axis=1)
            query_offsets = unit_queries @ self.centre
            for product, norm, query_offset in zip(
                products, norms.tolist(), query_offsets.tolist()
            ):
                yield product * scale + offset + query_offset, norm * error


@dataclass(frozen=True)
class VectorIndex:
    """Quantised vector index. Only vectors of the same dimension are compared.

    `rows` has columns vec_id, embedding, dims and code.
    """

    rows: DataFrame
    quantisers: dict[int, Quantiser]
    values: int

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_size: int = CENTROID_SAMPLE_SIZE, seed: int = 0
    ) -> "VectorIndex":
        """Index (vec_id, embedding) rows, estimating centroids from at most `sample_size` of them.

        Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null
        or non-finite component. Other columns are ignored.
        """
        valid_df = _filter_valid_vectors(vectors, "vec_id")
        counts_by_dims = dict(valid_df.groupBy("dims").count().collect())
        sampled_df = valid_df.where(
            uniform_draw("vec_id") * sum(counts_by_dims.values()) <= sample_size
        )
        sample = sampled_df.orderBy(uniform_draw("vec_id")).limit(sample_size).toArrow()
        quantisers = {}
        for dims in counts_by_dims:
            matrix = _to_scaled_matrix(
                sample["embedding"].filter(sample["dims"].to_numpy() == dims), dims
            )
            quantisers[dims] = Quantiser.around(
                _l2_normalize(matrix).sum(axis=0) / max(len(matrix), 1), seed
            )

        def encode(embeddings: pa.Array) -> pa.Array:
            row_dims = embeddings.value_lengths().to_numpy()
            codes_by_dims = [
                quantisers[dims].encode(
                    _to_scaled_matrix(embeddings.filter(row_dims == dims), dims)
                )
                for dims in np.unique(row_dims).tolist()
            ]
            return pa.concat_arrays(codes_by_dims).take(
                np.argsort(np.argsort(row_dims, kind="stable"))
            )

        encoded_df = valid_df.withColumn(
            "code", map_slices(encode, "embedding", CODE_TYPE)
        )
        return cls(
            encoded_df,
            quantisers,
            sum(dims * count for dims, count in counts_by_dims.items()),
        )

    def search(
        self, queries: DataFrame, k: int = 5, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Return the approximate top `k` neighbours of each (query_id, embedding) row.

        The result has query_id, `rank` (from 1), vec_id and `score`, the exact cosine similarity in
        double precision. The query's own id is excluded, and ties go to the smaller vec_id. A query
        with fewer than `k` candidates returns them all, and an invalid query (see `build`) returns
        no rows. Repeated ids are deduplicated, keeping the highest score.
        """
        quantisers = self.quantisers

        def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not block.num_rows or not shard.num_rows:
                return NEIGHBOURS_SCHEMA.empty_table()
            return _search_shard(
                quantisers[shard["dims"][0].as_py()], block, shard, k, confidence
            )

        valid_df = _filter_valid_vectors(queries, "query_id")
        num_blocks = max(
            ceil((valid_df.agg(F.sum("dims")).first()[0] or 0) / VALUES_PER_BLOCK), 1
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            ceil(self.values / VALUES_PER_BLOCK), ceil(parallelism / num_blocks)
        )
        group_keys = ["dims", "block", "shard"]
        query_groups = _partition_and_replicate(
            valid_df, "query_id", ("block", num_blocks), ("shard", num_shards)
        ).groupBy(*group_keys)
        index_groups = _partition_and_replicate(
            self.rows, "vec_id", ("shard", num_shards), ("block", num_blocks)
        ).groupBy(*group_keys)
        candidates_df = query_groups.cogroup(index_groups).applyInArrow(
            search_cogroup, from_arrow_schema(NEIGHBOURS_SCHEMA)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        pair_groups = candidates_df.repartition("query_id").groupBy(
            "query_id", "vec_id"
        )
        deduplicated_df = pair_groups.agg(F.max("score").alias("score"))
        ranked_df = deduplicated_df.withColumn("rank", row_number().over(rank_window))
        return ranked_df.where(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _search_shard(
    quantiser: Quantiser, block: pa.Table, shard: pa.Table, k: int, confidence: float
) -> pa.Table:
    dims = len(quantiser.centre)
    queries = _to_scaled_matrix(block["embedding"], dims)
    vectors = _to_scaled_matrix(shard["embedding"], dims)
    vec_ids = shard["vec_id"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    query_ids = block["query_id"].to_numpy()

    def get_exact_top_k(
        query: np.ndarray, query_id: int, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = indices[vec_ids[indices] != query_id]
        # Row-wise sums give identical vectors identical scores; a matrix product may not.
        scores = (vectors[indices] * query).sum(axis=1) / (
            norms[indices] * sqrt((query**2).sum())
        )
        order = np.lexsort((vec_ids[indices], -scores))
        order = order[
            np.sort(np.unique(vec_ids[indices][order], return_index=True)[1])[:k]
        ]
        return vec_ids[indices][order], scores[order]

    results = []
    num_initial = min(INITIAL_CANDIDATES * k, len(vec_ids))
    estimates = quantiser.estimate(queries, shard["code"].combine_chunks())
    for query, query_id, (cosines, errors) in zip(queries, query_ids, estimates):
        initial_indices = np.argpartition(cosines, -num_initial)[-num_initial:]
        _, scores = get_exact_top_k(query, query_id, initial_indices)
        threshold = scores[-1] - ROUNDING_TOLERANCE if len(scores) == k else -np.inf
        candidate_mask = cosines + confidence * errors >= threshold
        candidate_mask[initial_indices] = True
        results.append(get_exact_top_k(query, query_id, np.flatnonzero(candidate_mask)))
    neighbour_ids, scores = zip(*results)
    repeated_query_ids = np.repeat(query_ids, [len(ids) for ids in neighbour_ids])
    return pa.table(
        [repeated_query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)],
        NEIGHBOURS_SCHEMA,
    )


def _partition_and_replicate(
    rows: DataFrame,
    key: str,
    partition_spec: tuple[str, int],
    replica_spec: tuple[str, int],
) -> DataFrame:
    """Assign each row a partition by hashing `key`, and replicate it for the cogroup.

    Each spec is (column name, partition count). Rows are copied once per partition of the other
    side, given by `replica_spec`.
    """
    (partition_col, num_partitions), (replica_col, num_replicas) = (
        partition_spec,
        replica_spec,
    )
    partition_id = pmod(xxhash64(key), lit(num_partitions)).cast("int")
    replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
    return rows.select(
        "*", partition_id.alias(partition_col), replica_id.alias(replica_col)
    )


def _filter_valid_vectors(vectors: DataFrame, key: str) -> DataFrame:
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    df = vectors.selectExpr(
        f"bigint({key}) AS {key}", "embedding", "size(embedding) AS dims"
    )
    return df.where(
        f"{key} IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, scaling each row by a power of two.

    Scaling preserves cosine similarity and prevents overflow when squaring.
    """
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64).reshape(-1, dims)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
