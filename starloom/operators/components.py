"""Connected components by iterative graph contraction."""

from itertools import count
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from starloom.operators.lookup import lookup
from starloom.storage.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` of each `node`, given distinct `edges` with string columns a and b.

    Each component is labelled with an arbitrary one of its nodes. `edges` is read several times,
    so pass a materialized DataFrame.

    Each iteration partitions the edges evenly, contracts the nodes connected within a partition,
    and remaps the edges to the contracted nodes. Partitioning by edge rather than by node avoids
    skew from high-degree nodes. Each iteration contracts a roughly constant fraction of the nodes,
    even on a path graph, so the iteration count is logarithmic in the graph size. Iteration stops
    when no edges remain.
    """
    node_mappings = []
    for iteration in count():
        num_partitions = ceil(edges.count() / edges_per_task)
        node_mapping = materialize(
            _contract_within_partitions(edges, max(num_partitions, 1), iteration),
            "merged-nodes",
        )
        node_mappings.append(node_mapping)
        if num_partitions <= 1:
            break
        edges = materialize(_remap_edges(edges, node_mapping), "links")

    components = node_mappings.pop()
    while node_mappings:
        final_labels = components.toDF("component", "later")
        joined = lookup(
            node_mappings.pop(), final_labels, ["component"], spread=["node"]
        )
        relabelled = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
        components = materialize(relabelled, "components")
    return components


def _contract_within_partitions(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Map each node to the node with the lowest seeded hash reachable within any one partition."""

    def find_local_roots(batches):
        partition_batches = list(batches)
        if not partition_batches:
            return
        endpoints = pa.concat_arrays(
            [batch[side] for side in "ab" for batch in partition_batches]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        node_ids = nodes.to_numpy(zero_copy_only=False)
        hashes = pd.util.hash_array(
            node_ids, hash_key=f"{seed:016d}", categorize=False
        ).view("int64")
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[endpoints.indices.to_numpy()].reshape(2, -1)
        root = np.arange(len(nodes))
        while (a != b).any():
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
        root_indices = hash_order[root]
        yield pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "reached": nodes.take(root_indices),
                "draw": hashes[root_indices],
            }
        )

    # Range partitioning co-locates a node's edges, and nodes with similar IDs are often connected.
    partitioned = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    local_roots = partitioned.mapInArrow(
        find_local_roots, "node string, reached string, draw bigint"
    )
    if num_partitions == 1:
        return local_roots.select("node", col("reached").alias("component"))
    min_hash_root = F.min(struct("draw", "reached"))["reached"]
    return local_roots.groupBy("node").agg(min_hash_root.alias("component"))


def _remap_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Remap edges to the contracted nodes, dropping self-loops and duplicates."""
    a_mapped = lookup(
        edges, node_mapping.toDF("a", "new_a"), ["a"], spread=["b"], how="inner"
    )
    both_mapped = lookup(
        a_mapped,
        node_mapping.toDF("b", "new_b"),
        ["b"],
        spread=["a"],
        how="inner",
        sized_by=edges,
    )
    endpoints = [
        least("new_a", "new_b").alias("a"),
        greatest("new_a", "new_b").alias("b"),
    ]
    return both_mapped.where("new_a != new_b").select(*endpoints).distinct()
