"""Connected components for graphs with long chains and very high-degree nodes.

Each pass contracts the graph. A task merges the nodes connected within its own chunk of edges, and
the remaining edges link the roots that different tasks chose for the same node. Roots are selected
by a newly seeded hash in every pass, so the graph shrinks by a constant factor in expectation,
regardless of its topology (Boegeholz et al., 2020). Every pass is materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    xxhash64,
)

from quorumscope.operators.joins import lookup_join
from quorumscope.operators.projection import explode_variants
from quorumscope.scratch import materialize, materialize_with_metrics

# Approximate limit on the edges a task merges at once, which bounds its memory use.
MAX_EDGES_PER_PARTITION = 2_000_000


def connected_components(
    edges: DataFrame,
    chunk_size: int = MAX_EDGES_PER_PARTITION,
    n_edges: int | None = None,
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the undirected edges ``a`` - ``b``.

    Each component is identified by an arbitrary member node. Self-loops and edges with a null
    endpoint are ignored, so nodes with no other edges are omitted. ``n_edges``, if known, is a size
    hint for the first pass.
    """
    edges = edges.filter(col("a") != col("b")).select("a", "b").distinct()
    contractions = []
    while True:
        roots, metrics = materialize_with_metrics(
            _find_local_roots(edges, len(contractions), chunk_size, n_edges),
            nodes=count("*"),
            edges_left=F.sum(size("roots") - 1),
        )
        contracted = roots.select("node", array_min("roots").alias("component"))
        contractions.append((contracted, metrics["nodes"]))
        n_edges = metrics["edges_left"]
        if not n_edges:
            break
        unresolved = roots.filter(size("roots") > 1)
        edges = unresolved.select(
            array_min("roots").alias("a"), explode("roots").alias("b")
        )
        edges = edges.filter(col("a") != col("b")).distinct()

    components, n_nodes = contractions.pop()
    while contractions:
        merged = components.toDF("component", "merged_into")
        n_merged = n_nodes
        contracted, n_nodes = contractions.pop()
        resolved = lookup_join(contracted, merged, "component", n_merged)
        components = resolved.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
        if not contractions:
            components = materialize(components)
    return components


def _find_local_roots(
    edges: DataFrame, seed: int, chunk_size: int, n_edges: int | None
) -> DataFrame:
    """Return each ``node`` with its distinct ``roots`` across the edge chunks that contain it."""

    def find_roots_by_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield _find_partition_roots(pa.concat_batches(chunk))
                chunk = []
        if chunk:
            yield _find_partition_roots(pa.concat_batches(chunk))

    directed = edges.select(
        explode_variants(
            {"a": col(x), "b": col(y)} for x, y in (("a", "b"), ("b", "a"))
        )
    )
    hashes = {
        f"{endpoint}_draw": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    node_type = edges.schema["a"].dataType.simpleString()
    # Rebalancing co-locates a node's edges, but splits high-degree nodes across tasks.
    # A graph that fits in a single chunk is finished in one pass.
    fits_one_chunk = n_edges is not None and 2 * n_edges <= chunk_size
    partitioned = (
        directed.repartition(1) if fits_one_chunk else directed.hint("rebalance", "a")
    )
    # Sort so that a retried task builds the same chunks and chooses the same roots.
    return (
        partitioned.sortWithinPartitions("a", "b")
        .withColumns(hashes)
        .mapInArrow(find_roots_by_chunk, f"node {node_type}, root {node_type}")
        .groupBy("node")
        .agg(collect_set("root").alias("roots"))
    )


def _find_partition_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-hash node reachable through these edges."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    nodes = endpoints.dictionary
    positions = endpoints.indices.to_numpy()
    hashes = np.empty(len(nodes), dtype=np.int64)
    hashes[positions] = np.concatenate(
        [edges["a_draw"].to_numpy(), edges["b_draw"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    a, b = np.argsort(hash_order)[positions].reshape(2, -1)

    # Nodes are now indexed in hash order.
    root = merge_roots(np.arange(len(nodes)), a, b)
    return pa.record_batch(
        {"node": nodes.take(hash_order), "root": nodes.take(hash_order[root])}
    )


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each node to its smallest connected node, given ``root`` and new edges ``a`` - ``b``."""
    root, a, b = root.copy(), root[a], root[b]
    # Link each root to its smallest neighbour, then apply path compression.
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root
