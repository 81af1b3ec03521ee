"""Connected components by randomized contraction, for graphs too large for a single machine."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from tallybook.llm.batches import splitmix64
from tallybook.sources.scratch import materialize

# Approximate number of edges that a task holds in memory at a time.
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its component's ``root``, given edges with long columns ``a`` and ``b``.

    Each iteration assigns new random priorities to the nodes. Each task runs union-find on its local edges,
    each node is mapped to the lowest-ordered root that any task found for it, and the edges are relabeled.
    This removes a constant fraction of nodes on average, so the iteration count is logarithmic even for long
    chains, and no step collects all edges of a node. The choice of root within a component is arbitrary.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    while (n_edges := edges.count()) or not mappings:
        find_roots = partial(
            _find_local_roots, seed=len(mappings), limit=edges_per_task
        )
        local_roots = edges.coalesce(
            math.ceil(n_edges / edges_per_task) or 1
        ).mapInArrow(find_roots, "node long, root long, priority long")
        mappings.append(
            materialize(
                local_roots.groupBy("node").agg(
                    min_by("root", "priority").alias("root")
                )
            )
        )
        contracted = _remap_nodes(
            _remap_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter(col("a") != col("b"))
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = materialize(_remap_nodes(mapping, "root", roots))
    return roots


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to the union-find array ``roots``, which maps each index to the smallest in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root from ``mapping``, leaving unmapped nodes unchanged."""
    targets = mapping.select(col("node").alias(column), col("root").alias("target"))
    remapped = df.join(targets, column, "left").withColumn(
        column, coalesce("target", column)
    )
    return remapped.select(df.columns)


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    for edges in _buffer_batches(batches, limit):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        hashes = splitmix64(endpoints, seed).view(np.int64)
        priorities, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = union_edges(np.arange(len(first_indices)), *np.split(inverse, 2))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
        )


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= limit:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
