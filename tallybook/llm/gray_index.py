"""An exact Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share many bits. Each node of a tree over that order stores
the bits common to all fingerprints in its subtree, as the masks ``ones`` and ``zeros``. A node pair whose
common bits already differ in too many positions is pruned along with its subtrees. See Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (EDBT 2015).

Fingerprints within distance ``d`` match exactly on at least one of ``d + 1`` bit blocks. So there is one tree
per block, sorted with that block first, in which any difference within the block also prunes the pair.

The sorted fingerprints are split into fixed-size pages, regardless of skew. Spark traverses the levels
above the pages with joins, and a task traverses the levels within each page pair.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bitwise_not,
    call_function,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
)

from tallybook.llm.components import union_edges
from tallybook.sources.scratch import materialize

PAGE_SIZE = 2048
# A node has 2**UPPER_FANOUT_BITS children above the pages, and PAGE_FANOUT within a page.
UPPER_FANOUT_BITS = 4
PAGE_FANOUT = 4
# Maximum number of node pairs that a task expands at a time.
FRONTIER_LIMIT = 1 << 15

Tree = list[tuple[np.ndarray, np.ndarray]]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between values of the long column ``bits``.

    The edges form the same connected components as all pairs within ``max_distance`` bits. Each page pair
    emits only a spanning forest of its matches, so a dense cluster is never enumerated pair by pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    pages = materialize(
        _build_pages(fingerprints.select("bits").distinct(), max_distance, page_size)
    )
    pairs = _find_candidate_page_pairs(pages, max_distance)
    for side in "ab":
        members = pages.select(
            "block", col("page").alias(side), col("members").alias(f"members_{side}")
        )
        pairs = pairs.join(members, ["block", side])
    return pairs.mapInArrow(
        partial(_generate_page_edges, max_distance=max_distance), "a long, b long"
    )


def _build_pages(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Collect Gray-ordered ``members`` per ``block`` and ``page``. Page numbers are increasing but may have gaps."""
    block_width = 64 // (max_distance + 1)
    bits = col("bits")
    leading_mask = shiftleft(lit(-1).cast("long"), 64 - block_width)
    rotations = [
        struct(
            shiftrightunsigned(leading_mask, offset).alias("block"),
            shiftleft(bits, offset)
            .bitwiseOR(shiftrightunsigned(bits, 64 - offset))
            .alias("rank"),
        )
        for offset in range(0, (max_distance + 1) * block_width, block_width)
    ]
    ranked_df = fingerprints.select("bits", inline(array(*rotations)))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked_df = ranked_df.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    sorted_df = materialize(
        ranked_df.repartitionByRange("block", "rank")
        .sortWithinPartitions("block", "rank")
        .withColumn("part", spark_partition_id().cast("long"))
        .withColumn("place", monotonically_increasing_id() - shiftleft("part", 33))
    )
    pages_per_partition = (
        sorted_df.agg(F.max("place")).first()[0] or 0
    ) // page_size + 1
    page_id = col("part") * pages_per_partition + floor(col("place") / page_size)
    return sorted_df.groupBy("block", page_id.alias("page")).agg(
        sort_array(collect_list(struct("place", "bits")))["bits"].alias("members"),
        bit_and(bits).alias("ones"),
        bit_and(bitwise_not(bits)).alias("zeros"),
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the page pairs ``a`` <= ``b`` of each ``block`` that are not pruned at any tree level."""
    height = math.ceil(
        (pages.agg(F.max("page")).first()[0] or 0).bit_length() / UPPER_FANOUT_BITS
    )
    ancestor = call_function(
        "shiftright", col("page"), col("level") * UPPER_FANOUT_BITS
    )
    nodes = materialize(
        pages.withColumn("level", explode(sequence(lit(0), lit(height))))
        .groupBy("block", "level", ancestor.alias("node"))
        .agg(bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros"))
    )
    pairs = nodes.filter(col("level") == height).selectExpr(
        "block", "node AS a", "node AS b"
    )
    for level in reversed(range(height)):
        for side in "ab":
            children = nodes.filter(col("level") == level).select(
                "block",
                shiftright("node", UPPER_FANOUT_BITS).alias(side),
                struct("node", "ones", "zeros").alias(f"child_{side}"),
            )
            pairs = pairs.join(children, ["block", side])
        a, b = col("child_a"), col("child_b")
        pairs = pairs.filter(
            (a["node"] <= b["node"]) & _is_candidate_pair(a, b, max_distance)
        )
        pairs = pairs.select("block", a["node"].alias("a"), b["node"].alias("b"))
    return pairs


def _is_candidate_pair(a: Column, b: Column, max_distance: int) -> Column:
    diff_bits = (
        a["ones"].bitwiseAND(b["zeros"]).bitwiseOR(a["zeros"].bitwiseAND(b["ones"]))
    )
    return (diff_bits.bitwiseAND(col("block")) == 0) & (
        bit_count(diff_bits) <= max_distance
    )


def _generate_page_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_same_page = batch["a"].to_numpy() == batch["b"].to_numpy()
        for row, block_mask in enumerate(batch["block"].to_numpy().view(np.uint64)):
            page_a, page_b = (
                batch[f"members_{side}"][row].values.to_numpy() for side in "ab"
            )
            members = page_a if is_same_page[row] else np.concatenate([page_a, page_b])
            roots = np.arange(len(members))
            indices = np.arange(len(members))
            for indices_a, indices_b in _find_near_fingerprints(
                page_a, page_b, block_mask, max_distance
            ):
                roots = union_edges(
                    roots, indices_a, indices_b + len(members) - len(page_b)
                )
            if (has_parent := roots != indices).any():
                yield pa.record_batch(
                    {"a": members[roots[has_parent]], "b": members[has_parent]}
                )


def _find_near_fingerprints(
    page_a: np.ndarray, page_b: np.ndarray, block_mask: np.uint64, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fingerprint pairs that match on ``block_mask`` and are within ``max_distance``."""
    page_size = max(len(page_a), len(page_b))
    tree_a = _build_page_tree(page_a, page_size)
    tree_b = _build_page_tree(page_b, page_size)
    offsets_a, offsets_b = np.divmod(np.arange(PAGE_FANOUT**2), PAGE_FANOUT)
    stack = [(len(tree_a) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        (ones_a, zeros_a), (ones_b, zeros_b) = tree_a[level], tree_b[level]
        in_bounds = (i < len(ones_a)) & (j < len(ones_b))
        i, j = i[in_bounds], j[in_bounds]
        diff_bits = (ones_a[i] & zeros_b[j]) | (zeros_a[i] & ones_b[j])
        is_candidate = (diff_bits & block_mask == 0) & (
            np.bitwise_count(diff_bits) <= max_distance
        )
        i, j = i[is_candidate], j[is_candidate]
        if level == 0:
            yield i, j
            continue
        for start in range(0, len(i), FRONTIER_LIMIT):
            chunk = slice(start, start + FRONTIER_LIMIT)
            children_a = i[chunk, None] * PAGE_FANOUT + offsets_a
            children_b = j[chunk, None] * PAGE_FANOUT + offsets_b
            stack.append((level - 1, children_a.ravel(), children_b.ravel()))


def _build_page_tree(members: np.ndarray, page_size: int) -> Tree:
    """Build each node's masks of common ones and zeros, from leaves to root, for a page of ``page_size``."""
    levels = [(members.view(np.uint64), ~members.view(np.uint64))]
    while PAGE_FANOUT ** (len(levels) - 1) < page_size:
        ones, zeros = levels[-1]
        starts = np.arange(0, len(ones), PAGE_FANOUT)
        levels.append(
            (
                np.bitwise_and.reduceat(ones, starts),
                np.bitwise_and.reduceat(zeros, starts),
            )
        )
    return levels
