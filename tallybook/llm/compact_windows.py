"""Generate compact windows, which group the passages of a text by their shared MinHash.

Hash the text's shingles and build their Cartesian tree, in which each node is the minimum hash in its
subtree's range. Every passage that lies within that range and contains the node has that hash as its
MinHash, so a single row, a compact window, represents them all. Subtrees shorter than a passage are
pruned, leaving about two windows per passage length. See Peng, Wang and Deng, "Near-Duplicate Sequence
Search at Scale for Large Language Model Memorization Evaluation" (SIGMOD 2023).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import shiftright

from tallybook.llm.batches import (
    Words,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    sequence_hashes,
    sliding_extreme,
    slice_texts_by_size,
)
from tallybook.llm.occurrences import build_occurrence_batch

# Windows dominate shuffle size, so their three positions are bit-packed into ``extent``: the position of the
# minimum, then the offsets back from it to the first and last passage starts, each using this many bits.
REACH_BITS = 12


@dataclass(frozen=True)
class PassageSearch:
    """Parameters for near-duplicate passage matching and the fast first-pass search.

    Two passages of at least ``min_words`` match if their shingle sets have a Jaccard similarity of at least
    ``min_similarity``. The first pass finds those that share ``shared_hashes`` of ``n_hashes`` MinHashes.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    n_hashes: int = 4
    shared_hashes: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words < self.min_words < 1 << REACH_BITS:
            raise ValueError(
                f"a passage must be longer than a shingle and under {1 << REACH_BITS} words"
            )
        if not 1 <= self.shared_hashes <= self.n_hashes:
            raise ValueError("shared_hashes must be from 1 to n_hashes")

    @property
    def span(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1


def compact_windows(
    batches: Iterator[pa.RecordBatch], search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    """Yield the windows of each (``key``, ``text``) row as occurrence records with a signature and extent.

    Passages already seen earlier in the same text need no window, so repetitive text produces few.
    """
    for batch in batches:
        for chunk in slice_texts_by_size(batch["text"]):
            yield from _generate_windows(batch[chunk], search)


def unpack_positions(extent: Column) -> tuple[Column, Column, Column]:
    """Unpack ``extent`` into the word positions of the window's minimum and its first and last passage starts."""
    min_position = shiftright(extent, 2 * REACH_BITS)
    mask = (1 << REACH_BITS) - 1
    first_offset = shiftright(extent, REACH_BITS).bitwiseAND(mask)
    last_offset = extent.bitwiseAND(mask)
    return min_position, min_position - first_offset, min_position - last_offset


def cartesian_nodes(
    values: np.ndarray, lefts: np.ndarray, rights: np.ndarray, span: int
) -> np.ndarray:
    """Build a Cartesian tree for each range ``[left, right)``, pruning subtrees of fewer than ``span`` values.

    Returns an array with three rows: each node's subtree start, position and subtree end.
    All trees are built together, level by level. Tied minima are processed in one step, each as the right
    child of the previous one, so repeated values do not add levels.
    """
    nodes = [np.empty((3, 0), np.int64)]
    candidates = _find_candidate_roots(values, span)
    lows = candidates.searchsorted(lefts)
    highs = candidates.searchsorted(rights)
    while len(active := np.flatnonzero(rights - lefts >= span)):
        lefts = lefts[active]
        rights = rights[active]
        lows = lows[active]
        highs = highs[active]
        sizes = highs - lows
        indices = concat_ranges(lows, sizes)
        subtree_ids = np.repeat(np.arange(len(active)), sizes)
        level_values = values[candidates[indices]]
        minima = np.flatnonzero(
            level_values
            == np.minimum.reduceat(level_values, sizes_to_offsets(sizes)[:-1])[
                subtree_ids
            ]
        )
        indices = indices[minima]
        subtree_ids = subtree_ids[minima]
        roots = candidates[indices]
        bounds = sizes_to_offsets(np.bincount(subtree_ids))
        starts = np.append(0, roots[:-1] + 1)
        child_lows = np.append(0, indices[:-1] + 1)
        starts[bounds[:-1]], child_lows[bounds[:-1]], last = lefts, lows, bounds[1:] - 1
        nodes.append(np.stack([starts, roots, rights[subtree_ids]]))
        lefts = np.append(starts, roots[last] + 1)
        rights = np.append(roots, rights)
        lows = np.append(child_lows, indices[last] + 1)
        highs = np.append(indices, highs)
    return np.hstack(nodes)


def _find_candidate_roots(values: np.ndarray, span: int) -> np.ndarray:
    """Return the positions that are the minimum of any ``span`` consecutive values, using only the top 16 bits."""
    if len(values) < span:
        return np.empty(0, np.int64)
    high_bits = (values >> 48).astype(np.int16)
    minima = np.pad(sliding_extreme(np.minimum, high_bits, span), span - 1, "edge")
    return np.flatnonzero(sliding_extreme(np.maximum, minima, span) == high_bits)


def _generate_windows(
    docs: pa.RecordBatch, search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    words = Words.of(docs["text"].fill_null(b"").to_pylist())
    shingles = sequence_hashes(words.codes, search.shingle_words)
    shingle_ranges = words.bounds[:-1], words.bounds[1:] - search.shingle_words + 1
    repeat_starts = np.flatnonzero(words.starts_repeat(search.min_words))
    for seed in range(search.n_hashes):
        hashes = splitmix64(shingles, seed).view(np.int64)
        left, root, right = cartesian_nodes(hashes, *shingle_ranges, search.span)
        first = np.maximum(left, root - search.span + 1)
        last = np.minimum(root, right - search.span)
        has_new_passage = (
            repeat_starts.searchsorted(last, "right")
            - repeat_starts.searchsorted(first)
            <= last - first
        )
        has_new_passage &= first <= last
        root = root[has_new_passage]
        first = first[has_new_passage]
        last = last[has_new_passage]
        doc_indices = words.owners[root]
        packed_offsets = ((root - first) << REACH_BITS) | (root - last)
        extent = ((root - words.bounds[doc_indices]) << 2 * REACH_BITS) | packed_offsets
        yield build_occurrence_batch(
            docs["key"].take(doc_indices),
            hashes[root],
            extent,
            open=np.ones(len(root), bool),
        )
