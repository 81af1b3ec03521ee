"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node stores
the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates
three leaves, each in logarithmic time. Merging stops when the rank at the root is ``NO_RANK``.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallybook.llm.batches import sizes_to_offsets, concat_ranges

NO_RANK = 1 << 30
PAD_TOKEN = -1
# Pieces up to this length are common, so their merges are vectorized, with one tree per array row.
MAX_VECTORIZED_WIDTH = 64
VECTORIZED_BATCH_SYMBOLS = 1 << 17


@dataclass(frozen=True)
class Merges:
    """A BPE merge table: packed token pairs in ascending order, their ranks, and each rank's merged token."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]]) -> "Merges":
        """Build the table from (left, right, result) token ids in rank order."""
        left, right, results = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = np.append((left << 32) | right, np.iinfo(np.int64).max)
        order = np.argsort(pairs)
        return cls(pairs[order], order, results)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = (left << 32) | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.ranks[indices], NO_RANK)


def merge_pieces(
    symbols: np.ndarray, sizes: np.ndarray, merges: Merges
) -> pa.ListArray:
    """Return the merged tokens of each piece. ``symbols`` holds the pieces' concatenated byte tokens."""
    symbols = symbols.astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    widths = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    for width in np.unique(
        widths[(widths > 1) & (widths <= MAX_VECTORIZED_WIDTH)]
    ).tolist():
        piece_ids = np.flatnonzero(widths == width)
        for batch in np.array_split(
            piece_ids, len(piece_ids) * width // VECTORIZED_BATCH_SYMBOLS + 1
        ):
            positions = concat_ranges(offsets[batch], sizes[batch])
            token_mask = np.arange(width + 1) < sizes[batch, None]
            padded = np.full(token_mask.shape, PAD_TOKEN)
            padded[token_mask] = symbols[positions]
            symbols[positions] = _merge_vectorized(padded, merges)[token_mask]
    for piece_id in np.flatnonzero(widths > MAX_VECTORIZED_WIDTH):
        piece_slice = slice(offsets[piece_id], offsets[piece_id + 1])
        symbols[piece_slice] = _merge_single_piece(
            symbols[piece_slice], int(widths[piece_id]), merges
        )
    is_token = symbols != PAD_TOKEN
    return pa.ListArray.from_arrays(
        sizes_to_offsets(is_token)[offsets], symbols[is_token].astype(np.int32)
    )


def _build_trees(padded: np.ndarray, merges: Merges) -> np.ndarray:
    """Build one segment tree per row, with the root at 1 and node ``n``'s children at ``2n`` and ``2n + 1``."""
    width = padded.shape[1] - 1
    levels = [merges.ranks_of(padded[:, :-1], padded[:, 1:]) * width + np.arange(width)]
    while levels[-1].shape[1] > 1:
        levels.append(np.minimum(levels[-1][:, 0::2], levels[-1][:, 1::2]))
    return np.hstack([levels[-1], *reversed(levels)])


def _merge_vectorized(padded: np.ndarray, merges: Merges) -> np.ndarray:
    """Merge all rows in place, one merge per row per step. Each row must end in at least one ``PAD_TOKEN``."""
    width = padded.shape[1] - 1
    trees = _build_trees(padded, merges).ravel()
    next_pos = np.tile(np.arange(1, width + 2), (len(padded), 1))
    prev_pos = next_pos - 2

    def update_leaves(
        rows: np.ndarray, leaves: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        offsets = rows * 2 * width
        nodes = leaves + width
        values = ranks * width + leaves
        for _ in range(width.bit_length() - 1):
            trees[offsets + nodes] = values
            values = np.minimum(values, trees[offsets + (nodes ^ 1)])
            nodes = nodes >> 1
        trees[offsets + 1] = values

    rows = np.arange(len(padded))
    while len(rows := rows[trees[rows * 2 * width + 1] < NO_RANK * width]):
        ranks, left = np.divmod(trees[rows * 2 * width + 1], width)
        right = next_pos[rows, left]
        before = prev_pos[rows, left]
        merged = merges.results[ranks]
        after = next_pos[rows, right]
        padded[rows, left], padded[rows, right] = merged, PAD_TOKEN
        next_pos[rows, left], prev_pos[rows, after] = after, left
        update_leaves(rows, right, NO_RANK)
        update_leaves(rows, left, merges.ranks_of(merged, padded[rows, after]))
        has_prev = before >= 0
        update_leaves(
            rows[has_prev],
            before[has_prev],
            merges.ranks_of(padded[rows, before], merged)[has_prev],
        )
    return padded


def _merge_single_piece(piece: np.ndarray, width: int, merges: Merges) -> list[int]:
    """Merge one long piece with scalar operations, as per-step NumPy overhead would outweigh any speedup."""
    padded = np.pad(piece, (0, width + 1 - len(piece)), constant_values=PAD_TOKEN)
    symbols = padded.tolist()
    tree = _build_trees(padded[None, :], merges)[0].tolist()
    next_pos = list(range(1, width + 2))
    prev_pos = list(range(-1, width))
    pairs, ranks, results = map(
        memoryview, (merges.pairs, merges.ranks, merges.results)
    )

    def update_leaf(leaf: int) -> None:
        pair_key = (symbols[leaf] << 32) | symbols[next_pos[leaf]]
        index = bisect_left(pairs, pair_key)
        node = leaf + width
        value = (ranks[index] if pairs[index] == pair_key else NO_RANK) * width + leaf
        while node and tree[node] != value:
            tree[node] = value
            value = min(value, tree[node ^ 1])
            node = node >> 1

    while tree[1] < NO_RANK * width:
        rank, left = divmod(tree[1], width)
        right = next_pos[left]
        symbols[left], symbols[right] = results[rank], PAD_TOKEN
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for leaf in (right, left, max(prev_pos[left], 0)):
            update_leaf(leaf)
    return symbols[: len(piece)]
