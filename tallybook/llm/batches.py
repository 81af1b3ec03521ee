"""Array helpers for operators that process Arrow batches on executors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use dozens of bytes per byte of text, so batches are processed in chunks of this size.
PART_BYTES = 1 << 20


def slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is under ``limit``."""
    chunk_ids = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def slice_texts_by_size(texts: pa.Array, limit: int = PART_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts), limit)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[0::2], transitions[1::2]


def pack_binary(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the items between consecutive ``bounds`` into binary values, which Spark copies without conversion."""
    offsets = pa.array(bounds * items.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(items.view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack_binary(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``pack_binary`` output into a flat array of items and the item count of each value."""
    items = np.frombuffer(b"".join(values.to_pylist()), dtype)
    return items, pc.binary_length(values).to_numpy() // items.itemsize


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded permutation of the 64-bit integers, using the SplitMix64 generator's constants."""
    mixed = values.astype(np.uint64)
    mixed += (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def sequence_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of ``length`` codes by repeatedly doubling the window width."""
    hashes, width = splitmix64(codes), 1
    while width < length:
        step = min(width, length - width)
        hashes = splitmix64(hashes[:-step], width) + hashes[step:]
        width = width + step
    return hashes


def sliding_extreme(ufunc: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """Compute the ``np.minimum`` or ``np.maximum`` over each sliding window of ``length`` values."""
    for step in doubling_steps(length):
        values = ufunc(values[:-step], values[step:])
    return values


def doubling_steps(length: int) -> list[int]:
    """Return the offset between a window's two halves at each step as it doubles from 1 to ``length``."""
    return [
        min(1 << level, length - (1 << level))
        for level in range((length - 1).bit_length())
    ]


@dataclass(frozen=True)
class Words:
    """The words of a batch of UTF-8 texts, split on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. The word indices of text
    ``t`` are ``bounds[t]:bounds[t + 1]``. ``codes`` holds each word's hash after ASCII lowercasing.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        joined = b"\n".join(texts)
        data = np.frombuffer(joined, np.uint8)
        starts, ends = runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
        codes = _hash_words(joined.lower(), starts, ends)
        bounds = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(
            data,
            starts,
            ends,
            codes,
            bounds,
            np.repeat(np.arange(len(texts)), np.diff(bounds)),
        )

    @classmethod
    def of_codes(cls, codes: np.ndarray, counts: np.ndarray) -> "Words":
        """Build an instance from word hashes only, leaving ``data``, ``starts`` and ``ends`` empty."""
        empty = np.empty(0, np.uint8)
        return cls(
            empty,
            empty,
            empty,
            codes,
            sizes_to_offsets(counts),
            np.repeat(np.arange(len(counts)), counts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def mean_per_text(self, values: np.ndarray) -> np.ndarray:
        """Average the per-word ``values`` for each text, returning 0 for texts with no words."""
        return np.bincount(self.owners, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def hashes_at(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each of ``positions``, which must be ascending."""
        sizes = np.minimum(np.diff(positions, append=len(self.codes)), length)
        return sequence_hashes(self.codes[concat_ranges(positions, sizes)], length)[
            sizes_to_offsets(sizes)[:-1]
        ]

    def first_occurrences(self, length: int) -> np.ndarray:
        """For the ``length``-word n-gram starting at each word, return its first position in the same text."""
        first_positions = np.arange(len(self.codes))
        # Prefilter with short, coarse hashes, which sort quickly. Only the few candidate repeats get a full hash.
        coarse = self.codes + np.repeat(
            splitmix64(np.arange(len(self.counts))).astype(np.uint32), self.counts
        )
        for level, step in enumerate(doubling_steps(length)):
            coarse = coarse[:-step] * np.uint32(0x9E3779B3 + 8 * level) + coarse[step:]
        sorted_hashes = np.sort(coarse)
        may_repeat = np.zeros(1 << 20, bool)
        may_repeat[sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]] >> 12] = (
            True
        )
        positions = np.flatnonzero(may_repeat.take(coarse >> 12))
        positions = positions[
            positions + length <= self.bounds[self.owners[positions] + 1]
        ]
        keys = self.hashes_at(positions, length) + self.owners[positions].view(
            np.uint64
        )
        _, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        first_positions[positions] = positions[first_indices[inverse]]
        return first_positions

    def starts_repeat(self, length: int) -> np.ndarray:
        """Flag each word that starts a ``length``-word n-gram seen earlier in the same text."""
        first_positions = self.first_occurrences(length)
        return first_positions < np.arange(len(first_positions))


def _hash_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 32-bit hash of each word. Most fit in two 64-bit integers and take a vectorized path."""
    uint64_view = np.ndarray(len(text) + 9, "<u8", text + bytes(16), strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    sizes = ends - starts
    head, tail = (
        uint64_view[starts + offset] & masks[np.clip(sizes - offset, 0, 8)]
        for offset in (0, 8)
    )
    long_indices = np.flatnonzero(sizes > 16)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    tail[long_indices] = [
        xxhash.xxh64_intdigest(text[start:end]) for start, end in spans
    ]
    return splitmix64(splitmix64(splitmix64(sizes) + head) + tail).astype(np.uint32)
