"""Candidate pruning for comparing a text with many earlier sources, few of which can change the result.

Vectorised operations over a block of sources give an upper bound on the passages that each can match.
A source is fully compared only while that bound covers a word not yet removed from the text, or not yet
marked as repeated in the source. The words removed and counted are the same as in an exhaustive comparison.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallybook.llm import passages
from tallybook.llm.batches import (
    Words,
    sizes_to_offsets,
    concat_ranges,
    sequence_hashes,
    unpack_binary,
)
from tallybook.llm.compact_windows import PassageSearch
from tallybook.llm.stretches import TOLERANCE, find_farthest_runs, run_balances

# Approximate number of cells in the alignment matrix. Determines how many sources are screened per block.
CELLS = 1 << 17
# Matrix sentinel for a shingle missing from a source. Not adjacent to a valid position, so never part of a run.
ABSENT = -2
# Hash prefix length. A source shingle is indexed only if a query text has a shingle with the same prefix.
WANTED_BITS = 22


class Candidates(NamedTuple):
    """Candidate passage runs in comparison order. ``shift`` maps into the concatenated words of all sources."""

    holder: np.ndarray
    first: np.ndarray
    last: np.ndarray
    shift: np.ndarray


class PositionIndex:
    """Inverted index sorted by hash and position. A key is the hash's offset (``origins``) plus a position."""

    def __init__(self, hashes: np.ndarray, places: np.ndarray, n_positions: int):
        self.hashes, self.ids = np.unique(hashes, return_inverse=True)
        self.stride = n_positions + 1
        self.keys = np.sort(self.ids * self.stride + places)

    def origins(self, hashes: np.ndarray) -> np.ndarray:
        ids = self.hashes.searchsorted(hashes)
        return (
            np.where(
                self.hashes.take(ids, mode="clip") == hashes, ids, len(self.hashes)
            )
            * self.stride
        )


class TextBatch:
    """Texts sorted by key. ``worth`` flags the passages that would cover a new word if marked as matched."""

    def __init__(self, docs: pa.Table, search: PassageSearch):
        keys = docs["key"].to_pylist()
        sort_keys = [
            (key["doc_id"] is None, key["doc_id"] or 0, key["digest"]) for key in keys
        ]
        docs = docs.take(sorted(range(len(sort_keys)), key=sort_keys.__getitem__))
        self.keys, packed_codes, marks, self.shared = (
            docs[name].combine_chunks() for name in ("key", "codes", "marks", "shared")
        )
        self.ranks = sorted(sort_keys)
        self.search = search
        codes, counts = unpack_binary(packed_codes, passages.CODE_DTYPE)
        self.words = Words.of_codes(codes, counts)
        self.shingles = sequence_hashes(codes, search.shingle_words)
        self._equal = self.words.first_occurrences(search.min_words)
        doc_indices, first, last = passages.fields(marks, "first", "last")
        offsets = self.words.bounds[doc_indices]
        self._marked = passages.range_mask(
            self.words, offsets + first, offsets + last + 1
        )
        self.worth = np.zeros(len(codes), bool)
        self._weigh(0, len(codes))

    def mark(self, text: int, first: np.ndarray, last: np.ndarray) -> None:
        start, end = self.words.bounds[text : text + 2]
        self._marked[concat_ranges(start + first, last - first + 1)] = True
        self._weigh(start, end)

    def _weigh(self, start: int, end: int) -> None:
        length = self.search.min_words
        first_seen = self._equal[start:end] - start
        n_new = sizes_to_offsets(
            ~passages.coverage_mask(
                first_seen, np.flatnonzero(self._marked[start:end]), length
            )
        )
        adds_coverage = np.zeros(end - start, bool)
        adds_coverage[first_seen[np.flatnonzero(n_new[length:] > n_new[:-length])]] = (
            True
        )
        self.worth[start:end] = adds_coverage[first_seen]


class SourceIndex(TextBatch):
    """Earlier texts with an ``index`` of the ``query_shingles`` and ``postings`` for probe lookups."""

    def __init__(
        self, docs: pa.Table, query_shingles: np.ndarray, search: PassageSearch
    ):
        super().__init__(docs, search)
        words, n_words = self.words, len(self.words.codes)
        doc_indices, hashes, word_pos = passages.fields(self.shared, "hash", "word")
        self.postings = PositionIndex(
            hashes, words.bounds[doc_indices] + word_pos, n_words
        )
        positions = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - search.shingle_words + 1, 0)
        )
        # Always index the first shingle so that the index is never empty.
        prefix_mask = np.zeros(1 << WANTED_BITS, bool)
        prefix_mask[
            np.append(query_shingles, self.shingles[positions[0]]) >> 64 - WANTED_BITS
        ] = True
        positions = positions[prefix_mask[self.shingles[positions] >> 64 - WANTED_BITS]]
        self.index = PositionIndex(self.shingles[positions], positions, n_words)
        self.ids = np.full(n_words, len(self.index.hashes))
        self.ids[positions] = self.index.ids
        ids, positions = np.divmod(self.index.keys, self.index.stride)
        is_first = np.append(
            True, (np.diff(ids) != 0) | (np.diff(words.owners[positions]) != 0)
        )
        self.first_keys = self.index.keys[is_first]
        self.comes_again = np.zeros(n_words, bool)
        self.comes_again[positions[:-1]] = ~is_first[1:]

    def nearest(
        self,
        origins: np.ndarray,
        expected: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        """Return each shingle's position in ``[start, end)`` nearest to ``expected``, or ``ABSENT``."""
        keys = self.index.keys
        low, middle, high = (
            keys.searchsorted(origins + pos) for pos in (start, expected, end)
        )
        next_idx = np.clip(middle, low, high - 1)
        right, left = (
            keys.take(idx, mode="clip") - origins
            for idx in (next_idx, np.maximum(next_idx - 1, low))
        )
        nearest_pos = np.where(
            abs(right - expected) <= abs(left - expected), right, left
        )
        return np.where(high > low, nearest_pos, ABSENT)


class PassageMatcher:
    """Matches one query text from ``texts`` against the ``sources`` that contain its probe shingles."""

    def __init__(self, texts: TextBatch, text: int, sources: SourceIndex):
        self.texts = texts
        self.text = text
        self.holders = sources
        self.search = texts.search
        start, end = texts.words.bounds[text : text + 2]
        span = self.search.span
        self.worth = texts.worth[start:end]
        self.shingles = texts.shingles[start : end - self.search.shingle_words + 1]
        self.origins = sources.index.origins(self.shingles)
        self.lacks = np.ones(len(sources.index.hashes) + 1, bool)
        self.lacks[self.origins // sources.index.stride] = False
        self.is_first = np.zeros(len(self.shingles), bool)
        self.is_first[np.unique(self.shingles, return_index=True)[1]] = True
        probes = texts.shared[text : text + 1]
        _, hashes, self.first, self.last = passages.fields(
            probes, "hash", "first", "word"
        )
        self.probes = sources.postings.origins(hashes)
        self.most_missing = (1 - self.search.min_similarity) * span + TOLERANCE
        # Minimum number of shingles a source must share with the text to match any passage around each probe.
        n_distinct = sizes_to_offsets(self.is_first)
        n_distinct = np.pad(n_distinct[span:] - n_distinct[:-span], (0, span), "edge")
        self.least_shared = (
            sliding_window_view(n_distinct, span)[self.first].min(axis=1)
            - self.most_missing
        )

    def findings(self, n_earlier: int) -> Iterator[np.ndarray]:
        """Yield six-row match arrays: text, source, first and last passage in the text, then in the source."""
        block_size = max(
            CELLS // (self.last.max() - self.first.min() + 3 * self.search.min_words), 1
        )
        for block_start in range(0, n_earlier, block_size):
            start, end = self.holders.words.bounds[
                [block_start, min(block_start + block_size, n_earlier)]
            ]
            yield from self._search(start, end)

    def _search(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield matches from the block of sources whose words lie in ``[start, end)``."""
        word_to_source = self.holders.words.owners
        length = self.search.min_words
        probe, hit_pos = _positions_in_range(
            self.holders.postings.keys, self.probes, start, end
        )
        if not len(probe):
            return
        low = max(self.first[probe].min() - length, 0)
        high = self.last[probe].max() + 2 * length
        query_pos, source_pos = _positions_in_range(
            self.holders.first_keys, self.origins[low:high], start, end
        )
        hit_source = word_to_source[hit_pos]
        shingle_source = word_to_source[source_pos]
        n_shared = np.bincount(shingle_source, minlength=len(self.holders.ranks))
        rows = np.unique(hit_source[n_shared[hit_source] >= self.least_shared[probe]])
        if not len(rows):
            return
        runs = np.stack(
            [
                hit_source,
                self.first[probe],
                self.last[probe],
                hit_pos - self.last[probe],
            ]
        )
        runs = runs[:, np.isin(hit_source, rows)]
        runs = Candidates(*runs[:, np.lexsort(runs[::-1])])

        shape = word_to_source[end - 1] - word_to_source[start] + 1, len(
            self.origins[low:high]
        )
        alignment = np.full(shape, ABSENT, np.int32)
        alignment[shingle_source - word_to_source[start], query_pos] = source_pos
        n_skipped = max(runs.first.min() - length - low, 0)
        alignment = alignment[
            rows - word_to_source[start], n_skipped : runs.last.max() + 2 * length - low
        ]
        low += n_skipped
        alignment = self._align(alignment, low, rows, runs)
        n_uncovered = sizes_to_offsets(self.holders.worth[start:end])
        bounds = self._stretches(alignment, low), self._passages(
            alignment, low, rows, runs
        )
        first, last, source_first, source_last = np.hstack(bounds)
        adds_source_coverage = (
            n_uncovered[source_last + 1 - start] > n_uncovered[source_first - start]
        )
        bound_source = word_to_source[source_first]

        required_sources = np.unique(bound_source[adds_source_coverage])
        yield from (
            self._compare(source_idx, runs) for source_idx in required_sources.tolist()
        )
        remaining = np.flatnonzero(~np.isin(bound_source, required_sources))
        while len(remaining):
            n_uncovered = sizes_to_offsets(self.worth)
            gains = n_uncovered[last[remaining] + 1] - n_uncovered[first[remaining]]
            source_idx = int(bound_source[remaining[gains.argmax()]])
            if gains.any():
                yield self._compare(source_idx, runs)
            remaining = remaining[(gains > 0) & (bound_source[remaining] != source_idx)]

    def _align(
        self, alignment: np.ndarray, low: int, rows: np.ndarray, runs: Candidates
    ) -> np.ndarray:
        """Replace each shingle's first position in each source with the one a full comparison would use."""
        length = self.search.min_words
        overlap = self.search.shingle_words - 1
        sources = self.holders
        bounds = self.holders.words.bounds
        first_runs = runs.holder.searchsorted(rows)
        positions = low + np.arange(alignment.shape[1])
        start = np.maximum(
            np.minimum.reduceat(runs.first + runs.shift, first_runs) - length,
            bounds[rows],
        )
        end = np.minimum(
            np.maximum.reduceat(runs.last + runs.shift, first_runs) + 2 * length,
            bounds[rows + 1],
        )
        repeated_cells = np.flatnonzero(
            sources.comes_again.take(alignment) & (alignment >= 0)
        )
        row, column = np.divmod(repeated_cells, len(positions))
        stride = len(self.shingles)
        query_pos = positions[column]
        run = (runs.holder * stride + runs.first).searchsorted(
            rows[row] * stride + query_pos, "right"
        ) - 1
        expected = query_pos + runs.shift[np.maximum(run, first_runs[row])]
        alignment[row, column] = sources.nearest(
            self.origins[query_pos], expected, start[row], end[row] - overlap
        )
        query_start = runs.first[first_runs] - length
        query_end = np.maximum.reduceat(runs.last, first_runs) + 2 * length
        for values, lower, upper in (
            (positions, query_start, query_end),
            (alignment, start, end),
        ):
            alignment[
                (values < lower[:, None]) | (values >= upper[:, None] - overlap)
            ] = ABSENT
        return alignment

    def _stretches(self, alignment: np.ndarray, low: int) -> np.ndarray:
        """Return the first and last passage, in the text and source, of the longest span each run may start."""
        search = self.search
        cells = np.pad(alignment, ((0, 0), (1, 1)), constant_values=ABSENT).ravel()
        breaks = np.diff(cells) != 1
        is_shared = cells >= 0
        run_starts = np.flatnonzero(breaks & is_shared[1:])
        run_ends = np.flatnonzero(breaks & is_shared[:-1])
        if not len(run_starts):
            return np.empty((4, 0), np.int64)
        row, column = np.divmod(run_starts, alignment.shape[1] + 2)
        starts = low + column
        source_starts = cells[run_starts + 1]
        sizes = run_ends - run_starts
        ends = starts + sizes
        scores = run_balances(starts, source_starts, sizes, search)
        farthest = find_farthest_runs(row, starts, ends, scores, search)
        last = ends[farthest] - search.span
        source_last = (
            np.maximum.accumulate(source_starts + sizes)[farthest] - search.span
        )
        bounds = np.stack([starts, last, source_starts, source_last])
        is_long = (last >= starts) & (source_last >= source_starts)
        return bounds[:, is_long & (farthest >= np.arange(len(run_starts)))]

    def _passages(
        self, alignment: np.ndarray, low: int, rows: np.ndarray, runs: Candidates
    ) -> np.ndarray:
        """Return bounds, as in ``_stretches``, for single-passage matches that add coverage on either side."""
        sources = self.holders
        span = self.search.span
        length = self.search.min_words
        width = alignment.shape[1]
        bounds = sources.words.bounds
        is_absent = alignment < 0
        n_missing = sizes_to_offsets(
            (is_absent & self.is_first[low : low + width]).ravel()
        )
        candidate_cells = np.flatnonzero(
            n_missing[span:] - n_missing[:-span] <= int(self.most_missing)
        )

        first = np.maximum(runs.first, bounds[runs.holder] - runs.shift)
        end = np.minimum(len(self.worth), bounds[runs.holder + 1] - runs.shift)
        last = np.minimum(runs.last, end - length)
        is_continuation = (np.diff(runs.holder) == 0) & (np.diff(runs.shift) == 0)
        first[1:] = np.maximum(first[1:], (last[:-1] + 1) * is_continuation)
        cell_offsets = rows.searchsorted(runs.holder) * width - low
        range_starts = candidate_cells.searchsorted(cell_offsets + first)
        sizes = np.maximum(
            candidate_cells.searchsorted(cell_offsets + last, "right") - range_starts, 0
        )
        cell = candidate_cells[concat_ranges(range_starts, sizes)]
        query_pos = cell - np.repeat(cell_offsets, sizes)
        source_pos = query_pos + np.repeat(runs.shift, sizes)
        uncovered = np.flatnonzero(self.worth[query_pos] | sources.worth[source_pos])
        cell = cell[uncovered]
        query_pos = query_pos[uncovered]
        source_pos = source_pos[uncovered]
        for edge in (0, span - 1):
            shares_edge = ~(
                is_absent.ravel()[cell + edge]
                & self.lacks[sources.ids[source_pos + edge]]
            )
            cell = cell[shares_edge]
            query_pos = query_pos[shares_edge]
            source_pos = source_pos[shares_edge]
        is_match = passages.passages_match(
            self.shingles, sources.shingles, query_pos, source_pos, self.search
        )
        return np.stack([query_pos, query_pos, source_pos, source_pos])[:, is_match]

    def _compare(self, source_idx: int, runs: Candidates) -> np.ndarray:
        texts, length = self.texts, self.search.min_words
        source_start, source_end = self.holders.words.bounds[
            source_idx : source_idx + 2
        ]
        run_slice = slice(*runs.holder.searchsorted([source_idx, source_idx + 1]))
        first = runs.first[run_slice]
        last = runs.last[run_slice]
        shift = runs.shift[run_slice] - source_start
        start = max((first + shift).min() - length, 0)
        end = (last + shift).max() + 2 * length
        codes = self.holders.words.codes[source_start:source_end][start:end]
        source = passages.Sources(
            codes,
            np.array([0, len(codes)]),
            np.array([start]),
            np.zeros_like(first),
            first,
            last,
            shift,
        )
        matches = passages.find_source_matches(
            texts.words, texts.shingles, source, np.array([self.text]), self.search
        )
        matches[0] = source_idx
        matches[1:3] -= texts.words.bounds[self.text]
        texts.mark(self.text, *matches[1:3])
        self.holders.mark(source_idx, *matches[3:])
        return np.vstack([np.full(matches.shape[1], self.text), matches])


def find_tile_matches(tile: pa.Table, search: PassageSearch) -> pa.Table:
    """Match the query texts in ``tile`` (where ``asks`` is true) against earlier texts among the other rows."""
    sides = tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"]))
    if not all(map(len, sides)):
        return passages.FINDING_SCHEMA.empty_table()
    texts = TextBatch(sides[0], search)
    sources = SourceIndex(sides[1], texts.shingles, search)
    matches = [np.empty((6, 0), np.int64)]
    for text_idx, rank in enumerate(texts.ranks):
        matches.extend(
            PassageMatcher(texts, text_idx, sources).findings(
                bisect_left(sources.ranks, rank)
            )
        )
    text_idx, source_idx, *positions = np.hstack(matches)
    keys = texts.keys.take(text_idx).cast(passages.KEY_TYPE)
    source_keys = sources.keys.take(source_idx).cast(passages.KEY_TYPE)
    return pa.table([keys, source_keys, *positions], schema=passages.FINDING_SCHEMA)


def _positions_in_range(
    keys: np.ndarray, origins: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index into ``origins`` and the position of every hash occurrence in ``[start, end)``."""
    low = keys.searchsorted(origins + start)
    sizes = keys.searchsorted(origins + end) - low
    return np.repeat(np.arange(len(origins)), sizes), keys[
        concat_ranges(low, sizes)
    ] - np.repeat(origins, sizes)
