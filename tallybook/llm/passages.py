"""Per-document steps of substring deduplication: comparing passages and removing duplicates."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallybook.llm.batches import (
    Words,
    sizes_to_offsets,
    pack_binary,
    slice_by_size,
    concat_ranges,
    runs,
    sequence_hashes,
    slice_texts_by_size,
    unpack_binary,
)
from tallybook.llm.compact_windows import PassageSearch
from tallybook.llm.stretches import find_matching_spans, find_nearest_matches

# Batch size for comparing passages that are not exact matches.
COMPARE_STEP = 4096
# Source documents are processed in chunks of this many words.
SOURCE_WORDS = 1 << 16

KEY_TYPE = pa.struct([("doc_id", pa.int64()), ("digest", pa.int64())])
CODE_DTYPE = np.dtype(np.uint32)
CODES_SCHEMA = pa.schema([("key", KEY_TYPE), ("codes", pa.binary())])
FINDING_SCHEMA = pa.schema(
    [("key", KEY_TYPE), ("source", KEY_TYPE)]
    + [(name, pa.int64()) for name in ("first", "last", "source_first", "source_last")]
)
REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("text", pa.binary()),
        ("n_repeated_words", pa.int64()),
        ("n_removed_words", pa.int64()),
        (
            "removed_spans",
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        ),
    ]
)


class Sources(NamedTuple):
    """Source document excerpts, concatenated in ``codes``, and their candidate runs.

    ``skipped`` holds the word offset at which each excerpt starts in its document.
    """

    codes: np.ndarray
    bounds: np.ndarray
    skipped: np.ndarray
    of_run: np.ndarray
    first: np.ndarray
    last: np.ndarray
    shift: np.ndarray

    @classmethod
    def of(cls, candidates: pa.Array) -> "Sources":
        codes, counts = unpack_binary(candidates.field("codes"), CODE_DTYPE)
        return cls(
            codes,
            sizes_to_offsets(counts),
            candidates.field("start").to_numpy(),
            *fields(candidates.field("runs"), "first", "last", "shift"),
        )


def word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize ``text`` and yield each document's ``key`` and packed word ``codes``."""
    for docs, words in tokenize_batches(batches):
        yield pa.record_batch(
            {"key": docs["key"], "codes": pack_binary(words.codes, words.bounds)}
        )


def verify(
    batches: Iterator[pa.RecordBatch], search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    """Verify each document's ``candidates`` against the words of their source documents.

    Each output row is a run of matching passages, identified by the word offsets at which its ``first`` and
    ``last`` passages start, in both the document and the ``source``.
    """
    for docs, words in tokenize_batches(batches):
        shingles = sequence_hashes(words.codes, search.shingle_words)
        candidates = docs["candidates"].flatten()
        doc_idx = pc.list_parent_indices(docs["candidates"]).to_numpy()
        for chunk in slice_by_size(
            pc.binary_length(candidates.field("codes")),
            SOURCE_WORDS * CODE_DTYPE.itemsize,
        ):
            matches = find_source_matches(
                words, shingles, Sources.of(candidates[chunk]), doc_idx[chunk], search
            )
            src_idx, first, last, *src_range = matches
            keys = docs["key"].take(doc_idx[chunk][src_idx])
            sources = candidates[chunk].field("source").take(src_idx)
            doc_start = words.bounds[doc_idx[chunk][src_idx]]
            columns = [
                keys.cast(KEY_TYPE),
                sources.cast(KEY_TYPE),
                first - doc_start,
                last - doc_start,
                *src_range,
            ]
            yield pa.record_batch(columns, schema=FINDING_SCHEMA)


def cut(texts: pa.Array, marks: pa.Array, min_words: int) -> Iterator[pa.Array]:
    """Remove the passages marked ``is_copy`` from each text. Null texts produce null results."""
    for chunk in slice_texts_by_size(texts):
        chunk_texts, chunk_marks = texts[chunk].to_pylist(), marks[chunk].flatten()
        words = Words.of([text or b"" for text in chunk_texts])
        first_seen = words.first_occurrences(min_words)
        first, last, is_copy = (
            np.array(chunk_marks.field(name)) for name in ("first", "last", "is_copy")
        )
        starts, sizes = (
            words.bounds[pc.list_parent_indices(marks[chunk])] + first,
            last - first + 1,
        )
        repeated, removed = (
            coverage_mask(first_seen, concat_ranges(starts, n), min_words)
            for n in (sizes, sizes * is_copy)
        )
        n_repeated, n_removed = (
            np.diff(sizes_to_offsets(mask)[words.bounds])
            for mask in (repeated, removed)
        )
        results, offset = [], 0
        for row, text in enumerate(chunk_texts):
            word_slice = slice(*words.bounds[row : row + 2])
            cleaned_text = text
            spans = []
            if n_removed[row]:
                byte_bounds = (
                    words.starts[word_slice] - offset,
                    words.ends[word_slice] - offset,
                )
                cleaned_text, spans = _remove_words(
                    text, *byte_bounds, removed[word_slice]
                )
            results.append(
                None
                if text is None
                else (cleaned_text, n_repeated[row], n_removed[row], spans)
            )
            offset += len(text or b"") + 1
        yield pa.array(results, REMOVAL_RESULT_TYPE)


def flag_matching_passages(
    doc_codes: np.ndarray,
    src_codes: np.ndarray,
    starts: np.ndarray,
    search: PassageSearch,
) -> np.ndarray:
    """Return a mask of the ``starts`` at which passages match in two equal-length arrays of word codes.

    Passages must meet the similarity threshold and be anchored at both ends: the first shingle of one must
    occur in the other, and likewise the last. Otherwise a match would extend a few words past the duplicate
    text on either side.
    """
    a, b = (
        sequence_hashes(codes, search.shingle_words) for codes in (doc_codes, src_codes)
    )
    matches = np.zeros(len(doc_codes), bool)
    n_mismatches = sizes_to_offsets(a != b)
    matches[starts] = n_mismatches[starts + search.span] == n_mismatches[starts]
    inexact_starts = starts[~matches[starts]]
    matches[inexact_starts] = passages_match(
        a, b, inexact_starts, inexact_starts, search
    )
    return matches


def passages_match(
    shingles_a: np.ndarray,
    shingles_b: np.ndarray,
    starts_a: np.ndarray,
    starts_b: np.ndarray,
    search: PassageSearch,
) -> np.ndarray:
    """Return whether the passages match at each pair of start positions in two shingle arrays."""
    matches = np.zeros(len(starts_a), bool)
    span = search.span
    for offset in range(0, len(starts_a), COMPARE_STEP):
        pos_a = starts_a[offset : offset + COMPARE_STEP]
        pos_b = starts_b[offset : offset + COMPARE_STEP]
        # Consecutive passages overlap, so gather their shared shingles only once.
        run_starts = np.flatnonzero(
            np.append(True, (np.diff(pos_a) != 1) | (np.diff(pos_b) != 1))
        )
        sizes = np.diff(run_starts, append=len(pos_a))
        a, b = (
            shingles_a[concat_ranges(pos_a[run_starts], sizes + span - 1)],
            shingles_b[concat_ranges(pos_b[run_starts], sizes + span - 1)],
        )
        positions = concat_ranges(sizes_to_offsets(sizes + span - 1)[:-1], sizes)
        union = _sliding_distinct_count(np.column_stack([a, b]).ravel(), 2 * span)[
            2 * positions
        ]
        intersection = (
            _sliding_distinct_count(a, span) + _sliding_distinct_count(b, span)
        )[positions] - union
        is_match = intersection / union >= search.min_similarity
        for end in (0, span - 1):
            to_check = np.flatnonzero(
                is_match & (a[positions + end] != b[positions + end])
            )
            windows_a, windows_b = (
                sliding_window_view(shingles, span)[positions[to_check]]
                for shingles in (a, b)
            )
            is_match[to_check] = (
                (windows_a[:, [end]] == windows_b) | (windows_b[:, [end]] == windows_a)
            ).any(axis=1)
        matches[offset : offset + COMPARE_STEP] = is_match
    return matches


def find_source_matches(
    words: Words,
    shingles: np.ndarray,
    sources: Sources,
    doc_idx: np.ndarray,
    search: PassageSearch,
) -> np.ndarray:
    """Find runs of matching passages between documents and their candidate sources.

    Returns one column per match, with five rows: the source index, the first and last passage starts in
    ``words``, and the first and last passage starts in the source.
    """
    min_words, span = search.min_words, search.span
    codes, bounds, excerpt_starts, run_src, first, last, shift = sources
    src_offsets = bounds[:-1] - excerpt_starts
    # From here on, positions index into all of ``words``, and adding a shift maps them into ``codes``.
    doc_start = words.bounds[doc_idx[run_src]]
    first = first + doc_start
    last = last + doc_start
    shift = shift - doc_start + src_offsets[run_src]
    last = np.minimum(last, words.bounds[doc_idx[run_src] + 1] - min_words)

    starts = np.maximum(first, bounds[run_src] - shift)
    sizes = np.minimum(last, bounds[run_src + 1] - min_words - shift) - starts + 1
    run_idx, begins, ends = _find_matching_runs(
        words.codes, codes, starts, sizes, shift, search
    )
    run_matches = np.stack(
        [
            run_src[run_idx],
            begins,
            ends - 1,
            begins + shift[run_idx],
            ends - 1 + shift[run_idx],
        ]
    )

    # For each shingle near a source's runs, estimate its source position from the shift of the preceding run.
    run_bounds = np.searchsorted(run_src, np.arange(len(doc_idx) + 1))
    first_runs = run_bounds[:-1]
    overlap = search.shingle_words - 1
    low = np.maximum(first[first_runs] - min_words, words.bounds[doc_idx])
    high = (
        np.minimum(
            np.maximum.reduceat(last, first_runs) + 2 * min_words,
            words.bounds[doc_idx + 1],
        )
        - overlap
    )
    shift_start = first.copy()
    shift_end = np.roll(first, -1)
    shift_start[first_runs], shift_end[run_bounds[1:] - 1] = low, high
    pairs = np.repeat(np.arange(len(doc_idx)), high - low)
    doc_pos = concat_ranges(low, high - low)
    src_shingles = sequence_hashes(codes, search.shingle_words)
    expected = doc_pos + np.repeat(shift, shift_end - shift_start)
    src_pos = find_nearest_matches(
        shingles[doc_pos],
        src_shingles,
        expected,
        bounds[pairs],
        bounds[pairs + 1] - overlap,
    )
    shingle_matches = np.stack([pairs, doc_pos, src_pos]).compress(src_pos >= 0, axis=1)
    matching_spans = find_matching_spans(
        shingles, src_shingles, shingle_matches, search
    )
    span_matches = [
        (src_idx, a, a_end - span, b, b_end - span)
        for src_idx, a, a_end, b, b_end in matching_spans
    ]
    matches = np.unique(
        np.hstack([run_matches, np.array(span_matches, np.int64).reshape(-1, 5).T]),
        axis=1,
    )
    matches[3:] -= src_offsets[matches[0]]
    return np.ascontiguousarray(matches)


def fields(lists: pa.Array, *names: str) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent list indices, followed by one array per named field."""
    items = lists.flatten()
    return [
        pc.list_parent_indices(lists).to_numpy(),
        *(np.array(items.field(name)) for name in names),
    ]


def range_mask(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any of the half-open ranges from ``starts`` to ``ends``."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    sizes = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(words.codes)
    )
    return np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)


def coverage_mask(
    first_occurrences: np.ndarray, starts: np.ndarray, min_words: int
) -> np.ndarray:
    """Return a mask of the words covered by the passages at ``starts`` or identical ones in the same text."""
    marked = np.zeros(len(first_occurrences), bool)
    marked[first_occurrences[starts]] = True
    prefix_sums = sizes_to_offsets(
        np.pad(marked[first_occurrences], (min_words - 1, 0))
    )
    return prefix_sums[min_words:] > prefix_sums[:-min_words]


def _find_matching_runs(
    doc_codes: np.ndarray,
    src_codes: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    shifts: np.ndarray,
    search: PassageSearch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the run index, start and exclusive end of each matching segment of the candidate passage runs."""
    order = np.flatnonzero(sizes > 0)
    order = order[np.lexsort((starts[order], shifts[order]))]
    starts = starts[order]
    sizes = sizes[order]
    shifts = shifts[order]
    # Runs with the same shift often overlap, so gather their words and compare their passages only once.
    start_keys = shifts * (len(doc_codes) + 1) + starts
    end_keys = np.maximum.accumulate(start_keys + sizes + search.min_words - 1)
    n_overlap = np.maximum(np.append(start_keys[:1], end_keys[:-1]) - start_keys, 0)
    n_new = end_keys - start_keys - n_overlap
    doc_pos = concat_ranges(starts + n_overlap, n_new)
    offsets = sizes_to_offsets(n_new)[:-1] - n_overlap
    is_candidate = np.zeros(len(doc_pos), bool)
    is_candidate[concat_ranges(offsets, sizes)] = True
    src_pos = doc_pos + np.repeat(shifts, n_new)
    begins, ends = runs(
        flag_matching_passages(
            doc_codes[doc_pos], src_codes[src_pos], np.flatnonzero(is_candidate), search
        )
    )
    first_segment = ends.searchsorted(offsets, "right")
    n_segments = begins.searchsorted(offsets + sizes) - first_segment
    run_idx = np.repeat(np.arange(len(order)), n_segments)
    segment = concat_ranges(first_segment, n_segments)
    begins = np.maximum(begins[segment], offsets[run_idx])
    ends = np.minimum(ends[segment], (offsets + sizes)[run_idx])
    return order[run_idx], doc_pos[begins], doc_pos[ends - 1] + 1


def _remove_words(
    text: bytes, starts: np.ndarray, ends: np.ndarray, remove_mask: np.ndarray
) -> tuple[bytes, list]:
    """Return the text without the masked words and the whitespace after them, plus their code point spans."""
    first_words, end_words = runs(remove_mask)
    drop_starts = starts[first_words]
    drop_ends = np.append(starts, len(text))[end_words]
    cleaned_text = b"".join(
        text[start:end]
        for start, end in zip([0, *drop_ends], [*drop_starts, len(text)])
    )
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    spans = np.column_stack([drop_starts, ends[end_words - 1]])
    return cleaned_text, list(
        map(tuple, (spans - np.searchsorted(continuation_bytes, spans)).tolist())
    )


def _sliding_distinct_count(hashes: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct hashes in the window of size ``width`` starting at each position.

    Each hash's low bits are replaced with its position, so duplicates sort next to each other and the
    difference between their keys is their distance in the text.
    """
    bits = (len(hashes) + width).bit_length()
    keys = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    duplicates = np.flatnonzero(np.diff(keys) < width)
    positions = (keys & (1 << bits) - 1).view(np.int64)
    bounds = (
        np.maximum(positions[duplicates + 1] - width + 1, 0),
        positions[duplicates] + 1,
    )
    start_counts, end_counts = (
        np.bincount(bound, minlength=len(hashes)) for bound in bounds
    )
    return width - np.cumsum(start_counts - end_counts)


def tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for chunk in slice_texts_by_size(batch["text"]):
            yield batch[chunk], Words.of(
                batch["text"][chunk].cast(pa.binary()).fill_null(b"").to_pylist()
            )
