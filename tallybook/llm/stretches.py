"""Near-duplicate spans of any length. A long span can match despite an edit that fails its shorter passages."""

from collections.abc import Iterator

import numpy as np

from tallybook.llm.batches import sizes_to_offsets
from tallybook.llm.compact_windows import PassageSearch

# Keeps a similarity that is exactly at the threshold from being rounded below it.
TOLERANCE = 1e-7
# Margin for rounding error accumulated over the runs of many pairs. It can only add comparisons.
SLACK = 0.01


def find_nearest_matches(
    query: np.ndarray,
    source: np.ndarray,
    expected: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return each query shingle's position in ``source`` within ``[low, high)`` nearest to ``expected``, or -1."""
    expected = np.clip(expected, low, high - 1)
    source_pos = expected.copy()
    mismatched = np.flatnonzero(source[expected] != query)
    query = query[mismatched]
    expected = expected[mismatched]
    low = low[mismatched]
    high = high[mismatched]
    # Pack the position into the low bits so that equal hashes sort in text order.
    pos_bits = len(source).bit_length()
    keys = np.sort(
        source >> pos_bits << pos_bits | np.arange(len(source), dtype=np.uint64)
    )
    next_idx = keys.searchsorted(
        query >> pos_bits << pos_bits | expected.view(np.uint64)
    )
    positions = (
        keys.take([next_idx, next_idx - 1], mode="clip") & (1 << pos_bits) - 1
    ).view(np.int64)
    right, left = np.where(
        (source[positions] == query) & (positions >= low) & (positions < high),
        positions,
        -1,
    )
    left_is_nearer = (left >= 0) & (abs(left - expected) < abs(right - expected))
    source_pos[mismatched] = np.where((right < 0) | left_is_nearer, left, right)
    return source_pos


def find_matching_spans(
    query: np.ndarray, source: np.ndarray, shared: np.ndarray, search: PassageSearch
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the longest similar shingle spans as (pair, query start, query end, source start, source end).

    ``shared`` has three sorted rows: the text pair, a position in ``query`` and its match in ``source``. A
    span starts and ends with a shared shingle and is at least one passage long. It cannot cross a full passage
    of unmatched words. Each run of equal shingles is merged with the farthest later run that qualifies.
    """
    threshold = search.min_similarity
    span = search.span
    has_min_overlap = np.bincount(shared[0]) >= threshold * span - TOLERANCE
    pairs, query_pos, source_pos = shared = shared.compress(
        has_min_overlap[shared[0]], axis=1
    )
    if not len(pairs):
        return
    is_continuation = (
        (np.diff(pairs) == 0) & (np.diff(query_pos) == 1) & (np.diff(source_pos) == 1)
    )
    run_starts = np.flatnonzero(np.append(True, ~is_continuation))
    sizes, (pairs, starts, source_starts) = (
        np.diff(run_starts, append=len(query_pos)),
        shared[:, run_starts],
    )
    ends = starts + sizes
    source_ends = source_starts + sizes
    start_scores, end_scores = run_balances(starts, source_starts, sizes, search)
    farthest = find_farthest_runs(
        pairs, starts, ends, (start_scores, end_scores), search
    )
    next_uncovered = 0
    can_start_span = (farthest >= np.arange(len(run_starts))) & (
        ends[farthest] - starts >= span
    )
    for run in np.flatnonzero(can_start_span).tolist():
        if farthest[run] < next_uncovered:
            continue
        start = starts[run]
        source_start = source_starts[run]
        end_runs = slice(max(run, next_uncovered), farthest[run] + 1)
        is_long = (ends[end_runs] >= start + span) & (
            source_ends[end_runs] >= source_start + span
        )
        for last in (
            end_runs.start
            + np.flatnonzero(is_long & (end_scores[end_runs] >= start_scores[run]))[
                ::-1
            ]
        ):
            query_span = query[start : ends[last]]
            source_span = source[source_start : source_ends[last]]
            if last == run or _jaccard_similarity(query_span, source_span) >= threshold:
                yield pairs[run], start, ends[last], source_start, source_ends[last]
                next_uncovered = last + 1
                break


def run_balances(
    starts: np.ndarray,
    source_starts: np.ndarray,
    sizes: np.ndarray,
    search: PassageSearch,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute start and end scores per run. A similar span's end score is at least its start score."""
    ends = starts + sizes
    source_ends = source_starts + sizes
    threshold = search.min_similarity
    # An edit changes the shingles that overlap it. Chance matches of these elsewhere do not indicate copying.
    n_spurious = np.maximum(search.shingle_words - 1 - (starts[1:] - ends[:-1]), 0)
    is_short = np.minimum(sizes[1:], sizes[:-1]) < 2 * search.shingle_words
    n_shared = np.cumsum(sizes - np.append(0, n_spurious * is_short))
    # shared / (query + source - shared) >= threshold separates into one term per endpoint.
    end_scores = (
        (1 + threshold) * n_shared - threshold * (ends + source_ends) + TOLERANCE
    )
    start_scores = (1 + threshold) * (n_shared - sizes) - threshold * (
        starts + source_starts
    )
    return start_scores, end_scores


def find_farthest_runs(
    pairs: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    scores: tuple[np.ndarray, np.ndarray],
    search: PassageSearch,
) -> np.ndarray:
    """For each run, return the last run in its text pair that may end its span, or an earlier run if none."""
    start_scores, end_scores = scores
    # Offset the scores so that each new pair, or segment after a full unmatched passage, is below all before it.
    has_gap = starts[1:] - ends[:-1] + 1 - search.shingle_words >= search.min_words
    offsets = sizes_to_offsets(has_gap | (np.diff(pairs) != 0)) * (np.ptp(scores) + 1)
    suffix_max = np.maximum.accumulate((end_scores - offsets)[::-1])
    return len(starts) - 1 - suffix_max.searchsorted(start_scores - offsets - SLACK)


def _jaccard_similarity(a: np.ndarray, b: np.ndarray) -> float:
    sorted_arrays = (np.sort(shingles) for shingles in (a, b, np.concatenate([a, b])))
    n_a, n_b, n_union = (
        1 + np.count_nonzero(values[1:] != values[:-1]) for values in sorted_arrays
    )
    return (n_a + n_b - n_union) / n_union
