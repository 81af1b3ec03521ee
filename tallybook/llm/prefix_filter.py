"""Prefix filtering: find every earlier text that may contain a near-duplicate of a passage.

This avoids pairing all texts that share a phrase. Similar passages share a long run of identical words, and
therefore that run's seed (its minimizer, the n-gram with the smallest hash). Only the words around shared
seeds are indexed. Of a passage's previously seen shingles, enough of the rarest are probed that a text with
none of them cannot reach the similarity threshold. A common phrase surrounded by new words needs no lookup.

A short tandem repeat adds no new shingles after its first period, so only that period is indexed. Passages
that contain a tandem repeat are also indexed whole, as they may start anywhere within it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, pmod, struct, xxhash64

from tallybook.llm.batches import (
    Words,
    doubling_steps,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    runs,
    sequence_hashes,
    sliding_extreme,
    unpack_binary,
)
from tallybook.llm.compact_windows import PassageSearch
from tallybook.llm.occurrences import OCCURRENCE_SCHEMA, Buckets, build_occurrence_batch
from tallybook.llm.passages import fields, tokenize_batches, range_mask
from tallybook.llm.stretches import TOLERANCE
from tallybook.sources.scratch import materialize

SEED_SCHEMA = pa.schema(
    [*OCCURRENCE_SCHEMA, ("start", pa.int32()), ("end", pa.int32())]
)
# ``rank`` numbers the indexed shingles (-1 for a whole passage). ``before`` and ``after`` count skipped shingles.
POSTING_SCHEMA = pa.schema(
    [*OCCURRENCE_SCHEMA, *((name, pa.int32()) for name in ("rank", "before", "after"))]
)
PROBE_SCHEMA = "hash long, doc_id long, digest long, word long, first long"
SEED_CONTEXT_DTYPE = np.dtype([("start", "i4"), ("end", "i4"), ("open", bool)])
SEEN_DTYPE = np.dtype(
    [
        ("word", "i4"),
        ("rank", "i4"),
        ("before", "i4"),
        ("after", "i4"),
        ("hash", "i8"),
        ("holders", "i8"),
    ]
)
# Approximate number of previously seen shingles per batch of texts during probe selection.
SEEN_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class ShingleIndex:
    """Inverted index of the shingles around shared seeds in ``texts``.

    ``postings`` has one or more posting lists (``places``) per ``hash``. ``repeated`` has the frequency and
    earliest occurrence of each repeated shingle. ``seen`` lists each text's previously seen shingles.
    """

    texts: DataFrame
    postings: DataFrame
    repeated: DataFrame
    seen: DataFrame
    search: PassageSearch

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        matches: DataFrame,
        buckets: Buckets,
        search: PassageSearch,
    ) -> "ShingleIndex":
        """Build the index needed to search the words not yet covered by ``matches``."""
        seeds = _find_shared_seeds(texts, matches, buckets, search)
        seeded_texts = texts.join(
            seeds.select("key"), "key", "left_semi"
        ).dropDuplicates(["key"])
        seeded_texts = materialize(seeded_texts.join(seeds, "key"))
        postings = buckets.repeats(
            seeded_texts, partial(_generate_postings, search=search), POSTING_SCHEMA
        )
        seen = materialize(
            buckets.lists(postings.rows.filter("open AND later"), "seen", SEEN_DTYPE)
        )
        return cls(
            seeded_texts.select("key", "text"),
            postings.places,
            postings.hashes,
            seen,
            search,
        )

    def narrowed_to(self, probes: DataFrame) -> "ShingleIndex":
        """Return a copy of the index with only the postings that match ``probes``."""
        return replace(self, postings=materialize(self._met_by(probes)))

    def probes(self, matches: DataFrame, few_holders: float = math.inf) -> DataFrame:
        """Select the shingles to look up for the spans not yet covered by ``matches``.

        If a probe's frequency exceeds ``few_holders``, its text skips tandem repeats already marked for removal.
        """
        with_removal_spans = self.seen.join(
            _collect_removal_spans(matches), "key", "left"
        )
        generate_probes = partial(
            _generate_probes, search=self.search, few_holders=few_holders
        )
        return materialize(with_removal_spans.mapInArrow(generate_probes, PROBE_SCHEMA))

    def candidates(self, probes: DataFrame, max_sources: int | None) -> DataFrame:
        """Pair the passages around each probe with its earlier occurrences, up to ``max_sources`` if set."""
        postings = self._met_by(probes) if max_sources else self.postings
        occurrences = postings.select("hash", inline("places")).select(
            "hash", _position_struct().alias("holder")
        )
        if max_sources:
            sample_bucket = pmod(
                xxhash64("holder.doc_id", "holder.digest"), lit(max_sources)
            ).alias("lot")
            occurrences = materialize(
                occurrences.groupBy("hash", sample_bucket).agg(
                    F.min("holder").alias("holder")
                )
            )
        source_exprs = (
            "holder.doc_id AS source_id",
            "holder.digest AS source_digest",
            "holder.word - word AS shift",
        )
        return (
            probes.join(occurrences, "hash")
            .filter(
                (col("holder") < _position_struct())
                & (struct("holder.doc_id", "holder.digest") != _key_struct())
            )
            .selectExpr("doc_id", "digest", *source_exprs, "first", "word AS last")
        )

    def _met_by(self, probes: DataFrame) -> DataFrame:
        # The probe hashes are few and distinct, so use a shuffle hash join to avoid sorting all postings.
        return self.postings.join(
            materialize(probes.select("hash").distinct()).hint("shuffle_hash"), "hash"
        )


def min_shared_run_length(search: PassageSearch) -> int:
    """Return the number of consecutive words that a passage and its near-duplicate are guaranteed to share.

    Each edit changes the shingles that overlap it in both texts, which only more shared shingles can offset.
    """
    threshold = search.min_similarity
    overlap = search.shingle_words - 1
    if threshold >= 1:
        return search.min_words
    min_shared = 2 * threshold / (1 + threshold) * search.span
    shared_per_edit = 2 * overlap * threshold / (1 - threshold)
    min_run_shingles = min(
        max(min_shared, n_edits * shared_per_edit) / (n_edits + 1)
        for n_edits in range(search.span)
    )
    return max(math.ceil(min_run_shingles - TOLERANCE), 1) + overlap


def select_prefix_shingles(
    seen: np.ndarray,
    doc_indices: np.ndarray,
    uncovered: np.ndarray,
    search: PassageSearch,
) -> np.ndarray:
    """Flag enough ``seen`` shingles per text that the rest form no similar span over an ``uncovered`` position."""
    positions, ranks, skipped_before, skipped_after, hashes, frequencies = seen
    selected = np.zeros(len(positions), bool)
    threshold = search.min_similarity
    min_ends = np.maximum(
        positions - skipped_before + search.span - 1,
        uncovered[uncovered.searchsorted(positions - skipped_before)],
    )
    # A span that starts within a tandem repeat may also share that repeat's shingles.
    repeat_allowance = (1 - threshold) * np.minimum(
        skipped_before, search.shingle_words - 2
    ).clip(0)
    # Offset each text's scores far enough below the previous text's that no span crosses a text boundary.
    is_doc_start = np.diff(doc_indices, prepend=-1) != 0
    sizes = np.bincount(doc_indices) + search.shingle_words
    penalties = (
        threshold * np.cumsum(np.diff(ranks, prepend=0) * ~is_doc_start)
        + (2 * np.cumsum(sizes) - sizes)[doc_indices]
    )
    pending = np.arange(len(positions))
    ends = positions + skipped_after
    while len(remaining := pending[~selected[pending]]):
        # Similarity is set-based, so a missing shingle counts once however often it occurs in the span.
        missing = np.flatnonzero(selected & (threshold < 1))
        missing = missing[np.argsort(hashes[missing], kind="stable")]
        duplicates = np.sort(
            missing[1:][
                (np.diff(hashes[missing]) == 0) & (np.diff(doc_indices[missing]) == 0)
            ]
        )
        scores = (
            np.arange(len(remaining))
            - penalties[remaining]
            + threshold * duplicates.searchsorted(remaining)
        )
        suffix_max = np.maximum.accumulate(scores[::-1]) + 1 - threshold + TOLERANCE
        farthest = (
            len(remaining)
            - 1
            - suffix_max.searchsorted(scores - repeat_allowance[remaining])
        )
        farthest[ends[remaining[farthest]] < min_ends[remaining]] = -1
        candidates = remaining[
            np.maximum.accumulate(farthest) >= np.arange(len(remaining))
        ]
        n_candidates = np.bincount(doc_indices[candidates], minlength=len(sizes))
        block_starts = np.flatnonzero(
            concat_ranges(np.zeros_like(n_candidates), n_candidates) % (2 * search.span)
            == 0
        )
        selected[
            np.minimum.reduceat(
                frequencies[candidates] * len(positions) + candidates, block_starts
            )
            % len(positions)
        ] = True
        pending = pending[n_candidates[doc_indices[pending]] > 0]
    return selected


def _find_shared_seeds(
    texts: DataFrame, matches: DataFrame, buckets: Buckets, search: PassageSearch
) -> DataFrame:
    """List each text's ``seeds`` that are ``open`` in any text: previously seen and near uncovered words."""
    with_removal_spans = texts.select("key", col("text").cast("binary")).join(
        _collect_removal_spans(matches), "key", "left"
    )
    seeds = buckets.repeats(
        with_removal_spans, partial(_generate_seeds, search=search), SEED_SCHEMA
    ).rows
    seeds = seeds.withColumn("open", col("open") & col("later"))
    return materialize(buckets.lists(seeds, "seeds", SEED_CONTEXT_DTYPE))


def _collect_removal_spans(matches: DataFrame) -> DataFrame:
    return matches.groupBy("key").agg(
        collect_set(struct("first", "last")).alias("cuts")
    )


def _key_struct() -> Column:
    return struct("doc_id", "digest").alias("key")


def _position_struct() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "word")


def _generate_seeds(
    batches: Iterator[pa.RecordBatch], search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of all runs, each with a context window of one passage length on either side.

    A seed is ``open`` unless one of its text's removal spans (``cuts``) covers that window.
    """
    run_length = min_shared_run_length(search)
    window_size = max(run_length // 2, 1)
    seed_length = run_length - window_size + 1
    for docs, words in tokenize_batches(batches):
        min_hashes = hashes = sequence_hashes(words.codes, seed_length)
        argmin_offsets = np.zeros(len(hashes), np.int16)
        for step in doubling_steps(window_size):
            is_right_smaller = min_hashes[step:] < min_hashes[:-step]
            argmin_offsets = argmin_offsets[:-step] + is_right_smaller * (
                argmin_offsets[step:] + step - argmin_offsets[:-step]
            )
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        starts = np.flatnonzero(_fits_in_text(words, run_length))
        minimizer_positions = starts + argmin_offsets[starts]
        positions = minimizer_positions[np.diff(minimizer_positions, prepend=-1) != 0]
        first, end = runs(_starts_new_passage(words, search))
        positions = positions[
            range_mask(words, first, end + search.min_words - seed_length)[positions]
        ]
        doc_indices = words.owners[positions]
        doc_offsets = words.bounds[doc_indices]
        start = np.maximum(positions - search.min_words, doc_offsets)
        end = np.minimum(
            positions + seed_length + search.min_words, words.bounds[doc_indices + 1]
        )

        span_doc_indices, *removal_spans = fields(docs["cuts"], "first", "last")
        first, last = removal_spans + words.bounds[span_doc_indices]
        order = np.argsort(first)
        covered_until = np.maximum.accumulate(
            np.append(0, last[order] + search.min_words)
        )
        is_open = covered_until[first[order].searchsorted(start, "right")] < end
        extra_columns = {
            "start": start - doc_offsets,
            "end": end - doc_offsets,
            "open": is_open,
        }
        yield build_occurrence_batch(
            docs["key"].take(doc_indices),
            hashes[positions],
            positions - doc_offsets,
            **extra_columns,
        )


def _generate_postings(
    batches: Iterator[pa.RecordBatch], search: PassageSearch
) -> Iterator[pa.RecordBatch]:
    for docs, words in tokenize_batches(batches):
        doc_indices, start, end, is_open = _unpack_fields(
            docs["seeds"], SEED_CONTEXT_DTYPE
        )
        start = words.bounds[doc_indices] + start
        end = words.bounds[doc_indices] + end - search.shingle_words + 1
        is_near_seed = range_mask(words, start, end)
        is_open = range_mask(words, start[is_open], end[is_open])
        is_periodic, is_later_period = _flag_tandem_repeats(words, search.shingle_words)

        indexable_positions = np.flatnonzero(~is_later_period)
        n_skipped = (
            np.diff(indexable_positions, prepend=-1, append=len(is_later_period)) - 1
        )
        is_new = _starts_new_passage(words, search)
        first, end = runs(is_new)
        ranks = np.flatnonzero(
            (is_near_seed & range_mask(words, first, end + search.span - 1))[
                indexable_positions
            ]
        )
        shingles = (
            search.shingle_words,
            indexable_positions[ranks],
            ranks,
            n_skipped[ranks],
            n_skipped[ranks + 1],
        )

        first, end = runs(is_periodic)
        starts = np.flatnonzero(
            is_new
            & is_near_seed
            & range_mask(words, np.maximum(first - search.span + 1, 0), end)
        )
        zeros = np.zeros_like(starts)
        passages = search.min_words, starts, zeros - 1, zeros, zeros
        for length, positions, rank, skipped_before, skipped_after in (
            shingles,
            passages,
        ):
            doc_indices = words.owners[positions]
            hashes = words.hashes_at(positions, length)
            extra_columns = {
                "rank": rank,
                "before": skipped_before,
                "after": skipped_after,
                "open": is_open[positions],
            }
            yield build_occurrence_batch(
                docs["key"].take(doc_indices),
                hashes,
                positions - words.bounds[doc_indices],
                **extra_columns,
            )


def _generate_probes(
    batches: Iterator[pa.RecordBatch], search: PassageSearch, few_holders: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["seen"]), SEEN_BATCH_SIZE * SEEN_DTYPE.itemsize
        ):
            docs = batch[row_slice]
            doc_indices, *columns = _unpack_fields(docs["seen"], SEEN_DTYPE)
            seen = np.stack(columns)
            removal_spans = np.stack(fields(docs["cuts"], "first", "last"))
            removal_spans[2] += search.span
            positions, ranks, _, skipped_after, hashes, frequencies = seen
            selected = _flag_required_probes(seen, doc_indices, removal_spans, search)
            has_frequent_probe = np.isin(
                doc_indices, doc_indices[selected & (frequencies > few_holders)]
            )
            removed_repeats = _flag_removed_tandem_repeats(
                doc_indices[has_frequent_probe],
                positions[has_frequent_probe],
                skipped_after[has_frequent_probe],
                removal_spans,
                search,
            )
            if (needs_reselection := np.isin(doc_indices, removed_repeats[0])).any():
                selected[needs_reselection] = _flag_required_probes(
                    seen[:, needs_reselection],
                    doc_indices[needs_reselection],
                    np.hstack([removal_spans, removed_repeats]),
                    search,
                )
            keys = docs["key"].take(doc_indices[selected])
            first = positions - (search.span - 1) * (ranks >= 0)
            yield build_occurrence_batch(
                keys,
                hashes[selected],
                positions[selected],
                first=first[selected].clip(0),
            )


def _flag_required_probes(
    seen: np.ndarray,
    doc_indices: np.ndarray,
    removal_spans: np.ndarray,
    search: PassageSearch,
) -> np.ndarray:
    """Flag the ``seen`` shingles and passages to probe. The ``removal_spans`` rows are text index, start and end."""
    sizes = np.zeros(
        max(doc_indices.max(), removal_spans[0].max(initial=0)) + 1, np.int64
    )
    np.maximum.at(
        sizes,
        np.append(doc_indices, removal_spans[0]),
        np.append(seen[0], removal_spans[2]) + 1,
    )
    # From here on, positions are global across texts, and each text ends with an uncovered position.
    doc_offsets = sizes_to_offsets(sizes)
    seen = seen.copy()
    seen[0] += doc_offsets[doc_indices]
    start_counts, end_counts = (
        np.bincount(bounds, minlength=doc_offsets[-1])
        for bounds in removal_spans[1:] + doc_offsets[removal_spans[0]]
    )
    uncovered = np.flatnonzero(np.cumsum(start_counts - end_counts) == 0)
    positions = seen[0]
    is_passage = seen[1] < 0
    selected = np.zeros(len(doc_indices), bool)
    selected[is_passage] = (
        uncovered[uncovered.searchsorted(positions[is_passage])]
        < positions[is_passage] + search.span
    )
    selected[~is_passage] = select_prefix_shingles(
        seen.compress(~is_passage, axis=1), doc_indices[~is_passage], uncovered, search
    )
    return selected


def _flag_removed_tandem_repeats(
    doc_indices: np.ndarray,
    positions: np.ndarray,
    skipped_after: np.ndarray,
    removal_spans: np.ndarray,
    search: PassageSearch,
) -> np.ndarray:
    """Return the tandem repeats that are removed entirely.

    Once a removal span contains a passage for each offset in the period, it matches every passage in the repeat.
    """
    min_overlap = search.span + search.shingle_words - 3
    repeats = np.stack([doc_indices, positions, positions + skipped_after + 1])[
        :, skipped_after + 1 >= min_overlap
    ]
    span_offsets = removal_spans[0].searchsorted(repeats[0])
    n_spans = removal_spans[0].searchsorted(repeats[0], "right") - span_offsets
    repeat_indices, (_, start, end) = (
        np.repeat(np.arange(len(span_offsets)), n_spans),
        removal_spans[:, concat_ranges(span_offsets, n_spans)],
    )
    overlap = np.minimum(repeats[2, repeat_indices], end) - np.maximum(
        repeats[1, repeat_indices], start
    )
    return repeats[:, np.unique(repeat_indices[overlap >= min_overlap])]


def _flag_tandem_repeats(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two per-word masks: whether the shingle starting there is periodic, and is past the first period."""
    is_periodic, is_later_period = np.zeros((2, len(words.codes)), bool)
    fits_in_text = _fits_in_text(words, length)
    for period in range(1, length - 1):
        is_equal = words.codes[period:] == words.codes[:-period]
        starts = np.flatnonzero(sliding_extreme(np.minimum, is_equal, length - period))
        starts = starts[fits_in_text[starts]]
        is_periodic[starts] = True
        starts = starts[starts - period >= words.bounds[words.owners[starts]]]
        is_later_period[
            starts[sliding_extreme(np.minimum, is_equal, period)[starts - period]]
        ] = True
    return is_periodic, is_later_period


def _unpack_fields(packed_lists: pa.Array, dtype: np.dtype) -> list[np.ndarray]:
    """Unpack ``packed_lists`` into an array of parent list indices, followed by one array per field."""
    items, counts = unpack_binary(packed_lists, dtype)
    return [
        np.repeat(np.arange(len(counts)), counts),
        *(items[name] for name in dtype.names),
    ]


def _fits_in_text(words: Words, length: int) -> np.ndarray:
    """Flag the start positions where a window of ``length`` words fits within the text."""
    return range_mask(
        words,
        words.bounds[:-1],
        np.maximum(words.bounds[1:] - length + 1, words.bounds[:-1]),
    )


def _starts_new_passage(words: Words, search: PassageSearch) -> np.ndarray:
    """Flag the words that start a passage not seen earlier in the same text."""
    return _fits_in_text(words, search.min_words) & ~words.starts_repeat(
        search.min_words
    )
