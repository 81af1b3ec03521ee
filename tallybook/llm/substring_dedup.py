"""Remove exact and near-duplicate passages across documents.

1. Reduce each text to compact windows under several hash functions.
2. Link each window to the earliest one with the same signature, so n copies give n links, not n^2 pairs.
3. Use an interval join to find passages whose links point to the same position under enough hashes.
4. Verify these candidates against the source words, both individually and merged into longer spans.
5. Run the remaining passages through a prefix filter, which returns every earlier text that could be similar
   enough, and verify against those. This is needed because a signature's earliest window may belong to an
   unrelated text that masks the true source, and min-hashes may disagree by chance. Large candidate sets are
   screened in blocks, and only sources that can add a removed or repeated word are compared.

The first four steps handle large duplicate groups cheaply, and the last eliminates false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallybook.llm import crowds, passages
from tallybook.llm.batches import runs
from tallybook.llm.compact_windows import (
    PassageSearch,
    compact_windows,
    unpack_positions,
)
from tallybook.llm.occurrences import OCCURRENCE_SCHEMA, Buckets, changes
from tallybook.llm.prefix_filter import ShingleIndex
from tallybook.llm.rows import PassthroughColumns, row_key
from tallybook.operators.groups import top_per_group
from tallybook.sources.scratch import materialize, transient_shuffles

# A signature is hot if it occurs several times in a sample of the documents. Sampling affects only how work
# is distributed, never the results. The list is broadcast, so it is capped at the most frequent signatures.
# No unlisted signature then accounts for much more than 1/100,000 of all windows.
HOT_SAMPLE_SHARE = 0.02
HOT_SAMPLE_COUNT = 3
MAX_HOT_SIGNATURES = 100_000
# Duplicate rows land in the same task in every join. If any id, including null, has more rows than this, they
# are first deduplicated within each task. This costs an extra shuffle of the texts and does not affect results.
SKEWED_ID_ROWS = 1000
# Compare a passage with this many sources per shingle first, and with all of them only if it is not yet removed.
# This avoids all-pairs comparisons within a duplicate group.
INITIAL_SOURCE_LIMIT = 8


def dedup_substrings(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in an earlier document (by ``doc_id``, nulls last).

    Words are split on ASCII whitespace and compared case-insensitively for A-Z. A passage has at least
    ``search.min_words`` words, and is a duplicate if its similarity is at least ``search.min_similarity``. Adds:

    - ``n_repeated_words``: the number of words in repeated passages, including in the document that keeps them,
    - ``n_removed_words`` and ``removed_spans``, the code point ranges removed from the original text,
    - ``source_ids``: earlier documents that contain the removed passages. Not exhaustive for large groups.

    Texts that are null, empty or shorter than a passage are unchanged, as is repetition confined to one
    text. A fully duplicated text becomes empty. Rows with the same id and text count as one document, and each
    gets its result. Empty input gives empty output, and result columns replace input columns of the same name.
    """
    passthrough = PassthroughColumns(docs, leave_out=("doc_id", "text"))
    keyed_df = passthrough.beside(key=row_key(), text=col("text"))
    texts = keyed_df.select("key", "text")
    id_stats = docs.groupBy("doc_id").agg(
        count("*").alias("n"), F.sum(octet_length("text")).alias("size")
    )
    max_rows_per_id, n_bytes = (
        n or 0 for n in id_stats.agg(F.max("n"), F.sum("size")).first()
    )
    is_skewed = max_rows_per_id > SKEWED_ID_ROWS
    buckets = Buckets.for_corpus(docs.sparkSession, n_bytes)
    with transient_shuffles(docs.sparkSession):
        if is_skewed:
            texts = materialize(
                top_per_group(texts, ["key"], ["key"], 1, "place").drop("place")
            )
        candidates = _merge_intervals(
            _link_windows(texts, buckets, search), buckets, search
        )
        matches = materialize(
            _verify(
                materialize(_build_candidate_pairs(candidates, search)), texts, search
            )
        )
        spans = _collect_match_spans(
            _add_missed_duplicates(matches, texts, buckets, search)
        )
    # Adaptive query execution can split a skewed key only in a join with a materialized table.
    result = _remove_repeated_passages(
        keyed_df.join(materialize(spans) if is_skewed else spans, "key", "left"),
        search.min_words,
    )
    result_cols = (
        "doc_id",
        "text",
        "n_repeated_words",
        "n_removed_words",
        "removed_spans",
        "source_ids",
    )
    return passthrough.restore(
        result.withColumn("doc_id", col("key.doc_id")), *result_cols
    )


def _link_windows(
    texts: DataFrame, buckets: Buckets, search: PassageSearch
) -> DataFrame:
    """Return windows whose signature first occurs in another text, with that source and the ``shift`` into it."""
    binary_df = texts.select("key", col("text").cast("binary"))
    window_fn = partial(compact_windows, search=search)
    sampled = binary_df.sample(HOT_SAMPLE_SHARE, seed=0).mapInArrow(
        window_fn, from_arrow_schema(OCCURRENCE_SCHEMA)
    )
    frequent = sampled.groupBy("hash").count().where(col("count") >= HOT_SAMPLE_COUNT)
    most_frequent = frequent.orderBy(desc("count"), "hash").limit(MAX_HOT_SIGNATURES)
    hot_signatures = [signature for signature, _ in most_frequent.collect()]

    min_hash_pos, first, last = unpack_positions(col("word"))
    link_cols = {
        "source_id": col("earliest.doc_id"),
        "source_digest": col("earliest.digest"),
        "shift": unpack_positions(col("earliest.word"))[0] - min_hash_pos,
        "first": first,
        "last": last,
    }
    return (
        buckets.repeats(binary_df, window_fn, hot=hot_signatures, name_earliest=True)
        .rows.withColumns(link_cols)
        .where("NOT (source_id <=> doc_id AND source_digest = digest)")
        .select("doc_id", "digest", *link_cols, "hash")
    )


def _merge_intervals(
    links: DataFrame, buckets: Buckets, search: PassageSearch
) -> DataFrame:
    """Return the passage runs, ``first`` to ``last``, where at least ``search.shared_hashes`` links overlap.

    A sweep line over the interval endpoints counts the overlap per source and shift. A document has only a
    few links per passage length.
    """
    group_cols = ("doc_id", "digest", "source_id", "source_digest", "shift")

    def sweep_intervals(links: pa.Table) -> pa.Table:
        starts = links["first"].to_numpy()
        ends = links["last"].to_numpy() + 1
        is_group_start = changes(links, group_cols)
        stride = ends.max() + 1
        offsets = (np.cumsum(is_group_start) - 1) * stride
        endpoints, inverse = np.unique(
            np.append(offsets + starts, offsets + ends), return_inverse=True
        )
        overlap = np.cumsum(np.bincount(inverse, np.repeat([1, -1], len(links))))
        run_starts, run_ends = runs(overlap >= search.shared_hashes)
        run_keys = (
            links.select(group_cols)
            .filter(is_group_start)
            .take(endpoints[run_starts] // stride)
        )
        first = endpoints[run_starts] % stride
        last = endpoints[run_ends] % stride - 1
        return run_keys.append_column("first", pa.array(first)).append_column(
            "last", pa.array(last)
        )

    return buckets.by_text(
        links,
        sweep_intervals,
        ", ".join(f"{name} long" for name in (*group_cols, "first", "last")),
    )


def _build_candidate_pairs(candidates: DataFrame, search: PassageSearch) -> DataFrame:
    """Group candidate ``runs`` by document and ``source``, with the source word range needed to verify them."""
    first = col("first")
    last = col("last")
    shift = col("shift")
    length = search.min_words
    source = struct(
        col("source_id").alias("doc_id"), col("source_digest").alias("digest")
    )
    # A matching span may extend beyond its candidates, so pad the range by one passage length on each side.
    return (
        candidates.repartition("digest", "doc_id")
        .groupBy("digest", "source_digest", "doc_id", "source_id")
        .agg(
            sort_array(collect_set(struct(first, last, shift))).alias("runs"),
            greatest(F.min(first + shift) - length, lit(0)).alias("start"),
            (F.max(last + shift) + 2 * length).alias("end"),
        )
        .select(
            struct("doc_id", "digest").alias("key"),
            source.alias("source"),
            "runs",
            "start",
            "end",
        )
    )


def _verify(pairs: DataFrame, texts: DataFrame, search: PassageSearch) -> DataFrame:
    """Join each candidate to only the source words it needs, and compare them with the candidate's text."""
    sources = texts.join(
        pairs.select(col("source").alias("key")).distinct(), "key", "left_semi"
    )
    codes = sources.dropDuplicates(["key"]).mapInArrow(
        passages.word_codes, from_arrow_schema(passages.CODES_SCHEMA)
    )
    start, end = (col(name) * passages.CODE_DTYPE.itemsize for name in ("start", "end"))
    source_slice = col("codes").substr(start + 1, end - start)
    candidates_by_doc = (
        pairs.join(codes.toDF("source", "codes"), "source")
        .withColumn("codes", source_slice)
        .groupBy("key")
        .agg(
            collect_list(struct("source", "runs", "start", "codes")).alias("candidates")
        )
    )
    verify = partial(passages.verify, search=search)
    return texts.join(candidates_by_doc, "key").mapInArrow(
        verify, from_arrow_schema(passages.FINDING_SCHEMA)
    )


def _add_missed_duplicates(
    matches: DataFrame, texts: DataFrame, buckets: Buckets, search: PassageSearch
) -> DataFrame:
    """Add the duplicates missed by linking each signature only to its earliest occurrence."""
    index = ShingleIndex.of(texts, matches, buckets, search)
    probes = index.probes(matches)
    if probes.isEmpty():
        return matches
    matches = matches.unionByName(_probe_index(index, probes, INITIAL_SOURCE_LIMIT))
    probes = index.probes(matches, crowds.FEW_HOLDERS)
    if probes.isEmpty():
        return matches
    index, probes = index.narrowed_to(probes), crowds.assign_hot_groups(
        probes, index.repeated
    )
    matches = matches.unionByName(
        _probe_index(index, probes.where("crowd is null"), None)
    )
    hot_probes = probes.where("crowd is not null")
    if hot_probes.isEmpty():
        return matches
    hot_matches = crowds.search_hot_groups(
        hot_probes, index.postings, index.texts, matches, search
    )
    return matches.unionByName(materialize(hot_matches))


def _probe_index(
    index: ShingleIndex, probes: DataFrame, max_sources: int | None
) -> DataFrame:
    pairs = materialize(
        _build_candidate_pairs(index.candidates(probes, max_sources), index.search)
    )
    return materialize(_verify(pairs, index.texts, index.search))


def _collect_match_spans(matches: DataFrame) -> DataFrame:
    """Collect each document's copy and source spans into ``marks``, with at most one source span per word."""
    unpivot_expr = """stack(2,
        key, first, last, true, source.doc_id,
        source, source_first, source_last, false, CAST(NULL AS long)
    ) AS (key, first, last, is_copy, source_id)"""
    return (
        matches.selectExpr(unpivot_expr)
        .groupBy("key", "first", "is_copy", when(col("is_copy"), col("last")))
        .agg(F.max("last").alias("last"), F.min("source_id").alias("source_id"))
        .groupBy("key")
        .agg(
            collect_list(struct("first", "last", "is_copy")).alias("marks"),
            sort_array(collect_set("source_id")).alias("source_ids"),
        )
    )


def _remove_repeated_passages(df: DataFrame, min_words: int) -> DataFrame:
    remove_spans = passages.cut

    @arrow_udf(from_arrow_type(passages.REMOVAL_RESULT_TYPE))
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            yield from remove_spans(texts, spans, min_words)

    matched_text = when(col("marks").isNotNull(), col("text").cast("binary"))
    return df.withColumn("cut", remove_spans_udf(matched_text, "marks")).withColumns(
        {
            "text": coalesce(col("cut.text").cast("string"), "text"),
            "n_repeated_words": coalesce("cut.n_repeated_words", lit(0)),
            "n_removed_words": coalesce("cut.n_removed_words", lit(0)),
            "removed_spans": coalesce("cut.removed_spans", array()),
            "source_ids": coalesce("source_ids", array()),
        }
    )
