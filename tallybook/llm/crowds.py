"""Near-duplicate search for probes on hot (high-frequency) shingles, without a row per pair of texts.

Query texts that probe the same hot shingles form a hot group (the ``crowd`` column) with all candidate texts
containing their probes. Both sides are split into blocks, and each task screens one query-candidate block pair.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.llm import passages
from tallybook.llm.compact_windows import PassageSearch
from tallybook.llm.screening import find_tile_matches
from tallybook.sources.scratch import materialize

# Probes are joined pairwise to the texts containing a shingle if there are at most this many. Otherwise it is hot.
FEW_HOLDERS = 32
# Each text is replicated once per block of the other side, so block size grows with the square root of the
# group size, from this many texts up to about this many words.
BLOCK_TEXTS, BLOCK_WORDS = 128, 1 << 20


def assign_hot_groups(probes: DataFrame, repeated_shingles: DataFrame) -> DataFrame:
    """Add ``crowd``, the hot group id of each probe's text, or null if none of its probes is hot.

    The id is a hash of the key of the earliest text that contains this text's most frequent probe.
    """
    frequency = col("holders")
    group_id = xxhash64("earliest.doc_id", "earliest.digest").alias("founder")
    hot_shingles = repeated_shingles.where(frequency > FEW_HOLDERS).select(
        "hash", struct(frequency, group_id).alias("common")
    )
    hot_group = (
        F.max("common")
        .over(Window.partitionBy("digest", "doc_id"))["founder"]
        .alias("crowd")
    )
    return materialize(
        probes.join(materialize(hot_shingles), "hash", "left").select(
            *probes.columns, hot_group
        )
    )


def search_hot_groups(
    probes: DataFrame,
    postings: DataFrame,
    texts: DataFrame,
    matches: DataFrame,
    search: PassageSearch,
) -> DataFrame:
    """Find matches for hot group ``probes`` that cover words beyond the existing ``matches``."""
    members = _build_group_members(probes, postings, texts, matches)
    is_query = col("asks")
    count_exprs = _n_blocks(is_query).alias("n_asking"), _n_blocks(~is_query).alias(
        "n_holding"
    )
    block_counts = members.groupBy("crowd").agg(*count_exprs)

    def assign_blocks(is_own_side: Column, n_blocks_col: str) -> Column:
        own_block = pmod(xxhash64("key"), n_blocks_col)
        all_blocks = sequence(lit(0), col(n_blocks_col) - 1)
        return explode(when(is_own_side, array(own_block)).otherwise(all_blocks))

    def screen_tile(rows: pa.Table) -> pa.Table:
        return find_tile_matches(rows, search)

    # Tiles are small but compute-heavy, so set the partition count explicitly instead of by data size.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_key = ("crowd", "row", "column")
    return (
        members.join(materialize(block_counts), "crowd")
        .withColumn("row", assign_blocks(is_query, "n_asking"))
        .withColumn("column", assign_blocks(~is_query, "n_holding"))
        .repartition(n_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(screen_tile, from_arrow_schema(passages.FINDING_SCHEMA))
    )


def _build_group_members(
    probes: DataFrame, postings: DataFrame, texts: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return one row per group, side and text, with word ``codes``, ``shared`` probes or postings, and ``marks``.

    ``marks`` holds the spans to remove for a query text (``asks``), and all duplicated spans for a candidate.
    """
    candidates = postings.join(
        materialize(probes.select("crowd", "hash").distinct()), "hash"
    )
    candidates = candidates.select("crowd", "hash", inline("places"))
    members = materialize(
        probes.withColumn("asks", lit(True))
        .unionByName(
            candidates.withColumn("asks", lit(False)), allowMissingColumns=True
        )
        .groupBy("digest", "doc_id", "crowd", "asks")
        .agg(collect_list(struct("hash", "word", "first")).alias("shared"))
        .select(struct("doc_id", "digest").alias("key"), "crowd", "asks", "shared")
    )
    unpivot_expr = (
        "stack(2, key, first, last, true, source, source_first, source_last, false)"
    )
    span = struct("first", "last")
    matched_spans = (
        matches.selectExpr(f"{unpivot_expr} AS (key, first, last, is_copy)")
        .groupBy("key")
        .agg(
            collect_set(when(col("is_copy"), span)).alias("cuts"),
            collect_set(span).alias("marks"),
        )
    )
    member_texts = texts.join(members, "key", "left_semi")
    codes = member_texts.mapInArrow(
        passages.word_codes, from_arrow_schema(passages.CODES_SCHEMA)
    )
    return materialize(
        members.join(codes, "key")
        .join(matched_spans, "key", "left")
        .selectExpr(*members.columns, "codes", "if(asks, cuts, marks) AS marks")
        .withColumn("n_words", length("codes") / passages.CODE_DTYPE.itemsize)
    )


def _n_blocks(side_filter: Column) -> Column:
    n_words = F.sum(when(side_filter, col("n_words")))
    return ceil(
        greatest(sqrt(count_if(side_filter) / BLOCK_TEXTS), n_words / BLOCK_WORDS)
    )
