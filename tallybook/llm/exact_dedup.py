"""Exact deduplication by progressive refinement: length, then a prefix hash, then a full hash.

Texts are duplicates when they are identical after removing ASCII whitespace. Only texts that still share a
group after the two cheap stages are hashed in full, and duplicate detection never shuffles the text itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallybook.llm.expressions import WHITESPACE_CHARS, text_or_empty, without
from tallybook.llm.rows import (
    PassthroughColumns,
    select_canonical_rows,
    filter_canonical_rows,
    row_key,
)
from tallybook.sources.scratch import materialize

PREFIX_CHARS = 128
# Each stage broadcasts its candidate groups as a bitmap of at most this many 64-bit words (16 MiB).
# A false positive only sends a text through one more stage, which costs time but does not affect the result.
BITMAP_WORDS = 1 << 21


def normalise_text(text: Column) -> Column:
    return without(text, WHITESPACE_CHARS)


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return every row with ``text`` dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Each duplicate group keeps the row with the most code points, breaking ties by smallest ``doc_id``, nulls
    last. Exactly one row per group is kept, even among identical rows. Null, empty and blank texts are equal.
    Empty input gives empty output, and output columns overwrite existing columns of the same name.
    """
    passthrough = PassthroughColumns(docs, leave_out=("text",))
    return passthrough.restore(
        _flag_duplicates(passthrough, prefix_chars), "keep_id", "group_size", "kept"
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their original columns."""
    return filter_canonical_rows(
        docs,
        _flag_duplicates(
            PassthroughColumns(docs.select("doc_id", "text"), ("text",)), prefix_chars
        ),
    )


def _flag_duplicates(passthrough: PassthroughColumns, prefix_chars: int) -> DataFrame:
    text, content = text_or_empty(), col("content")
    df = passthrough.beside(
        key=row_key(), n_chars=length(text), content=normalise_text(text)
    ).withColumns(
        {
            "length": octet_length(content),
            "prefix_hash": xxhash64(substring(content, 1, prefix_chars)),
        }
    )
    signatures = materialize(df.select("length", "prefix_hash"))
    length_candidates = _mark_survivors(
        signatures, among=signatures, group=["length"]
    ).filter("survives")
    df = _mark_survivors(df, among=length_candidates, group=["length", "prefix_hash"])
    full_hash = when(col("survives"), unhex(sha2(content, 256))).alias("full_hash")
    group_key = struct("length", "prefix_hash", full_hash).alias("group")
    return select_canonical_rows(
        df.select(*passthrough.aliases, "key", "n_chars", group_key),
        "group",
        -col("n_chars"),
    )


def _mark_survivors(df: DataFrame, among: DataFrame, group: list[str]) -> DataFrame:
    """Add ``survives``: true if the row's ``group`` key is duplicated in ``among``. Allows false positives."""
    word_index = pmod(xxhash64(*group), lit(BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash(*group), lit(64))
    )
    duplicate_keys = among.groupBy(group).count().filter(col("count") > 1)
    bitmap = duplicate_keys.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    return (
        df.withColumn("word", word_index)
        .join(broadcast(bitmap), "word", "left")
        .withColumn("survives", coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0)
        .drop("word", "bits")
    )
