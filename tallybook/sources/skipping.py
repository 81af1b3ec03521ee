"""Data skipping filters that prune Parquet partitions, files and pages without changing query results.

A join cannot skip data by itself, so its key values are first pushed down as IN-list predicates.
When there are too many to list, ``apply_bloom_filter`` still drops most unmatched rows before the shuffle.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Columns with more distinct values than this get no IN list, as it would match nearly every page anyway.
MAX_IN_LIST_VALUES = 5000
# Maximum Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 1 in 70.
BLOOM_FILTER_WORDS = 1 << 21


class InListFilter:
    """IN-list predicates for the low-cardinality columns of ``keys_df``, which must not contain nulls.

    Values are collected as strings, because a producer's timestamp may have a year that Python cannot
    pass back to Spark as a date.
    """

    def __init__(self, keys_df: DataFrame):
        strings_df = keys_df.select(
            *(col(name).cast("string") for name in keys_df.columns)
        )
        rows = strings_df.take(MAX_IN_LIST_VALUES + 1)
        self._tests = {}
        for name, dtype in keys_df.dtypes:
            values = {row[name] for row in rows}
            if len(values) <= MAX_IN_LIST_VALUES < len(rows):
                values = {
                    value
                    for (value,) in strings_df.select(name)
                    .distinct()
                    .take(MAX_IN_LIST_VALUES + 1)
                }
            if len(values) <= MAX_IN_LIST_VALUES:
                self._tests[name] = _build_in_list_sql(values, dtype)

    def lists(self, column: str) -> bool:
        return column in self._tests

    def may_match(self, columns: Iterable[str]) -> Column:
        """Build a predicate for a table with ``columns`` that keeps all key matches and may keep other rows."""
        filters = [f"{name} {in_clause}" for name, in_clause in self._tests.items()]
        if "usage_month" in self._tests and "filed_month" in columns:
            filters.append(
                f"(filed_month is null or filed_month {self._tests['usage_month']})"
            )
        return expr(" and ".join(filters) or "true")

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.filter(self.may_match(df.columns))


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows that match a key in ``keys_df`` plus some false positives.

    The keys are aggregated into a Bloom filter in which each sets three bits of one word, so the broadcast
    has at most ``n_words`` rows regardless of the key count. Key column types must match on both sides.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(key_hash, lit(n_words))
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    )
    mask = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_df = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == col("sieve_word")) & (
        col("sieve_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def _build_in_list_sql(values: set[str], dtype: str) -> str:
    """Build an IN clause as SQL text, which takes one JVM call to parse instead of one per literal."""
    escapes = {ord(char): f"\\u{ord(char):04x}" for char in "\\'$"}
    escaped_values = (value.translate(escapes) for value in sorted(values))
    literal_template = {"string": "'{}'", "date": "date'{}'", "bigint": "{}L"}[dtype]
    return f"in ({', '.join(map(literal_template.format, escaped_values)) or 'null'})"
