"""Test exact deduplication against a reference SQL query that groups by the full text."""

import duckdb
import pytest

from tallybook.llm import exact_dedup, queries
from tallybook.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    make_docs_df,
)
from tests.specification import get_sample_tables_path

COMMON_PREFIX = generate_text("start", 100)
ROWS = [
    *make_edge_case_rows(),
    (20, f"{COMMON_PREFIX} end", "web"),
    (21, f"{COMMON_PREFIX}\n\n e n d", "web"),
    (22, f"{COMMON_PREFIX} End", "web"),
    (23, f"{COMMON_PREFIX} end", "web"),
    (None, "a b", "web"),
    (25, "a\tb", "web"),
    (24, "ab ", "web"),
    (26, "ba", "web"),
]


def assert_equals_sql(spark, path):
    with duckdb.connect() as connection:
        connection.register("documents", queries.read_table(spark, path).toArrow())
        expected = connection.sql(EXACT_DUPLICATES).fetchall()
    assert collect_sorted_rows(queries.exact_duplicates(spark, path)) == sort_rows(
        expected
    )


def test_query_matches_sql_on_sample_data(spark):
    assert_equals_sql(spark, get_sample_tables_path("sf0.01"))


@pytest.mark.parametrize("bitmap_words", [1, exact_dedup.BITMAP_WORDS])
def test_edge_cases_match_sql_regardless_of_bitmap_saturation(
    spark, folder_of, monkeypatch, bitmap_words
):
    monkeypatch.setattr(exact_dedup, "BITMAP_WORDS", bitmap_words)
    assert_equals_sql(
        spark,
        folder_of(
            ROWS + [(100 + i, generate_text(i % 150, 5), "web") for i in range(220)]
        ),
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    deduplicated_rows = collect_sorted_rows(
        exact_dedup.drop_exact_duplicates(make_docs_df(spark, ROWS))
    )
    assert [row[0] for row in deduplicated_rows] == [
        -8,
        3,
        4,
        5,
        5,
        6,
        7,
        21,
        22,
        23,
        24,
        26,
        2**62,
        None,
    ]
    assert set(deduplicated_rows) <= set(ROWS)
