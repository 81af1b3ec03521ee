"""Contract tests for operators and pipeline stages: empty tables, edge cases, column conflicts and retries."""

from collections import Counter

import pytest

import corpus_pipeline
from tallybook.llm import bpe, licenses, queries
from tallybook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallybook.llm.pii import pseudonymise
from tallybook.llm.quality_classifier import classify_quality, fit_quality_model
from tallybook.llm.quality_rules import apply_cascade, plan_cascade, standard_rules
from tallybook.llm.simhash import find_near_duplicates
from tallybook.llm.substring_dedup import dedup_substrings
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    count_text_shuffles,
    with_conflicting_columns,
)

# Each operator is paired with the conflicting input columns that its output overwrites.
OPERATORS = {
    "bpe": (
        lambda df: bpe.round_trip(df, queries.load_production_vocabulary()),
        {"token_ids"},
    ),
    "licenses": (
        lambda df: licenses.scan_licenses(df, licenses.build_index(df)),
        {"n_words"},
    ),
    "classifier": (
        lambda df: classify_quality(df, fit_quality_model(df)),
        {"quality_score", "KEPT"},
    ),
    "substrings": (dedup_substrings, set()),
    "pii": (lambda df: pseudonymise(df, "made up for the test"), {"n_pii"}),
    "simhash": (find_near_duplicates, {"KEPT"}),
    "mixing": (lambda df: queries.plan_production_mixture(df).allot(df), {"size"}),
    "exact": (find_exact_duplicates, {"keep_id", "KEPT"}),
    "rules": (
        lambda df: apply_cascade(df, plan_cascade(df, standard_rules())),
        {"KEPT"},
    ),
}


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_input_rows_and_columns(spark, folder_of, name, rows):
    operator, overwritten_columns = OPERATORS[name]
    results = operator(
        with_conflicting_columns(queries.read_table(spark, folder_of(rows)))
    ).collect()
    assert Counter((row.doc_id, row.source) for row in results) == Counter(
        row[::2] for row in rows
    )
    assert all(
        row[column] == column
        for row in results
        for column in set(CONFLICTING_COLUMN_NAMES) - overwritten_columns
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_return_unmodified_input_rows(spark, folder_of, name):
    path = folder_of(make_edge_case_rows())
    docs_df = with_conflicting_columns(queries.read_table(spark, path))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, path)
    input_rows = docs_df.collect()
    output_rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert output_rows and all(row in input_rows for row in output_rows)


@pytest.mark.parametrize(
    ("operator", "shuffles"),
    [(find_exact_duplicates, 0), (drop_exact_duplicates, 1), (dedup_substrings, 1)],
)
def test_text_column_is_shuffled_at_most_once(
    spark, folder_of, without_broadcasts, operator, shuffles
):
    docs_df = queries.read_table(
        spark, folder_of([(i, generate_text(i % 5, 80), "web") for i in range(9)])
    )
    assert count_text_shuffles(operator(docs_df.drop("source"))) == shuffles


@pytest.mark.parametrize("name", ["substrings", "simhash", "mixing", "exact"])
def test_results_are_unchanged_after_executor_loss(
    spark, folder_of, without_broadcasts, name
):
    """Executor loss drops cached blocks and shuffle files, so check nothing is cached and drop all map outputs."""
    java_context = spark.sparkContext._jsc
    cached_before = set(java_context.getPersistentRDDs())
    rows = [(i, generate_text(i % 7, 80), "abc"[i % 3]) for i in range(40)]
    result_df = OPERATORS[name][0](
        queries.read_table(spark, folder_of(rows + rows[:3]))
    )
    rows_before = collect_sorted_rows(result_df)
    assert set(java_context.getPersistentRDDs()) <= cached_before
    java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        java_context.sc().env().executorId()
    )
    assert collect_sorted_rows(result_df) == rows_before


def test_tokenize_stage_encodes_every_row(spark, folder_of):
    path = folder_of(make_edge_case_rows())
    tokens_df = corpus_pipeline.tokenize(
        spark, with_conflicting_columns(queries.read_table(spark, path)), path
    )
    has_tokens = Counter((row.doc_id, row.n_tokens > 0) for row in tokens_df.collect())
    assert has_tokens == Counter(
        (doc_id, bool(text)) for doc_id, text, _ in make_edge_case_rows()
    )
