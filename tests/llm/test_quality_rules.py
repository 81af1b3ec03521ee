"""Test text metrics against a pure-Python reference, and the rule cascade's ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql.functions import assert_true, avg, col, length, repeat, sha2, when

from tallybook.llm import queries
from tallybook.llm.quality_rules import (
    Rule,
    CascadeStep,
    apply_cascade,
    plan_cascade,
    standard_rules,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    get_final_plan,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    words,
)
from tests.specification import get_sample_tables_path

BASE_METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_query_metrics_match_reference(spark, folder_of):
    rng = random.Random(10)
    parts = ["a ", "a ", "b ", "a\n", "b\n", "\n", " \r\n", "😀#", "<é> ", " "]
    texts = ["".join(rng.choices(parts, k=size % 70)) for size in range(600)]
    rows = make_edge_case_rows() + [
        (100 + i, text, "web") for i, text in enumerate([*texts, "a " * 50_000])
    ]
    result_df = queries.quality_rule_verdicts(spark, folder_of(rows))
    assert collect_sorted_rows(result_df, *BASE_METRIC_COLUMNS) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text, _ in rows
    )
    assert result_df.filter("base_failed and kept").isEmpty()
    assert not re.search("Python|Arrow|Exchange", get_final_plan(result_df))


def test_each_rule_rejects_its_target_defect(spark):
    tokens = words(generate_text(1, 60))
    # Synthetic, deliberately corrupted texts, keyed by the rule expected to reject them.
    texts_by_rule = {
        None: f"Title\n{' '.join(tokens)}\nTitle",
        "too_short": "Only four words here.",
        "repeated_phrases": " ".join(tokens[:10] * 3),
        "symbols": " ".join(f"{word}#" for word in tokens),
        "word_length": " ".join(word * 5 for word in tokens),
        "duplicate_lines": "\n".join(f"{word}\nHome" for word in tokens),
        "shouting": " ".join(tokens).upper(),
        "few_letters": " ".join(f"{word} {1000 + i}" for i, word in enumerate(tokens)),
    }
    docs_df = documents(spark, texts_by_rule.values())
    assert collect_by_doc_id(
        apply_cascade(docs_df, plan_cascade(docs_df, standard_rules())), "rejected_by"
    ) == list(texts_by_rule)


def test_rules_are_ordered_by_conditional_rejection_rate_per_cost(spark):
    docs_df = documents(spark, [generate_text(1, 300)] * 400)
    last_digit = col("doc_id") % 10
    expensive_predicate = length(sha2(repeat("text", 500), 512)) > 0
    rules = [
        Rule("never", last_digit > 9),
        Rule("costly", when(expensive_predicate, last_digit < 7)),
        Rule("costly_and_covered", when(expensive_predicate, last_digit < 5)),
        Rule("cheap", last_digit < 5),
    ]
    steps = [
        (step.rule.name, step.rejection)
        for step in plan_cascade(docs_df.repartition(2), rules)
    ]
    assert steps == [
        ("cheap", 0.5),
        ("costly", 0.4),
        ("never", 0),
        ("costly_and_covered", 0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    empty_text_rule = Rule("empty", col("text") == "")
    raising_rule = Rule("trap", assert_true(col("text") != "").isNotNull())
    docs_df = documents(spark, ["", "words"]).repartition(2)
    assert collect_by_doc_id(
        apply_cascade(
            docs_df,
            [CascadeStep(empty_text_rule, 0, 0), CascadeStep(raising_rule, 0, 0)],
        ),
        "kept",
    ) == [False, True]


def test_rule_results_match_sample_labels(spark):
    path = get_sample_tables_path("sf0.01")
    result_df = queries.quality_rule_verdicts(spark, path).filter("not base_failed")
    labeled_df = result_df.join(queries.read_table(spark, path, "labels"), "doc_id")
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1
