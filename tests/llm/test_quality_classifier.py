"""Test the weakly supervised classifier against known labeling accuracies and held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallybook.llm import queries
from tallybook.llm.label_model import LabelModel
from tallybook.llm.logistic import fit_weights, sigmoid
from tallybook.llm.quality_classifier import classify_quality, fit_quality_model
from tallybook.llm.quality_signals import ABSTAIN, BAD, GOOD
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    make_docs_df,
    words,
)
from tests.specification import get_sample_tables_path


def junk(seed: int) -> str:
    """Deliberately corrupted text, made up for the test, of three kinds."""
    tokens = words(generate_text(seed, 90))
    variants = (
        [f"{word}###" for word in tokens],
        [f"{word.upper()}!!" for word in tokens],
        sorted(tokens[:3] * 30),
    )
    return " ".join(variants[seed % 3])


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.97, 0.9, 0.8, 0.95, 0.5])
    accuracy_on_bad = np.array([0.9, 0.7, 0.85, 0.6, 0.5])
    is_good = rng.random((40_000, 1)) < 0.6
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random((40_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.6, abs=0.04)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.04)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.07)


def test_logistic_regression_fits_soft_labels():
    labels = np.array([0.9, 0.2, 0.5])
    indices = np.arange(3)
    weights = fit_weights(indices, indices, np.ones(3), labels, n_slots=4, offset=1.0)
    assert sigmoid(1 + weights[:3]) == pytest.approx(labels, abs=0.001)
    assert weights[3] == 0


def test_predictions_match_held_out_labels(spark):
    path = get_sample_tables_path("sf0.01")
    labels_df = queries.read_table(spark, path, "labels")
    scored_df = queries.quality_scores(spark, path).join(labels_df, "doc_id")
    keep_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.05


def test_model_fit_on_capped_sample_is_partition_independent_and_generalizes(spark):
    docs_df = documents(
        spark,
        [generate_text(seed, 100) for seed in range(300)]
        + [junk(seed) for seed in range(90)],
    )
    model, repartitioned_model = (
        fit_quality_model(df, max_training_rows=80)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    unseen_df = documents(
        spark,
        [
            generate_text("new", 200),
            generate_text("short", 8),
            junk(1000),
            junk(1001),
            junk(1002),
        ],
    )
    assert collect_by_doc_id(classify_quality(unseen_df, model), "kept") == [
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("make", "kept"), [(lambda seed: generate_text(seed, 60), True), (junk, False)]
)
def test_single_class_corpus_gets_uniform_predictions(spark, make, kept):
    docs_df = documents(spark, map(make, range(120)))
    assert set(
        collect_by_doc_id(classify_quality(docs_df, fit_quality_model(docs_df)), "kept")
    ) == {kept}


def test_blank_texts_score_zero_and_prose_is_kept(spark):
    docs_df = make_docs_df(spark, make_edge_case_rows())
    scored_df = classify_quality(docs_df, fit_quality_model(docs_df))
    for text, score, kept in collect_sorted_rows(
        scored_df, "text", "quality_score", "kept"
    ):
        assert (score == 0) == (not words(text))
        assert kept or len(words(text)) < 10
