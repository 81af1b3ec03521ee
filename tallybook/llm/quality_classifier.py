"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document, and the label model learns their accuracies from the counts of
all vote patterns, of which there are at most ``3 ** len(labellers)``. Its posteriors are then used to train
a logistic regression over hashed word features, which also scores the texts that the heuristics disagree on.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from tallybook.llm.batches import slice_texts_by_size
from tallybook.llm.expressions import seeded_random, text_or_empty
from tallybook.llm.label_model import LabelModel
from tallybook.llm.logistic import fit_weights, logit, sigmoid
from tallybook.llm.quality_signals import (
    LABELLERS,
    Labeller,
    WordSignals,
    apply_labellers,
    hash_features,
)
from tallybook.llm.rows import PassthroughColumns
from tallybook.sources.scratch import materialize

# The classifier is fitted on the driver, to at most this many rows of at most N_HASH_FEATURES features each.
MAX_TRAINING_ROWS = 10_000
N_HASH_FEATURES = 1 << 12


@dataclass(frozen=True)
class QualityModel:
    """Logistic model whose log odds of a good text are ``intercept`` plus the mean ``weights`` of its words."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_slots: int = N_HASH_FEATURES,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model to all documents, and the classifier to a seeded sample of ``max_training_rows``.

    Training examples are deduplicated by id and text, and texts without words are excluded. With no examples,
    as for empty input, the classifier gives every text the prior probability of a good document.
    """
    keyed_docs = docs.select(
        seeded_random(seed).alias("draw"), text_or_empty().cast("binary").alias("text")
    )
    doc_votes = materialize(
        keyed_docs.select(
            "draw", _labeller_votes(col("text"), labellers).alias("votes")
        )
    )
    pattern_counts = sorted(doc_votes.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(labellers)
    )
    label_model = LabelModel.fit(
        votes, np.array([count for _, count in pattern_counts])
    )

    sample_keys = (
        doc_votes.select("draw").distinct().orderBy("draw").limit(max_training_rows)
    )
    sample = keyed_docs.filter(
        col("draw") <= lit(sample_keys.agg(F.max("draw")).first()[0])
    ).distinct()
    build_examples = partial(
        _build_training_examples,
        labellers=labellers,
        labels=label_model,
        n_slots=n_slots,
    )
    schema = "draw long, slots array<int>, shares array<float>, posterior double"
    _, feature_indices, feature_values, posteriors = (
        sample.mapInArrow(build_examples, schema).toArrow().sort_by("draw").columns
    )
    examples = (
        pc.list_parent_indices(feature_indices),
        pc.list_flatten(feature_indices),
        pc.list_flatten(feature_values),
        posteriors,
    )
    intercept = logit(label_model.good_share)
    weights = fit_weights(
        *(column.to_numpy() for column in examples), n_slots, intercept
    )
    return QualityModel(label_model, weights, intercept)


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, the probability that the full text is good, and ``kept`` (score >= ``threshold``).

    Null texts and texts without words score 0. This is a narrow transformation with no shuffle. Duplicate rows
    each get a result, empty input gives empty output, and result columns overwrite existing columns of the
    same name.
    """
    weights = model.weights
    intercept = model.intercept

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for signals in _iter_signals(batches):
            mean_weights = signals.words.mean_per_text(
                weights[hash_features(signals, len(weights))].sum(axis=0)
            )
            yield pa.array(
                np.where(
                    signals.words.counts > 0,
                    sigmoid(intercept + mean_weights).round(4),
                    0,
                )
            )

    scored = docs.withColumn("quality_score", score(text_or_empty().cast("binary")))
    return scored.withColumn("kept", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, with their original columns."""
    passthrough = PassthroughColumns(docs)
    classified = classify_quality(
        passthrough.beside(text=col("text")), model, threshold
    )
    return passthrough.restore(classified.filter("kept"))


def _iter_signals(batches: Iterator[pa.Array]) -> Iterator[WordSignals]:
    for texts in batches:
        for row_slice in slice_texts_by_size(texts):
            yield WordSignals(texts[row_slice].to_pylist())


def _labeller_votes(text: Column, labellers: Sequence[Labeller]) -> Column:
    @arrow_udf("array<tinyint>")
    def compute_votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for signals in _iter_signals(batches):
            yield pa.array(
                list(apply_labellers(signals, labellers)), pa.list_(pa.int8())
            )

    return compute_votes(text)


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
    labellers: Sequence[Labeller],
    labels: LabelModel,
    n_slots: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the feature counts, normalised by word count, and the posterior label of each text that has words."""
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_size(batch["text"])
    ):
        signals = WordSignals(docs["text"].to_pylist())
        words = signals.words
        flat_indices = words.owners * n_slots + hash_features(signals, n_slots)
        unique_indices, counts = np.unique(flat_indices, return_counts=True)
        doc_indices, feature_indices = np.divmod(unique_indices, n_slots)
        offsets = np.searchsorted(doc_indices, np.arange(len(docs) + 1))
        columns = {
            "draw": docs["draw"],
            "slots": pa.ListArray.from_arrays(
                offsets, feature_indices.astype(np.int32)
            ),
            "shares": pa.ListArray.from_arrays(
                offsets, (counts / words.counts[doc_indices]).astype(np.float32)
            ),
            "posterior": labels.posterior(apply_labellers(signals, labellers)),
        }
        yield pa.record_batch(columns).filter(pa.array(words.counts > 0))
