"""Mix sources to target weights by capped water-filling, using only built-in Spark functions.

Sizes are word counts. A source whose share of the budget would exceed ``max_epochs`` epochs is capped, and
the excess is redistributed to the other sources in proportion to their weights until none exceeds its cap.
Each document is then included once per full epoch of its source. The remaining fractional epoch is filled
by sampling whole documents in a seeded random order, as long as that brings the source closer to its target.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)

from tallybook.llm.expressions import seeded_random, text_or_empty, word_count
from tallybook.llm.rows import PassthroughColumns
from tallybook.operators.groups import running_sum, running_window
from tallybook.sources.scratch import materialize

# Each source's sampling threshold is refined in passes, each summing sizes by ``draw`` with this many low bits
# dropped. This limits a task to sorting 256 sums per source, or 1/65,536 of the source in the final pass.
DRAW_BIT_SHIFTS = (55, 47, 0)

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that weights sources by name. The key None matches documents with a null source."""
    _require_non_negative(default, *weights.values())

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""
    _require_non_negative(*weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        df = sources.withColumns({"one": lit(1), "unnamed": col("source").isNull()})
        ranked = running_sum(df, ["one"], ["unnamed", "source"], "one", "place")
        weight_idx = ((col("place") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            lit([float(w) for w in weights])[weight_idx].alias("weight")
        )

    return add_weights


def plan_mixture(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float,
    max_epochs: float,
    seed: int = 0,
) -> "Mixture":
    """Plan a mixture of ``budget_share`` times the total word count of ``docs``, subject to the epoch cap.

    Documents with a null source are treated as one source. Null and empty texts have size 0, and a source
    with zero weight or no words gets no budget. Rows with the same id and text are sampled as one unit. Each
    source is within half of one such unit of its target. Empty input produces an empty mixture.
    """
    _require_non_negative(budget_share, max_epochs)
    sizes = materialize(
        _add_random_draws(PassthroughColumns(docs), seed).select(
            "origin", "size", "draw"
        )
    )
    totals = sizes.groupBy(col("origin.source")).agg(F.sum("size").alias("source_size"))
    sources = _allocate_targets(
        materialize(weight_fn(materialize(totals))), budget_share, max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = sources.withColumns({"origin": struct("source"), "whole_epochs": epochs})
    return Mixture(
        materialize(
            sources.join(_compute_sampling_thresholds(sizes, sources), "origin", "left")
        ),
        seed,
    )


class Mixture:
    """A sampling plan. ``sources`` holds each source's ``source_size``, ``weight`` and ``target``."""

    def __init__(self, sources: DataFrame, seed: int):
        self.sources, self._seed = sources, seed

    def allot(self, docs: DataFrame) -> DataFrame:
        """Add ``size``, ``source_size``, ``target``, ``repeats`` and ``taken`` (word count including repeats).

        Existing columns with these names are overwritten. Rows whose source is not in the plan are not sampled.
        """
        passthrough = PassthroughColumns(docs)
        df = self._with_repeats(passthrough).withColumn(
            "taken", col("repeats") * col("size")
        )
        return passthrough.restore(
            df, "size", "source_size", "target", "repeats", "taken"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents, with one row for each time a document is selected."""
        passthrough = PassthroughColumns(docs)
        copies = explode(array_repeat(lit(True), col("repeats").cast("int")))
        return passthrough.restore(
            self._with_repeats(passthrough).withColumn("copy", copies)
        )

    def _with_repeats(self, passthrough: PassthroughColumns) -> DataFrame:
        """Join the documents to the plan and add ``repeats``.

        The plan is materialized, so Spark broadcasts it if it is small and otherwise splits skewed partitions.
        """
        df = _add_random_draws(passthrough, self._seed).join(
            self.sources, "origin", "left"
        )
        extra_repeat = when(col("draw") <= col("last_draw"), 1).otherwise(0)
        return df.withColumn("repeats", coalesce("whole_epochs", lit(0)) + extra_repeat)


def _add_random_draws(passthrough: PassthroughColumns, seed: int) -> DataFrame:
    """Add ``size``, ``draw`` and ``origin``, which wraps the source in a struct as a null-safe join key."""
    return passthrough.beside(
        origin=struct("source"),
        size=word_count(text_or_empty()),
        draw=seeded_random(seed),
    )


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources are capped."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    words_per_weight, n_clamped = 0.0, -1
    while True:
        is_clamped = (weight > 0) & (cap <= weight * words_per_weight)
        totals = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            F.sum(when(~is_clamped, weight)).alias("open_weight"),
            F.sum("source_size").alias("all_words"),
            F.sum(when(is_clamped, col("source_size")).otherwise(0)).alias(
                "clamped_words"
            ),
        ).first()
        if totals.n_clamped <= n_clamped or not totals.open_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        remaining_budget = (
            budget_share * totals.all_words - max_epochs * totals.clamped_words
        )
        words_per_weight = remaining_budget / totals.open_weight
        n_clamped = totals.n_clamped


def _compute_sampling_thresholds(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source with a fractional epoch, find the inclusive ``last_draw`` threshold that best fills it."""
    remaining, words = col("wanted"), col("words")
    partial_epoch_words = col("target") - col("whole_epochs") * col("source_size")
    cutoff = sources.select(
        "origin",
        lit(0).cast("long").alias("prefix"),
        partial_epoch_words.alias("wanted"),
    )
    for coarse_shift, fine_shift in zip((63, *DRAW_BIT_SHIFTS), DRAW_BIT_SHIFTS):
        preceding_words = (
            F.sum(words).over(running_window(["origin"], ["prefix"])) - words
        )
        cutoff = materialize(
            sizes.withColumn("prefix", shiftright("draw", coarse_shift))
            .join(cutoff, ["origin", "prefix"])
            .groupBy("origin", "wanted", shiftright("draw", fine_shift).alias("prefix"))
            .agg(F.sum("size").alias("words"))
            .withColumn("wanted", remaining - preceding_words)
            .filter((remaining > 0) & (remaining <= words))
        )
    return cutoff.select(
        "origin",
        (col("prefix") - (2 * remaining < words).cast("long")).alias("last_draw"),
    )


def _require_non_negative(*values: float) -> None:
    if not all(0 <= value < float("inf") for value in values):
        raise ValueError(
            "weights, the budget and the epoch cap must be finite and at least 0"
        )
