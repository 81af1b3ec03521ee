"""Compute exact percentiles for groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, floor, lit, log1p, signum

from tallybook.operators.groups import ROWS_PER_TASK, preceding_rows_window, running_sum
from tallybook.sources.scratch import materialize

# Each bucket has a relative width of about 1.6%, so fewer than 6,000 buckets cover all 64-bit integers.
_BUCKETS_PER_E_FOLD = 64

# Zero-based indexes into a group's sorted values.
_RANKS = {
    "lower_middle": "(count - 1) div 2",
    "upper_middle": "count div 2",
    "p95": "cast(bround(0.95 * (count - 1)) as bigint)",
    "p99": "cast(bround(0.99 * (count - 1)) as bigint)",
}


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    weight: Column | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return ``count``, ``p50`` (median), ``p95``, ``p99`` and ``max`` of an integer value per group.

    Each row counts as ``weight`` occurrences of its value. The first pass builds a logarithmic histogram
    to find the bucket containing each target rank. The second ranks only the values in those buckets.
    """
    keys = list(keys)
    bucket_keys = [*keys, "bucket"]
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_E_FOLD)
    frequency = lit(1) if weight is None else weight
    values = df.select(
        *keys, bucket.alias("bucket"), value.alias("value"), frequency.alias("copies")
    )

    target_buckets = materialize(_buckets_with_ranks(values, keys))
    value_counts = values.groupBy(*bucket_keys, "value").agg(
        F.sum("copies").alias("copies")
    )
    candidates = materialize(
        value_counts.join(target_buckets, bucket_keys, "left_semi")
    )
    ranked = running_sum(
        candidates, bucket_keys, ["value"], "copies", "through", rows_per_task
    )
    percentile_exprs = [
        expr(f"min(if({rank} < below + through, value, null))").alias(name)
        for name, rank in _RANKS.items()
    ]
    stats = (
        ranked.join(target_buckets, bucket_keys)
        .groupBy(*keys, "count", "max")
        .agg(*percentile_exprs)
    )
    median = "cast((lower_middle + 0.0 + upper_middle) / 2 as decimal(20,1)) as p50"
    return stats.selectExpr(*keys, "count", median, "p95", "p99", "max")


def _buckets_with_ranks(values: DataFrame, keys: list[str]) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    histogram = values.groupBy(*keys, "bucket").agg(
        F.sum("copies").alias("size"), F.max("value").alias("largest")
    )
    cumulative_histogram = histogram.withColumns(
        {
            "below": coalesce(
                F.sum("size").over(preceding_rows_window(keys, ["bucket"])), lit(0)
            ),
            "count": F.sum("size").over(group_window),
            "max": F.max("largest").over(group_window),
        }
    )
    rank_conditions = [
        f"{rank} between below and below + size - 1" for rank in _RANKS.values()
    ]
    return cumulative_histogram.filter(" or ".join(rank_conditions))
