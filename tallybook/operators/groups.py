"""Per-group operations that stay parallel on skewed data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
    struct,
)

from tallybook.sources.scratch import materialize

# Groups with more rows than this are split across multiple tasks.
ROWS_PER_TASK = 200_000
# Caps both the number of groups to split and the number of resulting partitions. This bounds the
# broadcast list of hot keys, and no remaining group holds more than 1/100,000 of all rows.
MAX_SLICES = 100_000


def running_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a running-total window that includes the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a running-total window that excludes the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the row with the smallest ``order`` per key, plus any ``aggs`` over all of that key's rows.

    Each task shuffles at most one row per key.
    """
    return _select_row_per_key(df, keys, order, F.min, **aggs)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the largest ``order`` per key. Each task shuffles at most one row per key."""
    return _select_row_per_key(df, keys, order, F.max)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes the ``row_number`` limit below the shuffle, so each task shuffles only its own
    first ``limit`` rows per group and no task processes a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the running sum of ``value_col`` within each group. ``order`` must be unique within a group.

    A window sorts each group in a single task, which works for all but the largest groups. Those are
    range-partitioned into slices of about ``rows_per_task`` rows. Each slice is summed independently
    and offset by the total of the preceding slices.
    """
    keys = list(keys)
    group_sizes = materialize(
        df.groupBy(keys).count().filter(col("count") > rows_per_task)
    )
    skewed_groups = group_sizes.orderBy(desc("count"), *keys).limit(MAX_SLICES)
    skewed_row_count = skewed_groups.agg(F.sum("count")).first()[0]
    group_cumsum = F.sum(value_col).over(running_window(keys, order))
    if not skewed_row_count:
        return df.withColumn(output_col, group_cumsum)

    hot_keys = broadcast(skewed_groups.select(keys))
    slice_keys = [*keys, "slice_no"]
    partitioned = materialize(
        df.join(hot_keys, keys, "left_semi")
        .repartitionByRange(
            min(math.ceil(skewed_row_count / rows_per_task), MAX_SLICES), *keys, *order
        )
        .withColumn("slice_no", spark_partition_id())
    )
    preceding_total = F.sum("slice_total").over(
        preceding_rows_window(keys, ["slice_no"])
    )
    offsets = (
        partitioned.groupBy(slice_keys)
        .agg(F.sum(value_col).alias("slice_total"))
        .select(*slice_keys, coalesce(preceding_total, lit(0)).alias("carried"))
    )
    slice_cumsum = F.sum(value_col).over(running_window(slice_keys, order))
    skewed = partitioned.join(offsets, slice_keys).withColumn(
        output_col, col("carried") + slice_cumsum
    )
    non_skewed = df.join(hot_keys, keys, "left_anti").withColumn(
        output_col, group_cumsum
    )
    return non_skewed.unionByName(skewed.drop("slice_no", "carried"))


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    **aggs: Column,
) -> DataFrame:
    """Select one row per key. The remaining columns break ties, so task retries are deterministic."""
    tiebreakers = [column for column in df.columns if column not in (*keys, *order)]
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggs.items())
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*order, *tiebreakers)).alias("picked"), *agg_exprs
    )
    return selected.selectExpr(
        *(c if c in keys else f"picked.{c}" for c in df.columns), *aggs
    )
