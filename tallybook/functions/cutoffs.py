"""Column expressions that compare events with the cutoffs of closed months.

Spark cannot push ``timestamp_ntz`` predicates down to Parquet, so the filters repeat their bound on derived
date columns: ``received_month`` for partition pruning and ``received_day`` for row group skipping.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, expr, lit, when

from tallybook.functions.times import timestamp_literal
from tallybook.periods import Close, Period


def occurred_in_months(start: Period, end: Period | None = None) -> Column:
    """Match events that occurred in months ``start`` to ``end`` inclusive. ``end`` defaults to ``start``."""
    bounds = (start.first_day, (end or start).first_day)
    filed_month = col("filed_month")
    return col("usage_month").between(*bounds) & (
        filed_month.isNull() | filed_month.between(*bounds)
    )


def received_by(cutoff: datetime) -> Column:
    """Match events received at or before ``cutoff``."""
    return _received_partition_filter("<=", cutoff) & (
        col("received_at") <= timestamp_literal(cutoff)
    )


def received_after(cutoff: datetime | None) -> Column:
    """Match events received after ``cutoff``, or all events if it is None."""
    if cutoff is None:
        return lit(True)
    return _received_partition_filter(">=", cutoff) & (
        col("received_at") > timestamp_literal(cutoff)
    )


def covered_by(close: Close) -> Column:
    """Match events billed by ``close`` or by an earlier close."""
    return _is_due(close) & received_by(close.cutoff)


def billing_month(closes: Sequence[Close]) -> Column:
    """Return the month of the first close that covers the event, or null if none does."""
    months = [
        when(_is_due(c) & _is_received_by_cutoff(c), c.period.first_day) for c in closes
    ]
    return coalesce(*months, lit(None).cast("date"))


def missed_cutoffs(closes: Sequence[Close]) -> Column:
    """Return the cutoffs for which the event was due but arrived late, oldest first."""
    missed = [
        when(_is_due(c) & ~_is_received_by_cutoff(c), timestamp_literal(c.cutoff))
        for c in closes
    ]
    return array_compact(array(*missed).cast("array<timestamp_ntz>"))


def _received_partition_filter(operator: str, cutoff: datetime) -> Column:
    day = cutoff.date()
    return expr(
        f"received_month {operator} date'{day.replace(day=1)}'"
        f" and received_day {operator} date'{day}'"
    )


def _is_due(close: Close) -> Column:
    return col("usage_month") <= close.period.first_day


def _is_received_by_cutoff(close: Close) -> Column:
    return col("received_at") <= timestamp_literal(close.cutoff)
