"""Streams that derive bill estimates and tier notices from each customer's month-to-date usage.

Both read the event store incrementally and write their running totals to a table in the same commit as
their output. This state survives restarts and never expires, and a customer's events do not all have to
be processed by a single task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.money import total
from tallybook.operators import accruals
from tallybook.operators.price_plans import build_price_list
from tallybook.operators.rollup import METER_MONTH_KEY, monthly_usage
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import (
    ESTIMATE_TOTALS,
    PRICE_PLANS,
    RUNNING_ESTIMATES,
    TIER_NOTICES,
    TIER_TOTALS,
    Table,
)
from tallybook.sources.warehouse import TableChanges, Snapshot, Warehouse
from tallybook.streaming import runner


def start_estimates(
    warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Keep ``RUNNING_ESTIMATES`` up to date, repricing the full month each time to avoid rounding drift."""

    def build_changes(batch_df: DataFrame, snapshot: Snapshot) -> TableChanges:
        totals = _advance(
            batch_df, snapshot, ESTIMATE_TOTALS, ["customer_id", "usage_month"]
        )
        estimates = accruals.estimate_customer_bills(
            totals, build_price_list(snapshot.read(PRICE_PLANS))
        )
        return {
            ESTIMATE_TOTALS: totals.filter("has_grown"),
            RUNNING_ESTIMATES: estimates,
        }

    return runner.follow(warehouse, "estimate_stream", build_changes, interval)


def start_tier_notices(
    warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Append a notice to ``TIER_NOTICES`` whenever a month's usage enters a higher tier."""

    def build_changes(batch_df: DataFrame, snapshot: Snapshot) -> TableChanges:
        totals = _advance(batch_df, snapshot, TIER_TOTALS, METER_MONTH_KEY)
        prev_totals = totals.withColumn("quantity", col("earlier_quantity"))
        notices = accruals.tier_crossings(
            batch_df, prev_totals, build_price_list(snapshot.read(PRICE_PLANS))
        )
        return {TIER_TOTALS: totals, TIER_NOTICES: notices}

    return runner.follow(warehouse, "tier_stream", build_changes, interval)


def _advance(
    batch_df: DataFrame, snapshot: Snapshot, table: Table, lookup_key: list[str]
) -> DataFrame:
    """Return updated running totals: the batch's usage plus the stored totals matching on ``lookup_key``."""
    increments = materialize(monthly_usage(batch_df).select(*table.columns))
    stored = snapshot.lookup(table, increments.select(lookup_key))
    combined = stored.withColumn("is_new", lit(False)).union(
        increments.withColumn("is_new", lit(True))
    )
    return materialize(
        combined.groupBy(METER_MONTH_KEY).agg(
            total(when(~col("is_new"), col("quantity"))).alias("earlier_quantity"),
            total("quantity").alias("quantity"),
            F.sum("events").alias("events"),
            bool_or("is_new").alias("has_grown"),
        )
    )
