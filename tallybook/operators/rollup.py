"""Aggregate usage by hour, day and month.

A *cell* is one row of the hourly rollup: usage for one customer, meter and UTC hour. Spark partially
aggregates these sums within each task before the shuffle, so customer skew does not slow them down.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    expr,
    max_by,
    posexplode,
    sequence,
    unix_date,
    when,
)

from tallybook.functions.cutoffs import occurred_in_months
from tallybook.functions.money import total
from tallybook.functions.times import (
    day_of,
    hour_of,
    timestamp_literal,
    month_of,
    format_period,
)
from tallybook.periods import Period
from tallybook.sources.skipping import InListFilter

CELL_KEY = ["customer_id", "meter", "hour_start"]
METER_DAY_KEY = ["customer_id", "meter", "usage_day"]
METER_MONTH_KEY = ["customer_id", "meter", "usage_month"]
_MEASURE_COLUMNS = ("quantity", "events", "updated_at")

# Lookback window: each rollup pass overlaps the previous one by this much, to catch events that were
# timestamped before that pass but became visible only after it.
PASS_OVERLAP = timedelta(seconds=30)


def hourly_cells(events: DataFrame) -> DataFrame:
    """Aggregate events per cell: total ``quantity``, ``events`` count and latest arrival as ``updated_at``."""
    return _with_hour_start(events).groupBy(CELL_KEY).agg(*_measures())


def monthly_usage(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the usage measures and any ``extra_aggs`` per customer, meter and month."""
    return events.groupBy(METER_MONTH_KEY).agg(*_measures(), *extra_aggs)


def summarize_event_store(events: DataFrame) -> DataFrame:
    """Summarize stored events per customer, meter and month, to validate a load against its source."""
    usage = monthly_usage(
        events,
        F.min("occurred_at").alias("first_occurred_at"),
        F.max("occurred_at").alias("last_occurred_at"),
    )
    return with_usage_period(
        usage.select(
            *METER_MONTH_KEY,
            "events",
            "quantity",
            "first_occurred_at",
            "last_occurred_at",
        )
    )


def daily_totals(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate usage per day, counting ``active_hours`` with a bitmask to avoid an hourly aggregation."""
    active_hours = expr(
        "cast(bit_count(bit_or(shiftleft(1, hour(occurred_at)))) as bigint)"
    )
    grouped_by_day = events.withColumn("usage_day", day_of("occurred_at")).groupBy(
        METER_DAY_KEY
    )
    return grouped_by_day.agg(
        *_measures(), active_hours.alias("active_hours"), *extra_aggs
    )


def daily_from_hourly(cells: DataFrame) -> DataFrame:
    """Aggregate a stored hourly rollup into daily totals."""
    return cells.groupBy(
        "customer_id", "meter", day_of("hour_start").alias("usage_day")
    ).agg(
        total("quantity").alias("quantity"),
        count("*").alias("active_hours"),
        F.max("updated_at").alias("updated_at"),
    )


def days_with_new_events(cells: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the daily increments from ``new_events``, with each day's total from ``cells``."""
    increments = daily_totals(new_events).selectExpr(
        *METER_DAY_KEY, "events as new_events", "quantity as new_quantity"
    )
    pruned_cells = InListFilter(get_storage_keys(new_events, "occurred_at")).narrow(
        cells
    )
    return increments.join(
        daily_from_hourly(pruned_cells).select(*METER_DAY_KEY, "quantity"),
        METER_DAY_KEY,
    )


def occurred_between(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return events that occurred between ``start`` (inclusive) and ``end`` (exclusive)."""
    in_days = occurred_in_months(Period.of(start), Period.of(end)) & col(
        "usage_day"
    ).between(start.date(), end.date())
    occurred_at = col("occurred_at")
    return events.filter(
        in_days
        & (occurred_at >= timestamp_literal(start))
        & (occurred_at < timestamp_literal(end))
    )


def affected_cells(events: DataFrame) -> DataFrame:
    """Return the distinct cell keys of ``events``."""
    return _with_hour_start(events).select(CELL_KEY).distinct()


def get_storage_keys(df: DataFrame, timestamp_col: str = "hour_start") -> DataFrame:
    """Return each row's storage key in the event store and the rollup: month, day and customer."""
    return df.select(
        month_of(timestamp_col).alias("usage_month"),
        day_of(timestamp_col).alias("usage_day"),
        "customer_id",
    )


def find_mismatched_cells(cells: DataFrame, events: DataFrame) -> DataFrame:
    """Return the cell keys of ``events`` that are missing from the rollup or differ in quantity or count."""
    return (
        hourly_cells(events)
        .join(cells, [*CELL_KEY, "quantity", "events"], "left_anti")
        .select(CELL_KEY)
    )


def recompute_cells(events: DataFrame, cells: DataFrame) -> DataFrame:
    """Recompute the given cells from all their events. This is idempotent, so reruns never double count.

    Spark pushes the join below the aggregation if ``cells`` is small enough to broadcast. Otherwise
    events are aggregated first, and a hot key reaches the join as a single row.
    """
    return hourly_cells(events).join(cells, CELL_KEY, "left_semi")


def build_replacement_upserts(
    recomputed_cells: DataFrame, stored_cells: DataFrame, update_time: datetime
) -> DataFrame:
    """Build the upserts that replace stored values with those in ``recomputed_cells``."""
    return _select_changed_cells(
        recomputed_cells.join(_prefix_old_columns(stored_cells), CELL_KEY, "left"),
        update_time,
    )


def build_incremental_upserts(
    events: DataFrame, cell_versions: DataFrame, update_time: datetime
) -> DataFrame:
    """Build the upserts that add new ``events`` to the stored cells.

    ``cell_versions`` holds those cells with their ``write_no``, including superseded rows. One aggregation both
    selects each cell's latest version and sums its new events, so a micro-batch needs only one shuffle.
    """
    increments = _with_hour_start(events).select(*CELL_KEY, "quantity")
    latest_measures = [
        max_by(f"old_{name}", "write_no").alias(f"old_{name}")
        for name in _MEASURE_COLUMNS
    ]
    cells = (
        increments.unionByName(
            _prefix_old_columns(cell_versions, "write_no"), allowMissingColumns=True
        )
        .groupBy(CELL_KEY)
        .agg(
            total("quantity").alias("quantity"),
            count("quantity").alias("events"),
            *latest_measures,
        )
    )
    new_totals = {
        name: expr(f"{name} + coalesce(old_{name}, 0)")
        for name in ("quantity", "events")
    }
    return _select_changed_cells(
        cells.filter("events > 0").withColumns(new_totals), update_time
    )


def compare_with_events(cells: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile rollup and raw event totals per meter and month, counting missing and stale cells."""
    raw_cells = hourly_cells(events).selectExpr(*CELL_KEY, "quantity as raw")
    joined = raw_cells.join(
        cells.selectExpr(*CELL_KEY, "quantity as rolled_up"), CELL_KEY, "full"
    )
    comparison = joined.groupBy(
        "meter", month_of("hour_start").alias("usage_month")
    ).agg(
        total("raw").alias("raw_quantity"),
        total("rolled_up").alias("rollup_quantity"),
        expr("count_if(rolled_up is null)").alias("missing_cells"),
        expr("count_if(rolled_up is not null and not (rolled_up <=> raw))").alias(
            "stale_cells"
        ),
    )
    totals_match = col("raw_quantity") == col("rollup_quantity")
    return with_usage_period(comparison).withColumn("totals_match", totals_match)


def estimate_nightly_workload(
    events: DataFrame, overlap: timedelta = PASS_OVERLAP
) -> DataFrame:
    """Estimate the workload of a rollup pass at each UTC midnight, without running any passes.

    A cell is dirty for the pass that first reads one of its events, and again for the next if the
    event falls within the ``overlap``. It counts as changed when it is new or its quantity increases.
    """
    one_microsecond = timedelta(microseconds=1)
    first_pass = date_add(day_of(col("received_at") - one_microsecond), 1)
    last_pass = date_add(day_of(col("received_at") + (overlap - one_microsecond)), 1)
    events_by_pass = _with_hour_start(events).select(
        *CELL_KEY,
        "quantity",
        posexplode(sequence(unix_date(first_pass), unix_date(last_pass))),
    )
    dirty_cells = events_by_pass.groupBy(*CELL_KEY, col("col").alias("pass_day")).agg(
        expr("bool_or(pos = 0 and quantity > 0)").alias("gained")
    )
    is_new = col("pass_day") == F.min("pass_day").over(Window.partitionBy(CELL_KEY))
    return (
        dirty_cells.withColumn("changed", is_new | col("gained"))
        .groupBy(date_from_unix_date("pass_day").cast("timestamp_ntz").alias("pass_at"))
        .agg(count("*").alias("dirty_cells"), count_if("changed").alias("rows_changed"))
    )


def with_usage_period(df: DataFrame) -> DataFrame:
    """Replace the ``usage_month`` date with a ``usage_period`` string, preserving column order."""
    formatted = df.withColumn("usage_month", format_period("usage_month"))
    return formatted.withColumnRenamed("usage_month", "usage_period")


def _prefix_old_columns(stored_cells: DataFrame, *extra_cols: str) -> DataFrame:
    return stored_cells.selectExpr(
        *CELL_KEY, *extra_cols, *(f"{name} as old_{name}" for name in _MEASURE_COLUMNS)
    )


def _select_changed_cells(cells: DataFrame, update_time: datetime) -> DataFrame:
    """Return only new or changed cells, setting ``updated_at`` only when the quantity changes."""
    same_quantity = expr("quantity <=> old_quantity")
    updated_at = when(same_quantity, col("old_updated_at")).otherwise(
        timestamp_literal(update_time)
    )
    changed_cells = cells.filter(~same_quantity | expr("events != old_events"))
    return changed_cells.withColumn("updated_at", updated_at)


def _with_hour_start(events: DataFrame) -> DataFrame:
    return events.withColumn("hour_start", hour_of("occurred_at"))


def _measures() -> list[Column]:
    return [
        total("quantity").alias("quantity"),
        count("*").alias("events"),
        F.max("received_at").alias("updated_at"),
    ]
