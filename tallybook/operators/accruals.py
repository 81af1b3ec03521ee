"""Usage charges accrued before invoicing, by month, by day and by event."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from tallybook.functions.cutoffs import covered_by
from tallybook.functions.money import TOTAL_TYPE, total, sum_or_zero
from tallybook.functions.times import hour_of, month_of
from tallybook.operators.groups import ROWS_PER_TASK, running_sum, running_window
from tallybook.operators.rating import join_tiers, with_charges
from tallybook.operators.rollup import (
    METER_MONTH_KEY,
    daily_totals,
    monthly_usage,
    with_usage_period,
)
from tallybook.periods import Close
from tallybook.sources.scratch import materialize

_ARRIVAL_ORDER = ["received_at", "event_id"]
_CUSTOMER_MONTH_KEY = ["customer_id", "usage_month"]


def estimate_meter_charges(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Estimate each meter's charge from ``monthly_usage``, with the monthly total and latest update time."""
    customer_window = Window.partitionBy("customer_id")
    month_total = F.sum("estimate_cents").over(Window.partitionBy(_CUSTOMER_MONTH_KEY))
    charged = with_charges(usage, prices, estimate_cents=col("quantity"))
    return with_usage_period(
        charged.repartition("customer_id").select(
            *METER_MONTH_KEY,
            "quantity",
            "estimate_cents",
            coalesce(month_total, lit(0)).alias("month_estimate_cents"),
            F.max("updated_at").over(customer_window).alias("aggregated_through"),
        )
    )


def estimate_customer_bills(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate ``monthly_usage`` into one estimated bill per customer and month."""
    charged = with_charges(usage, prices, cents=col("quantity"))
    return with_usage_period(
        charged.groupBy(_CUSTOMER_MONTH_KEY).agg(
            F.sum("events").alias("events"),
            sum_or_zero("cents").alias("estimate_cents"),
            count_if(col("cents").isNull()).alias("unpriced_meters"),
        )
    )


def unbilled_usage(
    events: DataFrame, prices: DataFrame, latest_close: Close
) -> DataFrame:
    """Return usage not yet billed by any close, valued at its marginal charge for the month."""
    is_unbilled = ~covered_by(latest_close)
    usage = monthly_usage(
        events,
        total(when(is_unbilled, col("quantity"))).alias("unbilled_quantity"),
        F.min(when(is_unbilled, col("received_at"))).alias("oldest_received_at"),
    ).filter("oldest_received_at is not null")
    return with_usage_period(
        _with_marginal_charge(usage, prices, "quantity", "unbilled_quantity").select(
            *METER_MONTH_KEY,
            (col("usage_month") <= latest_close.period.first_day).alias("is_late"),
            "unbilled_quantity",
            "oldest_received_at",
            col("marginal_cents").alias("accrued_cents"),
        )
    )


def daily_spend(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each customer's month-to-date charges for each day with usage.

    The windows run over daily totals, so a customer's month has at most 31 rows per meter.
    """
    quantity_to_date = F.sum("quantity").over(
        running_window(METER_MONTH_KEY, ["usage_day"])
    )
    daily_usage = (
        daily_totals(events)
        .withColumn("usage_month", month_of("usage_day"))
        .repartition(*_CUSTOMER_MONTH_KEY)
        .withColumn("to_date", quantity_to_date)
    )
    spend_to_date = F.sum("day_cents").over(
        running_window(_CUSTOMER_MONTH_KEY, ["usage_day"])
    )
    return (
        _with_marginal_charge(daily_usage, prices, "to_date", "quantity")
        .groupBy(*_CUSTOMER_MONTH_KEY, "usage_day")
        .agg(sum_or_zero("marginal_cents").alias("day_cents"))
        .select(
            "customer_id",
            "usage_day",
            spend_to_date.alias("month_to_date_cents"),
            "day_cents",
        )
    )


def event_costs(
    events: DataFrame, prices: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each event's marginal charge at arrival. These sum exactly to the monthly charge."""
    running_totals = _with_running_quantity(events, METER_MONTH_KEY, rows_per_task)
    return _with_marginal_charge(
        running_totals, prices, "running_quantity", "quantity"
    ).select("event_id", "running_quantity", "marginal_cents")


def tier_crossings(
    events: DataFrame,
    prior_usage: DataFrame,
    prices: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Find the event at which a month's usage crossed into each tier after the first.

    ``prior_usage`` is the ``monthly_usage`` from before ``events``. Pre-aggregating by arrival hour finds the
    few hours that cross a tier boundary, so only their events are sorted. Each opening quantity is unioned
    in as a row with a null timestamp, which sorts first and initializes the running sum without a join.
    """
    meter_hour_key = [*METER_MONTH_KEY, "arrival_hour"]
    crosses_tier = expr(
        "tier.tier_no > 1 and tier.lower_bound < running_quantity"
        " and running_quantity - quantity <= tier.lower_bound"
    )
    arrival_hour = hour_of("received_at").alias("arrival_hour")
    arrivals = events.select(
        *METER_MONTH_KEY, arrival_hour, *_ARRIVAL_ORDER, "quantity"
    )
    hourly_totals = (
        arrivals.unionByName(
            prior_usage.select(*METER_MONTH_KEY, "quantity"), allowMissingColumns=True
        )
        .groupBy(meter_hour_key)
        .agg(total("quantity").alias("quantity"))
        .withColumn(
            "running_quantity",
            F.sum("quantity").over(running_window(METER_MONTH_KEY, ["arrival_hour"])),
        )
        .filter("arrival_hour is not null")
    )
    crossing_hours = materialize(
        join_tiers(hourly_totals, prices, crosses_tier, "left_semi").selectExpr(
            *meter_hour_key, "running_quantity - quantity as quantity"
        )
    )
    candidates = arrivals.join(crossing_hours, meter_hour_key, "left_semi")
    with_opening_rows = materialize(
        candidates.unionByName(crossing_hours, allowMissingColumns=True)
    )
    running_totals = _with_running_quantity(
        with_opening_rows, meter_hour_key, rows_per_task
    ).filter("event_id is not null")
    return with_usage_period(
        join_tiers(running_totals, prices, crosses_tier).select(
            *METER_MONTH_KEY,
            "tier.tier_no",
            "event_id",
            "received_at",
            "running_quantity",
        )
    )


def _with_running_quantity(
    events: DataFrame, keys: list[str], rows_per_task: int
) -> DataFrame:
    projected = events.select(*keys, *_ARRIVAL_ORDER, "quantity")
    summed = running_sum(
        projected, keys, _ARRIVAL_ORDER, "quantity", "running", rows_per_task
    )
    return summed.withColumn("running_quantity", col("running").cast(TOTAL_TYPE)).drop(
        "running"
    )


def _with_marginal_charge(
    df: DataFrame, prices: DataFrame, total_col: str, delta_col: str
) -> DataFrame:
    """Add ``marginal_cents``: the charge for ``total_col`` minus the charge for ``total_col - delta_col``."""
    charged = with_charges(
        df, prices, after=col(total_col), before=col(total_col) - col(delta_col)
    )
    return charged.withColumn("marginal_cents", col("after") - col("before"))
