"""Pricing analysis across all usage: plan coverage, tier distribution, rounding and what-if scenarios."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tallybook.functions import money
from tallybook.functions.money import total
from tallybook.functions.times import period_to_date, format_period
from tallybook.operators.rating import (
    join_tiers,
    build_priced_lines,
    quantity_in_tier,
    with_charges,
)
from tallybook.operators.rollup import METER_MONTH_KEY, monthly_usage, with_usage_period

GRACE_HOURS = (0, 1, 6, 24, 72, 168)
_METER_MONTH_KEY = ["meter", "usage_month"]
_PLAN_EFFECTIVE_CONDITION = "meter = plan_meter and effective_from <= usage_month"


def plans_by_month(
    events: DataFrame, plans: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return the effective plan version per meter and usage month, both now and as of the month's close."""
    cutoffs = periods.select(
        period_to_date("billing_period").alias("usage_month"), "closed_at"
    )
    versions = plans.selectExpr(
        "meter as plan_meter", "plan_id", "effective_from", "created_at"
    )
    effective_from_at_close = when(
        col("created_at") <= col("closed_at"), col("effective_from")
    )
    return with_usage_period(
        events.groupBy(_METER_MONTH_KEY)
        .agg(count("*").alias("events"))
        .join(cutoffs, "usage_month", "left")
        .join(versions, expr(_PLAN_EFFECTIVE_CONDITION), "left")
        .groupBy(*_METER_MONTH_KEY, "events")
        .agg(
            max_by("plan_id", "effective_from").alias("plan_id"),
            F.max("effective_from").alias("effective_from"),
            max_by("plan_id", effective_from_at_close).alias("plan_id_at_close"),
        )
    )


def usage_without_plan(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Return meters and months where a missing plan would block a close, with the next plan start, if any."""
    versions = plans.selectExpr("meter as plan_meter", "effective_from")
    start_dates = plans.groupBy("meter").agg(
        F.min("effective_from").alias("next_effective_from")
    )
    return with_usage_period(
        monthly_usage(events)
        .join(versions, expr(_PLAN_EFFECTIVE_CONDITION), "left_anti")
        .groupBy(_METER_MONTH_KEY)
        .agg(
            F.sum("events").alias("events"),
            count("*").alias("customers"),
            total("quantity").alias("quantity"),
        )
        .join(start_dates, "meter", "left")
    )


def usage_by_tier(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Break down ``monthly_usage`` by plan tier, including tiers with no usage."""
    tier_quantity = col("share")
    return with_usage_period(
        join_tiers(usage, prices)
        .withColumn("share", quantity_in_tier(col("quantity")))
        .groupBy(*_METER_MONTH_KEY, "tier.tier_no")
        .agg(
            count_if(tier_quantity > 0).alias("customers"),
            total(tier_quantity).alias("quantity"),
            F.sum(money.line_cents(tier_quantity, col("tier.unit_price"))).alias(
                "amount_cents"
            ),
        )
    )


def rounding_effects(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare the exact cost of ``monthly_usage`` with three methods of rounding it to cents."""
    lines = build_priced_lines(
        usage.select(*METER_MONTH_KEY, "quantity"), prices
    ).filter("kind = 'usage'")
    micros = money.micro_dollars(col("quantity"), col("unit_price"))
    return with_usage_period(
        lines.groupBy(_METER_MONTH_KEY).agg(
            count("*").alias("line_count"),
            money.exact_dollars(F.sum(micros)).alias("exact_dollars"),
            F.sum("amount_cents").alias("half_up_cents"),
            F.sum(money.half_even_cents(micros)).alias("half_even_cents"),
            money.half_up_cents(F.sum(micros)).alias("rounded_once_cents"),
        )
    )


def compare_price_lists(
    usage: DataFrame, current: DataFrame, proposed: DataFrame
) -> DataFrame:
    """Price ``monthly_usage`` under two price lists and count the customers who would pay more or less."""
    quantity = col("quantity")
    charges = with_charges(
        with_charges(usage, current, old=quantity), proposed, new=quantity
    )
    return with_usage_period(
        charges.groupBy(_METER_MONTH_KEY).agg(
            count("*").alias("customers"),
            F.sum("old").alias("current_cents"),
            F.sum("new").alias("proposed_cents"),
            count_if(col("new") > col("old")).alias("paying_more"),
            count_if(col("new") < col("old")).alias("paying_less"),
        )
    )


def deferral_by_grace(
    events: DataFrame,
    prices: DataFrame,
    periods: DataFrame,
    grace_hours: Sequence[int] = GRACE_HOURS,
) -> DataFrame:
    """Summarize the late-arriving usage a close would defer, per month in ``periods`` and grace period.

    All grace periods are aggregated in a single pass to avoid duplicating events for each one.
    """
    months = periods.select(
        "billing_period", period_to_date("billing_period").alias("usage_month")
    )
    delay = col("received_at") - add_months("usage_month", 1).cast("timestamp_ntz")
    grace_aggs = []
    for hours in grace_hours:
        is_deferred = col("delay") > timedelta(hours=hours)
        grace_aggs.append(
            struct(
                lit(hours).alias("grace_hours"),
                count_if(is_deferred).alias("deferred_events"),
                total(when(is_deferred, col("quantity"))).alias("deferred_quantity"),
            )
        )
    period_events = events.join(months, "usage_month", "left_semi").withColumn(
        "delay", delay
    )
    deferred_usage = (
        monthly_usage(period_events, array(*grace_aggs).alias("waits"))
        .select(*METER_MONTH_KEY, "quantity", inline("waits"))
        .filter("deferred_events > 0")
    )
    on_time_quantity = col("quantity") - col("deferred_quantity")
    deferred_totals = (
        with_charges(
            deferred_usage,
            prices,
            whole_cents=col("quantity"),
            in_time_cents=on_time_quantity,
        )
        .groupBy(format_period("usage_month").alias("billing_period"), "grace_hours")
        .agg(
            F.sum("deferred_events").alias("deferred_events"),
            count_distinct("customer_id").alias("customers"),
            F.sum(col("whole_cents") - col("in_time_cents")).alias("deferred_cents"),
        )
    )
    grid = months.select(
        "billing_period", explode(lit(list(grace_hours))).alias("grace_hours")
    )
    return grid.join(deferred_totals, ["billing_period", "grace_hours"], "left").fillna(
        0
    )
