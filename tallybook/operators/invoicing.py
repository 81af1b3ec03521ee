"""Compute invoice lines from usage events.

A close bills its own month's events that arrived by its cutoff. Events from earlier months that
arrived after the previous cutoff are *late*: they are billed as adjustments, at the incremental
charge for their usage month. Lines depend only on events, cutoffs and prices, so any number of
closes can be recomputed at any time in a single pass over the events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    size,
    when,
)

from tallybook.functions.cutoffs import (
    billing_month,
    covered_by,
    missed_cutoffs,
    received_after,
    occurred_in_months,
)
from tallybook.functions.money import TOTAL_TYPE, total, sum_or_zero
from tallybook.functions.text import concat_text
from tallybook.functions.times import micros_between, format_period
from tallybook.operators import rating
from tallybook.operators.groups import preceding_rows_window
from tallybook.operators.rollup import METER_MONTH_KEY, with_usage_period
from tallybook.periods import Close
from tallybook.sources.literal import create_literal_df
from tallybook.sources.scratch import materialize
from tallybook.sources.skipping import InListFilter, apply_bloom_filter


def invoice_id(period: Column, customer_id: Column) -> Column:
    return concat_text("inv_", period, "_", customer_id)


def events_for_close(events: DataFrame, close: Close) -> DataFrame:
    """Return the events in the month of ``close``, plus the history needed to price its late events.

    Earlier months without late events are pruned entirely. In the rest, files are sorted by customer, so
    other customers' pages are also skipped if the affected customers fit in an IN list. Otherwise, a
    Bloom filter drops events for unaffected customers and meters before any aggregation or shuffle.
    """
    is_prior_month = col("usage_month") < close.period.first_day
    late = events.filter(
        is_prior_month & received_after(close.previous_cutoff) & covered_by(close)
    )
    late = materialize(late.select(*METER_MONTH_KEY).distinct())
    key_filter = InListFilter(late.select("usage_month", "customer_id"))
    if key_filter.lists("customer_id"):
        return events.filter(
            occurred_in_months(close.period) | key_filter.may_match(events.columns)
        )
    affected_history = apply_bloom_filter(
        key_filter.narrow(events.filter(is_prior_month)), late
    )
    return events.filter(occurred_in_months(close.period)).unionByName(affected_history)


def billable_usage(events: DataFrame, closes: Sequence[Close]) -> DataFrame:
    """Return billable usage per customer, meter and usage month for each of the consecutive ``closes``.

    ``quantity`` is billed in ``billing_month``; ``billed_quantity`` was billed by earlier closes.
    Events are pre-aggregated to one row per customer, meter, usage month and billing month,
    regardless of event volume, so all downstream steps can share one shuffle by customer.
    """
    all_closes = list(closes)
    if closes and closes[0].previous_cutoff is not None:
        all_closes.insert(
            0, Close(closes[0].period.plus(-1), closes[0].previous_cutoff)
        )
    totals = (
        events.filter(covered_by(closes[-1]) if closes else lit(False))
        .groupBy(*METER_MONTH_KEY, billing_month(all_closes).alias("billing_month"))
        .agg(total("quantity").alias("quantity"))
        .repartition("customer_id")
    )
    prior_total = F.sum("quantity").over(
        preceding_rows_window(METER_MONTH_KEY, ["billing_month"])
    )
    return totals.withColumn(
        "billed_quantity", coalesce(prior_total, lit(0)).cast(TOTAL_TYPE)
    ).filter(col("billing_month").isin([close.period.first_day for close in closes]))


def invoice_lines(
    events: DataFrame, prices: DataFrame, closes: Sequence[Close]
) -> DataFrame:
    """Return the numbered invoice lines for ``closes``. Usage without a plan fails the job."""
    return build_invoice_lines(billable_usage(events, closes), prices)


def build_invoice_lines(billable: DataFrame, prices: DataFrame) -> DataFrame:
    """Price the output of ``billable_usage`` and return numbered invoice lines.

    Each invoice lists the current month's lines by meter, with tiers ascending and the minimum
    charge last, followed by adjustments ordered by month and meter.
    """
    quantity = col("quantity")
    billed = col("billed_quantity")
    cumulative = billed + quantity
    is_late = col("usage_month") < col("billing_month")
    usage = rating.with_charges(billable, prices, billed_cents=billed)
    tier_condition = when(is_late, rating.ends_in_tier(cumulative)).otherwise(
        rating.reaches_tier(quantity)
    )
    adjustment = rating.line(
        "adjustment",
        item_no=lit(1),
        label=concat_text("late usage for ", format_period("usage_month")),
        quantity=quantity,
        unit_price=lit(None),
        cents=rating.charge_cents(cumulative) - col("billed_cents"),
    )
    lines = rating.explode_lines(
        rating.require_plan(rating.join_tiers(usage, prices, tier_condition, "left")),
        [*METER_MONTH_KEY, "billing_month"],
        when(is_late, adjustment).otherwise(rating.usage_line(quantity)),
        when(~is_late, rating.minimum_line(quantity)),
    )
    invoice_window = Window.partitionBy("customer_id", "billing_month")
    line_no = row_number().over(
        invoice_window.orderBy(is_late, "usage_month", "meter", "item_no")
    )
    return lines.select(
        invoice_id(format_period("billing_month"), col("customer_id")).alias(
            "invoice_id"
        ),
        "customer_id",
        format_period("billing_month").alias("billing_period"),
        line_no.alias("line_no"),
        "kind",
        "meter",
        format_period("usage_month").alias("usage_period"),
        concat_text(col("meter"), ": ", col("label")).alias("description"),
        "quantity",
        "unit_price",
        "amount_cents",
    )


def explain_adjustments(
    events: DataFrame, prices: DataFrame, close: Close
) -> DataFrame:
    """Break down each adjustment in ``close`` into its month's charge before and after the late usage."""
    late_usage = billable_usage(events, [close]).filter("usage_month < billing_month")
    billed = col("billed_quantity")
    charges = rating.with_charges(
        late_usage,
        prices,
        charge_before_cents=billed,
        charge_after_cents=billed + col("quantity"),
    )
    return with_usage_period(
        rating.require_plan(charges, "charge_after_cents").selectExpr(
            *METER_MONTH_KEY,
            "quantity as late_quantity",
            "billed_quantity",
            "charge_before_cents",
            "charge_after_cents",
            "charge_after_cents - charge_before_cents as amount_cents",
        )
    )


def event_lineage(events: DataFrame, closes: Sequence[Close]) -> DataFrame:
    """Map each event to the invoice that bills it, and classify it as usage, adjustment or unbilled."""
    billed_as = expr(
        "case when billing_month = usage_month then 'usage'"
        " when billing_month > usage_month then 'adjustment' else 'unbilled' end"
    )
    return events.withColumn("billing_month", billing_month(closes)).select(
        "event_id",
        format_period("usage_month").alias("usage_period"),
        format_period("billing_month").alias("billing_period"),
        invoice_id(format_period("billing_month"), col("customer_id")).alias(
            "invoice_id"
        ),
        billed_as.alias("billed_as"),
    )


def classify_events_at_close(
    events: DataFrame, stranded: DataFrame, invoices: DataFrame, close: Close
) -> DataFrame:
    """Return each event's status (``fate``) at ``close`` and its customer's invoice total for that close."""
    status = (
        when(col("is_stranded"), "stranded")
        .when(covered_by(close), "billed")
        .otherwise("pending")
    )
    return with_usage_period(
        events.join(
            stranded.selectExpr("event_id", "true as is_stranded"), "event_id", "left"
        )
        .join(
            invoices.selectExpr("customer_id", "total_cents as invoice_cents"),
            "customer_id",
            "left",
        )
        .select(
            "event_id",
            *METER_MONTH_KEY,
            "quantity",
            status.alias("fate"),
            "invoice_cents",
        )
    )


def late_events(events: DataFrame, closes: Sequence[Close]) -> DataFrame:
    """Return events that arrived after a close that would have billed them. Supports streaming input."""
    return (
        events.withColumn("missed", missed_cutoffs(closes))
        .filter("size(missed) > 0")
        .select(
            "event_id",
            "customer_id",
            "meter",
            "quantity",
            format_period("usage_month").alias("usage_period"),
            size("missed").cast("long").alias("closes_missed"),
            micros_between(col("missed")[0], col("received_at")).alias("late_by_us"),
        )
    )


def summarize_close_windows(events: DataFrame, closes: Sequence[Close]) -> DataFrame:
    """Return each close's time bounds and its on-time, late and deferred event counts."""
    bounds = create_literal_df(
        events.sparkSession,
        [
            (str(c.period), c.period.start, c.period.end, str(c.period.plus(1)))
            + (c.previous_cutoff, c.cutoff)
            for c in closes
        ],
        "billing_period string, period_start timestamp_ntz, period_end timestamp_ntz,"
        " next_period string, previous_cutoff timestamp_ntz, closed_at timestamp_ntz",
    )
    month_pair_counts = events.groupBy(
        "usage_month", billing_month(closes).alias("billing_month")
    ).count()
    month = explode(array_distinct(array("usage_month", "billing_month"))).alias(
        "month"
    )
    is_usage_month, is_billing_month = (
        col(name).eqNullSafe(col("month")) for name in ("usage_month", "billing_month")
    )
    conditions = {
        "on_time_events": is_usage_month & is_billing_month,
        "late_events": is_billing_month & ~is_usage_month,
        "deferred_events": is_usage_month & ~is_billing_month,
    }
    counts = (
        month_pair_counts.select("*", month)
        .groupBy(format_period("month").alias("billing_period"))
        .agg(
            *(
                sum_or_zero(when(cond, col("count"))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
    return bounds.join(counts, "billing_period", "left").fillna(0, list(conditions))
