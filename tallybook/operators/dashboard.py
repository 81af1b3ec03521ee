"""Listings and time series for the billing dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from tallybook.functions.money import total
from tallybook.functions.times import day_of, month_of
from tallybook.operators.accruals import estimate_meter_charges
from tallybook.operators.groups import last_per_key, top_per_group
from tallybook.periods import Period
from tallybook.sources.entities import INVOICE

PAGE_SIZE = 500
GRANULARITIES = ("hourly", "daily")


def customers(events: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the meter count, latest update time and invoice count for each customer with usage."""
    usage = events.groupBy("customer_id").agg(
        count_distinct("meter").alias("meters"),
        F.max("received_at").alias("updated_at"),
    )
    invoice_counts = invoices.groupBy("customer_id").agg(count("*").alias("invoices"))
    return usage.join(invoice_counts, "customer_id", "left").fillna(0, ["invoices"])


def usage_series(
    hourly_usage: DataFrame, granularities: Sequence[str] = GRANULARITIES
) -> DataFrame:
    """Aggregate hourly usage into a time series per customer and meter: by hour, by day or both."""
    bucket_starts = {
        "hourly": col("hour_start"),
        "daily": day_of("hour_start").cast("timestamp_ntz"),
    }
    buckets = [
        struct(
            lit(name).alias("granularity"), bucket_starts[name].alias("bucket_start")
        )
        for name in granularities
    ]
    return (
        hourly_usage.select("*", inline(array(*buckets)))
        .groupBy("customer_id", "granularity", "bucket_start", "meter")
        .agg(total("quantity").alias("quantity"))
    )


def month_to_date_usage(
    hourly_usage: DataFrame, prices: DataFrame, period: Period
) -> DataFrame:
    """Aggregate one month's usage per customer and meter, with the charge to date and latest update time."""
    usage = hourly_usage.groupBy(
        "customer_id", "meter", month_of("hour_start").alias("usage_month")
    ).agg(total("quantity").alias("quantity"), F.max("updated_at").alias("updated_at"))
    return estimate_meter_charges(usage, prices).filter(
        col("usage_period") == str(period)
    )


def first_invoice_pages(
    invoices: DataFrame,
    sync_log: DataFrame,
    customer_id: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return the first page of each month's invoices, ordered by customer, with their CRM sync status."""
    if customer_id is not None:
        invoices = invoices.filter(col("customer_id") == customer_id)
    if period is not None:
        invoices = invoices.filter(col("billing_period") == str(period))
    sync_statuses = sync_log.filter(col("entity") == INVOICE.name).selectExpr(
        "external_id as invoice_id", "status as sync_status", "synced_at"
    )
    return (
        top_per_group(
            invoices, ["billing_period"], ["customer_id"], PAGE_SIZE, "list_no"
        )
        .join(sync_statuses, "invoice_id", "left")
        .select(
            "billing_period",
            "list_no",
            "invoice_id",
            "customer_id",
            "status",
            "total_cents",
            "sync_status",
            "synced_at",
        )
    )


def latest_reconciliations(runs: DataFrame) -> DataFrame:
    """Return the latest drift report for each month."""
    return last_per_key(runs, ["billing_period"], ["run_no"])


def summarize_closed_months(
    periods: DataFrame, invoices: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each closed month with its invoice totals and latest reconciliation result."""
    invoice_totals = invoices.groupBy("billing_period").agg(
        count("*").alias("invoices"), F.sum("total_cents").alias("total_cents")
    )
    latest_runs = latest_reconciliations(runs).selectExpr(
        "billing_period", "run_no", "drift", "ran_at as reconciled_at"
    )
    return (
        periods.select("billing_period", "closed_at")
        .join(invoice_totals, "billing_period", "left")
        .fillna(0)
        .join(latest_runs, "billing_period", "left")
    )
