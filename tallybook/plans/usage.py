"""Queries on usage over time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallybook.jobs.rollup import get_customer_hourly_usage, rebuild, run_pass
from tallybook.operators import dashboard, monitoring, rollup
from tallybook.sources.tables import INVOICES, USAGE_EVENTS, USAGE_HOURLY
from tallybook.sources.warehouse import open_tables, create_working_copy

# Default timestamps for the simulated incremental rollup passes.
PASS_TIMES = (datetime(2026, 4, 1), datetime(2026, 5, 15, 12, 30), datetime(2026, 7, 1))


def hourly_usage(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the full hourly usage table from the events in one batch."""
    tables = rebuild(create_working_copy(spark, location))
    return tables.read(USAGE_HOURLY).select(*rollup.CELL_KEY, "quantity", "events")


def incremental_hourly_rollup(
    spark: SparkSession, location: str, pass_times: Sequence[datetime] = PASS_TIMES
) -> DataFrame:
    """Build hourly usage incrementally, recomputing only dirty cells. The final pass has no arrival cutoff."""
    warehouse = create_working_copy(spark, location)
    for pass_time in pass_times[:-1]:
        run_pass(warehouse, pass_time, received_through=pass_time)
    run_pass(warehouse, pass_times[-1])
    return (
        warehouse.snapshot()
        .read(USAGE_HOURLY)
        .select(*rollup.CELL_KEY, "quantity", "updated_at")
    )


def daily_usage(spark: SparkSession, location: str) -> DataFrame:
    """Return usage and the number of active hours per customer, meter and UTC day."""
    daily_df = rollup.daily_totals(open_tables(spark, location).read(USAGE_EVENTS))
    return daily_df.select(
        *rollup.METER_DAY_KEY, "quantity", "active_hours", "updated_at"
    )


def rollup_pass_report(spark: SparkSession, location: str) -> DataFrame:
    """Count the dirty cells and changed rows for each simulated nightly rollup pass."""
    return rollup.estimate_nightly_workload(
        open_tables(spark, location).read(USAGE_EVENTS)
    )


def customer_usage_series(spark: SparkSession, location: str) -> DataFrame:
    """Return hourly and daily usage in the first open month for the customer with the most events."""
    tables = open_tables(spark, location)
    events_df = tables.read(USAGE_EVENTS)
    period = tables.calendar().upcoming().period
    busiest = (
        events_df.groupBy("customer_id")
        .count()
        .orderBy(desc("count"), "customer_id")
        .first()
    )
    return dashboard.usage_series(
        get_customer_hourly_usage(
            tables, busiest.customer_id if busiest else "", period
        )
    )


def customer_overview(spark: SparkSession, location: str) -> DataFrame:
    """Return the meter count, latest arrival time and invoice count for each customer with usage."""
    tables = open_tables(spark, location)
    return dashboard.customers(tables.read(USAGE_EVENTS), tables.read(INVOICES))


def arrival_lag_report(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact percentiles of event arrival lag per meter and month."""
    return monitoring.lag_percentiles(open_tables(spark, location).read(USAGE_EVENTS))


def approx_arrival_lag_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute approximate percentiles of arrival lag per day in a single scan."""
    return monitoring.daily_lag_sketch(open_tables(spark, location).read(USAGE_EVENTS))


def approx_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily and trailing 30-day active customer counts per meter."""
    return monitoring.active_customers(open_tables(spark, location).read(USAGE_EVENTS))


def approx_monthly_usage_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute approximate quantiles of customers' monthly usage per meter, for choosing tier bounds."""
    events_df = open_tables(spark, location).read(USAGE_EVENTS)
    return monitoring.usage_distribution(rollup.monthly_usage(events_df))
