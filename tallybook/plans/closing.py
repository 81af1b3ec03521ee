"""Queries that preview, run and explain billing period closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallybook.functions.times import timestamp_literal, utc_now
from tallybook.jobs.close import (
    CUTOFF_LAG,
    get_billing_prices,
    close_overdue,
    close_period,
    draft_lines,
    read_ledger,
)
from tallybook.jobs.ingest import ingest_requests
from tallybook.operators import invoicing
from tallybook.operators.documents import (
    INVOICE_COLUMNS,
    LINE_COLUMNS,
    with_line_totals,
)
from tallybook.sources.tables import INGEST_REQUESTS, STRANDED_EVENTS, USAGE_EVENTS
from tallybook.sources.warehouse import open_tables, create_working_copy


def close_month(spark: SparkSession, location: str) -> DataFrame:
    """Close the first open month at its scheduled cutoff and return the resulting invoices."""
    warehouse = create_working_copy(spark, location)
    close = warehouse.snapshot().calendar().upcoming()
    close_period(warehouse, close.period, close.cutoff)
    invoices = with_line_totals(*read_ledger(warehouse.snapshot(), [close.period]))
    return invoices.select(
        *INVOICE_COLUMNS, "status", "line_count", "total_cents", "content_hash"
    )


def close_backlog_months(spark: SparkSession, location: str) -> DataFrame:
    """Close every overdue month in order and return the new invoices."""
    warehouse = create_working_copy(spark, location)
    closed_periods = close_overdue(warehouse)
    invoices = with_line_totals(*read_ledger(warehouse.snapshot(), closed_periods))
    return invoices.select(
        *INVOICE_COLUMNS, "total_cents", "adjustment_cents", "content_hash"
    )


def close_during_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Close the next month while batch requests are still queued, and classify each new event.

    An event is ``billed``, ``pending`` a later close, or ``stranded`` (within the cutoff but ingested after the close).
    """
    warehouse = create_working_copy(spark, location)
    initial_snapshot = warehouse.snapshot()
    requests = initial_snapshot.read(INGEST_REQUESTS)
    period = initial_snapshot.calendar().upcoming().period
    cutoff = (requests.agg(F.max("received_at")).first()[0] or utc_now()) - CUTOFF_LAG
    is_pre_close = (col("endpoint") == "single") & (
        col("received_at") <= timestamp_literal(cutoff)
    )
    ingest_requests(warehouse, requests.filter(is_pre_close))
    close_period(warehouse, period, cutoff)
    ingest_requests(warehouse, requests.filter(~is_pre_close))
    tables = warehouse.snapshot()
    new_events = tables.added_since(
        USAGE_EVENTS, initial_snapshot.position(USAGE_EVENTS)
    )
    invoices, _ = read_ledger(tables, [period])
    return invoicing.classify_events_at_close(
        new_events, tables.read(STRANDED_EVENTS), invoices, tables.calendar().latest
    )


def draft_invoice_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return the numbered invoice lines that the next scheduled close would write."""
    tables = open_tables(spark, location)
    return draft_lines(tables, tables.calendar().upcoming()).select(
        "invoice_id", *LINE_COLUMNS
    )


def late_usage_adjustments(spark: SparkSession, location: str) -> DataFrame:
    """Return a breakdown of the next close's adjustments for late-arriving usage."""
    tables = open_tables(spark, location)
    close = tables.calendar().upcoming()
    events = invoicing.events_for_close(tables.read(USAGE_EVENTS), close)
    return invoicing.explain_adjustments(events, get_billing_prices(tables), close)


def billing_windows(spark: SparkSession, location: str) -> DataFrame:
    """Return each closed month's bounds and cutoffs, with on-time, late and deferred event counts."""
    tables = open_tables(spark, location)
    return invoicing.summarize_close_windows(
        tables.read(USAGE_EVENTS), tables.calendar().closes
    )


def event_invoice_lineage(spark: SparkSession, location: str) -> DataFrame:
    """Map each event to the single invoice that should bill it."""
    tables = open_tables(spark, location)
    return invoicing.event_lineage(tables.read(USAGE_EVENTS), tables.calendar().closes)
