"""Queries that read, report on and audit the stored invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallybook.jobs import disputes, rollup
from tallybook.jobs.close import get_billing_prices
from tallybook.operators import audit, dashboard, digest, documents, revenue
from tallybook.operators.groups import top_per_group
from tallybook.sources.tables import (
    BILLING_PERIODS,
    CRM_SYNC_LOG,
    INVOICE_LINES,
    INVOICES,
    USAGE_EVENTS,
)
from tallybook.sources.warehouse import Snapshot, open_tables, create_working_copy


def invoice_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return each invoice's canonical JSON document and whether it matches the stored hash."""
    return documents.verify_hashes(*_read_ledger(open_tables(spark, location)))


def invoice_statements(spark: SparkSession, location: str) -> DataFrame:
    """Return invoice lines with quantities and amounts formatted for customer statements."""
    return documents.format_statement_lines(*_read_ledger(open_tables(spark, location)))


def list_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Return the first page of each month's invoice list, with CRM sync status."""
    tables = open_tables(spark, location)
    return dashboard.first_invoice_pages(
        tables.read(INVOICES), tables.read(CRM_SYNC_LOG)
    )


def invoice_set_digest(spark: SparkSession, location: str) -> DataFrame:
    """Compute a SHA-256 digest per month and for the whole ledger, for comparing two copies."""
    return digest.compute_set_digests(open_tables(spark, location).read(INVOICES))


def invoice_bucket_checksums(spark: SparkSession, location: str) -> DataFrame:
    """Compute invoice checksums per month and bucket in parallel, to find where two copies differ."""
    return digest.compute_bucket_checksums(open_tables(spark, location).read(INVOICES))


def trace_disputed_events(spark: SparkSession, location: str) -> DataFrame:
    """Copy the tables into a layout for key lookups and trace the largest event per meter and month."""
    source = open_tables(spark, location)
    warehouse = create_working_copy(spark, location, [BILLING_PERIODS])
    source_dfs = {
        table: source.read(table) for table in (USAGE_EVENTS, INVOICES, INVOICE_LINES)
    }
    warehouse.commit(warehouse.snapshot(), add=source_dfs)
    tables = rollup.rebuild(warehouse)
    order_by = [desc("quantity"), "event_id"]
    largest_events = top_per_group(
        tables.read(USAGE_EVENTS), ["meter", "usage_month"], order_by, 1, "place"
    )
    return disputes.trace_events(tables, largest_events).drop("is_stored")


def audit_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Count rows that fail key, constraint or invoice arithmetic checks."""
    tables = open_tables(spark, location)
    return audit.count_rule_violations(
        tables.read(USAGE_EVENTS), tables.read(BILLING_PERIODS), *_read_ledger(tables)
    )


def audit_table_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count key and check constraint violations in the plan, period, ledger, sync log and CRM tables."""
    tables = open_tables(spark, location)
    return audit.count_constraint_violations(
        {table: tables.read(table) for table in audit.CONSTRAINTS}
    )


def billed_quantity_proof(spark: SparkSession, location: str) -> DataFrame:
    """Find mismatches between billed and event quantities. No rows means all usage was billed once."""
    tables = open_tables(spark, location)
    latest_close = tables.calendar().latest
    return audit.find_quantity_mismatches(
        tables.read(USAGE_EVENTS), *_read_ledger(tables), latest_close
    )


def billing_true_up(spark: SparkSession, location: str) -> DataFrame:
    """Compute customers' monthly overcharges and undercharges, including all adjustments."""
    tables = open_tables(spark, location)
    prices = get_billing_prices(tables)
    latest_close = tables.calendar().latest
    return audit.find_charge_mismatches(
        tables.read(USAGE_EVENTS), prices, *_read_ledger(tables), latest_close
    )


def revenue_by_usage_month(spark: SparkSession, location: str) -> DataFrame:
    """Restate billed revenue by the month in which it was earned."""
    return revenue.by_usage_month(*_read_ledger(open_tables(spark, location)))


def minimum_commit_report(spark: SparkSession, location: str) -> DataFrame:
    """Report customers billed for a shortfall against their minimum commitment."""
    return revenue.unused_commitments(*_read_ledger(open_tables(spark, location)))


def top_customers_by_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return each month's 20 largest invoices, with revenue share and month-over-month change."""
    return revenue.largest_invoices(open_tables(spark, location).read(INVOICES))


def _read_ledger(tables: Snapshot) -> tuple[DataFrame, DataFrame]:
    return tables.read(INVOICES), tables.read(INVOICE_LINES)
