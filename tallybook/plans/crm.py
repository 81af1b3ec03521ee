"""Queries that export the ledger to the CRM and reconcile the two."""

from dataclasses import asdict, astuple
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs import bulk_upload, retries, sync
from tallybook.jobs.close import read_ledger
from tallybook.jobs.month_end import bill_from_requests, run_month_end
from tallybook.jobs.reconcile import reconcile, repair
from tallybook.operators import (
    crm_bulk,
    crm_records,
    crm_sync,
    documents,
    reconciliation,
)
from tallybook.operators.crm_records import RECORD_KEY
from tallybook.sources.crm_files import read_upload_lines
from tallybook.sources.entities import INVOICE, USAGE_SUMMARY
from tallybook.sources.literal import create_literal_df
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import (
    BILLING_PERIODS,
    CRM_BULK_JOBS,
    CRM_INVOICES,
    CRM_SYNC_LOG,
    INGEST_REQUESTS,
    INVOICES,
)
from tallybook.sources.warehouse import open_tables, create_working_copy


def crm_pending_records(spark: SparkSession, location: str) -> DataFrame:
    """Return the records pending for the next sync, with their payloads and send reasons."""
    tables = open_tables(spark, location)
    records = crm_sync.with_send_reason(
        sync.get_ledger_records(tables), tables.read(CRM_SYNC_LOG)
    )
    return records.filter("reason is not null").select(
        *RECORD_KEY, "payload", "payload_hash", "reason"
    )


def sync_ledger_to_crm(spark: SparkSession, location: str) -> DataFrame:
    """Sync every closed month and count the records sent, skipped and failed."""
    warehouse = create_working_copy(spark, location)
    periods = warehouse.snapshot().calendar().periods
    return sync.sync(warehouse, periods).counts(periods)


def force_resync_crm(spark: SparkSession, location: str) -> DataFrame:
    """Resync the full ledger regardless of the sync log, and flag records that were missing from the CRM."""
    warehouse = create_working_copy(spark, location)
    log_before = warehouse.snapshot().read(CRM_SYNC_LOG)
    outcomes = sync.sync(warehouse, force=True).outcomes
    return crm_sync.with_send_reason(outcomes, log_before).selectExpr(
        *RECORD_KEY, "created", "kept_crm_id", "reason is null as logged_current"
    )


def sync_resume_after_outage(spark: SparkSession, location: str) -> DataFrame:
    """Simulate an outage: interrupt the latest month's sync after one step, then resume with retries."""
    warehouse = create_working_copy(spark, location)
    tables = warehouse.snapshot()
    period = tables.calendar().latest.period
    records = materialize(sync.get_ledger_records(tables, [period]))
    steps = [next(retries.run_sync_attempt(warehouse, period, records))]
    steps += retries.sync_with_retries(warehouse, period, pause=timedelta(0))
    schema = "attempt_no int, entity string, sent bigint, skipped bigint, failed bigint"
    return create_literal_df(spark, map(astuple, steps), schema)


def crm_upsert_records(spark: SparkSession, location: str) -> DataFrame:
    """Upsert only the usage summaries into the CRM and return the outcome for each."""
    warehouse = create_working_copy(spark, location)
    records = sync.get_ledger_records(warehouse.snapshot())
    outcomes = sync.sync_records(
        warehouse, records, force=True, entities=[USAGE_SUMMARY]
    ).outcomes
    return crm_sync.summary_merge_report(
        warehouse.snapshot().read(USAGE_SUMMARY.table), outcomes
    )


def crm_export_csv(spark: SparkSession, location: str) -> DataFrame:
    """Export the latest closed month's CSV upload files and return their lines."""
    warehouse = create_working_copy(spark, location)
    period = warehouse.snapshot().calendar().latest.period
    bulk_upload.export_period_files(warehouse, period)
    return read_upload_lines(
        spark, bulk_upload.get_current_export_dir(warehouse.snapshot(), period)
    )


def crm_upload_preflight(spark: SparkSession, location: str) -> DataFrame:
    """Return ledger record fields that violate CRM constraints and would cause non-retryable failures."""
    return crm_records.find_field_violations(
        sync.get_ledger_records(open_tables(spark, location))
    )


def crm_fetch_records(spark: SparkSession, location: str) -> DataFrame:
    """Fetch the CRM record for each ledger invoice, with its parent account."""
    tables = open_tables(spark, location)
    external_ids = tables.read(INVOICES).selectExpr("invoice_id as external_id")
    return crm_records.fetch_records(
        sync.read_crm(tables), INVOICE, external_ids
    ).select(
        "external_id",
        "crm_id",
        "billing_period",
        "status",
        "total",
        "parent_customer",
        "parent_name",
    )


def crm_bulk_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Parse the per-record outcomes of every bulk upload from the CRM's result files."""
    outcomes = crm_bulk.parse_upload_outcomes(
        open_tables(spark, location).read(CRM_BULK_JOBS)
    )
    return outcomes.select(
        "job_id", "external_id", "entity", "success", "created", "crm_id", "error_text"
    )


def sync_log_merge(spark: SparkSession, location: str) -> DataFrame:
    """Merge the bulk upload results into the sync log and return the updated log."""
    warehouse = create_working_copy(spark, location)
    merged = bulk_upload.log_bulk_results(
        warehouse, warehouse.snapshot().read(CRM_BULK_JOBS)
    )
    return merged.read(CRM_SYNC_LOG)


def crm_dead_letters(spark: SparkSession, location: str) -> DataFrame:
    """Return records that have exhausted their upload attempts and need manual intervention."""
    bulk_jobs = open_tables(spark, location).read(CRM_BULK_JOBS)
    return crm_bulk.find_dead_letters(crm_bulk.parse_upload_outcomes(bulk_jobs))


def reconcile_crm(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile every closed month with the CRM and return the drift reports."""
    warehouse = create_working_copy(spark, location)
    reports = reconcile(warehouse, warehouse.snapshot().calendar().periods).reports
    return reports.drop("run_no", "ran_at", "details")


def repair_crm_drift(spark: SparkSession, location: str) -> DataFrame:
    """Repair CRM drift and return per-entity counts of initial drift, records sent and remaining drift."""
    return repair(create_working_copy(spark, location))


def crm_field_differences(spark: SparkSession, location: str) -> DataFrame:
    """Return records missing from the CRM and fields that differ from the ledger."""
    tables = open_tables(spark, location)
    comparison = reconciliation.compare_with_crm(
        sync.get_ledger_records(tables), sync.read_crm(tables)
    )
    return reconciliation.field_differences(comparison)


def ledger_vs_crm_totals(spark: SparkSession, location: str) -> DataFrame:
    """Compare ledger and CRM invoice totals and break down any discrepancy."""
    tables = open_tables(spark, location)
    return reconciliation.reconcile_totals(
        tables.read(BILLING_PERIODS), tables.read(INVOICES), tables.read(CRM_INVOICES)
    )


def crm_record_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count CRM records per entity, including unmatched records that reconciliation does not check."""
    tables = open_tables(spark, location)
    return reconciliation.count_unmatched_records(
        sync.get_ledger_records(tables),
        sync.read_crm(tables),
        tables.read(CRM_SYNC_LOG),
    )


def month_end_run(spark: SparkSession, location: str) -> DataFrame:
    """Close, sync and reconcile the first open month, and return a one-row run summary."""
    warehouse = create_working_copy(spark, location)
    close = warehouse.snapshot().calendar().upcoming()
    summary = run_month_end(warehouse, close.period, close.cutoff)
    metrics = {
        name: value for name, value in asdict(summary).items() if isinstance(value, int)
    }
    schema = ", ".join(
        ["billing_period string", *(f"{name} bigint" for name in metrics)]
    )
    return create_literal_df(
        spark, [(summary.billing_period, *metrics.values())], schema
    )


def requests_to_crm_end_to_end(spark: SparkSession, location: str) -> DataFrame:
    """Process pending requests from ingestion to CRM sync, and return each invoice with its CRM total."""
    warehouse = create_working_copy(spark, location)
    initial_snapshot = warehouse.snapshot()
    period = initial_snapshot.calendar().upcoming().period
    bill_from_requests(warehouse, initial_snapshot.read(INGEST_REQUESTS), period)
    final_snapshot = warehouse.snapshot()
    invoices = documents.with_line_totals(*read_ledger(final_snapshot, [period]))
    return reconciliation.with_crm_totals(
        invoices, final_snapshot.read(CRM_INVOICES)
    ).select(
        "invoice_id",
        "customer_id",
        "total_cents",
        "adjustment_cents",
        "content_hash",
        "crm_total_cents",
    )
