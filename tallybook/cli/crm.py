"""CLI commands for CRM export and reconciliation."""

from dataclasses import asdict

from pyspark.sql.functions import col

from tallybook.cli.commands import (
    FORMAT_ARG,
    MONTH_ARG,
    OPTIONAL_MONTH_ARG,
    NEEDS_ATTENTION,
    OK,
    OUTPUT_ARGS,
    Call,
    Commands,
    argument,
)
from tallybook.jobs import bulk_upload, retries
from tallybook.jobs import reconcile as reconcile_jobs
from tallybook.jobs import sync as sync_jobs
from tallybook.operators import crm_records
from tallybook.operators.dashboard import latest_reconciliations
from tallybook.periods import Period
from tallybook.sources.inputs import read_input
from tallybook.sources.literal import create_literal_df
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import CRM_BULK_JOBS, RECONCILIATION_RUNS

_ENTITIES = {entity.name: entity for entity in crm_records.ENTITIES}

commands = Commands()


@commands.add(
    OPTIONAL_MONTH_ARG,
    argument("--force", "also send what is logged", action="store_true"),
    *OUTPUT_ARGS,
)
def sync(call: Call) -> int:
    """Sync changed ledger records to the CRM."""
    periods = _get_closed_periods(call)
    result = sync_jobs.sync(call.warehouse, periods, call.args.force)
    call.show(result.counts(periods), "billing_period", "entity")
    if result.failed:
        call.report({"failed": result.failed, "errors": result.errors()})
    return NEEDS_ATTENTION if result.failed else OK


@commands.add(
    argument(
        "month",
        "YYYY-MM or 'previous'; default: all parked",
        type=Period.parse,
        nargs="?",
    )
)
def sync_retry(call: Call) -> int:
    """Sync a month and park (dead-letter) it if retries are exhausted, or replay the parked months."""
    periods = (
        _get_closed_periods(call)
        if call.args.month
        else retries.parked_syncs(call.tables())
    )
    for period in periods:
        for step in retries.sync_with_retries(call.warehouse, period):
            call.report({"billing_period": period, **asdict(step)})
    return (
        NEEDS_ATTENTION
        if set(periods) & set(retries.parked_syncs(call.tables()))
        else OK
    )


@commands.add(MONTH_ARG)
def export(call: Call) -> None:
    """Write a month's records as CSV files for the CRM's bulk upload."""
    call.report(
        {"folder": bulk_upload.export_period_files(call.warehouse, call.args.month)}
    )


@commands.add(OPTIONAL_MONTH_ARG, *OUTPUT_ARGS)
def preflight(call: Call) -> int:
    """List the ledger record fields that violate the CRM's field definitions."""
    periods = [call.args.month] if call.args.month else None
    violations_df = materialize(
        crm_records.find_field_violations(
            sync_jobs.get_ledger_records(call.tables(), periods)
        )
    )
    call.show(violations_df, *crm_records.RECORD_KEY, "field_name")
    return OK if violations_df.isEmpty() else NEEDS_ATTENTION


@commands.add(argument("uploads", "files of finished bulk uploads"), FORMAT_ARG)
def log_uploads(call: Call) -> None:
    """Merge bulk upload results into the sync log."""
    bulk_jobs_df = read_input(
        call.spark, CRM_BULK_JOBS, call.args.uploads, call.args.format
    )
    call.report(
        {"version": bulk_upload.log_bulk_results(call.warehouse, bulk_jobs_df).version}
    )


@commands.add(
    argument("customer", "a customer id"), argument("name", "the account's name")
)
def account(call: Call) -> None:
    """Create or rename one CRM account."""
    outcome_df = sync_jobs.upsert_account(
        call.warehouse, call.args.customer, call.args.name
    )
    call.show_one(outcome_df, f"account {call.args.customer}")


@commands.add(
    argument("entity", "the kind of record", choices=_ENTITIES),
    argument("external_id", "its id"),
)
def crm_record(call: Call) -> None:
    """Show one CRM record with its parent account."""
    entity = _ENTITIES[call.args.entity]
    external_id = call.args.external_id
    ids_df = create_literal_df(call.spark, [(external_id,)], "external_id string")
    records_df = crm_records.fetch_records(
        sync_jobs.read_crm(call.tables()), entity, ids_df
    )
    call.show_one(records_df, f"{entity.name} {external_id}")


@commands.add(OPTIONAL_MONTH_ARG, *OUTPUT_ARGS)
def reconcile(call: Call) -> int:
    """Compare the ledger with the CRM and store a drift report."""
    result = reconcile_jobs.reconcile(call.warehouse, _get_closed_periods(call))
    call.show(result.reports, "billing_period")
    return NEEDS_ATTENTION if result.drift() else OK


@commands.add(OPTIONAL_MONTH_ARG, *OUTPUT_ARGS)
def repair(call: Call) -> int:
    """Resync drifted records and verify that no drift remains."""
    counts_df = materialize(
        reconcile_jobs.repair(call.warehouse, _get_closed_periods(call))
    )
    call.show(counts_df, "entity")
    return OK if counts_df.filter("drift_after > 0").isEmpty() else NEEDS_ATTENTION


@commands.add(MONTH_ARG)
def drift_report(call: Call) -> None:
    """Show a month's latest stored drift report."""
    runs_df = call.tables().read(RECONCILIATION_RUNS)
    month_runs_df = runs_df.filter(col("billing_period") == str(call.args.month))
    call.show_one(
        latest_reconciliations(month_runs_df), f"reconciliation of {call.args.month}"
    )


def _get_closed_periods(call: Call) -> list[Period]:
    calendar = call.tables().calendar()
    return (
        [calendar.close_of(call.args.month).period]
        if call.args.month
        else calendar.periods
    )
