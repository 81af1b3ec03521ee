"""CLI commands for price plans, period closes and invoices."""

from pyspark.sql.functions import desc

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
    month,
    time,
)
from tallybook.jobs import close as close_jobs
from tallybook.jobs import disputes, price_plans
from tallybook.jobs import month_end as month_end_jobs
from tallybook.jobs import replay as replay_jobs
from tallybook.jobs import rerate as rerate_jobs
from tallybook.operators import dashboard, documents, rerating
from tallybook.sources.inputs import read_input
from tallybook.sources.literal import create_literal_df
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import (
    BILLING_PERIODS,
    CRM_SYNC_LOG,
    INGEST_REQUESTS,
    INVOICES,
    PLAN_SUBMISSIONS,
    RECONCILIATION_RUNS,
)

_CUTOFF_ARG = argument(
    "--cutoff", "bill events received by then; default: a minute ago", type=time
)
_INVOICE_ID_ARG = argument("invoice_id", "like inv_2026-01_acme")

commands = Commands()


@commands.add()
def seed_plans(call: Call) -> None:
    """Insert any missing default price plans."""
    call.report({"inserted": price_plans.seed_defaults(call.warehouse)})


@commands.add(
    argument("submissions", "files of proposed plan versions"), FORMAT_ARG, *OUTPUT_ARGS
)
def load_plans(call: Call) -> None:
    """Validate submitted plan versions and insert the new ones."""
    submissions_df = read_input(
        call.spark, PLAN_SUBMISSIONS, call.args.submissions, call.args.format
    )
    outcomes_df = price_plans.load_submissions(call.warehouse, submissions_df)
    call.show(
        outcomes_df.select("submission_id", "outcome", "broken_rules"), "submission_id"
    )


@commands.add(MONTH_ARG, _CUTOFF_ARG)
def close(call: Call) -> None:
    """Close a month and store its invoices."""
    call.report(
        close_jobs.close_period(call.warehouse, call.args.month, call.args.cutoff)
    )


@commands.add()
def close_overdue(call: Call) -> None:
    """Close every month that is overdue, oldest first."""
    call.report({"closed": close_jobs.close_overdue(call.warehouse)})


@commands.add(MONTH_ARG, _CUTOFF_ARG)
def month_end(call: Call) -> int:
    """Close a month, sync it to the CRM and reconcile it."""
    result = month_end_jobs.run_month_end(
        call.warehouse, call.args.month, call.args.cutoff
    )
    call.report(result)
    return NEEDS_ATTENTION if result.failed or result.drift else OK


@commands.add(argument("requests", "files of raw requests"), MONTH_ARG, FORMAT_ARG)
def end_to_end(call: Call) -> None:
    """Ingest requests, run month-end processing on all received events, and verify the result."""
    requests_df = read_input(
        call.spark, INGEST_REQUESTS, call.args.requests, call.args.format
    )
    call.report(
        month_end_jobs.bill_from_requests(call.warehouse, requests_df, call.args.month)
    )


@commands.add(*OUTPUT_ARGS)
def periods(call: Call) -> None:
    """List the closed months with their totals and latest drift."""
    tables = call.tables()
    source_dfs = (
        tables.read(table) for table in (BILLING_PERIODS, INVOICES, RECONCILIATION_RUNS)
    )
    call.show(dashboard.summarize_closed_months(*source_dfs), "billing_period")


@commands.add(
    argument("--customer", "only this customer"),
    argument("--month", "only this month", type=month),
    *OUTPUT_ARGS,
)
def invoices(call: Call) -> None:
    """List invoices with their CRM sync status, up to 500 a month."""
    tables, args = call.tables(), call.args
    pages_df = dashboard.first_invoice_pages(
        tables.read(INVOICES), tables.read(CRM_SYNC_LOG), args.customer, args.month
    )
    call.show(pages_df, desc("billing_period"), "list_no")


@commands.add(_INVOICE_ID_ARG)
def invoice(call: Call) -> None:
    """Show one invoice with its lines, its document and its hash."""
    stored_invoice = close_jobs.read_invoice(call.tables(), call.args.invoice_id)
    call.show_one(
        documents.assemble_stored_invoices(*stored_invoice),
        f"invoice {call.args.invoice_id}",
    )


@commands.add(argument("event_ids", "the disputed events", nargs="+"), *OUTPUT_ARGS)
def trace(call: Call) -> int:
    """Show events with their customer's usage and the invoice that should bill them."""
    ids_df = create_literal_df(
        call.spark, [(event_id,) for event_id in call.args.event_ids], "event_id string"
    )
    trace_df = materialize(disputes.trace_events(call.tables(), ids_df))
    call.show(trace_df, "event_id")
    return OK if trace_df.filter("not is_stored").isEmpty() else NEEDS_ATTENTION


@commands.add(OPTIONAL_MONTH_ARG, *OUTPUT_ARGS)
def rerate(call: Call) -> None:
    """List the invoices that would change if rerated with current events and plans (dry run)."""
    call.show(rerate_jobs.rerate_changes(call.tables(), call.args.month), "invoice_id")


@commands.add(OPTIONAL_MONTH_ARG, *OUTPUT_ARGS)
def rerate_summary(call: Call) -> None:
    """Summarize rerating per month: the number of unchanged invoices and the difference in cents."""
    call.show(
        rerate_jobs.rerate_totals(call.tables(), call.args.month), "billing_period"
    )


@commands.add(OPTIONAL_MONTH_ARG, *OUTPUT_ARGS)
def rerate_lines(call: Call) -> None:
    """List the invoice lines that would change if rerated with current events and plans."""
    call.show(
        rerate_jobs.rerate_lines(call.tables(), call.args.month),
        "invoice_id",
        *rerating.LINE_KEY,
    )


@commands.add(_INVOICE_ID_ARG)
def rerate_invoice(call: Call) -> None:
    """Recompute one invoice and compare it with the stored version."""
    comparison_df = rerate_jobs.rerate_invoice(call.tables(), call.args.invoice_id)
    call.show_one(comparison_df, f"invoice {call.args.invoice_id}")


@commands.add(
    argument("scratch", "a folder outside the warehouse for the shuffled copies"),
    argument("--runs", "how many copies to rebuild from", type=int, default=2),
    argument("--seed", "picks the shuffled orders", type=int, default=1),
)
def replay(call: Call) -> int:
    """Rebuild all invoices from shuffled copies of the event log and compare their hashes."""
    report = replay_jobs.replay(
        call.tables(), call.args.scratch, call.args.runs, call.args.seed
    )
    call.report(report)
    return OK if report.runs_agree and report.ledger_matches else NEEDS_ATTENTION
