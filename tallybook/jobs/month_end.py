"""Run the month-end jobs in sequence.

Every stage is idempotent and detects its earlier progress in the warehouse, so an interrupted run
can be restarted without creating duplicate invoices or CRM records.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tallybook.errors import ConsistencyCheckError, CloseRejectedError
from tallybook.jobs import rollup
from tallybook.jobs.close import close_period, get_latest_received_at
from tallybook.jobs.ingest import ingest_requests
from tallybook.jobs.reconcile import reconcile
from tallybook.jobs.rerate import rerate
from tallybook.jobs.sync import get_ledger_records, sync_records
from tallybook.periods import Period
from tallybook.sources.scratch import materialize
from tallybook.sources.warehouse import Warehouse
from tallybook.threads import run_concurrently


@dataclass(frozen=True)
class MonthEndResult:
    """Combined results of the period close, CRM sync and reconciliation."""

    billing_period: str
    invoices: int
    total_cents: int
    adjustment_lines: int
    sent: int
    skipped: int
    failed: int
    missing: int
    mismatched: int
    crm_total_cents: int
    errors: list[str]

    @property
    def drift(self) -> int:
        return self.missing + self.mismatched


def run_month_end(
    warehouse: Warehouse,
    period: Period,
    cutoff: datetime | None = None,
    force: bool = False,
) -> MonthEndResult:
    """Close the period, sync it to the CRM and reconcile it, even if some records fail to sync."""
    close_result = close_period(warehouse, period, cutoff)
    records = materialize(get_ledger_records(warehouse.snapshot(), [period]))
    sync_result = sync_records(warehouse, records, force)
    report = reconcile(warehouse, [period], records).reports.first()
    return MonthEndResult(
        billing_period=close_result.billing_period,
        invoices=close_result.invoices,
        total_cents=close_result.total_cents,
        adjustment_lines=close_result.adjustment_lines,
        sent=sync_result.sent,
        skipped=report.checked - sync_result.sent,
        failed=sync_result.failed,
        missing=report.missing,
        mismatched=report.mismatched,
        crm_total_cents=report.crm_total_cents,
        errors=sync_result.errors(),
    )


def bill_from_requests(
    warehouse: Warehouse, requests: DataFrame, period: Period
) -> MonthEndResult:
    """Ingest requests, rebuild the rollup, run month-end on all received events and verify the result.

    Raises ``ConsistencyCheckError`` unless the rollup matches the raw events, the CRM matches the ledger
    and re-rating the period produces no changes.
    """
    ingest_requests(warehouse, requests)
    tables = rollup.rebuild(warehouse)
    _, cutoff = run_concurrently(
        warehouse.spark,
        lambda: rollup.verify_total(tables),
        lambda: get_latest_received_at(tables, since=period.end),
    )
    if cutoff is None:
        raise CloseRejectedError(
            "not_over", f"no event has been received since the end of {period}"
        )
    # Re-rating depends only on the close, so it runs concurrently with the many small CRM steps.
    close_period(warehouse, period, cutoff)
    result, changed_count = run_concurrently(
        warehouse.spark,
        lambda: run_month_end(warehouse, period, cutoff, force=True),
        lambda: rerate(warehouse.snapshot(), period).filter("not identical").count(),
    )
    if result.drift or result.crm_total_cents != result.total_cents:
        raise ConsistencyCheckError(
            f"the CRM differs from the ledger in {result.drift} records of {period}"
        )
    if changed_count:
        raise ConsistencyCheckError(
            f"re-rating would change {changed_count} invoices of {period}"
        )
    return result
