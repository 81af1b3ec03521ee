"""Detect and repair drift between the CRM and the ledger."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from tallybook.functions.money import sum_or_zero
from tallybook.functions.times import timestamp_literal, utc_now
from tallybook.jobs.sync import read_crm, get_ledger_records, sync_records
from tallybook.operators import reconciliation
from tallybook.operators.crm_records import RECORD_KEY
from tallybook.periods import Period
from tallybook.sources.literal import create_literal_df
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import CRM_SYNC_LOG, RECONCILIATION_RUNS
from tallybook.sources.warehouse import Warehouse

_RUNS_MARK = "reconciliations"


@dataclass(frozen=True)
class ReconciliationResult:
    """The stored ``reports``, one per period, and the ``compared`` records they summarize."""

    reports: DataFrame
    compared: DataFrame

    @property
    def drifted(self) -> DataFrame:
        return self.compared.filter("finding is not null")

    def drift(self) -> int:
        return self.reports.agg(sum_or_zero("drift")).first()[0]


def reconcile(
    warehouse: Warehouse,
    periods: Sequence[Period] | None = None,
    records: DataFrame | None = None,
) -> ReconciliationResult:
    """Compare the CRM with the ledger for ``periods`` and append the reports to the run history.

    Defaults to all periods with invoices. Pass ``records`` to reuse already computed ledger records.
    """
    base = warehouse.snapshot()
    records = get_ledger_records(base, periods) if records is None else records
    comparison = materialize(reconciliation.compare_with_crm(records, read_crm(base)))
    if periods is None:
        periods_df = comparison.select(
            explode("billing_periods").alias("billing_period")
        ).distinct()
    else:
        periods_df = create_literal_df(
            base.spark, [(str(p),) for p in periods], "billing_period string"
        )
    run_no = base.marks.get(_RUNS_MARK, 0) + 1
    reports = reconciliation.drift_reports(comparison, periods_df).withColumns(
        {"run_no": lit(run_no), "ran_at": timestamp_literal(utc_now())}
    )
    committed = warehouse.commit(
        base, add={RECONCILIATION_RUNS: reports}, marks={_RUNS_MARK: run_no}
    )
    return ReconciliationResult(
        committed.added_since(RECONCILIATION_RUNS, base.position(RECONCILIATION_RUNS)),
        comparison,
    )


def delete_sync_log_entries(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Delete ``records`` from the sync log so the next sync resends them, and return the deleted rows."""
    base = warehouse.snapshot()
    sync_log = base.read(CRM_SYNC_LOG)
    if not records.isEmpty():
        warehouse.commit(
            base,
            replace={CRM_SYNC_LOG: sync_log.join(records, RECORD_KEY, "left_anti")},
        )
    return sync_log.join(records, RECORD_KEY, "left_semi")


def repair(warehouse: Warehouse, periods: Sequence[Period] | None = None) -> DataFrame:
    """Reconcile, resend drifted records and reconcile again. Return counts per entity."""
    records = materialize(get_ledger_records(warehouse.snapshot(), periods))
    before = reconcile(warehouse, periods, records)
    deleted_entries = delete_sync_log_entries(warehouse, before.drifted)
    outcomes = sync_records(warehouse, records).outcomes
    after = reconcile(warehouse, periods, records)
    return reconciliation.counts_by_entity(
        checked=before.compared,
        drift_before=before.drifted,
        log_rows_removed=deleted_entries,
        sent=outcomes,
        created=outcomes.filter("created"),
        drift_after=after.drifted,
    )
