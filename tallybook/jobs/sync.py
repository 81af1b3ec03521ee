"""Export the ledger to the CRM tables and maintain the sync log."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallybook.functions.times import utc_now
from tallybook.operators import crm_sync
from tallybook.operators.crm_records import CrmTables, build_ledger_records
from tallybook.periods import Period
from tallybook.sources.entities import ACCOUNT, ENTITIES, Entity
from tallybook.sources.literal import create_literal_df
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import CRM_SYNC_LOG, INVOICE_LINES, INVOICES
from tallybook.sources.warehouse import Snapshot, Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncResult:
    """The input ``records`` of a sync and the ``outcomes`` of those that were sent."""

    records: DataFrame
    outcomes: DataFrame
    force: bool
    sent: int
    failed: int

    def counts(self, periods: Sequence[Period]) -> DataFrame:
        """Count sent, skipped and failed records for each billing period and entity."""
        period_entities = create_literal_df(
            self.records.sparkSession,
            [(str(period), entity.name) for period in periods for entity in ENTITIES],
            "billing_period string, entity string",
        )
        outcome_counts = crm_sync.count_monthly_outcomes(
            self.records, self.outcomes, self.force
        )
        return period_entities.join(
            outcome_counts, period_entities.columns, "left"
        ).fillna(0)

    def errors(self) -> list[str]:
        """Return error messages for the first few failures of each entity."""
        rows = crm_sync.first_errors(self.outcomes).collect() if self.failed else []
        return [
            f"{entity} {external_id}: {error}"
            for entity, external_id, error in sorted(rows)
        ]


def read_crm(snapshot: Snapshot) -> CrmTables:
    return {entity: snapshot.read(entity.table) for entity in ENTITIES}


def get_ledger_records(
    snapshot: Snapshot, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Return the ledger records for the given closed periods (all by default)."""
    return build_ledger_records(
        snapshot.read(INVOICES), snapshot.read(INVOICE_LINES), periods
    )


def sync(
    warehouse: Warehouse, periods: Sequence[Period] | None = None, force: bool = False
) -> SyncResult:
    """Sync the given closed periods (all by default) to the CRM. See ``sync_records``."""
    return sync_records(
        warehouse, materialize(get_ledger_records(warehouse.snapshot(), periods)), force
    )


def sync_records(
    warehouse: Warehouse,
    records: DataFrame,
    force: bool = False,
    entities: Sequence[Entity] = ENTITIES,
) -> SyncResult:
    """Upsert the records that the sync log does not show as up to date, or all records if ``force`` is set.

    The CRM tables and the sync log are updated in a single commit. A failed record is logged and
    does not block the others, so the next sync retries only the failures.
    """
    snapshot = warehouse.snapshot()
    pending = records
    if not force:
        pending = crm_sync.with_send_reason(
            records, snapshot.read(CRM_SYNC_LOG)
        ).filter("reason is not null")
    outcomes = crm_sync.compute_upsert_outcomes(
        pending, read_crm(snapshot), uuid.uuid4().hex, entities
    )
    outcomes = materialize(outcomes.drop("payload"))
    count_exprs = count("*").alias("sent"), count("error_text").alias("failed")
    entity_counts = outcomes.groupBy("entity").agg(*count_exprs).collect()
    if entity_counts:
        upserted_entities = {
            row.entity for row in entity_counts if row.sent > row.failed
        }
        upserts = {
            entity.table: crm_sync.upserted_rows(outcomes, entity)
            for entity in entities
            if entity.name in upserted_entities
        }
        warehouse.commit(
            snapshot,
            add=upserts
            | {CRM_SYNC_LOG: crm_sync.to_sync_log_rows(outcomes, utc_now())},
        )
    n_sent = sum(row.sent for row in entity_counts)
    n_failed = sum(row.failed for row in entity_counts)
    if n_failed:
        _log.warning(
            "%d of %d records failed to sync; the sync log has their errors",
            n_failed,
            n_sent,
        )
    return SyncResult(records, outcomes, force, n_sent, n_failed)


def upsert_account(warehouse: Warehouse, customer_id: str, name: str) -> DataFrame:
    """Manually create or rename a single account and return the upsert outcome."""
    snapshot = warehouse.snapshot()
    record = create_literal_df(
        warehouse.spark,
        [(ACCOUNT.name, customer_id, name)],
        "entity string, external_id string, account_name string",
    )
    outcome = crm_sync.compute_upsert_outcomes(
        record, read_crm(snapshot), uuid.uuid4().hex, [ACCOUNT]
    )
    warehouse.commit(
        snapshot, add={ACCOUNT.table: crm_sync.upserted_rows(outcome, ACCOUNT)}
    )
    return outcome.select("external_id", "crm_id", "created", "error_text")
