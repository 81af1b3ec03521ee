"""Sync a period with retries. Attempt counts are persisted in the warehouse so a restarted job can resume."""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tallybook.jobs.sync import get_ledger_records, sync_records
from tallybook.operators import crm_sync
from tallybook.operators.crm_bulk import MAX_ATTEMPTS
from tallybook.periods import Period
from tallybook.sources.entities import ENTITIES
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import CRM_SYNC_LOG
from tallybook.sources.warehouse import Snapshot, Warehouse
from tallybook.threads import run_concurrently

RETRY_DELAY = timedelta(seconds=0.5)

_ATTEMPTS_MARK = "sync_attempts"
_PARKED_MARK = "parked_syncs"


@dataclass(frozen=True)
class StepReport:
    """Record counts for one entity in one sync attempt. ``sent`` includes ``failed``."""

    attempt_no: int
    entity: str
    sent: int
    skipped: int
    failed: int


def run_sync_attempt(
    warehouse: Warehouse, period: Period, records: DataFrame
) -> Iterator[StepReport]:
    """Run one sync attempt for a period, entity by entity. Each step is committed before it is yielded.

    The attempt counter is incremented up front, so an interrupted attempt still counts toward the limit.
    """
    base = warehouse.snapshot()
    attempt_counts = base.marks.get(_ATTEMPTS_MARK, {})
    attempt_no = attempt_counts.get(str(period), 0) + 1
    warehouse.commit(
        base, marks={_ATTEMPTS_MARK: attempt_counts | {str(period): attempt_no}}
    )
    records_with_reason = crm_sync.with_send_reason(records, base.read(CRM_SYNC_LOG))
    pending = materialize(records_with_reason.filter("reason is not null"))
    total_counts, pending_counts = run_concurrently(
        warehouse.spark,
        lambda: _count_by_entity(records),
        lambda: _count_by_entity(pending),
    )
    for entity in ENTITIES:
        sent = pending_counts.get(entity.name, 0)
        failed = (
            sync_records(warehouse, pending, force=True, entities=[entity]).failed
            if sent
            else 0
        )
        yield StepReport(
            attempt_no,
            entity.name,
            sent,
            total_counts.get(entity.name, 0) - sent,
            failed,
        )


def sync_with_retries(
    warehouse: Warehouse,
    period: Period,
    max_attempts: int = MAX_ATTEMPTS,
    pause: timedelta = RETRY_DELAY,
) -> list[StepReport]:
    """Sync a period until an attempt has no failures, resuming after any interrupted attempts.

    Retries use exponential backoff, starting at ``pause`` and doubling each time. A period that
    exhausts its attempts is marked as parked (dead-lettered) until a later call succeeds.
    """
    records = materialize(get_ledger_records(warehouse.snapshot(), [period]))
    steps, succeeded = [], False
    attempts_used = (
        warehouse.snapshot().marks.get(_ATTEMPTS_MARK, {}).get(str(period), 0)
    )
    for retry in range(max_attempts - attempts_used):
        if retry:
            time.sleep(pause.total_seconds() * 2 ** (retry - 1))
        attempt_steps = list(run_sync_attempt(warehouse, period, records))
        steps += attempt_steps
        if succeeded := not any(step.failed for step in attempt_steps):
            break
    _finish_attempts(warehouse, str(period), succeeded)
    return steps


def parked_syncs(tables: Snapshot) -> list[Period]:
    """Return the periods whose sync exhausted its attempts and needs to be rerun."""
    return [Period.parse(month) for month in tables.marks.get(_PARKED_MARK, [])]


def _count_by_entity(records: DataFrame) -> dict[str, int]:
    return dict(records.groupBy("entity").count().collect())


def _finish_attempts(warehouse: Warehouse, month: str, succeeded: bool) -> None:
    base = warehouse.snapshot()
    attempt_counts = {
        m: n for m, n in base.marks.get(_ATTEMPTS_MARK, {}).items() if m != month
    }
    other_parked = set(base.marks.get(_PARKED_MARK, [])) - {month}
    parked = sorted(other_parked if succeeded else other_parked | {month})
    warehouse.commit(base, marks={_ATTEMPTS_MARK: attempt_counts, _PARKED_MARK: parked})
