"""Keep the hourly usage table in sync with the event store by fully recomputing affected cells.

Each job leaves the table covering all events up to a warehouse version and records that version. The
streaming rollup only adds events after that version, so both can maintain the table concurrently.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallybook.errors import ConsistencyCheckError
from tallybook.functions.cutoffs import received_after, received_by, occurred_in_months
from tallybook.functions.money import total
from tallybook.functions.times import as_utc, timestamp_literal, utc_now
from tallybook.jobs.housekeeping import compact_recent_writes
from tallybook.operators import rollup
from tallybook.periods import Period
from tallybook.sources.scratch import materialize, scratch_scope
from tallybook.sources.skipping import InListFilter
from tallybook.sources.tables import USAGE_EVENTS, USAGE_HOURLY
from tallybook.sources.warehouse import Snapshot, Warehouse
from tallybook.threads import run_concurrently

PASS_MARK = "rollup_pass"
# Marks the version up to which the table covers all events. The mark is None while coverage is partial.
COVERAGE_MARK = "rollup"


@dataclass(frozen=True)
class PassReport:
    """Metrics for a rollup pass: cells recomputed, and how many were new or changed quantity."""

    watermark: datetime
    dirty_cells: int
    rows_changed: int


def rebuild(warehouse: Warehouse) -> Snapshot:
    """Overwrite the hourly usage table with a full recompute from the event store."""

    def try_commit(snapshot: Snapshot) -> Snapshot:
        cells = rollup.hourly_cells(snapshot.read(USAGE_EVENTS))
        return warehouse.commit(
            snapshot,
            replace={USAGE_HOURLY: cells},
            marks=_build_progress_marks(snapshot, utc_now()),
        )

    return warehouse.retrying(try_commit)


def run_pass(
    warehouse: Warehouse,
    at: datetime | None = None,
    received_through: datetime | None = None,
    overlap: timedelta = rollup.PASS_OVERLAP,
) -> PassReport:
    """Recompute the cells with new events since the last pass and save the watermark.

    A cell is dirty if it has an event received after the last watermark minus ``overlap``, or
    stored since the last pass, because ingestion can lag a request by hours. A pass considers
    all stored events unless ``received_through`` sets a cutoff.
    """
    at = as_utc(at or utc_now())
    is_visible = (
        lit(True) if received_through is None else received_by(as_utc(received_through))
    )
    watermark = min(at, as_utc(received_through or at))

    def try_commit(snapshot: Snapshot) -> PassReport:
        events = snapshot.read(USAGE_EVENTS).filter(is_visible)
        last_pass = snapshot.marks.get(PASS_MARK)
        marks = _build_progress_marks(snapshot, watermark) | (
            {COVERAGE_MARK: None} if received_through else {}
        )
        if last_pass is None:
            cells = rollup.hourly_cells(events).withColumn(
                "updated_at", timestamp_literal(at)
            )
            committed = warehouse.commit(
                snapshot, replace={USAGE_HOURLY: cells}, marks=marks
            )
            n_created = committed.read(USAGE_HOURLY).count()
            return PassReport(watermark, n_created, n_created)

        since = datetime.fromisoformat(last_pass["watermark"]) - overlap
        new_events = snapshot.added_since(USAGE_EVENTS, last_pass["position"]).filter(
            is_visible
        )
        dirty_cells = materialize(
            rollup.affected_cells(
                events.filter(received_after(since)).union(new_events)
            )
        )
        n_dirty = dirty_cells.count()
        updates = (
            {USAGE_HOURLY: _recompute_cells(snapshot, events, dirty_cells, at)}
            if n_dirty
            else {}
        )
        committed = warehouse.commit(snapshot, add=updates, marks=marks)
        written_rows = committed.added_since(
            USAGE_HOURLY, snapshot.position(USAGE_HOURLY)
        )
        return PassReport(
            watermark,
            n_dirty,
            written_rows.filter(col("updated_at") == timestamp_literal(at)).count(),
        )

    return warehouse.retrying(try_commit)


def run_rollup_passes(warehouse: Warehouse, pause: timedelta) -> Iterator[PassReport]:
    """Run rollup passes for as long as the caller iterates, yielding a report for each."""
    while True:
        with scratch_scope():
            report = run_pass(warehouse)
        compact_recent_writes(warehouse, [USAGE_HOURLY])
        yield report
        time.sleep(pause.total_seconds())


def rebuild_range(warehouse: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """Recompute every cell with an event from ``start`` up to ``end`` and return the changed cells."""

    def select_cells_in_range(_: Snapshot, events: DataFrame) -> DataFrame:
        return rollup.affected_cells(rollup.occurred_between(events, start, end))

    return _refresh_cells(warehouse, select_cells_in_range)


def repair(warehouse: Warehouse) -> DataFrame:
    """Recompute every cell that is missing or inconsistent with its events and return the changed cells.

    Orphaned cells, which have no events, can only be removed by ``rebuild``.
    """
    return _refresh_cells(
        warehouse,
        lambda snapshot, events: rollup.find_mismatched_cells(
            snapshot.read(USAGE_HOURLY), events
        ),
    )


def get_customer_hourly_usage(
    snapshot: Snapshot, customer_id: str, period: Period | None = None
) -> DataFrame:
    """Return a customer's hourly usage from the rollup if one is maintained, otherwise from raw events."""
    table = USAGE_HOURLY if COVERAGE_MARK in snapshot.marks else USAGE_EVENTS
    predicate = col("customer_id") == customer_id
    if period is not None:
        predicate &= (
            occurred_in_months(period)
            if table is USAGE_EVENTS
            else col("usage_month") == period.first_day
        )
    df = snapshot.read(table, predicate)
    return (
        rollup.hourly_cells(df)
        if table is USAGE_EVENTS
        else df.select(*USAGE_HOURLY.columns)
    )


def verify_total(snapshot: Snapshot) -> None:
    """Raise ``ConsistencyCheckError`` if the rollup and the raw events differ in total quantity."""
    queries = (
        snapshot.read(table).agg(total("quantity")).first
        for table in (USAGE_EVENTS, USAGE_HOURLY)
    )
    (event_total,), (rollup_total,) = run_concurrently(snapshot.spark, *queries)
    if event_total != rollup_total:
        raise ConsistencyCheckError(
            f"the rollup holds {rollup_total}, but the events add up to {event_total}"
        )


def _refresh_cells(
    warehouse: Warehouse, select_cells: Callable[[Snapshot, DataFrame], DataFrame]
) -> DataFrame:
    """Recompute the selected cells, plus any cells with events that the table does not cover yet."""

    def try_commit(snapshot: Snapshot) -> DataFrame:
        events, marks = snapshot.read(USAGE_EVENTS), {}
        selected_cells = cells = materialize(select_cells(snapshot, events))
        if coverage := snapshot.marks.get(COVERAGE_MARK):
            position = warehouse.snapshot(coverage["version"]).position(USAGE_EVENTS)
            cells = materialize(
                selected_cells.union(
                    rollup.affected_cells(snapshot.added_since(USAGE_EVENTS, position))
                )
            )
            marks = {COVERAGE_MARK: {"version": snapshot.version}}
        updates = materialize(_recompute_cells(snapshot, events, cells, utc_now()))
        warehouse.commit(
            snapshot,
            add={} if updates.isEmpty() else {USAGE_HOURLY: updates},
            marks=marks,
        )
        return updates.join(selected_cells, rollup.CELL_KEY, "left_semi")

    changed_cells = warehouse.retrying(try_commit).filter(
        "not (quantity <=> old_quantity)"
    )
    return changed_cells.selectExpr(
        *rollup.CELL_KEY, "old_quantity", "quantity as new_quantity"
    )


def _recompute_cells(
    snapshot: Snapshot, events: DataFrame, cells: DataFrame, at: datetime
) -> DataFrame:
    """Build upserts for ``cells``, pruning the scan to their days and, if there are few, their customers."""
    key_filter = InListFilter(rollup.get_storage_keys(cells))
    recomputed = rollup.recompute_cells(key_filter.narrow(events), cells)
    return rollup.build_replacement_upserts(
        recomputed, snapshot.lookup(USAGE_HOURLY, cells, key_filter), at
    )


def _build_progress_marks(snapshot: Snapshot, watermark: datetime) -> dict:
    return {
        PASS_MARK: {
            "watermark": watermark.isoformat(),
            "position": snapshot.position(USAGE_EVENTS),
        },
        COVERAGE_MARK: {"version": snapshot.version},
    }
