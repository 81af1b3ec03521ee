"""Close billing periods. Each period is closed once, in order, and its invoices are then immutable."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallybook.errors import CloseRejectedError
from tallybook.functions.cutoffs import covered_by, received_after
from tallybook.functions.money import sum_or_zero
from tallybook.functions.times import as_utc, utc_now
from tallybook.operators import documents, invoicing
from tallybook.operators.price_plans import invalid_versions, build_price_list
from tallybook.periods import CLOSE_GRACE, Close, Period
from tallybook.sources.literal import create_literal_df
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import (
    BILLING_PERIODS,
    INVOICE_LINES,
    INVOICES,
    PRICE_PLANS,
    USAGE_EVENTS,
    to_ddl,
)
from tallybook.sources.warehouse import Snapshot, Warehouse
from tallybook.threads import run_concurrently

# The default cutoff lags the current time by this much, so that in-flight requests fall after it and
# are billed as late usage next month instead of being missed.
CUTOFF_LAG = timedelta(seconds=60)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CloseResult:
    """Summary of a closed period as recorded in the ledger."""

    billing_period: str
    closed_at: datetime
    already_closed: bool
    invoices: int
    total_cents: int
    adjustment_lines: int


def get_billing_prices(tables: Snapshot) -> DataFrame:
    """Return the price list used for invoicing."""
    return build_price_list(tables.read(PRICE_PLANS))


def draft_lines(tables: Snapshot, close: Close) -> DataFrame:
    """Compute the invoice lines for ``close`` without writing them."""
    events = invoicing.events_for_close(tables.read(USAGE_EVENTS), close)
    return invoicing.invoice_lines(events, get_billing_prices(tables), [close])


def close_period(
    warehouse: Warehouse, period: Period, cutoff: datetime | None = None
) -> CloseResult:
    """Commit a period's invoices, lines and cutoff atomically. If already closed, just return its summary.

    Raises ``CloseRejectedError`` if the period or cutoff is out of order, or if the cutoff is in the future
    (allowed only in a trial run). Usage without a price plan fails the job before anything is published.
    The close is retried if an event that it should bill is committed concurrently.
    """

    def attempt_close(base: Snapshot) -> tuple[Snapshot, Close, bool]:
        calendar = base.calendar()
        if period in calendar.periods:
            return base, calendar.close_of(period), True
        close = calendar.admit(period, cutoff)
        return _commit_close(warehouse, base, close), close, False

    cutoff = as_utc(cutoff or utc_now() - CUTOFF_LAG)
    tables, close, already_closed = warehouse.retrying(attempt_close)
    invoices, lines = read_ledger(tables, [period])
    (invoice_count, total_cents), adjustment_count = run_concurrently(
        warehouse.spark,
        invoices.agg(count("*"), sum_or_zero("total_cents")).first,
        lines.filter("kind = 'adjustment'").count,
    )
    return CloseResult(
        str(period),
        close.cutoff,
        already_closed,
        invoice_count,
        total_cents,
        adjustment_count,
    )


def close_overdue(warehouse: Warehouse, grace: timedelta = CLOSE_GRACE) -> list[Period]:
    """Close, in order, every period whose ``grace`` has elapsed as of the latest event's ``received_at``."""

    def close_next(base: Snapshot) -> Period | None:
        calendar = base.calendar()
        next_close = calendar.upcoming(grace)
        if get_latest_received_at(base, since=next_close.cutoff) is None:
            return None
        _commit_close(
            warehouse, base, calendar.admit(next_close.period, next_close.cutoff)
        )
        return next_close.period

    return list(iter(lambda: warehouse.retrying(close_next), None))


def process_close_calls(
    warehouse: Warehouse, calls: Iterable[tuple[Period, datetime]]
) -> DataFrame:
    """Process queued close calls in order. A rejected call reports its reason as the outcome instead of raising."""
    rows = []
    for call_no, (period, cutoff) in enumerate(calls, start=1):
        try:
            result = close_period(warehouse, period, cutoff)
            outcome = "already_closed" if result.already_closed else "closed"
            summary = (
                result.closed_at,
                result.invoices,
                result.total_cents,
                result.adjustment_lines,
            )
        except CloseRejectedError as error:
            outcome, summary = error.reason, (None, None, None, None)
        rows.append((call_no, str(period), outcome, *summary))
    return create_literal_df(
        warehouse.spark,
        rows,
        "call_no int, billing_period string, outcome string, closed_at timestamp_ntz,"
        " invoices bigint, total_cents bigint, adjustment_lines bigint",
    )


def read_ledger(
    tables: Snapshot, periods: Iterable[Period | str]
) -> tuple[DataFrame, DataFrame]:
    """Read the stored invoices and lines for ``periods``. Files for other periods are skipped."""
    months = [str(period) for period in periods]
    return (
        tables.read(INVOICES).filter(col("billing_period").isin(months)),
        tables.read(INVOICE_LINES).filter(col("invoice_period").isin(months)),
    )


def read_invoice(tables: Snapshot, invoice_id: str) -> tuple[DataFrame, DataFrame]:
    """Read one invoice's header and lines. The ID encodes the period, whose files are sorted by invoice ID."""
    headers, lines = read_ledger(
        tables, [invoice_id.removeprefix("inv_").partition("_")[0]]
    )
    matches_id = col("invoice_id") == invoice_id
    return headers.filter(matches_id), lines.filter(matches_id)


def get_latest_received_at(tables: Snapshot, since: datetime) -> datetime | None:
    """Return the latest ``received_at`` at or after ``since``, or ``None``. Earlier events are not read."""
    recent_events = tables.read(
        USAGE_EVENTS, received_after(since - timedelta(microseconds=1))
    )
    return recent_events.agg(F.max("received_at")).first()[0]


def _commit_close(warehouse: Warehouse, base: Snapshot, close: Close) -> Snapshot:
    """Commit ``close``. Raises ``WriteConflictError`` if an event it covers is committed concurrently."""
    now = utc_now()
    if close.cutoff > now and not warehouse.is_trial:
        raise CloseRejectedError(
            "not_over", f"the cutoff {close.cutoff} is still to come"
        )
    lines, invalid_plans = run_concurrently(
        warehouse.spark,
        lambda: materialize(draft_lines(base, close)),
        invalid_versions(base.read(PRICE_PLANS)).collect,
    )
    for plan in invalid_plans:
        _log.warning(
            "ignoring plan %s of %s: %s",
            plan.plan_id,
            plan.meter,
            ", ".join(plan.broken_rules),
        )

    def has_missed_events(read_snapshot: Snapshot, head: Snapshot) -> bool:
        new_events = head.added_since(
            USAGE_EVENTS, read_snapshot.position(USAGE_EVENTS)
        )
        return not new_events.filter(covered_by(close)).isEmpty()

    period_rows = [(str(close.period), close.cutoff, now)]
    return warehouse.commit(
        base,
        add={
            INVOICES: documents.build_invoice_headers(lines, now),
            INVOICE_LINES: lines,
            BILLING_PERIODS: create_literal_df(
                warehouse.spark, period_rows, to_ddl(BILLING_PERIODS.columns)
            ),
        },
        stale=has_missed_events,
    )
