"""Recompute closed periods using their stored cutoffs and the current price plans. No tables are modified."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybook.errors import NotFound
from tallybook.jobs.close import (
    get_billing_prices,
    draft_lines,
    read_ledger,
    read_invoice,
)
from tallybook.operators.documents import assemble_invoices, assemble_stored_invoices
from tallybook.operators.invoicing import invoice_lines
from tallybook.operators.rerating import (
    changed_invoices,
    changed_lines,
    compare_invoices,
    summarize_rerating,
)
from tallybook.periods import Period
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import (
    BILLING_PERIODS,
    INVOICE_LINES,
    INVOICES,
    USAGE_EVENTS,
)
from tallybook.sources.warehouse import Snapshot


def recompute_invoice_lines(tables: Snapshot) -> DataFrame:
    """Recompute the invoice lines for all closed periods in a single pass over the events."""
    closes = tables.calendar().closes
    return invoice_lines(tables.read(USAGE_EVENTS), get_billing_prices(tables), closes)


def rerate(tables: Snapshot, period: Period | None = None) -> DataFrame:
    """Compare stored and recomputed invoices for one or all closed periods."""
    invoices, lines, recomputed = _load_comparison_inputs(tables, period)
    return compare_invoices(
        assemble_stored_invoices(invoices, lines), assemble_invoices(recomputed)
    )


def rerate_changes(tables: Snapshot, period: Period | None = None) -> DataFrame:
    """Return the invoices that re-rating would change, for one or all closed periods."""
    invoices, lines, recomputed = _load_comparison_inputs(tables, period)
    recomputed = materialize(recomputed)
    comparison = compare_invoices(
        assemble_stored_invoices(invoices, lines), assemble_invoices(recomputed)
    )
    return changed_invoices(comparison, lines, recomputed)


def rerate_totals(tables: Snapshot, period: Period | None = None) -> DataFrame:
    """Return identical and changed invoice counts and the difference in cents, for one or each closed period."""
    periods_df = tables.read(BILLING_PERIODS)
    if period is not None:
        periods_df = periods_df.filter(col("billing_period") == str(period))
    return summarize_rerating(rerate(tables, period), periods_df)


def rerate_lines(tables: Snapshot, period: Period | None = None) -> DataFrame:
    """Return the invoice lines that re-rating would change, for one or all closed periods."""
    _, lines, recomputed = _load_comparison_inputs(tables, period)
    return changed_lines(lines, recomputed)


def rerate_invoice(tables: Snapshot, invoice_id: str) -> DataFrame:
    """Recompute one invoice from only its customer's events and compare it with the stored version."""
    headers, lines = read_invoice(tables, invoice_id)
    header = headers.first()
    if header is None:
        raise NotFound(f"there is no invoice {invoice_id}")
    close = tables.calendar().close_of(Period.parse(header.billing_period))
    events = tables.read(USAGE_EVENTS).filter(col("customer_id") == header.customer_id)
    recomputed = invoice_lines(events, get_billing_prices(tables), [close])
    return compare_invoices(
        assemble_stored_invoices(headers, lines), assemble_invoices(recomputed), "lines"
    )


def _load_comparison_inputs(
    tables: Snapshot, period: Period | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the stored invoices, stored lines and recomputed lines. Raises if ``period`` is still open."""
    if period is None:
        return (
            tables.read(INVOICES),
            tables.read(INVOICE_LINES),
            recompute_invoice_lines(tables),
        )
    return *read_ledger(tables, [period]), draft_lines(
        tables, tables.calendar().close_of(period)
    )
