"""Queries that recompute closed months from the raw events."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallybook.errors import NotFound
from tallybook.jobs.replay import replay
from tallybook.jobs.rerate import (
    rerate_changes,
    rerate_invoice,
    rerate_lines,
    rerate_totals,
)
from tallybook.operators import invoicing, rerating
from tallybook.operators.price_plans import build_price_list, build_price_list_at_close
from tallybook.sources.literal import create_literal_df
from tallybook.sources.scratch import materialize, create_scratch_folder
from tallybook.sources.tables import INVOICE_LINES, INVOICES, PRICE_PLANS, USAGE_EVENTS
from tallybook.sources.warehouse import open_tables


def rerate_closed_months(spark: SparkSession, location: str) -> DataFrame:
    """Return invoices that would change if all closed months were re-rated with the current plans."""
    return rerate_changes(open_tables(spark, location))


def rerate_changed_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return invoice lines that would be added, removed or changed by re-rating closed months."""
    return rerate_lines(open_tables(spark, location))


def rerate_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize re-rating per closed month: identical and changed invoice counts and the net delta."""
    return rerate_totals(open_tables(spark, location))


def rerate_one_invoice(spark: SparkSession, location: str) -> DataFrame:
    """Recompute the invoice with the most lines, as an example of investigating a dispute."""
    tables = open_tables(spark, location)
    invoice_id_dfs = (
        tables.read(table).select("invoice_id") for table in (INVOICES, INVOICE_LINES)
    )
    row_counts = DataFrame.union(*invoice_id_dfs).groupBy("invoice_id").count()
    longest_invoice = row_counts.orderBy(desc("count"), "invoice_id").first()
    if longest_invoice is None:
        raise NotFound("the ledger has no invoices")
    return rerate_invoice(tables, longest_invoice.invoice_id).select(
        "invoice_id",
        "stored_hash",
        "recomputed_hash",
        "stored_total_cents",
        "recomputed_total_cents",
        "identical",
        "delta_cents",
    )


def rerate_delta_causes(spark: SparkSession, location: str) -> DataFrame:
    """Attribute each invoice's re-rating delta to backdated prices and to data changes."""
    tables = open_tables(spark, location)
    plans = tables.read(PRICE_PLANS)
    closes = tables.calendar().closes
    usage = materialize(invoicing.billable_usage(tables.read(USAGE_EVENTS), closes))
    return rerating.attribute_deltas(
        stored=tables.read(INVOICE_LINES),
        as_known=invoicing.build_invoice_lines(
            usage, build_price_list_at_close(plans, closes)
        ),
        current=invoicing.build_invoice_lines(usage, build_price_list(plans)),
    )


def replay_event_log(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild all invoices from two reordered copies of the event log and compare their hashes."""
    report = replay(
        open_tables(spark, location), create_scratch_folder(spark, "replay")
    )
    return create_literal_df(
        spark,
        map(astuple, report.runs),
        "run_no int, events_replayed bigint, invoices_rebuilt bigint, stored_invoices bigint,"
        " mismatched bigint, mismatched_ids array<string>, set_digest string",
    )
