"""Build invoice documents: canonical JSON for content hashing and formatted text for customer statements."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tallybook.functions.money import (
    format_money,
    format_plain_decimal,
    format_six_decimals,
    sum_or_zero,
)
from tallybook.functions.times import timestamp_literal

INVOICE_COLUMNS = ["invoice_id", "customer_id", "billing_period"]
LINE_COLUMNS = [
    "line_no",
    "kind",
    "meter",
    "usage_period",
    "description",
    "quantity",
    "unit_price",
    "amount_cents",
]
CURRENCY = "USD"


def with_headers(
    invoices: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join stored lines to their invoice headers to add the customer and billing period."""
    return invoices.select(INVOICE_COLUMNS).join(
        lines.select("invoice_id", *LINE_COLUMNS), "invoice_id", how
    )


def assemble_invoices(lines: DataFrame, *header_columns: str) -> DataFrame:
    """Return one row per invoice with its sorted ``lines``, totals, ``document_json`` and ``content_hash``.

    For each meter, an invoice has at most one line per tier, one minimum charge and one line per earlier
    month. The collected array is therefore bounded by the price list and month count, not by event volume.
    """
    line = when(col("line_no").isNotNull(), struct(*LINE_COLUMNS))
    grouped = lines.groupBy(*INVOICE_COLUMNS, *header_columns).agg(
        sort_array(collect_list(line)).alias("lines"), *line_totals()
    )
    document = struct(
        lit(CURRENCY).alias("currency"),
        "customer_id",
        col("invoice_id").alias("id"),
        transform("lines", _document_line).alias("lines"),
        col("billing_period").alias("period"),
        "total_cents",
    )
    return grouped.withColumn(
        "document_json", to_json(document, {"ignoreNullFields": "false"})
    ).withColumn("content_hash", sha2("document_json", 256))


def line_totals() -> list[Column]:
    """Return aggregate expressions for an invoice's line count, total and adjustment total."""
    adjustment = when(col("kind") == "adjustment", col("amount_cents"))
    return [
        count("line_no").alias("line_count"),
        sum_or_zero("amount_cents").alias("total_cents"),
        sum_or_zero(adjustment).alias("adjustment_cents"),
    ]


def assemble_stored_invoices(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Run ``assemble_invoices`` on the current ledger. An invoice without lines yields an empty document."""
    return assemble_invoices(with_headers(invoices, lines, "left"))


def verify_hashes(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Rebuild each stored invoice's document and compare its hash with the one recorded at issue time."""
    issued = invoices.selectExpr(*INVOICE_COLUMNS, "content_hash as issued_hash")
    return assemble_invoices(
        issued.join(lines, "invoice_id", "left"), "issued_hash"
    ).selectExpr(
        "invoice_id",
        "document_json",
        "line_count",
        "content_hash = issued_hash as hash_matches",
    )


def build_invoice_headers(lines: DataFrame, issued_at: datetime) -> DataFrame:
    """Build finalized ledger headers for newly computed invoice lines."""
    return assemble_invoices(lines).withColumns(
        {"status": lit("finalized"), "created_at": timestamp_literal(issued_at)}
    )


def with_line_totals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``adjustment_cents`` to stored invoice headers."""
    totals = lines.groupBy("invoice_id").agg(*line_totals()).drop("total_cents")
    return invoices.join(totals, "invoice_id", "left").fillna(
        0, ["line_count", "adjustment_cents"]
    )


def format_statement_lines(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Format each stored line's quantity, unit price and amounts for the customer statement."""
    return lines.join(invoices, "invoice_id").select(
        "invoice_id",
        "line_no",
        "customer_id",
        format_plain_decimal(col("quantity")).alias("quantity_text"),
        format_six_decimals(col("unit_price")).alias("unit_price_text"),
        format_money(col("amount_cents")).alias("amount_text"),
        format_money(col("total_cents")).alias("total_text"),
    )


def _document_line(line: Column, index: Column) -> Column:
    """Build a line struct. Keys are alphabetical here and in the document, as the exact JSON is hashed."""
    return struct(
        line["amount_cents"].alias("amount_cents"),
        line["description"].alias("description"),
        line["kind"].alias("kind"),
        (index + 1).alias("line_no"),
        line["meter"].alias("meter"),
        format_six_decimals(line["quantity"]).alias("quantity"),
        format_six_decimals(line["unit_price"]).alias("unit_price"),
        line["usage_period"].alias("usage_period"),
    )
