"""Compare the stored ledger with invoices recomputed from the current raw events and price plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tallybook.functions.money import sum_or_zero
from tallybook.operators.documents import INVOICE_COLUMNS
from tallybook.sources.scratch import materialize

# Key columns for matching stored and recomputed lines within an invoice.
LINE_KEY = ["kind", "meter", "usage_period", "description"]
_LINE_VALUE_COLUMNS = ["line_no", "quantity", "amount_cents"]
_COMPARISON_COLUMNS = [
    "stored_hash",
    "recomputed_hash",
    "stored_total_cents",
    "recomputed_total_cents",
    "delta_cents",
]


def compare_invoices(
    stored: DataFrame, recomputed: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compare the hashes and totals of two sets of assembled invoices, keeping ``extra_cols`` from both.

    An invoice missing from one side has a null hash and a total of 0 on that side.
    """

    def prefix_columns(documents: DataFrame, prefix: str) -> DataFrame:
        prefixed_cols = (
            f"{column} as {prefix}_{column}" for column in ("total_cents", *extra_cols)
        )
        return documents.selectExpr(
            *INVOICE_COLUMNS, f"content_hash as {prefix}_hash", *prefixed_cols
        )

    return (
        prefix_columns(stored, "stored")
        .join(prefix_columns(recomputed, "recomputed"), INVOICE_COLUMNS, "full")
        .fillna(0, ["stored_total_cents", "recomputed_total_cents"])
        .selectExpr(
            "*",
            "stored_hash <=> recomputed_hash as identical",
            "recomputed_total_cents - stored_total_cents as delta_cents",
        )
    )


def changed_invoices(
    comparison: DataFrame, stored: DataFrame, recomputed: DataFrame
) -> DataFrame:
    """Return the changed invoices, each with a ``changed_lines`` count.

    Only the ``stored`` and ``recomputed`` lines of those invoices are compared. The count can be 0: a new
    unit price changes the document even if all amounts stay the same.
    """
    changed = materialize(
        comparison.filter("not identical").select(
            *INVOICE_COLUMNS, *_COMPARISON_COLUMNS
        )
    )
    filtered_lines = (
        lines.join(changed, "invoice_id", "left_semi") for lines in (stored, recomputed)
    )
    counts = (
        changed_lines(*filtered_lines)
        .groupBy("invoice_id")
        .agg(count("*").alias("changed_lines"))
    )
    return changed.join(counts, "invoice_id", "left").fillna(0, ["changed_lines"])


def changed_lines(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the lines that exist on only one side or differ in quantity or amount."""

    def tag_side(lines: DataFrame, side: str) -> DataFrame:
        return lines.select(
            "invoice_id", *LINE_KEY, *_LINE_VALUE_COLUMNS, lit(side).alias("side")
        )

    lines = tag_side(stored, "stored").union(tag_side(recomputed, "recomputed"))
    return _pair_lines(lines).filter("differs").drop("differs")


def summarize_rerating(comparison: DataFrame, periods: DataFrame) -> DataFrame:
    """Count identical and changed invoices and sum their deltas for each month in ``periods``."""
    counts = comparison.groupBy("billing_period").agg(
        count("*").alias("invoices"),
        count_if("identical").alias("identical"),
        count_if(~col("identical")).alias("changed"),
        F.sum("delta_cents").alias("delta_cents"),
    )
    return (
        periods.select("billing_period")
        .join(counts, "billing_period", "left")
        .fillna(0)
    )


def attribute_deltas(
    stored: DataFrame, as_known: DataFrame, current: DataFrame
) -> DataFrame:
    """Split each invoice's delta into a data effect and a price effect, given three versions of its lines.

    ``as_known`` is recomputed with prices as of the close, so its difference from ``stored`` is due to
    data: missed events or edits. Any further difference in ``current`` is due to price changes.
    """
    lines_by_side = {"stored": stored, "as_known": as_known, "current": current}
    tagged = [
        lines.select("invoice_id", "amount_cents", lit(side).alias("side"))
        for side, lines in lines_by_side.items()
    ]
    totals = [
        sum_or_zero(when(col("side") == side, col("amount_cents"))).alias(
            f"{side}_cents"
        )
        for side in lines_by_side
    ]
    return (
        tagged[0]
        .union(tagged[1])
        .union(tagged[2])
        .groupBy("invoice_id")
        .agg(*totals)
        .selectExpr(
            "*",
            "as_known_cents - stored_cents as data_effect_cents",
            "current_cents - as_known_cents as price_effect_cents",
        )
        .filter("data_effect_cents != 0 or price_effect_cents != 0")
    )


def find_hash_mismatches(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the ids of invoices that exist on only one side or have different content hashes."""
    issued_hashes = stored.selectExpr("invoice_id", "content_hash as issued_hash")
    joined = issued_hashes.join(rebuilt, "invoice_id", "full")
    return joined.filter("not (issued_hash <=> content_hash)").select("invoice_id")


def _pair_lines(lines: DataFrame) -> DataFrame:
    """Match stored and recomputed lines by key. For duplicate keys on one side, keep the highest ``line_no``."""

    def get_last_line(side: str) -> Column:
        return F.max(when(col("side") == side, struct(*_LINE_VALUE_COLUMNS))).alias(
            side
        )

    return (
        lines.groupBy("invoice_id", *LINE_KEY)
        .agg(get_last_line("stored"), get_last_line("recomputed"))
        .selectExpr(
            "invoice_id",
            *LINE_KEY,
            "stored.quantity as stored_quantity",
            "recomputed.quantity as recomputed_quantity",
            "stored.amount_cents as stored_cents",
            "recomputed.amount_cents as recomputed_cents",
            "not (stored.quantity <=> recomputed.quantity"
            " and stored.amount_cents <=> recomputed.amount_cents) as differs",
        )
    )
