"""Trace individual events for customer disputes, using key lookups instead of full table scans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallybook.functions.cutoffs import billing_month
from tallybook.functions.money import total, sum_or_zero
from tallybook.functions.times import hour_of, format_period
from tallybook.operators import first_write
from tallybook.operators.invoicing import invoice_id
from tallybook.operators.rollup import CELL_KEY, METER_MONTH_KEY
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import (
    EVENT_IDS,
    INVOICE_LINES,
    INVOICES,
    USAGE_EVENTS,
    USAGE_HOURLY,
)
from tallybook.sources.warehouse import Snapshot

_BILLED_USAGE_KEYS = ["invoice_id", "meter", "usage_period"]


def trace_events(tables: Snapshot, event_ids: DataFrame) -> DataFrame:
    """Return the event details, related usage totals and billed amounts for each distinct ``event_id``.

    ``hour_quantity`` and ``month_quantity`` are the rollup totals for the event's customer and meter. The
    invoice is the one stored by the first close that covers the event, if any. For an unknown ID,
    ``is_stored`` is false and the detail columns are null.
    """
    requested_ids = materialize(event_ids.select("event_id").distinct())
    events = materialize(
        first_write.fetch_events(
            requested_ids, tables.read(EVENT_IDS), tables.read(USAGE_EVENTS)
        )
        .withColumn("billing_month", billing_month(tables.calendar().closes))
        .withColumns(
            {
                f"{prefix}_period": format_period(f"{prefix}_month")
                for prefix in ("usage", "billing")
            }
        )
        .withColumn("invoice_id", invoice_id(col("billing_period"), col("customer_id")))
        .withColumn("hour_start", hour_of("occurred_at"))
    )
    hourly = materialize(tables.lookup(USAGE_HOURLY, events.select(METER_MONTH_KEY)))
    invoice_keys = events.select("billing_period", "invoice_id").dropna()
    issued_invoices = tables.lookup(INVOICES, invoice_keys).select(
        "invoice_id", lit(True).alias("is_issued")
    )
    lines = tables.lookup(
        INVOICE_LINES,
        invoice_keys.withColumnRenamed("billing_period", "invoice_period"),
    )
    billed_totals = lines.groupBy(_BILLED_USAGE_KEYS).agg(
        total(when(col("kind").isin("usage", "adjustment"), col("quantity"))).alias(
            "billed_quantity"
        ),
        sum_or_zero("amount_cents").alias("billed_cents"),
    )
    enriched_events = (
        events.join(
            hourly.selectExpr(*CELL_KEY, "quantity as hour_quantity"), CELL_KEY, "left"
        )
        .join(
            hourly.groupBy(METER_MONTH_KEY).agg(
                total("quantity").alias("month_quantity")
            ),
            METER_MONTH_KEY,
            "left",
        )
        .join(issued_invoices, "invoice_id", "left")
        .join(billed_totals, _BILLED_USAGE_KEYS, "left")
    )
    return requested_ids.join(enriched_events, "event_id", "left").selectExpr(
        "event_id",
        "received_at is not null as is_stored",
        "customer_id",
        "meter",
        "usage_period",
        "quantity",
        "hour_quantity",
        "month_quantity",
        "if(is_issued, invoice_id, null) as invoice_id",
        "if(is_issued, coalesce(billed_quantity, 0), null) as billed_quantity",
        "if(is_issued, coalesce(billed_cents, 0), null) as billed_cents",
    )
