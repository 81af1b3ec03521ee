"""Validate the ledger's table constraints and reconcile it against the raw events."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallybook.functions.cutoffs import covered_by
from tallybook.functions.money import TOTAL_TYPE, micro_dollars, total, sum_or_zero
from tallybook.operators import rating
from tallybook.operators.documents import with_headers
from tallybook.operators.rollup import monthly_usage, with_usage_period
from tallybook.periods import Close
from tallybook.sources.entities import ENTITIES
from tallybook.sources.tables import (
    BILLING_PERIODS,
    CRM_SYNC_LOG,
    INVOICE_LINES,
    INVOICES,
    PRICE_PLANS,
    Table,
)

LINE_KINDS = ("usage", "minimum", "adjustment")
_METER_PERIOD_KEY = ["customer_id", "meter", "usage_period"]

# Invariants the jobs rely on beyond ``count_rule_violations``: each table's unique key and its
# row-level checks, keyed by the name under which a violation is reported.
CONSTRAINTS = {
    PRICE_PLANS: (
        ("meter", "effective_from"),
        {
            "bad_model": "if(pricing_model = 'flat', unit_price is not null and tiers is null,"
            " pricing_model = 'graduated' and unit_price is null and tiers is not null)",
            "negative_minimum": "min_commit_cents >= 0",
        },
    ),
    BILLING_PERIODS: (
        ("billing_period",),
        {
            "bad_month": "billing_period rlike '^[0-9]{4}-(0[1-9]|1[0-2])$'",
            "closed_early": "substring(string(closed_at), 1, 7) > billing_period",
        },
    ),
    INVOICES: (
        ("invoice_id",),
        {
            "bad_id": "invoice_id = concat('inv_', billing_period, '_', customer_id)",
            "negative_total": "total_cents >= 0",
        },
    ),
    INVOICE_LINES: (("invoice_id", "line_no"), {"negative_quantity": "quantity >= 0"}),
    CRM_SYNC_LOG: (CRM_SYNC_LOG.key, {"bad_status": "status in ('ok', 'failed')"}),
    **{
        entity.table: (entity.table.key, {"no_crm_id": "crm_id != ''"})
        for entity in ENTITIES
    },
}


def count_rule_violations(
    events: DataFrame, periods: DataFrame, invoices: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the violation count and smallest violating id for each rule.

    Files enforce no keys or constraints, so this finds rows that a database would have rejected, as
    well as inconsistencies caused by manual edits.
    """
    return (
        _check_event_rules(events)
        .union(_check_invoice_rules(periods, invoices, lines))
        .union(_check_line_rules(invoices, lines))
    )


def count_constraint_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the violation count and smallest violating key per table and rule in ``CONSTRAINTS``."""

    def check_table(table: Table, df: DataFrame) -> DataFrame:
        key, conditions = CONSTRAINTS[table]
        violation_counts = [
            expr(f"count_if(({sql}) is not true) as {name}")
            for name, sql in conditions.items()
        ]
        per_key = df.groupBy(*key).agg(count("*").alias("copies"), *violation_counts)
        summary = _count_violations(
            per_key.withColumn("key", concat_ws("/", *key)),
            "key",
            key_repeated=when(col("copies") > 1, col("copies")),
            **{name: col(name) for name in conditions},
        )
        return summary.select(lit(table.name).alias("table_name"), "*")

    return reduce(
        DataFrame.union, (check_table(table, df) for table, df in tables.items())
    )


def find_quantity_mismatches(
    events: DataFrame, invoices: DataFrame, lines: DataFrame, latest_close: Close
) -> DataFrame:
    """Find total invoiced quantities that differ from the events covered through the latest close."""
    expected = with_usage_period(monthly_usage(events.filter(covered_by(latest_close))))
    joined = expected.join(
        _aggregate_billed_usage(invoices, lines), _METER_PERIOD_KEY, "full"
    ).selectExpr(
        *_METER_PERIOD_KEY,
        f"coalesce(quantity, cast(0 as {TOTAL_TYPE})) as event_quantity",
        f"coalesce(ledger_quantity, cast(0 as {TOTAL_TYPE})) as ledger_quantity",
    )
    difference = col("event_quantity") - col("ledger_quantity")
    return joined.withColumn("gap_quantity", difference.cast(TOTAL_TYPE)).filter(
        "gap_quantity != 0"
    )


def find_charge_mismatches(
    events: DataFrame,
    prices: DataFrame,
    invoices: DataFrame,
    lines: DataFrame,
    latest_close: Close,
) -> DataFrame:
    """Find monthly charges that differ from the sum of the original invoice and later adjustments."""
    usage = monthly_usage(events.filter(covered_by(latest_close)))
    expected = rating.with_charges(usage, prices, due_cents=col("quantity"))
    return (
        with_usage_period(rating.require_plan(expected, "due_cents"))
        .join(_aggregate_billed_usage(invoices, lines), _METER_PERIOD_KEY, "full")
        .select(*_METER_PERIOD_KEY, "due_cents", "billed_cents")
        .fillna(0)
        .withColumn("true_up_cents", col("due_cents") - col("billed_cents"))
        .filter("true_up_cents != 0")
    )


def _aggregate_billed_usage(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    metered_quantity = when(col("kind").isin("usage", "adjustment"), col("quantity"))
    return (
        with_headers(invoices, lines)
        .groupBy(_METER_PERIOD_KEY)
        .agg(
            total(metered_quantity).alias("ledger_quantity"),
            F.sum("amount_cents").alias("billed_cents"),
        )
    )


def _check_event_rules(events: DataFrame) -> DataFrame:
    per_id = events.groupBy("event_id").agg(
        count("*").alias("copies"), count_if(col("quantity") < 0).alias("negative")
    )
    return _count_violations(
        per_id,
        "event_id",
        event_repeated=when(col("copies") > 1, col("copies")),
        event_negative=col("negative"),
    )


def _check_invoice_rules(
    periods: DataFrame, invoices: DataFrame, lines: DataFrame
) -> DataFrame:
    customer_month_key = ["customer_id", "billing_period"]
    duplicates = invoices.groupBy(customer_month_key).count().filter("count > 1")
    line_stats = lines.groupBy("invoice_id").agg(
        F.sum("amount_cents").alias("line_cents"),
        expr(
            "min(line_no) != 1 or max(line_no) != count(*) or count(distinct line_no) != count(*)"
        ).alias("has_gaps"),
    )
    headers = (
        invoices.join(duplicates, customer_month_key, "left")
        .join(periods.select("billing_period", "closed_at"), "billing_period", "left")
        .join(line_stats, "invoice_id", "left")
    )
    return _count_violations(
        headers,
        "invoice_id",
        invoice_repeated=col("count").isNotNull(),
        unknown_period=col("closed_at").isNull(),
        no_lines=col("line_cents").isNull(),
        total_not_sum=expr("total_cents != coalesce(line_cents, 0)"),
        line_gaps=col("has_gaps"),
    )


def _check_line_rules(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    # Compare in micro-dollars, because an edited line's quantity times price could overflow the cents type.
    expected_micros = F.round(micro_dollars(col("quantity"), col("unit_price")), -4)
    return _count_violations(
        lines.join(invoices.select("invoice_id", "customer_id"), "invoice_id", "left"),
        "invoice_id",
        orphan_line=col("customer_id").isNull(),
        bad_line=(col("amount_cents") < 0) | ~col("kind").isin(*LINE_KINDS),
        line_arithmetic=expected_micros
        != col("amount_cents").cast("decimal(19,0)") * 10_000,
    )


def _count_violations(df: DataFrame, id_column: str, **rules: Column) -> DataFrame:
    """Return one row per rule in a single pass. Each rule is a per-row violation flag or count."""
    rule_results = [
        struct(
            lit(name).alias("rule_name"),
            sum_or_zero(violations.cast("long")).alias("violations"),
            F.min(when(violations.cast("long") > 0, col(id_column))).alias("first_id"),
        )
        for name, violations in rules.items()
    ]
    return df.agg(array(*rule_results).alias("verdicts")).select(inline("verdicts"))
