"""Reports on billed revenue in the ledger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    when,
)

from tallybook.functions.money import sum_or_zero
from tallybook.operators.documents import with_headers
from tallybook.operators.groups import top_per_group, running_window

TOP_INVOICES = 20


def by_usage_month(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate revenue by meter, usage month and billing period, with a running total across closes."""
    usage_keys = ["meter", "usage_period"]
    billed_cents = expr("usage_cents + minimum_cents + adjustment_cents")
    return (
        with_headers(invoices, lines)
        .groupBy(*usage_keys, "billing_period")
        .agg(
            count_distinct("customer_id").alias("customers"),
            *(
                _sum_cents_for_kind(kind).alias(f"{kind}_cents")
                for kind in ("usage", "minimum", "adjustment")
            ),
        )
        .withColumn(
            "cumulative_cents",
            F.sum(billed_cents).over(running_window(usage_keys, ["billing_period"])),
        )
    )


def unused_commitments(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize minimum commitment shortfalls per customer and meter, with their count and longest streak."""
    group_keys = ["customer_id", "meter"]
    monthly = (
        with_headers(invoices, lines)
        .filter("kind in ('usage', 'minimum')")
        .repartition(*group_keys)
        .groupBy(*group_keys, _month_number().alias("month_no"))
        .agg(
            bool_or(col("kind") == "minimum").alias("is_short"),
            _sum_cents_for_kind("usage").alias("usage_cents"),
            _sum_cents_for_kind("minimum").alias("shortfall_cents"),
        )
    )
    # Gaps and islands: month_no minus the row number is constant across consecutive months.
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys, "is_short").orderBy("month_no")
    )
    sums = [F.sum(name).alias(name) for name in ("usage_cents", "shortfall_cents")]
    streaks = (
        monthly.withColumn("run", col("month_no") - row_number)
        .groupBy(*group_keys, "is_short", "run")
        .agg(count("*").alias("months"), count_if("is_short").alias("short"), *sums)
    )
    return (
        streaks.groupBy(group_keys)
        .agg(
            F.sum("months").alias("billed_months"),
            F.sum("short").alias("short_months"),
            *sums,
            F.max("short").alias("longest_short_run"),
        )
        .filter("short_months > 0")
    )


def largest_invoices(invoices: DataFrame, limit: int = TOP_INVOICES) -> DataFrame:
    """Return each month's largest invoices with their revenue share and month-over-month change."""
    prev_month_window = (
        Window.partitionBy("customer_id").orderBy(_month_number()).rangeBetween(-1, -1)
    )
    changes = invoices.withColumn(
        "change_cents",
        col("total_cents") - F.max("total_cents").over(prev_month_window),
    )
    order_by = [desc("total_cents"), "customer_id"]
    revenue = invoices.groupBy("billing_period").agg(
        F.sum(col("total_cents").cast("decimal(19,0)")).alias("revenue")
    )
    return (
        top_per_group(changes, ["billing_period"], order_by, limit, "place")
        .join(revenue, "billing_period")
        .selectExpr(
            "billing_period",
            "place",
            "customer_id",
            "total_cents",
            "try_divide(double(total_cents), double(revenue)) as revenue_share",
            "change_cents",
        )
    )


def _sum_cents_for_kind(kind: str) -> Column:
    return sum_or_zero(when(col("kind") == kind, col("amount_cents")))


def _month_number() -> Column:
    return expr(
        "int(substring(billing_period, 1, 4)) * 12 + int(substring(billing_period, 6))"
    )
