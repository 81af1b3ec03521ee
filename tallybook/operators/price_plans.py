"""Validate submitted price plan versions and expand stored versions into tiered price lists.

Plans are insert-only. A price change adds a new version with a later ``effective_from``, so the
pricing of any past month can be reproduced exactly.
"""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    exists,
    explode,
    expr,
    from_json,
    greatest,
    isnull,
    lead,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tallybook.functions.money import AMOUNT_TYPE, line_cents, format_plain_decimal
from tallybook.functions.text import concat_text, full_match
from tallybook.functions.times import timestamp_literal
from tallybook.operators.groups import preceding_rows_window, running_sum
from tallybook.periods import Close
from tallybook.sources.literal import create_literal_df
from tallybook.sources.tables import PLAN_SUBMISSIONS, PRICE_PLANS, TIERS_TYPE, to_ddl

VERSION_KEY = ["meter", "effective_from"]
AMOUNT_PATTERN = r"[0-9]{1,14}(?:\.[0-9]{1,6})?"

# Default plans for a new installation: meter, model, flat price, tiers (bound, price), minimum in cents.
DEFAULT_PLANS = (
    (
        "api_calls",
        "graduated",
        None,
        [("1000", "0.10"), ("10000", "0.08"), (None, "0.05")],
        0,
    ),
    ("gb_stored", "flat", "0.023", None, 5000),
)
DEFAULT_PLANS_START = date(2020, 1, 1)

# A dollar amount that overflows a 64-bit integer when converted to cents.
_UNBILLABLE_DOLLARS = Decimal(10**17)


def default_submissions(spark: SparkSession) -> DataFrame:
    rows = [
        (plan_no, *plan, DEFAULT_PLANS_START)
        for plan_no, plan in enumerate(DEFAULT_PLANS, start=1)
    ]
    return create_literal_df(spark, rows, to_ddl(PLAN_SUBMISSIONS.columns))


def with_rule_violations(submissions: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the validation rules a submission violates (empty if valid)."""
    return submissions.withColumn("broken_rules", _rule_violations())


@cache
def _rule_violations() -> Column:
    """Build the expression that lists violated rules. Cached because every price list uses it."""
    tiers = col("tiers")
    bounds = col("tiers.up_to")
    parsed_bounds = transform(bounds, _parse_amount)
    non_final_bounds = F.slice(bounds, 1, greatest(size(tiers) - 1, lit(0)))
    next_bounds = F.slice(parsed_bounds, 2, greatest(size(tiers), lit(0)))
    matches_model = expr(
        "(pricing_model <=> 'flat' and unit_price is not null and tiers is null)"
        " or (pricing_model <=> 'graduated' and unit_price is null and tiers is not null)"
    )
    rules = {
        "missing_key": expr("meter is null or effective_from is null"),
        "bad_model": ~matches_model,
        "bad_amount": ~full_match(col("unit_price"), AMOUNT_PATTERN)
        | exists("tiers.unit_price", lambda price: _parse_amount(price).isNull())
        | exists(
            bounds,
            lambda bound: ~full_match(bound, AMOUNT_PATTERN)
            | (_parse_amount(bound) == 0),
        ),
        "bad_last_tier": (size(tiers) == 0)
        | try_element_at(bounds, lit(-1)).isNotNull()
        | exists(non_final_bounds, isnull),
        "bad_order": array_contains(
            zip_with(parsed_bounds, next_bounds, lambda a, b: b <= a), True
        ),
        "bad_minimum": expr("min_commit_cents is null or min_commit_cents < 0"),
    }
    return array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )


def classify_submissions(submissions: DataFrame, plans: DataFrame) -> DataFrame:
    """Add each submission's ``outcome``: invalid, exists or inserted.

    A version exists if it is already stored or appears in an earlier valid submission. For inserted
    versions, ``stored_price`` and ``stored_tiers`` hold the pricing in the plan table's storage format.
    """
    validated = with_rule_violations(submissions)
    ids_to_insert = (
        validated.filter("size(broken_rules) = 0")
        .groupBy(VERSION_KEY)
        .agg(F.min("submission_id").alias("submission_id"))
        .join(plans, VERSION_KEY, "left_anti")
        .select("submission_id", lit(True).alias("inserted"))
    )
    is_inserted = col("inserted")
    outcome = when(size("broken_rules") > 0, "invalid").when(is_inserted, "inserted")
    normalized_tiers = transform(
        "tiers",
        lambda tier: struct(
            *(
                format_plain_decimal(_parse_amount(tier[name])).alias(name)
                for name in ("up_to", "unit_price")
            )
        ),
    )
    classified = validated.join(ids_to_insert, "submission_id", "left").withColumns(
        {
            "outcome": outcome.otherwise("exists"),
            "stored_price": when(is_inserted, _parse_amount(col("unit_price"))),
            "stored_tiers": when(
                is_inserted, to_json(normalized_tiers, {"ignoreNullFields": "false"})
            ),
        }
    )
    return classified.drop("inserted")


def proposed_plans(classified: DataFrame, plans: DataFrame) -> DataFrame:
    """Preview the plan table after loading the submissions. New versions have a null ``plan_id``."""
    return plans.unionByName(
        _to_plan_rows(classified), allowMissingColumns=True
    ).select(plans.columns)


def new_versions(
    classified: DataFrame, plans: DataFrame, created_at: datetime
) -> DataFrame:
    """Convert inserted submissions to plan rows, with sequential ids after the highest id in ``plans``."""
    max_plan_id = plans.agg(F.max("plan_id")).first()[0] or 0
    inserted = _to_plan_rows(classified).withColumns(
        {"created_at": timestamp_literal(created_at), "step": lit(1)}
    )
    numbered = running_sum(inserted, ["outcome"], ["submission_id"], "step", "place")
    return PRICE_PLANS.conform(
        numbered.withColumn("plan_id", col("place") + max_plan_id)
    )


def valid_versions(plans: DataFrame) -> DataFrame:
    """Return the stored versions that pass validation and can be used for pricing.

    The loader rejects invalid versions, so they can only come from external writes. They are ignored, so
    the previous version stays in effect. If there is none, the close fails because of the missing plan.
    """
    return (
        _validate_stored_plans(plans)
        .filter("size(broken_rules) = 0")
        .select("stored.*")
    )


def invalid_versions(plans: DataFrame) -> DataFrame:
    """Return the stored versions that fail validation, with their ``broken_rules``."""
    return (
        _validate_stored_plans(plans)
        .filter("size(broken_rules) > 0")
        .select("stored.*", "broken_rules")
    )


def stored_tiers(plans: DataFrame) -> DataFrame:
    """Return price list rows for all stored versions, without validating them."""
    return _explode_tiers(plans, ["meter"])


def build_price_list(plans: DataFrame) -> DataFrame:
    """Build a price list with one row per valid version and tier. A flat plan has one unbounded tier.

    A tier covers ``lower_bound`` (exclusive) to ``upper_bound`` (inclusive). ``cents_below`` is the
    full cost of all preceding tiers, so a charge can be computed from the quantity's final tier alone.
    A version is in effect from ``effective_from`` until ``superseded_on``.
    """
    return stored_tiers(valid_versions(plans))


def build_price_list_at_close(plans: DataFrame, closes: Sequence[Close]) -> DataFrame:
    """Build a price list per ``billing_month`` from the versions that existed as of that month's cutoff."""
    month_exprs = [
        when(
            col("created_at") <= timestamp_literal(close.cutoff), close.period.first_day
        )
        for close in closes
    ]
    billing_months = array_compact(array(*month_exprs).cast("array<date>"))
    versions_at_close = valid_versions(plans).withColumn(
        "billing_month", explode(billing_months)
    )
    return _explode_tiers(versions_at_close, ["meter", "billing_month"])


def _validate_stored_plans(plans: DataFrame) -> DataFrame:
    """Apply the submission rules to stored plans, preserving each original row in the ``stored`` struct."""
    submission_cols = {
        "unit_price": col("unit_price").cast("string"),
        "tiers": from_json("tiers", TIERS_TYPE),
    }
    return with_rule_violations(
        plans.selectExpr("*", "struct(*) as stored").withColumns(submission_cols)
    )


def _to_plan_rows(classified: DataFrame) -> DataFrame:
    stored_cols = {"unit_price": col("stored_price"), "tiers": col("stored_tiers")}
    return classified.filter("outcome = 'inserted'").withColumns(stored_cols)


def _explode_tiers(plans: DataFrame, partition_cols: list[str]) -> DataFrame:
    is_flat = col("pricing_model") == "flat"
    flat_tier = expr(
        "array(struct(string(null) as up_to, string(unit_price) as unit_price))"
    )
    tiers = when(is_flat, flat_tier).otherwise(from_json("tiers", TIERS_TYPE))
    next_start = lead("effective_from").over(
        Window.partitionBy(partition_cols).orderBy("effective_from")
    )
    exploded = plans.withColumns({"superseded_on": next_start, "tiers": tiers}).select(
        "*", posexplode("tiers").alias("index", "tier")
    )
    lower = expr("coalesce(get(tiers, index - 1).up_to, '0')")
    upper = col("tier.up_to")
    range_label = concat_text("tier (", lower, ", ", coalesce(upper, lit("inf")), "]")
    typed_tiers = exploded.select(
        "plan_id",
        expr("index + 1").alias("tier_no"),
        *partition_cols,
        "effective_from",
        "superseded_on",
        lower.cast(AMOUNT_TYPE).alias("lower_bound"),
        upper.cast(AMOUNT_TYPE).alias("upper_bound"),
        col("tier.unit_price").cast(AMOUNT_TYPE).alias("unit_price"),
        "min_commit_cents",
        when(is_flat, "flat").otherwise(range_label).alias("label"),
    )
    cents_below = F.sum(_full_tier_cents()).over(
        preceding_rows_window([*partition_cols, "effective_from"], ["tier_no"])
    )
    return typed_tiers.withColumn("cents_below", coalesce(cents_below, lit(0)))


def _full_tier_cents() -> Column:
    """Return a full tier's cost in cents or, if too large, a sentinel that overflows only for usage above it."""
    width = col("upper_bound") - col("lower_bound")
    price = col("unit_price")
    fits_in_long = width * price < Decimal(2**63 // 100)
    return when(fits_in_long, line_cents(width, price)).otherwise(
        _UNBILLABLE_DOLLARS * 100
    )


def _parse_amount(text: Column) -> Column:
    """Parse an amount string as a decimal, returning null if it is malformed."""
    return when(full_match(text, AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))
