"""Rate usage in exact cents using flat rates, graduated tiers and minimum commitments.

Usage rows have a ``meter`` and a ``usage_month``; ``prices`` comes from ``build_price_list``. Rating
joins the two and applies decimal arithmetic. Spark broadcasts the price list when its files are small
enough, and shuffles otherwise. The column functions read the joined tier from the ``tier`` struct.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tallybook.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    cents_to_dollars,
    line_cents,
)
from tallybook.functions.text import concat_text
from tallybook.functions.times import format_period

MINIMUM_LABEL = "minimum commit shortfall"


def join_tiers(
    usage: DataFrame,
    prices: DataFrame,
    extra_condition: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join usage to the tiers of the plan in effect on the first day of the usage month."""
    join_condition = expr(
        "meter = tier.meter and tier.effective_from <= usage_month"
        " and (tier.superseded_on is null or usage_month < tier.superseded_on)"
    )
    if "billing_month" in prices.columns:
        join_condition &= expr("billing_month = tier.billing_month")
    if extra_condition is not None:
        join_condition &= extra_condition
    return usage.join(prices.selectExpr("struct(*) as tier"), join_condition, how)


def require_plan(df: DataFrame, required_col: str = "tier") -> DataFrame:
    """Fail the job if ``required_col`` is null in any row, so usage without a plan is never billed as zero."""
    message = concat_text(
        "no price plan for meter ", col("meter"), " in ", format_period("usage_month")
    )
    return df.filter(assert_true(col(required_col).isNotNull(), message).isNull())


def with_charges(
    usage: DataFrame, prices: DataFrame, **quantities: Column
) -> DataFrame:
    """Add a column per keyword argument with that quantity's charge in cents, or null if no plan applies."""
    for name, quantity in quantities.items():
        charge = when(col("tier").isNotNull(), charge_cents(quantity))
        joined = join_tiers(usage, prices, ends_in_tier(quantity), "left")
        usage = joined.select(*usage.columns, charge.alias(name))
    return usage


def build_priced_lines(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Split each row's ``quantity`` into one line item per tier reached, plus one for any minimum shortfall.

    Lines are numbered by ``item_no``. Usage without a plan produces no lines.
    """
    quantity = col("quantity")
    keys = [column for column in usage.columns if column != "quantity"]
    tiered_usage = join_tiers(usage, prices, reaches_tier(quantity))
    return explode_lines(
        tiered_usage, keys, usage_line(quantity), minimum_line(quantity)
    )


def explode_lines(
    df: DataFrame, keep_cols: list[str], *line_structs: Column
) -> DataFrame:
    """Explode the line item structs into one row each, dropping nulls."""
    return df.select(*keep_cols, inline(array(*line_structs))).filter(
        "kind is not null"
    )


def reaches_tier(quantity: Column) -> Column:
    """Check whether the quantity reaches the tier. Every quantity, including 0, reaches the first tier."""
    return expr("tier.tier_no = 1") | (quantity > col("tier.lower_bound"))


def ends_in_tier(quantity: Column) -> Column:
    """Check whether this is the highest tier the quantity reaches. Upper bounds are inclusive."""
    upper = col("tier.upper_bound")
    return reaches_tier(quantity) & (upper.isNull() | (quantity <= upper))


def quantity_in_tier(quantity: Column) -> Column:
    """Return the portion of the quantity that falls within the tier."""
    tier_quantity = least(quantity, col("tier.upper_bound")) - col("tier.lower_bound")
    return greatest(tier_quantity, lit(0)).cast(TOTAL_TYPE)


def usage_cents(quantity: Column) -> Column:
    """Return the total cost of all usage lines for a quantity that ends in this tier."""
    last_tier_cents = line_cents(
        quantity - col("tier.lower_bound"), col("tier.unit_price")
    )
    return col("tier.cents_below").cast("long") + last_tier_cents


def charge_cents(quantity: Column) -> Column:
    """Return the charge for a quantity that ends in this tier: at least the minimum, or 0 for zero usage."""
    charge = greatest(usage_cents(quantity), col("tier.min_commit_cents"))
    return when(quantity == 0, 0).otherwise(charge)


def usage_line(quantity: Column) -> Column:
    """Build the tier's usage line item, or null if none of the quantity falls within the tier."""
    tier_quantity = quantity_in_tier(quantity)
    price = col("tier.unit_price")
    fields = (
        col("tier.tier_no"),
        col("tier.label"),
        tier_quantity,
        price,
        line_cents(tier_quantity, price),
    )
    return when(quantity > col("tier.lower_bound"), line("usage", *fields))


def minimum_line(quantity: Column) -> Column:
    """Build the line item for any minimum commitment shortfall on the quantity's final tier, otherwise null."""
    shortfall = col("tier.min_commit_cents") - usage_cents(quantity)
    item_no = when(quantity == 0, 1).otherwise(col("tier.tier_no") + 1)
    fields = (
        item_no,
        lit(MINIMUM_LABEL),
        lit(1),
        cents_to_dollars(shortfall),
        shortfall,
    )
    has_shortfall = (
        expr("tier.min_commit_cents > 0") & ends_in_tier(quantity) & (shortfall > 0)
    )
    return when(has_shortfall, line("minimum", *fields))


def line(
    kind: str,
    item_no: Column,
    label: Column,
    quantity: Column,
    unit_price: Column,
    cents: Column,
) -> Column:
    """Build a priced line item struct with the same schema for every ``kind``."""
    return struct(
        item_no.alias("item_no"),
        lit(kind).alias("kind"),
        label.alias("label"),
        quantity.cast(TOTAL_TYPE).alias("quantity"),
        unit_price.cast(AMOUNT_TYPE).alias("unit_price"),
        cents.alias("amount_cents"),
    )
