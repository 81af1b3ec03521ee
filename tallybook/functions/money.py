"""Exact decimal arithmetic and formatting for quantities and money. Floating point is never used."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_number,
    lit,
    regexp_replace,
    when,
)

# Decimal types for a single quantity or price, and for a sum of quantities.
AMOUNT_TYPE = "decimal(20,6)"
TOTAL_TYPE = "decimal(38,6)"


def total(quantity: Column | str) -> Column:
    """Aggregate quantities into an exact sum, or 0 if there are none."""
    return coalesce(F.sum(quantity), lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate cents or counts into a sum, or 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def micro_dollars(quantity: Column, unit_price: Column) -> Column:
    """Return the exact product of quantity and unit price in microdollars (millionths of a dollar).

    Spark reduces a product of high-precision decimals to scale 6, which would cause double rounding
    when converting to cents. With the price in whole microdollars, the product is exact at scale 6.
    """
    return quantity * (unit_price * 1_000_000).cast("decimal(20,0)")


def half_up_cents(micros: Column) -> Column:
    """Convert microdollars to cents using half-up rounding."""
    return (F.round(micros, -4) * Decimal("0.0001")).cast("long")


def half_even_cents(micros: Column) -> Column:
    """Convert microdollars to cents using half-even (banker's) rounding. For comparison only."""
    return (bround(micros, -4) * Decimal("0.0001")).cast("long")


def exact_dollars(micros: Column) -> Column:
    """Convert microdollars to ``decimal(38,12)`` dollars."""
    return micros.cast("decimal(31,6)") * Decimal("0.000001")


def line_cents(quantity: Column, unit_price: Column) -> Column:
    """Compute an invoice line amount in cents. This is the only rounding step in billing."""
    return half_up_cents(micro_dollars(quantity, unit_price))


def cents_to_dollars(cents: Column) -> Column:
    """Convert cents to dollars with two decimal places."""
    return cents.cast("decimal(19,0)") * Decimal("0.01")


def format_money(cents: Column) -> Column:
    """Format cents as a currency string, like ``$1,234.05``."""
    prefix = when(cents < 0, "-$").otherwise("$")
    return concat(prefix, format_number(F.abs(cents_to_dollars(cents)), 2))


def format_six_decimals(amount: Column) -> Column:
    """Format an amount with exactly six decimal places, like ``12.500000``."""
    return amount.cast(TOTAL_TYPE).cast("string")


def format_plain_decimal(amount: Column) -> Column:
    """Format an amount without an exponent or trailing fractional zeros, like ``12.5`` or ``1000``."""
    return regexp_replace(format_six_decimals(amount), r"\.?0{1,6}$", "")
