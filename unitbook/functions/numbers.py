"""Exact decimal arithmetic for money and units, and number formatting for reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(28,2)"
UNIT_TOTAL = "decimal(28,4)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact decimal sum, defaulting to 0."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def unit_total(units: Column | str) -> Column:
    """Aggregate units into an exact decimal sum, defaulting to 0."""
    return zero_if_null(F.sum(units)).cast(UNIT_TOTAL)


def count_total(count: Column | str) -> Column:
    """Aggregate partial counts into a total, defaulting to 0."""
    return zero_if_null(F.sum(count))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0.

    Both operands are cast first, because dividing high-precision decimals reduces the scale to 6.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def market_value(units: Column, price: Column) -> Column:
    """Multiply total units by unit price, exact to eight decimal places. Nulls propagate.

    Units are cast to a lower precision so the product fits in 38 digits. Spark would otherwise
    round it.
    """
    return units.cast("decimal(25,4)") * price


def round_half_ceiling(value: Column) -> Column:
    """Round to the nearest integer, with ties toward positive infinity: 2.5 to 3, -2.5 to -2."""
    return F.floor(value + F.lit(Decimal("0.5"))).cast("bigint")


def format_indian(value: Column) -> Column:
    """A number grouped in lakhs and crores, like ``-12,34,567.5``.

    At most three decimals are shown, without trailing zeros. Null stays null.
    """
    text = value.cast("decimal(38,3)").cast("string")
    grouped = F.regexp_replace(text, r"(\d)(?=(?:\d\d)*\d{3}\.)", "$1,")
    return F.rtrim(F.rtrim(grouped, F.lit("0")), F.lit("."))
