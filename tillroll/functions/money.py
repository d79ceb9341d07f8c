"""Exact money arithmetic and the rounding rules of the reports.

Measures arrive as binary doubles.  Every sum is taken over decimals so that a
result cannot depend on how rows are split into partitions, and every rounding
is half away from zero on the exact decimal value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Flat sales measures (up to six decimals, eighteen integer digits).
MONEY = DecimalType(20, 6)
# Shop unit prices and percentages; net = quantity x price x factor stays within 38 digits.
PRICE = DecimalType(16, 4)
PERCENT = DecimalType(9, 4)
FACTOR = DecimalType(10, 6)
QUANTITY = DecimalType(10, 0)


def money(c) -> Column:
    """A double measure as an exact decimal."""
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def net_value(quantity: Column, unit_price: Column, discount_percent: Column) -> Column:
    """net = quantity x unit_price x (1 - discount_percent / 100), exact and unrounded."""
    factor = (F.lit(1) - discount_percent.cast(PERCENT) * F.lit(Decimal("0.01"))).cast(FACTOR)
    return quantity.cast(QUANTITY) * unit_price.cast(PRICE) * factor


def round_half_away(c: Column, digits: int = 2) -> Column:
    """Round an exact decimal half away from zero and emit it as a double."""
    return F.round(c, digits).cast("double")


def r2(c: Column) -> Column:
    return round_half_away(c, 2)


def ratio(numerator: Column, denominator: Column, denominator_scale: int = 0) -> Column:
    """Quotient of exact values, kept to at least 16 decimals; NULL when the divisor is 0.

    The numerator may hold up to 20 integer digits and 10 decimals, the divisor
    18 integer digits and ``denominator_scale`` decimals (0 for counts, 2 for
    amounts already rounded to cents).
    """
    return F.try_divide(numerator.cast(DecimalType(30, 10)), denominator.cast(DecimalType(20, denominator_scale)))


def percent_text(value: Column) -> Column:
    """A percentage as text: two decimals with one trailing zero dropped, then '%'.

    50 gives '50.0%', 33.333 gives '33.33%', -12.5 gives '-12.5%'.
    ``value`` must already be rounded to two decimals.
    """
    two = value.cast(DecimalType(38, 2)).cast("string")
    return F.concat(F.regexp_replace(two, r"(\.\d)0$", "$1"), F.lit("%"))


def signed_percent_text(value: Column) -> Column:
    """A signed percentage with two decimals, such as '+12.34%' or '-5.00%'."""
    two = value.cast(DecimalType(38, 2)).cast("string")
    return F.concat(F.when(value >= 0, F.lit("+")).otherwise(F.lit("")), two, F.lit("%"))
