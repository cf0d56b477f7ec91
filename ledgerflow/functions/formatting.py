"""Display formats for money and percentages, rounded half to even."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_rupees(amount: Column) -> Column:
    """Whole rupees with comma thousands separators: 1800.50 gives '1,800'."""
    return F.format_number(amount.cast("decimal(38,2)"), 0)


def plain_whole(amount: Column) -> Column:
    """Whole rupees without separators: 2500.50 gives '2500'."""
    return F.call_function("format_number", amount.cast("decimal(38,2)"), F.lit("0"))


def percent_one_decimal(fraction: Column) -> Column:
    """A three-decimal fraction times 100 with one decimal: 0.913 gives '91.3'."""
    scaled = fraction.cast("decimal(20,3)") * F.lit(100)
    return F.call_function("format_number", scaled, F.lit("0.0"))


def percent_whole(fraction: Column) -> Column:
    """A fraction times 100 with no decimals, half to even: 0.625 gives '62'."""
    scaled = fraction.cast("decimal(20,6)") * F.lit(100)
    return F.call_function("format_number", scaled, F.lit("0"))
