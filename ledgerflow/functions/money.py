"""Exact money arithmetic.

Amounts are DECIMAL(18,2), so sums are exact and independent of partition
order.  Ratios are rounded half to even from the exact integer cents, never
from a binary float, so thresholds and printed values do not drift.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"
# Cents of any total, with room for the factors that ratios multiply them by.
WHOLE = "decimal(38,0)"
LONG_ROOM = 10 ** 18


def cents(amount: Column) -> Column:
    """A two-decimal amount as whole cents."""
    return (amount * F.lit(100)).cast(WHOLE)


def div_half_even(num: Column, den: Column) -> Column:
    """num / den rounded half to even to a whole number; den must be > 0.

    Uses floor division with a non-negative remainder, then compares twice
    the remainder with the divisor, so the result is exact.  Numbers that
    leave a long room for that are divided as longs, which is much faster.
    """
    num = num.cast(WHOLE)
    den = den.cast(WHOLE)

    def rounded(n: Column, d: Column, divide: Callable[[Column, Column], Column]) -> Column:
        rem = F.pmod(n, d)
        quot = divide(n - rem, d)
        twice = rem * F.lit(2)
        up = (twice > d) | ((twice == d) & (F.pmod(quot, F.lit(2)) == 1))
        return (quot + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast(WHOLE)

    n, d = num.try_cast("long"), den.try_cast("long")
    return (F.when(n.between(-LONG_ROOM, LONG_ROOM) & (d <= LONG_ROOM), rounded(n, d, lambda a, b: F.call_function("div", a, b)))
            .otherwise(rounded(num, den, lambda a, b: (a / b).cast(WHOLE))))


def ratio_half_even(num: Column, den: Column, places: int) -> Column:
    """num / den as a double rounded half to even to ``places`` decimals; NULL unless den > 0.

    Not to be put inside a condition: Spark would compute ``num`` anew wherever it is used there.
    """
    den = F.when(den > 0, den)
    scale = 10 ** places
    return div_half_even(num.cast(WHOLE) * F.lit(scale), den).cast("double") / F.lit(float(scale))


def cents_to_money(cents_col: Column, dtype: str = TOTAL) -> Column:
    """Whole cents back to a two-decimal amount."""
    return (cents_col.cast("decimal(38,0)") / F.lit(100)).cast(dtype)


def guarded_ratio(num_cents: Column, den_cents: Column, places: int) -> Column:
    """ratio_half_even when den > 0, else 0.0."""
    return F.coalesce(ratio_half_even(num_cents, den_cents, places), F.when(den_cents > 0, None).otherwise(F.lit(0.0)))
