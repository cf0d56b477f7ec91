"""Calendar keys: month and ISO-week periods and month bounds.

Timestamps carry no time zone (TIMESTAMP_NTZ), so every key is a pure
function of the stored wall-clock value.  Period strings sort in time order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def iso_week_key(ts: Column) -> Column:
    """ISO-8601 week as week-year, '-W', two-digit week (2024-12-30 is 2025-W01)."""
    week_year = F.extract(F.lit("YEAROFWEEK"), ts)
    return F.format_string("%04d-W%02d", week_year, F.weekofyear(ts))


def month_start(ts: Column) -> Column:
    """Midnight on the first day of the timestamp's month."""
    return F.to_timestamp_ntz(F.trunc(F.to_date(ts), "month"))


def next_month_start(ts: Column) -> Column:
    """Midnight on the first day of the following month."""
    return F.to_timestamp_ntz(F.add_months(F.trunc(F.to_date(ts), "month"), 1))
