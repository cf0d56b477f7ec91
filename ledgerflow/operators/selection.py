"""Row selection: month slices, the newest transactions, dashboard requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources.tables import TXN_COLUMNS


def month_bounds(year: int, month: int) -> tuple[str, str]:
    """Start and exclusive end of a calendar month as ISO timestamps."""
    if not isinstance(year, int) or not isinstance(month, int) or not 1 <= month <= 12:
        raise ValueError(f"invalid month {year}-{month}")
    nxt_year, nxt_month = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01 00:00:00", f"{nxt_year:04d}-{nxt_month:02d}-01 00:00:00"


def month_slice(txns: DataFrame, year: int, month: int) -> DataFrame:
    """Ledger rows with start <= ts < next month start.

    A range on the raw ``ts`` column reaches the Parquet reader as pushed
    filters, so only row groups of that month are read.
    """
    start, end = month_bounds(year, month)
    ts = F.col("ts")
    return txns.filter((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))


def recent_transactions(txns: DataFrame, n: int = 100) -> DataFrame:
    """The newest n rows by ts then id, both descending, with rank 1..n.

    orderBy + limit plans as a top-k (TakeOrderedAndProject): each task keeps
    only its n best rows, so nothing close to the ledger reaches one task.
    """
    top = txns.orderBy(F.desc("ts"), F.desc("id")).limit(n)
    # The rank is computed over at most n rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("ts"), F.desc("id"))))
    return ranked.select(F.col("rank").cast("int"), *TXN_COLUMNS)


def first_user_id(users: DataFrame):
    """The lowest user id, or None for an empty user table (one scalar)."""
    row = users.agg(F.min("id").alias("m")).first()
    return None if row is None else row["m"]


def request_resolution(requests: DataFrame, users: DataFrame, periods: DataFrame,
                       months: DataFrame) -> DataFrame:
    """Which user and month each dashboard request shows, and whether data exists.

    ``periods``: available_periods (user_id, latest_period).  ``months``:
    (user_id, period) pairs with rows.
    """
    fallback = first_user_id(users)
    known = users.select(F.col("id").alias("_known_id")).distinct()
    req = requests.select("request_id", F.col("user_id").alias("requested_user_id"), "year", "month")
    req = req.join(known, req["requested_user_id"] == known["_known_id"], "left")
    is_known = F.col("_known_id").isNotNull()
    user = F.when(is_known, F.col("requested_user_id")).otherwise(F.lit(fallback).cast("long"))
    req = req.withColumn("user_id", user).withColumn("fell_back", ~is_known)
    req = req.join(periods.select("user_id", "latest_period"), "user_id", "left")
    asked = F.col("year").isNotNull() & F.col("month").isNotNull()
    # Months are shown as asked for, also impossible ones; only single digits are padded.
    month = F.when(F.col("month").between(0, 9), F.concat(F.lit("0"), F.col("month"))).otherwise(F.col("month").cast("string"))
    asked_period = F.concat(F.col("year").cast("string"), F.lit("-"), month)
    has_rows = F.col("latest_period").isNotNull()
    req = req.withColumn("period", F.when(has_rows, F.when(asked, asked_period).otherwise(F.col("latest_period"))))
    present = months.select("user_id", "period", F.lit(True).alias("_present"))
    req = req.join(present, ["user_id", "period"], "left")
    status = (F.when(~has_rows, F.lit("no_data"))
              .when(F.col("_present"), F.lit("ok")).otherwise(F.lit("no_period_data")))
    return req.select("request_id", "requested_user_id", "user_id", "fell_back", "period", status.alias("status"))
