"""Comparing users with each other, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of values that a month is cut into, so that no task sorts a whole month.
RANGES = 256


def rank_in_period(rows: DataFrame, value: str, rank: str) -> DataFrame:
    """``period``, ``value`` and its ``rank``: 1 plus the number of rows of that period with a higher value.

    Equal values are counted first.  The rest is cut at approximate percentiles; ranks are
    exact wherever the cuts fall, because the rows of all higher ranges are added up.
    """
    counts = rows.groupBy("period", value).agg(F.count("*").alias("_rows"))
    shares = [i / RANGES for i in range(1, RANGES)]
    cuts = counts.groupBy("period").agg(F.percentile_approx(value, shares).alias("_cuts"))
    placed = counts.join(cuts, "period").select(
        "period", value, "_rows", F.size(F.filter("_cuts", lambda cut: cut < F.col(value))).alias("_range"))
    before = (Window.unboundedPreceding, -1)
    higher = Window.partitionBy("period").orderBy(F.desc("_range")).rowsBetween(*before)
    ranges = placed.groupBy("period", "_range").agg(F.sum("_rows").alias("_all")).select(
        "period", "_range", F.coalesce(F.sum("_all").over(higher), F.lit(0)).alias("_above"))
    inside = Window.partitionBy("period", "_range").orderBy(F.desc(value)).rowsBetween(*before)
    return (placed.withColumn("_inside", F.coalesce(F.sum("_rows").over(inside), F.lit(0)))
            .join(ranges, ["period", "_range"])
            .select("period", value, (F.col("_above") + F.col("_inside") + 1).alias(rank)))


def compare_users(facts: DataFrame) -> DataFrame:
    """Each user-month with its ranks among the users of that month; equal values share a rank."""
    out = facts.select("user_id", "period", "savings_rate", "total_expense", "subs_total")
    users = out.groupBy("period").agg(F.count("*").alias("users"))
    ranks = {"savings_rank": "savings_rate", "expense_rank": "total_expense", "subs_rank": "subs_total"}
    for rank, value in ranks.items():
        out = out.join(rank_in_period(facts, value, rank), ["period", value])
    return out.join(users, "period").select("user_id", "period", "users", "savings_rate", "savings_rank", "total_expense",
                                            "expense_rank", "subs_total", "subs_rank")
