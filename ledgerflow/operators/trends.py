"""Category trends: each month's category spend against the user's other months.

For an expense month c of a user with E expense months (months holding at
least one expense row, whatever its category), let m = E - 1 and
others = the user's total in the category minus the spend in c.  Then
baseline = others / m over every other month, earlier and later, and
delta_pct = (current x m - others) / others.  This needs one aggregate per
(user, category) instead of a month-by-month self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import TOTAL, cents, cents_to_money, div_half_even, ratio_half_even


def expense_months(counts: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """(keys, period, base_months) for users with at least two expense months.

    ``counts`` is any table with keys, period and expense_rows: the ledger
    cube or the monthly facts.
    """
    if not keys:
        raise ValueError("trends compare an entity's months, so keys must name the entity")
    months = counts.filter(F.col("expense_rows") > 0).select(*keys, "period").distinct()
    counts = months.groupBy(*keys).agg((F.count(F.lit(1)) - 1).cast("int").alias("base_months"))
    return months.join(counts.filter(F.col("base_months") >= 1), list(keys))


def category_baseline(spend: DataFrame, months: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """current, others, base_months and baseline per (keys, expense month, category).

    ``spend`` is category_spend (expense per keys, period, non-NULL filled
    category); ``months`` is expense_months.  Every category the user ever
    spent in gets a row in every expense month.
    """
    totals = spend.groupBy(*keys, "category").agg(F.sum("total_spend").alias("category_total"))
    grid = months.join(totals, list(keys))
    current = spend.select(*keys, "period", "category", F.col("total_spend").alias("current"))
    rows = grid.join(current, [*keys, "period", "category"], "left")
    cur = F.coalesce(F.col("current"), F.lit(0)).cast(TOTAL)
    return (rows.withColumn("current", cur)
            .withColumn("others", (F.col("category_total") - F.col("current")).cast(TOTAL))
            .withColumn("baseline", F.col("others").cast("double") / F.col("base_months"))
            .select(*keys, "period", "category", "current", "others", "base_months", "baseline"))


def category_trends(baseline: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """delta and delta_pct per category-month, ranked by |delta_pct| (NULL as 0)."""
    c, o, m = cents(F.col("current")), cents(F.col("others")), F.col("base_months")
    delta_num = c * m - o
    window = Window.partitionBy(*keys, "period").orderBy(
        F.desc(F.abs(F.coalesce(F.col("delta_pct"), F.lit(0.0)))), F.asc("category"))
    # The other figures are rounded after the ranking, which may keep few rows.  All in one step is also more code than the JVM compiles.
    ranked = baseline.withColumn("delta_pct", ratio_half_even(delta_num, o, 3)).withColumn("rank", F.row_number().over(window))
    return (ranked.withColumn("baseline", cents_to_money(div_half_even(o, m)))
            .withColumn("delta", cents_to_money(div_half_even(delta_num, m)))
            .select(*keys, "period", "category", "current", "baseline", "delta", "delta_pct", "rank"))


def top_movers(trends: DataFrame, n: int = 5, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """The n categories per month that moved most."""
    return trends.filter(F.col("rank") <= n).select(
        *keys, "period", "rank", "category", "current", "baseline", "delta", "delta_pct")


def mover_lists(movers: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per month, the movers as an array of structs in rank order."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "category", "current", "baseline", "delta", "delta_pct")))
    return movers.groupBy(*keys, "period").agg(F.transform(ranked, lambda r: F.struct(
        r["category"].alias("category"), r["current"].alias("current"), r["baseline"].alias("baseline"),
        r["delta"].alias("delta"), r["delta_pct"].alias("delta_pct"))).alias("movers"))
