"""Spending patterns: fees, subscriptions, daily spend, medians and spikes.

All patterns look at expense rows only.  Daily totals are pre-aggregated
per (keys, date) before anything else, so each month carries at most 31
values into the median and spike step, however busy the account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import month_key
from ledgerflow.functions.money import TOTAL
from ledgerflow.functions.text import lower_contains_any, squash_spaces
from ledgerflow.operators.cashflow import with_spikes
from ledgerflow.operators.audit import REPEAT_COLUMNS
from ledgerflow.operators.categories import FEE_WORDS, Rule, with_flags

# Allowed rank error of the approximate median, as a fraction of the days.
APPROX_ACCURACY = 10_000


def _dated(txns: DataFrame) -> DataFrame:
    return (txns.withColumn("period", month_key(F.col("ts")))
            .withColumn("date", F.to_date(F.col("ts"))))


def fee_summary(txns: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Count and total of fee-like expenses per month; zeros when none."""
    is_fee = ~F.col("is_income") & lower_contains_any(F.col("description"), FEE_WORDS)
    return (_dated(txns).groupBy(*keys, "period")
            .agg(F.count_if(is_fee).cast("long").alias("fee_count"),
                 F.coalesce(F.sum(F.when(is_fee, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("fee_total")))


def subscription_summary(facts: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Count and total of subscription expenses per month, from the month frame."""
    return facts.select(*keys, "period", "subs_count", "subs_total")


def daily_spend(txns: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Expense per (keys, date) for dates with an expense row."""
    return (_dated(txns).filter(~F.col("is_income"))
            .groupBy(*keys, "period", "date")
            .agg(F.sum("amount").cast(TOTAL).alias("spend")))


def spend_profile(txns: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per month with any row: daily expense totals, exact median and spikes."""
    daily = (_dated(txns).groupBy(*keys, "period", "date")
             .agg(F.count_if(~F.col("is_income")).alias("expense_rows"),
                  F.sum(F.when(~F.col("is_income"), F.col("amount"))).cast(TOTAL).alias("spend")))
    day = F.when(F.col("expense_rows") > 0, F.struct("date", "spend"))
    return with_spikes(daily.groupBy(*keys, "period").agg(F.collect_list(day).alias("days")))


def median_daily_spend(profile: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Exact median of each month's daily expense totals."""
    return (profile.filter(F.col("expense_days") > 0)
            .select(*keys, "period", "expense_days",
                    (F.col("median2").cast("double") / F.lit(2.0)).alias("median_spend")))


def impulse_days(profile: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Days with spend strictly above 1.5 x the month's median daily spend.

    The month's days are exploded and compared with plain column arithmetic
    (4 x spend > 3 x median2), which stays inside generated code.
    """
    day = F.col("day")
    return (profile.select(*keys, "period", "median2", F.explode("days").alias("day"))
            .filter((F.col("median2") > 0) & (day["spend"] * F.lit(4) > F.col("median2") * F.lit(3)))
            .select(*keys, "period", day["date"].alias("date"), day["spend"].alias("spend"),
                    (F.col("median2").cast("double") / F.lit(2.0)).alias("median_spend"),
                    (day["spend"].cast("double") - F.col("median2").cast("double") / F.lit(2.0)).alias("excess")))


def impulse_summary(profile: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per month: ascending spike dates, their count and the extra spend."""
    return profile.select(*keys, "period", F.col("spike_days_list").alias("days"), "spike_days", "extra_spend")


def spending_patterns(facts: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Fees, spikes, subscriptions and the cash-flow flag per month."""
    return facts.select(*keys, "period", "fee_count", "fee_total", "spike_days_list", "extra_spend",
                        "subs_count", "subs_total", "cashflow_flag")


def approx_median_daily_spend(txns: DataFrame, keys: Sequence[str] = ("user_id",),
                              accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median of each month's daily totals (always one of the totals)."""
    return (daily_spend(txns, keys).groupBy(*keys, "period")
            .agg(F.count(F.lit(1)).cast("int").alias("expense_days"),
                 F.percentile_approx("spend", 0.5, accuracy).alias("approx_median_exact")))


def approx_impulse_days(txns: DataFrame, keys: Sequence[str] = ("user_id",),
                        accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Spike days judged against the approximate median daily spend."""
    daily = daily_spend(txns, keys)
    medians = approx_median_daily_spend(txns, keys, accuracy).drop("expense_days")
    approx = F.col("approx_median_exact")
    return (daily.join(medians, [*keys, "period"])
            .filter((approx > 0) & (F.col("spend") * F.lit(2) > approx * F.lit(3)))
            .select(*keys, "period", "date", "spend", approx.cast("double").alias("approx_median"),
                    (F.col("spend") - approx).cast("double").alias("excess")))


def recurring_payments(txns: DataFrame, rules: Sequence[Rule], least_months: int = 3) -> DataFrame:
    """Bills that a user paid exactly once a month, for at least ``least_months`` months in a row.

    The payee is the lower-cased description without words that hold a digit, such as reference
    numbers.  Repeated imports of a row count once.  marked_months counts the payments that are
    subscriptions already; the others are worth a keyword rule.
    """
    words = F.filter(F.split(squash_spaces(F.col("description")), " "), lambda w: ~w.rlike("[0-9]"))
    bills = with_flags(txns.where(~F.col("is_income")).dropDuplicates(REPEAT_COLUMNS), rules)
    months = (bills.groupBy("user_id", F.array_join(words, " ").alias("payee"), "period")
              .agg(F.count("*").alias("rows"), F.sum("amount").cast("decimal(18,2)").alias("amount"), F.count_if("is_subscription").alias("marked"))
              .where("rows = 1 and payee != ''"))
    number = F.substring("period", 1, 4).cast("int") * 12 + F.substring("period", 6, 2).cast("int")
    # Months in a row keep the same distance to their place in the list.
    place = F.row_number().over(Window.partitionBy("user_id", "payee").orderBy("period"))
    return (months.withColumn("run", number - place).groupBy("user_id", "payee", "run")
            .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"), F.count("*").alias("months"),
                 F.min("amount").alias("lowest_amount"), F.max("amount").alias("highest_amount"),
                 F.sum("amount").cast(TOTAL).alias("total"), F.sum("marked").alias("marked_months"))
            .where(F.col("months") >= least_months).drop("run"))


def month_day_summaries(txns: DataFrame) -> DataFrame:
    """Each user's daily expense totals of a month in one row; at most 31 values, so nothing is estimated yet."""
    return daily_spend(txns).groupBy("user_id", "period").agg(F.sort_array(F.collect_list("spend")).alias("spends"))


def typical_spending_day(summaries: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Days with expenses and their median, per month, year and overall, for each user and for everyone (NULL).

    Reads month_day_summaries only.  The median is one of the values; its rank is off by at most one in ``accuracy``.
    """
    span = F.explode(F.array("period", F.substring("period", 1, 4), F.lit("all"))).alias("span")
    spans = summaries.select("user_id", "spends", span)
    values = spans.select("user_id", "span", F.explode("spends").alias("spend"))
    figures = [F.count("*").alias("days"), F.percentile_approx("spend", 0.5, accuracy).alias("median_spend")]
    users = values.where("user_id is not null").groupBy("user_id", "span").agg(*figures)
    everyone = values.groupBy("span").agg(*figures).select(F.lit(None).cast("long").alias("user_id"), "span", "days", "median_spend")
    return users.unionByName(everyone)
