"""Cash flow: monthly and weekly totals, savings rate and health flag.

Totals are exact DECIMAL sums split by ``is_income`` (the sign of an amount
never decides its direction).  Months and weeks without rows are absent.

``ledger_cube`` is the one aggregation over raw rows, and ``month_facts`` the shared monthly frame built from it: a single scan of the
flagged ledger is pre-aggregated per day, then per month, carrying every
monthly measure the reports need together with the month's daily expense
totals (at most 31 per month) for the spike analysis.  Stats, patterns,
features and advice are all projections of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import iso_week_key, month_key, month_start, next_month_start
from ledgerflow.functions.money import TOTAL, cents, div_half_even, guarded_ratio

SUMMARY_COLUMNS = ["total_income", "total_expense", "net"]


def _flow_totals(income: Column, expense: Column) -> list[Column]:
    total_income = F.coalesce(F.sum(income), F.lit(0)).cast(TOTAL)
    total_expense = F.coalesce(F.sum(expense), F.lit(0)).cast(TOTAL)
    return [total_income.alias("total_income"), total_expense.alias("total_expense")]


def _split(df: DataFrame) -> tuple[Column, Column]:
    income = F.when(F.col("is_income"), F.col("amount"))
    expense = F.when(~F.col("is_income"), F.col("amount"))
    return income, expense


def _with_net(df: DataFrame) -> DataFrame:
    return df.withColumn("net", (F.col("total_income") - F.col("total_expense")).cast(TOTAL))


def period_summary(txns: DataFrame, period: Column, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Income, expense and net per (keys, period) for periods with rows."""
    income, expense = _split(txns)
    summary = (txns.select(*keys, period.alias("period"), "is_income", "amount")
               .groupBy(*keys, "period").agg(*_flow_totals(income, expense)))
    return _with_net(summary).select(*keys, "period", *SUMMARY_COLUMNS)


def monthly_summary(txns: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Income, expense and net per calendar month ('yyyy-MM')."""
    return period_summary(txns, month_key(F.col("ts")), keys)


def weekly_summary(txns: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Income, expense and net per ISO week ('yyyy-Www')."""
    return period_summary(txns, iso_week_key(F.col("ts")), keys)


def savings_rate(total_income: Column, net: Column) -> Column:
    """net / income rounded half to even to 3 places; 0.0 without income."""
    return guarded_ratio(cents(net), cents(total_income), 3)


def cashflow_flag(net: Column, rate: Column) -> Column:
    """'critical' if net < 0, else 'warning' if the rounded rate < 0.1, else 'ok'."""
    return (F.when(net < 0, F.lit("critical"))
            .when(rate < F.lit(0.1), F.lit("warning"))
            .otherwise(F.lit("ok")))


def with_stats(summary: DataFrame) -> DataFrame:
    """Adds savings_rate and cashflow_flag to rows holding the three totals."""
    return (summary.withColumn("savings_rate", savings_rate(F.col("total_income"), F.col("net")))
            .withColumn("cashflow_flag", cashflow_flag(F.col("net"), F.col("savings_rate"))))


def month_stats(txns: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Monthly totals with savings rate and cash-flow flag."""
    return with_stats(monthly_summary(txns, keys))


def calendar_keys(txns: DataFrame) -> DataFrame:
    """Date, month period, ISO week period and month bounds of every row."""
    ts = F.col("ts")
    return txns.select("id", "user_id", F.to_date(ts).alias("date"), month_key(ts).alias("period"),
                       iso_week_key(ts).alias("week"), month_start(ts).alias("month_start"),
                       next_month_start(ts).alias("next_month_start"))


def user_periods(txns: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Distinct (keys, period) pairs that have any row."""
    return txns.select(*keys, month_key(F.col("ts")).alias("period")).distinct()


def available_periods(txns: DataFrame) -> DataFrame:
    """Per user: ascending months and years with data, the latest month and the count."""
    return period_lists(user_periods(txns))


def period_lists(per_month: DataFrame) -> DataFrame:
    """available_periods from distinct (user_id, period) pairs."""
    periods = F.array_sort(F.collect_list("period"))
    return (per_month.groupBy("user_id").agg(periods.alias("periods"))
            .select("user_id", "periods",
                    F.array_distinct(F.transform("periods", lambda p: F.substring(p, 1, 4).cast("int"))).alias("years"),
                    F.element_at("periods", -1).alias("latest_period"),
                    F.size("periods").alias("months")))


def ledger_cube(flags: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per (keys, period, date, filled category): every additive measure the reports use.

    This is the only aggregation over raw ledger rows.  Partial aggregation
    runs before the shuffle, so a busy account's rows never meet in one
    task, and everything monthly is derived from this much smaller table.
    """
    expense = ~F.col("is_income")
    amount = F.col("amount")
    return (flags.groupBy(*keys, "period", "date", "category").agg(
        F.sum("income_amount").alias("income"),
        F.sum("expense_amount").alias("expense"),
        F.count_if(expense).alias("expense_rows"),
        F.count_if(F.col("is_fee")).alias("fee_count"),
        F.sum(F.when(F.col("is_fee"), amount)).alias("fee_total"),
        F.count_if(F.col("is_subscription")).alias("subs_count"),
        F.sum(F.when(F.col("is_subscription"), amount)).alias("subs_total")))


def daily_facts(cube: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per (keys, period, date): the cube summed over categories."""
    shopping = F.coalesce(F.lower(F.col("category")) == F.lit("shopping"), F.lit(False))
    return cube.groupBy(*keys, "period", "date").agg(
        F.sum("income").alias("income"),
        F.sum("expense").alias("expense"),
        F.sum("expense_rows").alias("expense_rows"),
        F.sum("fee_count").alias("fee_count"),
        F.sum("fee_total").alias("fee_total"),
        F.sum("subs_count").alias("subs_count"),
        F.sum("subs_total").alias("subs_total"),
        F.sum(F.when(shopping & (F.col("expense_rows") > 0), F.col("expense"))).alias("shopping_total"),
        F.sum(F.when(F.col("category").isNull() & (F.col("expense_rows") > 0), F.col("expense")))
        .alias("uncategorised_expense"))


def _sum_money(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast(TOTAL).alias(name)


def _int_div2(n: Column) -> Column:
    return F.floor(n / F.lit(2)).cast("int")


def month_facts(cube: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """The shared monthly frame: totals, counts, marks and spike analysis.

    Columns: keys, period, total_income, total_expense, net, expense_rows,
    fee_count, fee_total, subs_count, subs_total, shopping_total,
    uncategorised_expense, expense_days, median2 (twice the exact median of
    the daily expense totals, exact decimal), spike_days_list, spike_days,
    extra_spend, spikes (array of {date, spend}).
    """
    daily = daily_facts(cube, keys)
    day = F.when(F.col("expense_rows") > 0, F.struct(F.col("date").alias("date"),
                                                      F.col("expense").cast(TOTAL).alias("spend")))
    monthly = daily.groupBy(*keys, "period").agg(
        F.coalesce(F.sum("income"), F.lit(0)).cast(TOTAL).alias("total_income"),
        F.coalesce(F.sum("expense"), F.lit(0)).cast(TOTAL).alias("total_expense"),
        F.sum("expense_rows").cast("long").alias("expense_rows"),
        F.sum("fee_count").cast("long").alias("fee_count"),
        _sum_money("fee_total"),
        F.sum("subs_count").cast("long").alias("subs_count"),
        _sum_money("subs_total"),
        _sum_money("shopping_total"),
        _sum_money("uncategorised_expense"),
        F.collect_list(day).alias("days"))
    return with_spikes(_with_net(monthly))


def with_spikes(monthly: DataFrame) -> DataFrame:
    """Median daily spend and spike days from the ``days`` array of a month.

    The median is the middle daily total, or the mean of the two middle
    ones; it is kept doubled (median2) so it stays an exact decimal.  A day
    is a spike when the median is positive and spend > 1.5 x median, that
    is 4 x spend > 3 x median2.  extra_spend sums spend - median over spike
    days, rounded half to even to cents from the exact value.
    """
    spends = F.array_sort(F.transform("days", lambda d: d["spend"]))
    n = F.size("days")
    median2 = F.when(n > 0, F.try_element_at(spends, _int_div2(n + F.lit(1)))
                     + F.try_element_at(spends, _int_div2(n) + F.lit(1)))
    out = (monthly.withColumn("expense_days", n.cast("int"))
           .withColumn("median2", median2.cast("decimal(38,2)")))
    spikes = F.filter("days", lambda d: (F.col("median2") > 0)
                      & (d["spend"] * F.lit(4) > F.col("median2") * F.lit(3)))
    out = out.withColumn("spikes", F.coalesce(spikes, F.array()))
    spike_sum = F.aggregate("spikes", F.lit(0).cast("decimal(38,2)"), lambda acc, d: acc + d["spend"])
    k = F.size("spikes")
    extra_cents = div_half_even(cents(spike_sum) * F.lit(2) - cents(F.col("median2")) * k, F.lit(2))
    return (out.withColumn("spike_days_list", F.array_sort(F.transform(
                "spikes", lambda d: F.date_format(d["date"], "yyyy-MM-dd"))))
            .withColumn("spike_days", k.cast("int"))
            .withColumn("extra_spend", F.when(k > 0, (extra_cents.cast("decimal(38,0)") / F.lit(100)))
                        .otherwise(F.lit(0)).cast(TOTAL)))


def user_month_facts(facts: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """The wide monthly row in its published column order."""
    return facts.select(*keys, "period", "total_income", "total_expense", "net", "expense_rows",
                        "fee_count", "fee_total", "subs_count", "subs_total", "shopping_total",
                        "uncategorised_expense")
