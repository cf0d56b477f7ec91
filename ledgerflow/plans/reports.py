"""Monthly reports and the dashboard, for every user and month at once.

A single user-month's answer is a filter on these results.  Trends and
profiles are computed from each user's whole history and filtered after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import advice, narrative, trends
from ledgerflow.operators.budgets import budget_lists
from ledgerflow.operators.cashflow import period_lists
from ledgerflow.operators.selection import request_resolution
from ledgerflow.plans.monthly import LedgerAnalysis

STATS = ["total_income", "total_expense", "net", "savings_rate"]
PATTERNS = ["fee_count", "fee_total", "spike_days_list", "extra_spend", "subs_count", "subs_total",
            "cashflow_flag"]
DASHBOARD_MONTH_FIELDS = ["total_income", "total_expense", "net", "savings_rate", "categories", "fee_total",
                          "spike_days_list", "extra_spend", "subs_total", "cashflow_flag", "profile_label",
                          "actions", "movers", "budgets", "story"]


def template_stories(analysis: LedgerAnalysis) -> DataFrame:
    """(keys, period, story) from the template."""
    return narrative.template_story(analysis.month, analysis.keys).select(*analysis.keys, "period", "story")


def shown_stories(analysis: LedgerAnalysis, drafts: DataFrame) -> DataFrame:
    """The story per user-month: the newest usable draft, else the template."""
    return narrative.story_with_fallback(template_stories(analysis), narrative.latest_story_drafts(drafts))


def monthly_story(analysis: LedgerAnalysis, drafts: DataFrame) -> DataFrame:
    """Stats, ranked categories, patterns, and the story shown, per user-month."""
    stories = shown_stories(analysis, drafts)
    return (analysis.month.join(stories, ["user_id", "period"], "left")
            .select("user_id", "period", *STATS, "categories", *PATTERNS, "origin", "story"))


def monthly_story_pooled(analysis: LedgerAnalysis) -> DataFrame:
    """The story report per month over all users' rows as one ledger."""
    month = narrative.story_slots(analysis.month).withColumn("story", narrative.template_story_text())
    return month.select("period", *STATS, "categories", *PATTERNS, "story")


def next_month_actions(analysis: LedgerAnalysis) -> DataFrame:
    """Stats, patterns, action codes and messages per month."""
    keys = analysis.keys
    return (advice.with_action_plan(analysis.month)
            .select(*keys, "period", *STATS, *PATTERNS, "actions", "messages"))


def next_month_actions_pooled(analysis: LedgerAnalysis) -> DataFrame:
    return (advice.with_action_plan(analysis.month)
            .select("period", *STATS, "fee_total", "extra_spend", "subs_total", "cashflow_flag", "actions"))


def dashboard_months(analysis: LedgerAnalysis, users: DataFrame, budget_rows: DataFrame,
                     drafts: DataFrame, history: LedgerAnalysis | None = None) -> DataFrame:
    """Everything the dashboard shows, one row per user-month with data.

    Periods, movers and profiles rest on the users' whole ``history``, which is ``analysis`` unless that
    covers only some months.
    """
    history = history or analysis
    month = advice.with_action_plan(analysis.month)
    names = users.select(F.col("id").alias("user_id"), "name").dropDuplicates(["user_id"])
    periods = period_lists(history.periods).select("user_id", "periods")
    movers = trends.mover_lists(trends.top_movers(history.trends))
    budgets = budget_lists(analysis.budget_tracking(budget_rows))
    profile = history.profiles.select("user_id", "period", F.col("label").alias("profile_label"))
    stories = shown_stories(analysis, drafts).select("user_id", "period", "story")
    key = ["user_id", "period"]
    wide = (month.join(movers, key, "left").join(budgets, key, "left").join(profile, key, "left")
            .join(stories, key, "left").join(names, "user_id", "left").join(periods, "user_id", "left"))
    empty_movers = F.array().cast(movers.schema["movers"].dataType)
    empty_budgets = F.array().cast(budgets.schema["budgets"].dataType)
    return (wide.withColumn("movers", F.coalesce("movers", empty_movers))
            .withColumn("budgets", F.coalesce("budgets", empty_budgets))
            .select("user_id", "period", "name", "periods", *DASHBOARD_MONTH_FIELDS))


def store_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back; an existing folder is an error."""
    df.write.parquet(path)
    return spark.read.parquet(path)


def dashboard_for_requests(analysis: LedgerAnalysis, requests: DataFrame, users: DataFrame,
                           budget_rows: DataFrame, drafts: DataFrame) -> DataFrame:
    """One wide dashboard row per request; month fields only when status is 'ok'."""
    avail = period_lists(analysis.periods)
    resolved = request_resolution(requests, users, avail, analysis.periods)
    months = (dashboard_months(analysis, users, budget_rows, drafts).drop("name", "periods")
              .withColumnRenamed("user_id", "_month_user").withColumnRenamed("period", "_month_period"))
    names = users.select(F.col("id").alias("user_id"), "name").dropDuplicates(["user_id"])
    shown = ((F.col("user_id") == F.col("_month_user")) & (F.col("period") == F.col("_month_period"))
             & (F.col("status") == F.lit("ok")))
    joined = resolved.join(months, shown, "left").drop("_month_user", "_month_period")
    return (joined.join(names, "user_id", "left")
            .join(avail.select("user_id", "periods"), "user_id", "left")
            .select("request_id", "user_id", "name", "status", "period", "periods", *DASHBOARD_MONTH_FIELDS))
