"""Runnable jobs: each takes a SparkSession and a folder of ledger tables.

Every job reads the whole tables it needs from ``folder`` and returns a lazy
DataFrame; nothing is collected except the keyword-rule table (a small,
size-checked configuration table) and single scalars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import advice, audit, budgets, cashflow, categories, comparison, learning, mending, narrative
from ledgerflow.operators import patterns, profiles, selection, trends
from ledgerflow.plans import reports
from ledgerflow.plans.monthly import LedgerAnalysis
from ledgerflow.session import fresh_folder
from ledgerflow.sources.tables import LedgerTables

POOLED: tuple[str, ...] = ()


def _analysis(spark: SparkSession, folder: str, keys=("user_id",), materialize: bool = True) -> LedgerAnalysis:
    """The shared analysis.

    ``materialize`` writes the ledger cube once for jobs that read it along
    several branches; single-branch jobs pass False and stay one lazy plan.
    """
    tables = LedgerTables(spark, folder)
    return LedgerAnalysis(tables.txns(), categories.load_rules(tables.rules()), keys, materialize)


def _stored_budgets(tables: LedgerTables) -> DataFrame:
    return tables.budgets().select(F.col("id").alias("budget_id"), "user_id", "category",
                                   F.col("amount").alias("budget"))


# Cash flow

def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cashflow.monthly_summary(LedgerTables(spark, folder).txns())


def weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cashflow.weekly_summary(LedgerTables(spark, folder).txns())


def monthly_summary_pooled(spark: SparkSession, folder: str) -> DataFrame:
    return cashflow.monthly_summary(LedgerTables(spark, folder).txns(), POOLED)


def weekly_summary_pooled(spark: SparkSession, folder: str) -> DataFrame:
    return cashflow.weekly_summary(LedgerTables(spark, folder).txns(), POOLED)


def month_stats(spark: SparkSession, folder: str) -> DataFrame:
    return cashflow.month_stats(LedgerTables(spark, folder).txns())


def available_periods(spark: SparkSession, folder: str) -> DataFrame:
    return cashflow.available_periods(LedgerTables(spark, folder).txns())


def calendar_keys(spark: SparkSession, folder: str) -> DataFrame:
    return cashflow.calendar_keys(LedgerTables(spark, folder).txns())


def user_month_facts(spark: SparkSession, folder: str) -> DataFrame:
    return cashflow.user_month_facts(_analysis(spark, folder, materialize=False).facts)


# Categories

def keyword_category(spark: SparkSession, folder: str) -> DataFrame:
    tables = LedgerTables(spark, folder)
    return categories.keyword_category(tables.txns(), categories.load_rules(tables.rules()))


def fill_categories(spark: SparkSession, folder: str) -> DataFrame:
    tables = LedgerTables(spark, folder)
    return categories.fill_categories(tables.txns(), categories.load_rules(tables.rules()))


def transaction_flags(spark: SparkSession, folder: str) -> DataFrame:
    tables = LedgerTables(spark, folder)
    return categories.transaction_flags(tables.txns(), categories.load_rules(tables.rules()))


def keyword_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    tables = LedgerTables(spark, folder)
    return categories.keyword_rule_hits(tables.txns(), categories.load_rules(tables.rules()), tables.rules())


def preview_rule_change(spark: SparkSession, folder: str,
                        new_rules: Sequence[tuple[str, str]] = (("coffee", "Food"), ("bill", "Bills / Utilities"))) -> DataFrame:
    """Money that would move between categories if these (keyword, category) rules were tried first."""
    tables = LedgerTables(spark, folder)
    return categories.preview_rule_change(tables.txns(), categories.load_rules(tables.rules()), new_rules)


def learned_categories(spark: SparkSession, folder: str) -> DataFrame:
    """A category for every transaction, learned from those that users gave."""
    return learning.learned_categories(LedgerTables(spark, folder).txns())


def unmatched_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    tables = LedgerTables(spark, folder)
    return categories.unmatched_descriptions(tables.txns(), categories.load_rules(tables.rules()))


def category_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder, materialize=False).breakdown


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return categories.top_categories(_analysis(spark, folder, materialize=False).breakdown, 3)


def category_breakdown_pooled(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder, POOLED, materialize=False).breakdown


# Patterns

def fee_summary(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.fee_summary(LedgerTables(spark, folder).txns())


def subscription_summary(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.subscription_summary(_analysis(spark, folder, materialize=False).facts)


def daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.daily_spend(LedgerTables(spark, folder).txns())


def median_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.median_daily_spend(patterns.spend_profile(LedgerTables(spark, folder).txns()))


def impulse_days(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.impulse_days(patterns.spend_profile(LedgerTables(spark, folder).txns()))


def impulse_summary(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.impulse_summary(patterns.spend_profile(LedgerTables(spark, folder).txns()))


def spending_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.spending_patterns(_analysis(spark, folder, materialize=False).facts)


def approx_median_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    medians = patterns.approx_median_daily_spend(LedgerTables(spark, folder).txns())
    return medians.select("user_id", "period", "expense_days",
                          F.col("approx_median_exact").cast("double").alias("approx_median"))


def approx_impulse_days(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.approx_impulse_days(LedgerTables(spark, folder).txns())


# Profiles

def behaviour_features(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder, materialize=False).features


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).zscores


def threshold_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.threshold_profile(_analysis(spark, folder, materialize=False).features)


def cluster_months(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).clusters


def label_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).cluster_labels


def behaviour_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).profiles


# Trends and budgets

def category_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).baseline


def category_trends(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).trends


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    return trends.top_movers(_analysis(spark, folder).trends, 5)


def budget_tracking(spark: SparkSession, folder: str) -> DataFrame:
    tables = LedgerTables(spark, folder)
    return _analysis(spark, folder).budget_tracking(_stored_budgets(tables))


def budget_tracking_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    tables = LedgerTables(spark, folder)
    rows = budgets.with_default_budgets(tables.users(), tables.budgets())
    return _analysis(spark, folder).budget_tracking(rows)


# Advice and stories

def action_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return advice.action_candidates(_analysis(spark, folder).month)


def action_plan(spark: SparkSession, folder: str) -> DataFrame:
    return advice.action_plan(_analysis(spark, folder).month)


def template_story(spark: SparkSession, folder: str) -> DataFrame:
    return narrative.template_story(_analysis(spark, folder).month)


def story_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return narrative.story_prompts(_analysis(spark, folder).month)


def latest_story_drafts(spark: SparkSession, folder: str) -> DataFrame:
    return narrative.latest_story_drafts(LedgerTables(spark, folder).drafts())


def story_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shown_stories(_analysis(spark, folder), LedgerTables(spark, folder).drafts())


def story_generation_results(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """What a text model answered to each month's story prompt, stored in a new folder."""
    tables = LedgerTables(spark, folder)
    results = narrative.story_generation_results(cashflow.user_periods(tables.txns()), tables.replies())
    return reports.store_table(spark, results, path or fresh_folder(spark, "generated-stories"))


def pattern_notes(spark: SparkSession, folder: str) -> DataFrame:
    return narrative.pattern_notes(_analysis(spark, folder, materialize=False).facts)


def display_text(spark: SparkSession, folder: str) -> DataFrame:
    tables = LedgerTables(spark, folder)
    analysis = _analysis(spark, folder)
    return narrative.display_text(analysis.trends, analysis.budget_tracking(_stored_budgets(tables)))


def monthly_story(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_story(_analysis(spark, folder), LedgerTables(spark, folder).drafts())


def monthly_story_pooled(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_story_pooled(_analysis(spark, folder, POOLED))


def next_month_actions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.next_month_actions(_analysis(spark, folder))


def next_month_actions_pooled(spark: SparkSession, folder: str) -> DataFrame:
    return reports.next_month_actions_pooled(_analysis(spark, folder, POOLED))


# Dashboard

def request_resolution(spark: SparkSession, folder: str) -> DataFrame:
    tables = LedgerTables(spark, folder)
    txns = tables.txns()
    return selection.request_resolution(tables.requests(), tables.users(), cashflow.available_periods(txns),
                                        cashflow.user_periods(txns))


def dashboard_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    tables = LedgerTables(spark, folder)
    return reports.dashboard_for_requests(_analysis(spark, folder), tables.requests(), tables.users(),
                                          _stored_budgets(tables), tables.drafts())


def dashboard_all_user_months(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Materialises the dashboard of every user-month in a new folder, by default under the shared storage folder."""
    tables = LedgerTables(spark, folder)
    months = reports.dashboard_months(_analysis(spark, folder), tables.users(), _stored_budgets(tables),
                                      tables.drafts())
    return reports.store_table(spark, months, path or fresh_folder(spark, "dashboard"))


def dashboard_for_selected_users(spark: SparkSession, folder: str, user_ids: Sequence[int] = range(1, 21),
                                 year: int = 2024, month: int = 12) -> DataFrame:
    """The dashboard of chosen users for one month; only their rows of the ledger are read."""
    start, _ = selection.month_bounds(year, month)
    tables, ids = LedgerTables(spark, folder), sorted(set(user_ids))
    chosen = F.col("user_id").isin(ids)
    analysis = LedgerAnalysis(tables.txns().where(chosen), categories.load_rules(tables.rules()), materialize=True)
    months = reports.dashboard_months(analysis, tables.users().where(F.col("id").isin(ids)),
                                      _stored_budgets(tables).where(chosen), tables.drafts().where(chosen))
    return months.where(F.col("period") == start[:7])


def dashboard_month_slice(spark: SparkSession, folder: str, year: int = 2024, month: int = 12) -> DataFrame:
    """One month's dashboard for all users; other months are read only for periods, movers and profiles.

    These rest on the whole history of the users who have rows in the month; nobody else's is worked out.
    """
    tables, period = LedgerTables(spark, folder), selection.month_bounds(year, month)[0][:7]
    rules = categories.load_rules(tables.rules())
    chosen = LedgerAnalysis(selection.month_slice(tables.txns(), year, month), rules, materialize=True)
    history = LedgerAnalysis(tables.txns().join(chosen.periods.select("user_id"), "user_id", "left_semi"), rules, materialize=True)
    return reports.dashboard_months(chosen, tables.users(), _stored_budgets(tables),
                                    tables.drafts().where(F.col("period") == period), history)


def compare_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's place among all users of a month, by savings rate, expense and subscriptions."""
    return comparison.compare_users(_analysis(spark, folder).facts)


def recurring_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Bills that come back every month, whether or not a keyword marks them as subscriptions."""
    tables = LedgerTables(spark, folder)
    return patterns.recurring_payments(tables.txns(), categories.load_rules(tables.rules()))


def typical_spending_day(spark: SparkSession, folder: str, store_folder: str | None = None) -> DataFrame:
    """The median spending day per month, year and overall, from summaries stored per user and month."""
    path = store_folder or fresh_folder(spark, "spending-days")
    summaries = patterns.month_day_summaries(LedgerTables(spark, folder).txns())
    return patterns.typical_spending_day(reports.store_table(spark, summaries, path))


# Ledger housekeeping

def list_recent_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return selection.recent_transactions(LedgerTables(spark, folder).txns(), 100)


def month_slice(spark: SparkSession, folder: str, year: int = 2024, month: int = 12) -> DataFrame:
    return selection.month_slice(LedgerTables(spark, folder).txns(), year, month)


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    tables = LedgerTables(spark, folder)
    return audit.integrity_audit(tables.users(), tables.txns(), tables.budgets())


def repair_ledger(spark: SparkSession, folder: str, store_folder: str | None = None) -> DataFrame:
    """Merges double accounts and drops repeated imports in new tables; returns the months this corrects."""
    tables = LedgerTables(spark, folder)
    return mending.repair_ledger(spark, tables.users(), tables.txns(), tables.budgets(),
                                 store_folder or fresh_folder(spark, "repaired"))


def repeat_import_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.repeat_import_report(LedgerTables(spark, folder).txns())


# Ingest of statement lines and JSON records held as tables

def normalize_statement_types(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerflow.sources import statements

    return statements.normalize_types(LedgerTables(spark, folder).statement_lines().drop("owner_id"))


def statement_row_errors(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerflow.sources import statements

    return statements.row_errors(LedgerTables(spark, folder).statement_lines())


def append_batch_receipts(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerflow.sources import statements

    lines = LedgerTables(spark, folder).statement_lines().withColumnRenamed("owner_id", "user_id")
    return statements.batch_receipts(statements.normalize_types(lines))


def overlapping_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted statement files that repeat lines of another file, wholly or in part."""
    from ledgerflow.sources import statements

    lines = LedgerTables(spark, folder).statement_lines().withColumnRenamed("owner_id", "user_id")
    return statements.overlapping_uploads(statements.normalize_types(lines))


def json_record_fields(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerflow.sources import json_records

    return json_records.json_record_fields(LedgerTables(spark, folder).records())


def json_record_errors(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerflow.sources import json_records

    return json_records.json_record_errors(LedgerTables(spark, folder).records())


def startup_seed(spark: SparkSession, folder: str, store_folder: str | None = None) -> DataFrame:
    """Seeds default budgets (and a default user if none) into a store; returns the added budgets."""
    from ledgerflow.operators.seeding import run_startup_seed

    tables = LedgerTables(spark, folder)
    target = store_folder or fresh_folder(spark, "seeded")
    return run_startup_seed(spark, tables.users(), tables.budgets(), target)


def import_json_records(spark: SparkSession, folder: str, store_folder: str | None = None) -> DataFrame:
    """Imports every valid received JSON record into a ledger store; returns the appended rows."""
    from ledgerflow.sources import json_records
    from ledgerflow.sources.ledger_store import LedgerStore

    tables = LedgerTables(spark, folder)
    store = LedgerStore(spark, store_folder or fresh_folder(spark, "ledger"), tables.path("txns"))
    json_records.import_json_records(tables.records(), store)
    return store.appended().select("id", "record_id", "user_id", "ts", "amount", "is_income", "category",
                                   "description", "source", "account_name")
