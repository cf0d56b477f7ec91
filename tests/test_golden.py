"""A two-month, one-user ledger with every value derived by hand."""

from datetime import date
from decimal import Decimal as D

import pytest

from conftest import ledger, rows_of
from ledgerflow.operators import budgets, cashflow
from ledgerflow.operators.narrative import template_story
from ledgerflow.plans.monthly import LedgerAnalysis

GOLDEN = [
    (1, "2024-03-01", "40000.00", True, "Salary", "March wage"),
    (1, "2024-03-04", "620.40", False, "Food", "Vegetables"),
    (1, "2024-03-04", "379.60", False, "Food", "Bakery"),
    (1, "2024-03-11", "2500.00", False, "Shopping", "Desk lamp"),
    (1, "2024-03-19", "640.00", False, "Transport", "Train ticket"),
    (1, "2024-03-25", "860.00", False, "Subscriptions", "Newspaper subscription"),
    (1, "2024-04-02", "40000.00", True, "Salary", "April wage"),
    (1, "2024-04-03", "1000.00", False, "Food", "Toffee box"),
    (1, "2024-04-08", "900.00", False, "Subscriptions", "Newspaper subscription"),
    (1, "2024-04-14", "3200.00", False, "Shopping", "Garden chair"),
    (1, "2024-04-21", "10000.00", True, "Prizes", "Raffle"),
    (1, "2024-04-22", "701.00", False, "Transport", "Train ticket"),
]


@pytest.fixture(scope="module")
def analysis(spark, rules):
    return LedgerAnalysis(ledger(spark, GOLDEN), rules)


def test_monthly_stats(analysis):
    got = rows_of(analysis.facts, "period", "total_income", "total_expense", "net", "savings_rate", "cashflow_flag")
    assert got == [("2024-03", D("40000.00"), D("5000.00"), D("35000.00"), 0.875, "ok"),
                   ("2024-04", D("50000.00"), D("5801.00"), D("44199.00"), 0.884, "ok")]


def test_weekly_summary(spark):
    got = rows_of(cashflow.weekly_summary(ledger(spark, GOLDEN)), "period", "total_income", "total_expense")
    assert got == [("2024-W09", D("40000.00"), D("0.00")), ("2024-W10", D("0.00"), D("1000.00")),
                   ("2024-W11", D("0.00"), D("2500.00")), ("2024-W12", D("0.00"), D("640.00")),
                   ("2024-W13", D("0.00"), D("860.00")), ("2024-W14", D("40000.00"), D("1000.00")),
                   ("2024-W15", D("0.00"), D("4100.00")), ("2024-W16", D("10000.00"), D("0.00")),
                   ("2024-W17", D("0.00"), D("701.00"))]


def test_breakdown(analysis):
    got = rows_of(analysis.breakdown, "period", "rank", "category", "total_spend")
    assert got == [("2024-03", 1, "Shopping", D("2500.00")), ("2024-03", 2, "Food", D("1000.00")),
                   ("2024-03", 3, "Subscriptions", D("860.00")), ("2024-03", 4, "Transport", D("640.00")),
                   ("2024-04", 1, "Shopping", D("3200.00")), ("2024-04", 2, "Food", D("1000.00")),
                   ("2024-04", 3, "Subscriptions", D("900.00")), ("2024-04", 4, "Transport", D("701.00"))]


def test_patterns(analysis):
    got = rows_of(analysis.facts, "period", "fee_count", "fee_total", "subs_count", "subs_total",
                  "spike_days_list", "extra_spend", "median2")
    assert got == [("2024-03", 0, D("0.00"), 1, D("860.00"), ["2024-03-11"], D("1570.00"), D("1860.00")),
                   ("2024-04", 1, D("1000.00"), 1, D("900.00"), ["2024-04-14"], D("2250.00"), D("1900.00"))]


def test_story_text_rounds_half_even(analysis):
    got = rows_of(template_story(analysis.month), "period", "extra_text", "rate_text", "cats_text")
    assert got == [("2024-03", "1,570", "87.5", "Shopping (2500); Food (1000); Subscriptions (860)"),
                   ("2024-04", "2,250", "88.4", "Shopping (3200); Food (1000); Subscriptions (900)")]


def test_shares(analysis):
    got = {r["period"]: r for r in analysis.features.collect()}
    assert [round(got[p]["subs_share"], 4) for p in ("2024-03", "2024-04")] == [0.172, 0.1551]
    assert [round(got[p]["shopping_share"], 4) for p in ("2024-03", "2024-04")] == [0.5, 0.5516]


def test_trends(analysis):
    got = rows_of(analysis.trends, "period", "rank", "category", "delta", "delta_pct")
    assert got == [
        ("2024-03", 1, "Shopping", D("-700.00"), -0.219), ("2024-03", 2, "Transport", D("-61.00"), -0.087),
        ("2024-03", 3, "Subscriptions", D("-40.00"), -0.044), ("2024-03", 4, "Food", D("0.00"), 0.0),
        ("2024-04", 1, "Shopping", D("700.00"), 0.28), ("2024-04", 2, "Transport", D("61.00"), 0.095),
        ("2024-04", 3, "Subscriptions", D("40.00"), 0.047), ("2024-04", 4, "Food", D("0.00"), 0.0)]
    assert all(b == c - d for b, c, d in rows_of(analysis.trends, "baseline", "current", "delta"))


def test_default_budgets(spark, analysis):
    users = spark.createDataFrame([(1, "Golden", None)], "id long, name string, email string")
    none = spark.createDataFrame([], "id long, user_id long, category string, amount decimal(18,2)")
    rows = budgets.with_default_budgets(users, none)
    got = rows_of(analysis.budget_tracking(rows), "period", "category", "utilisation", "status")
    assert got == [("2024-03", "Food", 0.2, "under"), ("2024-03", "Shopping", 0.62, "under"),
                   ("2024-03", "Subscriptions", 0.57, "under"), ("2024-03", "Transport", 0.21, "under"),
                   ("2024-04", "Food", 0.2, "under"), ("2024-04", "Shopping", 0.8, "near"),
                   ("2024-04", "Subscriptions", 0.6, "under"), ("2024-04", "Transport", 0.23, "under")]


def test_profiles(spark, rules, analysis):
    got = rows_of(analysis.profiles, "period", "months", "label")
    assert got == [("2024-03", 2, "Subscription Heavy"), ("2024-04", 2, "Super Saver")]
    for month in (GOLDEN[:6], GOLDEN[6:]):
        alone = LedgerAnalysis(ledger(spark, month), rules)
        assert [r["label"] for r in alone.profiles.collect()] == ["Super Saver"]


def test_daily_median_ignores_days_without_expense(analysis):
    assert date(2024, 3, 1) not in {d["date"] for r in analysis.facts.collect() for d in r["days"]}
