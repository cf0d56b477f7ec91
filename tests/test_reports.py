"""Reports and dashboards against values worked out by hand, in batch, as a stream and for a new ledger."""

import os
from datetime import datetime
from decimal import Decimal as D

import pytest

from conftest import ledger
from ledgerflow.operators.cashflow import monthly_summary
from ledgerflow.operators.narrative import CLOSING_TIP
from ledgerflow.operators.seeding import run_startup_seed, seeded_tables
from ledgerflow.plans import reports
from ledgerflow.plans.monthly import LedgerAnalysis
from ledgerflow.plans.setup import first_time_setup

ROWS = [
    (1, "2025-01-05", "1000", True, "Salary", "pay"), (1, "2025-01-06", "300", False, None, "flat rent"),
    (2, "2025-02-10", "50", False, "Shopping", "shoes"), (1, "2025-02-03", "2000", True, "Salary", "pay"),
    (1, "2025-01-07", "100", False, "Subscriptions", "music"), (1, "2025-02-04", "200", False, "Food", "delivery fee"),
    (1, "2025-01-08", "500", False, "Food", "feast"),
]
FEBRUARY = ("Money story for 2025-02. You earned ₹2,000, spent ₹200 and were left with ₹1,800, a savings rate of 90.0%. "
            "Your cash flow looks healthy this month. Your biggest spending areas were Food (200). Fees and charges came to "
            "₹200 over 1 payments. You had 0 unusually heavy spending days, ₹0 above a typical day. Subscriptions cost ₹0 over "
            "0 payments. " + CLOSING_TIP)
BOTH = ["2025-01", "2025-02"]
# name, periods, income, expense, net, rate, categories, fees, spike days, extra spend, subscriptions, flag, profile, actions, movers, budgets
EXPECTED = {
    (1, "2025-01"): ("Asha", BOTH, 1000, 900, 100, 0.1, [("Food", 500), ("Housing", 300), ("Subscriptions", 100)], 0,
                     ["2025-01-08"], 200, 100, "ok", "Subscription Heavy",
                     ["raise_saving", "plan_spike", "audit_subscriptions", "cap_category"],
                     [("Food", 500, 200, 300, 1.5), ("Housing", 300, 0, 300, None), ("Subscriptions", 100, 0, 100, None)],
                     [("Food", 400, 500, 1.25, "over")]),
    (1, "2025-02"): ("Asha", BOTH, 2000, 200, 1800, 0.9, [("Food", 200)], 200, [], 0, 0, "ok", "Super Saver",
                     ["keep_saving", "cut_fees", "cap_category"],
                     [("Housing", 0, 300, -300, -1.0), ("Subscriptions", 0, 100, -100, -1.0), ("Food", 200, 500, -300, -0.6)],
                     [("Food", 400, 200, 0.5, "under")]),
    (2, "2025-02"): (None, ["2025-02"], 0, 50, -50, 0.0, [("Shopping", 50)], 0, [], 0, 0, "critical", "Lifestyle Spender",
                     ["start_saving", "cap_category", "review_month"], [], []),
}


@pytest.fixture(scope="module")
def tables(spark):
    drafts = [(1, 1, "2025-01", datetime(2025, 2, 1), "  A full January. \n"), (2, 1, "2025-01", datetime(2025, 2, 2), " \t")]
    return (spark.createDataFrame([(1, "Asha", None)], "id long, name string, email string"),
            spark.createDataFrame([(1, 1, "Food", D("400.00"))], "budget_id long, user_id long, category string, budget decimal(18,2)"),
            spark.createDataFrame(drafts, "draft_id long, user_id long, period string, created_at timestamp_ntz, text string"))


def plain(row):
    """The row's values after its keys, without the story, with arrays of rows as lists of tuples."""
    return tuple([tuple(x) if isinstance(x, tuple) else x for x in v] if isinstance(v, list) else v for v in row[2:-1])


def test_dashboards_and_reports_in_batch(spark, rules, tables):
    users, budgets, drafts = tables
    analysis = LedgerAnalysis(ledger(spark, ROWS), rules)
    rows = {(r.user_id, r.period): r for r in reports.dashboard_months(analysis, users, budgets, drafts).collect()}
    assert {k: plain(r) for k, r in rows.items()} == EXPECTED
    assert rows[1, "2025-01"].story == "A full January." and rows[1, "2025-02"].story == FEBRUARY
    stories = {(r.user_id, r.period): r for r in reports.monthly_story(analysis, drafts).collect()}
    assert (stories[1, "2025-01"].origin, stories[1, "2025-01"].story) == ("generated", "A full January.")
    assert (stories[1, "2025-02"].origin, stories[1, "2025-02"].story, stories[1, "2025-02"].fee_count) == ("template", FEBRUARY, 1)
    actions = {(r.user_id, r.period): r for r in reports.next_month_actions(analysis).collect()}
    assert {k: r.actions for k, r in actions.items()} == {k: v[13] for k, v in EXPECTED.items()}
    assert actions[1, "2025-01"].messages[0].startswith("You kept 10.0% of your income.")


def test_a_new_ledger_is_set_up_once(spark, rules, tables, tmp_path):
    # A statement file and records made up for the test; one record lacks its description.
    uploads = tmp_path / "uploads" / "owner_id=1" / "batch_id=5"
    os.makedirs(uploads)
    (uploads / "statement.csv").write_text("timestamp,amount,is_income,category\n2025-01-06,300,no,Food\n2025-02-01,90,no,Food\n")
    payload = '{"timestamp": "2025-01-05T08:00:00", "amount": 10, "description": "tea"}'
    records = spark.createDataFrame([(1, 7, None, payload), (2, 7, None, payload), (3, 8, None, payload.replace('"tea"', "null"))],
                                    "record_id long, owner_id long, received_at timestamp_ntz, payload string")
    no_budgets = spark.createDataFrame([], "id long, user_id long, category string, amount decimal(18,2)")
    for _ in range(2):
        result = first_time_setup(spark, str(tmp_path / "uploads"), records, tables[0], no_budgets, rules, str(tmp_path / "store"))
        rows = {r.user_id: r for r in result.collect()}
        assert {k: (r.period, r.rows_imported, r.name, r.total_expense) for k, r in rows.items()} == {
            1: ("2025-02", 2, "Asha", 90), 7: ("2025-01", 2, None, 20)}
        assert [(b.category, b.actual) for b in rows[1].budgets] == [("Food", 90), ("Shopping", 0), ("Subscriptions", 0), ("Transport", 0)]
        assert rows[7].budgets == []


def test_seeding_an_empty_user_table_adds_one_user_once(spark, tmp_path):
    users = spark.createDataFrame([], "id long, name string, email string")
    budgets = spark.createDataFrame([(9, 4, "Food", D("1.00"))], "id long, user_id long, category string, amount decimal(18,2)")
    first = run_startup_seed(spark, users, budgets, str(tmp_path)).collect()
    assert sorted((r.id, r.user_id, r.category, r.amount) for r in first) == [
        (10, 1, "Food", 5000), (11, 1, "Shopping", 4000), (12, 1, "Subscriptions", 1500), (13, 1, "Transport", 3000)]
    assert run_startup_seed(spark, users, budgets, str(tmp_path)).count() == 0
    assert [df.count() for df in seeded_tables(spark, users, budgets, str(tmp_path))] == [1, 5]
