"""Threshold and NULL rules, each on a few rows built here."""

from decimal import Decimal as D
from fractions import Fraction

from pyspark.sql import functions as F

from conftest import ledger, rows_of
from ledgerflow.functions import money, parsing
from ledgerflow.operators import budgets, categories, cashflow, profiles, selection
from ledgerflow.plans.monthly import LedgerAnalysis


def guess(spark, rules, description, source=None, account=None, category=None):
    df = ledger(spark, [(1, "2025-01-01", "1.00", False, category, description, source, account)])
    row = categories.with_filled_category(df, rules).first()
    return row["guessed_category"], row["category"]


def test_rule_order_not_text_position(spark, rules):
    assert guess(spark, rules, "Book stream")[0] == "Subscriptions"
    assert guess(spark, rules, "Constrained budget")[0] == "Transport"
    assert guess(spark, rules, "Chocolate box")[0] == "Fees & Charges"
    assert guess(spark, rules, "Gift", account="Current Account")[0] == "Housing"


def test_fill_keeps_unmatched_and_filled_values(spark, rules):
    assert guess(spark, rules, "Gift", category=None) == (None, None)
    assert guess(spark, rules, "Gift", category="\t") == (None, "\t")
    assert guess(spark, rules, "Train trip", category="Food") == ("Transport", "Food")
    assert guess(spark, rules, "Train trip", category="  ")[1] == "Transport"
    # A NULL description reads as the word 'none', which no rule holds.
    assert guess(spark, rules, None, category=None) == (None, None)


def test_capital_keyword_never_matches(spark):
    rules = [(1, "Movie", "Leisure"), (2, "movie", "Fun")]
    df = ledger(spark, [(1, "2025-01-01", "1.00", False, None, "MOVIE night")])
    assert categories.with_filled_category(df, rules).first()["category"] == "Fun"


def test_large_rule_tables_give_the_same_answers(spark, rules):
    from ledgerflow.operators import categories as cat

    many = list(rules) + [(1000 + i, f"zzkeyword{i}", "Other") for i in range(cat.MAX_INLINE_RULES)]
    df = ledger(spark, [(1, "2025-01-01", "1.00", False, None, d) for d in
                        ["Book stream", "Chocolate box", "no match here", "zzkeyword7 and train", None]])
    inline = [r["rule_priority"] for r in cat.with_guess(df, rules).orderBy("id").collect()]
    indexed = [r["rule_priority"] for r in cat.with_guess(df, many).orderBy("id").collect()]
    assert indexed == inline


def test_keyword_index_finds_every_keyword(spark, data_dir, monkeypatch):
    """Stored rules and made-up ones: short, empty, repeated, overlapping and beyond ASCII."""
    from ledgerflow.operators import categories as cat
    from ledgerflow.sources.tables import LedgerTables

    tables = LedgerTables(spark, f"{data_dir}/odd")
    odd = ["a", "é", "no", "ne", "none", "😀", "order", "order", "rder #1", "  ", "(", "x" * 50]
    text = cat.search_text(F.col("description"), F.col("source"), F.col("account_name"))
    more = ledger(spark, [(1, "2025-01-01", 1, False, None, d) for d in ["", None, "é", "a😀b", "no", "x" * 60, "(ORDER #1"]])
    for extra in (odd, ["a", *odd, ""]):
        rules = cat.load_rules(tables.rules()) + [(-5 if k == "😀" else 1000 + i, k, f"odd {i}") for i, k in enumerate(extra)]
        rows = tables.txns().unionByName(more).select("id", text.alias("text"))
        found = []
        for most in (256, 0):
            monkeypatch.setattr(cat, "MAX_INLINE_RULES", most)
            found.append(rows.select("id", "text", F.array_sort(cat.matched_priorities(F.col("text"), rules)).alias("all"),
                                     cat.rule_category(F.try_element_at("all", F.lit(1)), rules).alias("category")))
        assert found[0].count() == rows.count() and found[0].exceptAll(found[1]).isEmpty()


def test_savings_rate_and_flag(spark):
    rows = [(1, "2025-01-01", "0", True, None, "x"), (1, "2025-01-02", "10", False, None, "x"),
            (2, "2025-01-01", "10000", True, None, "x"), (2, "2025-01-02", "9004", False, None, "x"),
            (3, "2025-01-01", "500", True, None, "x"), (3, "2025-01-02", "500", False, None, "x")]
    got = rows_of(cashflow.month_stats(ledger(spark, rows)), "user_id", "savings_rate", "cashflow_flag")
    assert got == [(1, 0.0, "critical"), (2, 0.1, "ok"), (3, 0.0, "warning")]


def test_iso_weeks(spark):
    rows = [(1, "2024-12-30", "1", False, None, "x"), (1, "2021-01-03", "1", False, None, "x")]
    assert {r["period"] for r in cashflow.weekly_summary(ledger(spark, rows)).collect()} == {"2025-W01", "2020-W53"}


def spikes(spark, rules, amounts):
    rows = [(1, f"2025-01-{i + 1:02d}", a, False, None, "x") for i, a in enumerate(amounts)]
    fact = LedgerAnalysis(ledger(spark, rows), rules).facts.first()
    return fact["spike_days_list"], fact["extra_spend"]


def test_spike_is_strictly_above(spark, rules):
    assert spikes(spark, rules, ["100", "100", "150"]) == ([], D("0.00"))
    assert spikes(spark, rules, ["100", "100", "150.01"]) == (["2025-01-03"], D("50.01"))
    assert spikes(spark, rules, ["0", "0", "500"]) == ([], D("0.00"))


def test_fee_counts_but_keeps_category(spark, rules):
    df = ledger(spark, [(1, "2025-01-01", "10", False, None, "Mobile recharge")])
    row = categories.with_flags(df, rules).first()
    assert row["is_fee"] and row["category"] is None


def test_trends_need_two_expense_months(spark, rules):
    rows = [(1, "2025-01-01", "100", False, "Food", "x"), (1, "2025-02-01", "100", True, None, "x")]
    assert LedgerAnalysis(ledger(spark, rows), rules).trends.count() == 0


def test_trend_divisor_counts_uncategorised_months(spark, rules):
    rows = [(1, "2025-01-05", "100", False, "Food", "Gift"), (1, "2025-02-05", "50", False, None, "Gift"),
            (1, "2025-03-05", "100", False, "Food", "Gift")]
    got = rows_of(LedgerAnalysis(ledger(spark, rows), rules).trends.filter("period = '2025-03'"),
                  "category", "baseline", "delta", "delta_pct")
    assert got == [("Food", D("50.00"), D("50.00"), 1.0)]


def test_budget_status_bounds(spark, rules):
    amounts = ["799.99", "800", "1100", "1100.01"]
    rows = [(u + 1, "2025-01-01", a, False, "Food", "x") for u, a in enumerate(amounts)]
    rows.append((9, "2025-01-01", "500", False, "Food", "x"))
    analysis = LedgerAnalysis(ledger(spark, rows), rules)
    budget_rows = spark.createDataFrame(
        [(u, u, "Food", D("1000.00")) for u in range(1, 5)] + [(9, 9, "Food", D("0.00"))],
        "budget_id long, user_id long, category string, budget decimal(18,2)")
    got = rows_of(analysis.budget_tracking(budget_rows), "user_id", "utilisation", "status")
    assert got == [(1, 0.8, "under"), (2, 0.8, "near"), (3, 1.1, "near"), (4, 1.1, "over"), (9, 0.0, "under")]


def test_budget_matches_exact_category(spark, rules):
    rows = [(1, "2025-01-01", "100", False, "shopping", "x")]
    analysis = LedgerAnalysis(ledger(spark, rows), rules)
    budget_rows = spark.createDataFrame([(1, 1, "Shopping", D("1000.00"))],
                                        "budget_id long, user_id long, category string, budget decimal(18,2)")
    assert analysis.budget_tracking(budget_rows).first()["actual"] == D("0.00")
    assert analysis.features.first()["shopping_share"] == 1.0


def test_threshold_labels(spark):
    from ledgerflow.operators.profiles import threshold_profile

    feats = spark.createDataFrame([(1, "a", 0.4, 1.0, 0.0, 0.0), (2, "a", 0.3, 1.0, 0.2, 0.25)],
                                  "user_id long, period string, savings_rate double, total_expense double, "
                                  "subs_share double, shopping_share double")
    assert rows_of(threshold_profile(feats), "user_id", "label") == [(1, "Super Saver"), (2, "Balanced")]


def test_two_identical_months_form_one_cluster(spark, rules):
    rows = [(1, "2025-01-01", "1000", True, None, "x"), (1, "2025-01-02", "100", False, "Food", "x"),
            (1, "2025-02-01", "1000", True, None, "x"), (1, "2025-02-02", "100", False, "Food", "x")]
    analysis = LedgerAnalysis(ledger(spark, rows), rules)
    assert rows_of(analysis.clusters, "period", "cluster") == [("2025-01", 0), ("2025-02", 0)]
    assert {r["label"] for r in analysis.profiles.collect()} == {"Super Saver"}


def test_seed_adds_defaults_only_to_users_without_budgets(spark):
    users = spark.createDataFrame([(1, "a", None), (2, "b", None), (2, "b", None)], "id long, name string, email string")
    stored = spark.createDataFrame([(5, 1, "Food", D("0.00")), (6, 99, "Food", D("1.00"))],
                                   "id long, user_id long, category string, amount decimal(18,2)")
    got = rows_of(budgets.with_default_budgets(users, stored).filter("budget_id IS NULL"), "user_id", "category")
    assert got == [(2, "Food"), (2, "Shopping"), (2, "Subscriptions"), (2, "Transport")]


def test_story_drafts_pick_newest_usable(spark):
    from datetime import datetime

    from ledgerflow.operators.narrative import latest_story_drafts

    # Drafts made up for the test: blank ones must not hide an older usable one.
    drafts = spark.createDataFrame([
        (1, 1, "2025-01", datetime(2025, 2, 1), "  Older story\n"),
        (2, 1, "2025-01", datetime(2025, 2, 2), " \t  "),
        (3, 1, "2025-01", datetime(2025, 2, 3), None),
    ], "draft_id long, user_id long, period string, created_at timestamp_ntz, text string")
    assert rows_of(latest_story_drafts(drafts), "draft_id", "text") == [(1, "Older story")]


def test_ratios_of_very_large_totals_are_exact(spark, rules):
    rows = [(1, "2025-01-01", "9999999999999999.99", True, None, "x")] * 12 + [(1, "2025-01-02", "9999999999999999.99", False, "Food", "x")] * 3
    rows += [(1, "2025-02-02", "9999999999999999.99", False, "Food", "x")]
    analysis = LedgerAnalysis(ledger(spark, rows), rules)
    assert rows_of(analysis.facts, "period", "savings_rate") == [("2025-01", 0.75), ("2025-02", 0.0)]
    assert rows_of(analysis.trends, "period", "delta_pct") == [("2025-01", 2.0), ("2025-02", -0.667)]


def test_amounts_are_rounded_by_all_their_digits(spark):
    told = {"12.334999999999999": "12.33", "0.014999999999999": "0.01", "0.015000000000000001": "0.02", "0.025": "0.02",
            "0.0250000000000000000000000000000000000001": "0.03", "-1.005": "-1.00", "7": "7.00"}
    cells = spark.createDataFrame([(k,) for k in told], "cell string")
    got = {r.cell: r.amount for r in cells.withColumn("amount", parsing.parse_plain_amount(F.col("cell"))).collect()}
    assert got == {k: D(v) for k, v in told.items()}
    assert cells.select(parsing.parse_json_amount(F.lit("1.25e2"))).first()[0] == D("125.00")


def test_times_that_no_clock_shows_are_refused(spark):
    cells = spark.createDataFrame([("2025-01-01 23:59:60",), ("2025-01-01 23:59:59\n",), ("2025-01-01\n",)], "cell string")
    assert cells.where(parsing.parse_iso_timestamp(F.col("cell")).isNotNull()).count() == 0


def test_a_month_is_never_cut(spark):
    requests = spark.createDataFrame([(1, 1, 2025, 112), (2, 1, 2025, 1), (3, 1, 2025, 13)], "request_id long, user_id long, year int, month int")
    users = spark.createDataFrame([(1, "A")], "id long, name string")
    periods, months = (spark.createDataFrame([(1, "2025-11")], f"user_id long, {name} string") for name in ("latest_period", "period"))
    got = rows_of(selection.request_resolution(requests, users, periods, months), "request_id", "period", "status")
    assert got == [(1, "2025-112", "no_period_data"), (2, "2025-01", "no_period_data"), (3, "2025-13", "no_period_data")]


def test_clusters_do_not_depend_on_row_order(spark):
    rows = [(u, f"2025-{m:02d}", 0.1 * (m % 3) + u / 997, 100.0 + m * u, 0.1 * m, 0.3) for u in range(1, 60) for m in range(1, 9)]
    schema = "user_id long, period string, savings_rate double, total_expense double, subs_share double, shopping_share double"
    first, second = (rows_of(profiles.cluster_months(profiles.standardize_features(spark.createDataFrame(r, schema))), "user_id", "period", "cluster")
                     for r in (rows, rows[::-1]))
    assert first == second


def test_quotients_are_exact_at_any_size(spark):
    """Halves, their neighbours and negative numbers, within a long and beyond it."""
    pairs = [(s * (d * q + d // 2 + k), d) for d in (1, 2, 7, 1000, 10**18, 10**18 + 2, 10**24) for q in (0, 1, 2, 10**9) for k in (-1, 0, 1) for s in (1, -1)]
    df = spark.createDataFrame([(D(n), D(d)) for n, d in pairs], "n decimal(38,0), d decimal(38,0)")
    got = [int(r[0]) for r in df.select(money.div_half_even(F.col("n"), F.col("d"))).collect()]
    assert got == [round(Fraction(n, d)) for n, d in pairs]
