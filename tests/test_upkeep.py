"""Repaired ledgers, learned categories, alerts after imports and one month's dashboards; small rows are made up."""

from collections import Counter

from pyspark.sql import functions as F

from conftest import ledger, rows_of
from ledgerflow.operators.learning import learned_categories
from ledgerflow.operators.mending import repair_ledger
from ledgerflow.plans import jobs
from ledgerflow.session import fresh_folder
from ledgerflow.sources.tables import LedgerTables


def test_one_person_with_three_accounts(spark):
    users = spark.createDataFrame([(1, "A", "a@x.example"), (2, "B", " A@x.example\t"), (3, "C", None), (4, "D", " "), (5, "E", ""),
                                   (6, "F", "A@X.EXAMPLE")], "id long, name string, email string")
    budgets = spark.createDataFrame([(1, 1, "Food", 5), (2, 6, "Food", 7)], "id long, user_id long, category string, amount int")
    txns = ledger(spark, [(1, "2024-01-01", 5, False, None, None), (2, "2024-01-01", 5, False, None, None), (6, "2024-01-01", 5, False, "", None),
                          (4, "2024-01-01", 5, False, None, None), (5, "2024-01-01", 5, False, None, None), (9, "2024-02-01", 3, True, "x", "y"),
                          (9, "2024-02-01", 3, True, "x", "y"), (9, "2024-03-01", 3, True, "x", "y")])
    folder = fresh_folder(spark, "repair-test")
    found = rows_of(repair_ledger(spark, users, txns, budgets, folder), "user_id", "period", "moved_rows", "removed_rows", "net")
    assert [(*r[:4], int(r[4])) for r in found] == [(1, "2024-01", 2, 1, -10), (9, "2024-02", 0, 1, 3)]
    stored = LedgerTables(spark, folder)
    assert rows_of(stored.users(), "id") == [(1,), (3,), (4,), (5,)]
    assert rows_of(stored.budgets(), "id", "user_id") == [(1, 1), (2, 1)]
    assert rows_of(stored.txns(), "id") == [(1,), (3,), (4,), (5,), (6,), (8,)]
    assert jobs.repair_ledger(spark, folder).isEmpty()


def test_suggestions_never_rest_on_the_own_category(spark, data_dir):
    txns = LedgerTables(spark, f"{data_dir}/sf0.001").txns()
    before = dict(rows_of(learned_categories(txns), "id", "suggested_category"))
    named = [(r.id, r.category.strip().lower()) for r in txns.where("trim(category) != ''").collect() if r.category.strip()]
    usual = Counter(c for _, c in named).most_common(1)[0][1]
    wrong = sum(before[i].strip().lower() != c for i, c in named)
    assert len(before) == txns.count() and None not in before.values() and wrong * 3 <= len(named) - usual
    for changed in sorted(before)[:3]:
        other = txns.withColumn("category", F.when(F.col("id") == changed, F.lit("Aardvarks")).otherwise(F.col("category")))
        assert learned_categories(other).where(F.col("id") == changed).first().suggested_category == before[changed]


def test_suggestions_from_hardly_any_category(spark):
    rows = [(1, "2024-01-01", 5, False, "Food", "bun 12"), (1, "2024-01-01", 5, False, "Food", "bun 12"), (1, "2024-01-02", 5, False, None, None),
            (1, "2024-01-03", 5, True, " ", "pay")]
    assert [c for _, c in rows_of(learned_categories(ledger(spark, rows)), "id", "suggested_category")] == [None, None, "Food", "Food"]
    found = learned_categories(ledger(spark, [*rows, (2, "2024-01-09", 5, True, "Salary", "pay")]))
    assert [c for _, c in rows_of(found, "id", "suggested_category")][:2] == ["Salary", "Salary"]
    assert learned_categories(ledger(spark, rows).limit(0)).isEmpty()


def test_month_slice_equals_that_month_of_all_dashboards(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    whole = jobs.dashboard_all_user_months(spark, folder).where("period = '2024-12'")
    part = jobs.dashboard_month_slice(spark, folder)
    assert part.columns == whole.columns
    found = {r.user_id: r for r in part.collect()}
    assert found and found == {r.user_id: r for r in whole.collect()}
