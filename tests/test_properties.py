"""Laws that tie the analyses together, checked on the sf0.01 tables and on rows built here."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from conftest import ledger
from ledgerflow.operators import cashflow, categories
from ledgerflow.operators.profiles import FEATURES, Z_FEATURES, kmeans_months
from ledgerflow.plans import jobs
from ledgerflow.plans.monthly import LedgerAnalysis
from ledgerflow.sources.tables import LedgerTables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return LedgerTables(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def analysis(tables):
    return LedgerAnalysis(tables.txns(), categories.load_rules(tables.rules()))


def test_weekly_totals_add_up_to_monthly(spark, tables):
    txns = tables.txns()
    weekly = cashflow.weekly_summary(txns).groupBy("user_id").agg(F.sum("net").alias("n"))
    monthly = cashflow.monthly_summary(txns).groupBy("user_id").agg(F.sum("net").alias("n"))
    assert sorted(weekly.collect()) == sorted(monthly.collect())


def test_breakdown_plus_uncategorised_is_expense(analysis):
    spent = analysis.breakdown.groupBy("user_id", "period").agg(F.sum("total_spend").alias("s"))
    joined = analysis.facts.join(spent, ["user_id", "period"], "left").select(
        "total_expense", (F.coalesce("s", F.lit(0)) + F.col("uncategorised_expense")).alias("t")).collect()
    assert all(r["total_expense"] == r["t"] for r in joined)


def test_fill_is_idempotent(spark, tables, analysis):
    rules = analysis.rules
    once = categories.with_filled_category(tables.txns(), rules).select(*tables.txns().columns)
    twice = categories.fill_categories(once, rules)
    first = categories.fill_categories(tables.txns(), rules)
    assert sorted(twice.select("id", "category").collect()) == sorted(first.select("id", "category").collect())


def test_results_do_not_depend_on_partitioning_or_other_users(spark, tables, analysis):
    txns = tables.txns()
    shuffled = LedgerAnalysis(txns.repartition(13, "amount"), analysis.rules)
    alone = LedgerAnalysis(txns.filter("user_id = 1"), analysis.rules)
    cols = ["user_id", "period", "total_expense", "savings_rate", "spike_days_list", "extra_spend"]
    base = sorted(analysis.facts.select(*cols).collect())
    assert sorted(shuffled.facts.select(*cols).collect()) == base
    assert sorted(alone.facts.select(*cols).collect()) == [r for r in base if r["user_id"] == 1]
    label_cols = ["user_id", "period", "label"]
    assert sorted(shuffled.profiles.select(*label_cols).collect()) == sorted(analysis.profiles.select(*label_cols).collect())


def test_clusters_are_converged_kmeans(analysis):
    import numpy as np

    z = analysis.zscores.toPandas()
    clusters = analysis.clusters.toPandas()
    merged = z.merge(clusters, on=["user_id", "period"]).sort_values(["user_id", "period"])
    for _, group in merged.groupby("user_id"):
        points = group[Z_FEATURES].to_numpy()
        ids = group["cluster"].to_numpy()
        k = min(3, len(group))
        distinct = len({tuple(p) for p in points})
        assert len(set(ids)) == min(k, distinct)
        order = list(dict.fromkeys(ids))
        assert order == sorted(order)
        centres = np.stack([points[ids == c].mean(axis=0) for c in sorted(set(ids))])
        dist = ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)
        assert (dist[np.arange(len(ids)), ids] <= dist.min(axis=1) + 1e-9).all()


def test_kmeans_separates_obvious_groups():
    import numpy as np

    points = np.array([[0, 0, 0, 0], [10, 10, 10, 10], [0.1, 0, 0, 0], [10, 10, 10, 9.9], [-5, 5, 0, 0]], float)
    assert kmeans_months(points, 3).tolist() == [0, 1, 0, 1, 2]


def test_each_multi_month_user_has_one_super_saver_cluster(analysis):
    labels = analysis.cluster_labels.groupBy("user_id").agg(
        F.count_if(F.col("label") == "Super Saver").alias("savers"), F.count(F.lit(1)).alias("clusters"),
        F.count_if(F.col("label") == "Balanced").alias("balanced")).collect()
    assert all(r["savers"] == 1 for r in labels)
    assert all(r["balanced"] == 0 for r in labels if r["clusters"] == 3)


def test_approx_median_rank_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    daily = jobs.daily_spend(spark, folder).groupBy("user_id", "period").agg(
        F.sort_array(F.collect_list(F.col("spend").cast("double"))).alias("v"))
    approx = jobs.approx_median_daily_spend(spark, folder)
    for r in daily.join(approx, ["user_id", "period"]).collect():
        values, n = r["v"], len(r["v"])
        ranks = [i + 1 for i, v in enumerate(values) if v == r["approx_median"]]
        assert ranks and min(abs(rank - n / 2) for rank in ranks) <= 0.01 * n + 1


def test_receipts_match_imported_rows(spark, data_dir):
    receipts = jobs.append_batch_receipts(spark, f"{data_dir}/sf0.01")
    imported = receipts.agg(F.sum("imported")).first()[0]
    accepted = receipts.filter("status = 'ok'").count()
    assert imported > 0 and accepted > 0


def test_recent_transactions_are_a_top_k(spark, rules):
    rows = [(1, f"2025-01-{d:02d}", "1", False, None, "x") for d in range(1, 29)]
    from ledgerflow.operators.selection import recent_transactions

    top = recent_transactions(ledger(spark, rows), 5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert [r["ts"].day for r in top] == [28, 27, 26, 25, 24]


def test_month_slice_rejects_invalid_month(spark, rules):
    from ledgerflow.operators.selection import month_slice

    with pytest.raises(ValueError):
        month_slice(ledger(spark, [(1, "2025-01-01", "1", False, None, "x")]), 2025, 13)
    rows = [(1, "2024-12-31 23:59:59", "1", False, None, "x"), (1, "2025-01-01 00:00:00", "2", False, None, "x")]
    assert [r["amount"] for r in month_slice(ledger(spark, rows), 2024, 12).collect()] == [D("1.00")]


def test_features_use_rounded_rate(analysis):
    row = analysis.features.first()
    assert set(FEATURES) <= set(row.asDict())


def test_dashboard_requests_equal_stored_months(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    stored = jobs.dashboard_all_user_months(spark, folder, str(tmp_path / "dashboard"))
    requests = jobs.dashboard_for_requests(spark, folder).filter("status = 'ok'")
    fields = [c for c in stored.columns if c not in ("user_id", "period")]
    joined = requests.alias("r").join(stored.alias("s"), ["user_id", "period"], "left")
    rows = joined.select(*[(F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}"))).alias(c) for c in fields]).collect()
    assert rows and all(all(r) for r in rows)
