"""Setting up a new ledger: from uploaded files and received records to first dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.categories import Rule
from ledgerflow.operators.seeding import run_startup_seed, seeded_tables
from ledgerflow.plans.monthly import LedgerAnalysis
from ledgerflow.plans.reports import DASHBOARD_MONTH_FIELDS, dashboard_months
from ledgerflow.sources.json_records import import_json_records
from ledgerflow.sources.ledger_store import LedgerStore
from ledgerflow.sources.statements import import_statement_files

NO_DRAFTS = "draft_id long, user_id long, period string, created_at timestamp_ntz, text string"


def first_time_setup(spark: SparkSession, upload_folder: str, records: DataFrame, users: DataFrame, budgets: DataFrame,
                     rules: Sequence[Rule], store_folder: str) -> DataFrame:
    """Fill an empty ledger, seed budgets, and show each owner's latest month: one row per user with any ledger row.

    Files and records that can't be imported change nothing but their receipts and quarantine tables in the
    store.  Each step skips what an earlier run of it has stored, so a stopped setup can be run again on the
    same ``store_folder``.  ``rows_imported`` counts all rows of the user; owners missing from ``users``
    have no name and only the budgets stored for them.
    """
    store = LedgerStore(spark, f"{store_folder}/ledger")
    import_statement_files(spark, upload_folder, store)
    import_json_records(records, store)
    run_startup_seed(spark, users, budgets, store_folder)
    all_users, all_budgets = seeded_tables(spark, users, budgets, store_folder)
    budget_rows = all_budgets.select(F.col("id").alias("budget_id"), "user_id", "category", F.col("amount").alias("budget"))
    ledger = store.ledger()
    months = dashboard_months(LedgerAnalysis(ledger, rules, materialize=True), all_users, budget_rows,
                              spark.createDataFrame([], NO_DRAFTS))
    counts = ledger.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows_imported"))
    latest = months.filter(F.col("period") == F.element_at("periods", -1)).withColumn("budgets", F.array_sort("budgets"))
    return latest.join(counts, "user_id").select("user_id", "period", "rows_imported", "name", "periods", *DASHBOARD_MONTH_FIELDS)
