"""Startup seeding: a default user for an empty user table and default budgets.

Every user who owns no budget row receives the four default monthly
budgets.  Seeded rows are appended to the stored tables as committed runs,
so running the seed again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.budgets import DEFAULT_USER_EMAIL, DEFAULT_USER_NAME, default_budget_rows, users_without_budgets
from ledgerflow.sources.ledger_store import AppendOnlyTable, with_dense_ids

USER_SCHEMA = "id long, name string, email string"
BUDGET_SCHEMA = "id long, user_id long, category string, amount decimal(18,2)"


def _max_id(df: DataFrame) -> int:
    row = df.agg(F.max("id").alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"])


def seeded_tables(spark: SparkSession, users: DataFrame, budgets: DataFrame, store_folder: str) -> tuple[DataFrame, DataFrame]:
    """The user and budget tables with everything that seeding has added."""
    return (AppendOnlyTable(spark, f"{store_folder}/app_users", USER_SCHEMA, users).current(),
            AppendOnlyTable(spark, f"{store_folder}/budgets", BUDGET_SCHEMA, budgets).current())


def run_startup_seed(spark: SparkSession, users: DataFrame, budgets: DataFrame, store_folder: str) -> DataFrame:
    """Seed the stored user and budget tables; returns the budget rows added by this run."""
    user_table = AppendOnlyTable(spark, f"{store_folder}/app_users", USER_SCHEMA, users)
    budget_table = AppendOnlyTable(spark, f"{store_folder}/budgets", BUDGET_SCHEMA, budgets)
    if user_table.current().limit(1).count() == 0:
        default = spark.createDataFrame([(1, DEFAULT_USER_NAME, DEFAULT_USER_EMAIL)], USER_SCHEMA)
        user_table.append(default)
    all_users, all_budgets = user_table.current(), budget_table.current()
    missing = users_without_budgets(all_users, all_budgets)
    rows = default_budget_rows(missing)
    staged_folder = f"{store_folder}/staging/budgets"
    rows.write.mode("overwrite").parquet(staged_folder)
    staged = spark.read.parquet(staged_folder)
    if staged.limit(1).count() == 0:
        return spark.createDataFrame([], BUDGET_SCHEMA)
    numbered = with_dense_ids(staged, _max_id(all_budgets)).select("id", "user_id", "category", "amount")
    run = budget_table.append(numbered)
    return spark.read.schema(BUDGET_SCHEMA).parquet(f"{store_folder}/budgets/run={run}")
