"""Mends stored tables: double accounts become one, and repeated imports count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import month_key
from ledgerflow.functions.text import trim_unicode
from ledgerflow.operators.audit import REPEAT_COLUMNS
from ledgerflow.operators.cashflow import monthly_summary
from ledgerflow.sources.tables import BUDGET_COLUMNS, USER_COLUMNS


def double_accounts(users: DataFrame) -> DataFrame:
    """(user_id, kept_id) of accounts whose email, but for case and outer white space, belongs to a lower id too."""
    named = users.select("id", F.lower(trim_unicode(F.col("email"))).alias("email")).where("email != ''")
    kept = named.groupBy("email").agg(F.min("id").alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    return (named.join(kept, "email").where("id != kept_id")
            .groupBy(F.col("id").alias("user_id")).agg(F.min("kept_id").alias("kept_id")))


def repair_ledger(spark: SparkSession, users: DataFrame, txns: DataFrame, budgets: DataFrame, store_folder: str) -> DataFrame:
    """Store the mended tables in the new ``store_folder`` and return the months whose figures this corrects.

    The lowest id of a person's accounts takes over the transactions and budgets of the others.  Of
    transactions equal in everything but id, the lowest id stays; its ``copies`` and how many of them were
    ``moved`` are stored beside it.  moved_rows and removed_rows count them by new owner and month, with the
    month's corrected totals.  Mending the stored tables again finds nothing.
    """
    double_accounts(users).write.parquet(f"{store_folder}/merged_accounts")
    merged = spark.read.parquet(f"{store_folder}/merged_accounts")
    owner = F.coalesce("kept_id", "user_id").alias("user_id")
    users.select(*USER_COLUMNS).join(merged, F.col("id") == merged["user_id"], "left_anti").write.parquet(f"{store_folder}/app_users.parquet")
    budgets.join(merged, "user_id", "left").withColumn("user_id", owner).select(*BUDGET_COLUMNS).write.parquet(f"{store_folder}/budgets.parquet")
    # Grouping adds up copies before the shuffle, so that one row repeated very often is no burden.
    (txns.join(merged, "user_id", "left").withColumn("user_id", owner).groupBy(*REPEAT_COLUMNS)
     .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.count("kept_id").alias("moved"))
     .write.parquet(f"{store_folder}/txns.parquet"))
    mended = spark.read.parquet(f"{store_folder}/txns.parquet")
    changed = (mended.groupBy("user_id", month_key(F.col("ts")).alias("period"))
               .agg(F.sum("moved").alias("moved_rows"), F.sum(F.col("copies") - 1).alias("removed_rows"))
               .where("moved_rows > 0 or removed_rows > 0"))
    return (changed.join(monthly_summary(mended), ["user_id", "period"])
            .select("user_id", "period", "moved_rows", "removed_rows", "total_income", "total_expense", "net"))
