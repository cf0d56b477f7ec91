"""Integrity checks and repeat-import detection over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import trim_unicode

REPEAT_COLUMNS = ["user_id", "ts", "amount", "is_income", "category", "description", "source", "account_name"]


def _rows_in_repeated_keys(df: DataFrame, *cols) -> DataFrame:
    """Rows whose key occurs more than once (NULL keys never count)."""
    keyed = df.select(*cols).dropna()
    counts = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("v"))


def _count_where(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.count_if(cond).cast("long").alias("v"))


def _orphans(df: DataFrame, users: DataFrame) -> DataFrame:
    # Count rows per owner first, so a busy owner is one row before the join.
    per_owner = df.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    ids = users.select(F.col("id").alias("user_id")).distinct()
    return (per_owner.join(ids, "user_id", "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("v")))


def integrity_audit(users: DataFrame, txns: DataFrame, budgets: DataFrame) -> DataFrame:
    """Violations per (table_name, rule); every rule has a row, 0 included."""
    folded = users.select(F.lower(trim_unicode(F.col("email"))).alias("email"))
    checks = [
        ("app_users", "duplicate_id", _rows_in_repeated_keys(users, "id")),
        ("app_users", "null_name", _count_where(users, F.col("name").isNull())),
        ("app_users", "duplicate_email", _rows_in_repeated_keys(users, "email")),
        ("app_users", "duplicate_email_folded", _rows_in_repeated_keys(folded, "email")),
        ("txns", "duplicate_id", _rows_in_repeated_keys(txns, "id")),
        ("txns", "null_required", _count_where(txns, F.col("user_id").isNull() | F.col("ts").isNull()
                                               | F.col("amount").isNull() | F.col("is_income").isNull())),
        ("txns", "orphan_user", _orphans(txns, users)),
        ("budgets", "duplicate_id", _rows_in_repeated_keys(budgets, "id")),
        ("budgets", "null_required", _count_where(budgets, F.col("user_id").isNull() | F.col("category").isNull()
                                                  | F.col("amount").isNull())),
        ("budgets", "orphan_user", _orphans(budgets, users)),
        ("budgets", "duplicate_category", _rows_in_repeated_keys(budgets, "user_id", "category")),
    ]
    out = None
    for table, rule, df in checks:
        row = df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("v").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def repeat_import_report(txns: DataFrame) -> DataFrame:
    """Groups of rows equal in everything but id (NULL equals NULL), two or more rows each."""
    grouped = txns.groupBy(*REPEAT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
        F.array_sort(F.collect_list("id")).alias("ids"))
    return grouped.filter(F.col("copies") > 1).select("first_id", *REPEAT_COLUMNS, "copies", "ids")
