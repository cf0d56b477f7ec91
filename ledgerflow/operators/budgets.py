"""Budgets: default seeding and monthly budget-versus-actual status.

A budget has no period, so it applies to every month in which its user has
any ledger row.  It is matched to spend by exact category (case and spaces
matter).  Status reads the unrounded utilisation, tested exactly on the
decimals: under below 0.8, near from 0.8 to 1.1 inclusive, else over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY, TOTAL, cents, guarded_ratio

# Monthly budgets given to a user who has none: category and amount in rupees.
DEFAULT_BUDGETS = [("Food", "5000.00"), ("Shopping", "4000.00"),
                   ("Subscriptions", "1500.00"), ("Transport", "3000.00")]
# The user created when the user table is empty.
DEFAULT_USER_NAME = "First Account"
DEFAULT_USER_EMAIL = "first.account@example.org"


def default_budget_rows(user_ids: DataFrame) -> DataFrame:
    """Four default budget rows per user id: user_id, slot (1-4), category, amount."""
    defaults = F.array(*[F.struct(F.lit(i + 1).alias("slot"), F.lit(cat).alias("category"),
                                  F.lit(amt).cast(MONEY).alias("amount"))
                         for i, (cat, amt) in enumerate(DEFAULT_BUDGETS)])
    return (user_ids.select("user_id", F.explode(defaults).alias("d"))
            .select("user_id", "d.slot", "d.category", "d.amount"))


def users_without_budgets(users: DataFrame, budgets: DataFrame) -> DataFrame:
    """Distinct app_users ids that own no budget row at all."""
    owners = budgets.select(F.col("user_id")).distinct()
    return (users.select(F.col("id").alias("user_id")).distinct()
            .join(owners, "user_id", "left_anti"))


def with_default_budgets(users: DataFrame, budgets: DataFrame) -> DataFrame:
    """Stored budgets plus the defaults (budget_id NULL) for users who have none."""
    stored = budgets.select(F.col("id").alias("budget_id"), "user_id", "category",
                            F.col("amount").cast(MONEY).alias("budget"))
    added = default_budget_rows(users_without_budgets(users, budgets)).select(
        F.lit(None).cast("long").alias("budget_id"), "user_id", "category", F.col("amount").alias("budget"))
    return stored.unionByName(added)


def budget_status(actual, budget):
    """'under', 'near' or 'over' from the exact ratio actual / budget."""
    ratio_known = budget > 0
    return (F.when(~ratio_known, F.lit("under"))
            .when(actual * F.lit(10) < budget * F.lit(8), F.lit("under"))
            .when(actual * F.lit(10) <= budget * F.lit(11), F.lit("near"))
            .otherwise(F.lit("over")))


def budget_tracking(budget_rows: DataFrame, periods: DataFrame, spend: DataFrame) -> DataFrame:
    """Each budget against the month's spend in its category, every month of its user.

    ``budget_rows``: budget_id, user_id, category, budget.  ``periods``:
    (user_id, period) pairs with any row.  ``spend``: category_spend.
    """
    rows = budget_rows.join(periods, "user_id")
    actual = spend.select("user_id", "period", "category", F.col("total_spend").alias("actual"))
    joined = rows.join(actual, ["user_id", "period", "category"], "left")
    act = F.coalesce(F.col("actual"), F.lit(0)).cast(TOTAL)
    budget = F.col("budget")
    return (joined.withColumn("actual", act)
            .withColumn("utilisation", guarded_ratio(cents(F.col("actual")), cents(budget), 2))
            .withColumn("status", budget_status(F.col("actual"), budget))
            .select("budget_id", "user_id", "period", "category", "budget", "actual", "utilisation", "status"))


def budget_lists(tracking: DataFrame) -> DataFrame:
    """Per (user_id, period), the budget rows as an array ordered by budget_id."""
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("budget_id").isNull().alias("_no_id"), "budget_id", "category", "budget", "actual",
        "utilisation", "status")))
    return tracking.groupBy("user_id", "period").agg(F.transform(ordered, lambda b: F.struct(
        b["category"].alias("category"), b["budget"].alias("budget"), b["actual"].alias("actual"),
        b["utilisation"].alias("utilisation"), b["status"].alias("status"))).alias("budgets"))
