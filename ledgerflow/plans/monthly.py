"""The shared analysis of a ledger, built once and reused by every report.

``LedgerAnalysis`` holds lazy DataFrames.  The flagged ledger is scanned
once into the monthly frame (one aggregation per day, then per month);
category spend is one more aggregation over the same flagged rows.  Every
report is a projection or a key-aligned join of these, so Spark can reuse
the (keys, period) hash partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import budgets as budget_ops
from ledgerflow.operators import cashflow, categories, profiles, trends
from ledgerflow.operators.categories import Rule
from ledgerflow.session import fresh_folder

TOP_STORY_CATEGORIES = 3


class LedgerAnalysis:
    """Lazy analyses of one ledger for one choice of entity keys."""

    def __init__(self, txns: DataFrame | None, rules: Sequence[Rule], keys: Sequence[str] = ("user_id",),
                 materialize: bool = False):
        self.txns = txns
        self.rules = list(rules)
        self.keys = list(keys)
        self.materialize = materialize
        self._kept: list[DataFrame] = []

    @classmethod
    def of_cube(cls, cube: DataFrame) -> LedgerAnalysis:
        """The analysis of a stored ledger cube; its rows may be spread over several with the same keys."""
        analysis = cls(None, [])
        analysis.materialize, analysis.cube = True, cube
        return analysis

    @cached_property
    def flags(self) -> DataFrame:
        return categories.with_flags(self.txns, self.rules)

    @cached_property
    def cube(self) -> DataFrame:
        """The ledger aggregated per (keys, period, date, category).

        With ``materialize``, it is written once as a Parquet table in the
        shared storage folder and read back, so a report with many branches
        scans the raw ledger a single time, and a lost executor re-reads the
        compact table instead of recomputing from raw rows.
        """
        cube = cashflow.ledger_cube(self.flags, self.keys)
        if self.materialize:
            spark = cube.sparkSession
            path = fresh_folder(spark, "ledger-cube")
            cube.write.parquet(path)
            cube = spark.read.parquet(path)
        return cube

    def _shared(self, df: DataFrame) -> DataFrame:
        # Small per-month tables read by several branches are kept once (memory,
        # spilling to disk); a lost block is rebuilt from the written cube.
        if self.materialize:
            self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        """Give up the tables kept for several branches, once results are stored."""
        while self._kept:
            self._kept.pop().unpersist()

    @cached_property
    def facts(self) -> DataFrame:
        """Monthly facts with savings rate and cash-flow flag."""
        return self._shared(cashflow.with_stats(cashflow.month_facts(self.cube, self.keys)))

    @cached_property
    def spend(self) -> DataFrame:
        return self._shared(categories.category_spend(self.cube, self.keys))

    @cached_property
    def breakdown(self) -> DataFrame:
        return categories.rank_categories(self.spend, self.keys).select(
            *self.keys, "period", "category", "total_spend", "rank")

    @cached_property
    def month(self) -> DataFrame:
        """facts + categories (all, ranked), top3 and top_category."""
        lists = categories.category_lists(self.breakdown, self.keys)
        joined = self.facts.join(lists, [*self.keys, "period"], "left")
        cats = F.coalesce(F.col("categories"), F.array().cast(lists.schema["categories"].dataType))
        return (joined.withColumn("categories", cats)
                .withColumn("top3", F.slice("categories", 1, TOP_STORY_CATEGORIES))
                .withColumn("top_category", F.try_element_at("categories", F.lit(1))["category"]))

    # Per-user analyses below need the user's whole history.

    @cached_property
    def features(self) -> DataFrame:
        return profiles.behaviour_features(self.facts)

    @cached_property
    def zscores(self) -> DataFrame:
        return profiles.standardize_features(self.features)

    @cached_property
    def clusters(self) -> DataFrame:
        # Read twice (cluster means and the month-to-label join); kept so the
        # Python clustering runs once.
        return self._shared(profiles.cluster_months(self.zscores))

    @cached_property
    def cluster_labels(self) -> DataFrame:
        return profiles.label_clusters(self.clusters, self.features)

    @cached_property
    def profiles(self) -> DataFrame:
        return profiles.behaviour_profiles(self.features, self.clusters, self.cluster_labels)

    @cached_property
    def baseline(self) -> DataFrame:
        return trends.category_baseline(self.spend, trends.expense_months(self.cube, self.keys), self.keys)

    @cached_property
    def trends(self) -> DataFrame:
        return trends.category_trends(self.baseline, self.keys)

    @cached_property
    def periods(self) -> DataFrame:
        """(user_id, period) pairs with any row (every row lands in some cube group)."""
        return self.cube.select(*self.keys, "period").distinct()

    def budget_tracking(self, budget_rows: DataFrame) -> DataFrame:
        return budget_ops.budget_tracking(budget_rows, self.periods, self.spend)
