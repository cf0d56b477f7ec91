"""Behaviour profiles: four monthly features, z-scores, k-means and labels.

Features per user-month: the rounded savings rate, total expense, and the
subscription and shopping shares of expense (unrounded).  A user with one
month is labelled by fixed thresholds.  A user with more months has the
months standardised across their own history and clustered by k-means with
k = min(3, months); clusters are then labelled from their raw feature means.

Each user's months are gathered in one array and clustered in Python, many
users at a time: months are bounded by the calendar (twelve a year), so an
array holds a few dozen points no matter how many transactions the account has.  The fit is deterministic:
farthest-point seeding from the earliest month, Lloyd rounds to a fixed
point, ties to the lowest cluster, and clusters numbered by their earliest
month, so the result does not depend on partitioning or run.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The per-user clustering function travels with each task, so executors do
# not need this package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ["savings_rate", "total_expense", "subs_share", "shopping_share"]
Z_FEATURES = [f"z_{f}" for f in FEATURES]
TINY_EXPENSE = 1e-6
MAX_CLUSTERS = 3
MAX_LLOYD_ROUNDS = 500

SUPER_SAVER = "Super Saver"
SUBSCRIPTION_HEAVY = "Subscription Heavy"
LIFESTYLE_SPENDER = "Lifestyle Spender"
BALANCED = "Balanced"

# Thresholds for labelling a single month.
SAVER_RATE = 0.4
SUBS_SHARE = 0.2
SHOPPING_SHARE = 0.25

LABEL_DESCRIPTIONS = {
    SUPER_SAVER: "Keeps a large part of income unspent in these months.",
    SUBSCRIPTION_HEAVY: "Subscriptions weigh more here than anything else that sets this month apart.",
    LIFESTYLE_SPENDER: "Shopping takes a large part of spending.",
    BALANCED: "Spending is spread without one dominant pattern.",
}


def behaviour_features(facts: DataFrame) -> DataFrame:
    """savings_rate, total_expense, subs_share and shopping_share per user-month."""
    expense = F.col("total_expense")
    divisor = F.when(expense > 0, expense.cast("double")).otherwise(F.lit(TINY_EXPENSE))
    return facts.select(
        "user_id", "period", "savings_rate", expense.cast("double").alias("total_expense"),
        (F.col("subs_total").cast("double") / divisor).alias("subs_share"),
        (F.col("shopping_total").cast("double") / divisor).alias("shopping_share"))


def threshold_label():
    """First match wins: saver, subscription heavy, lifestyle spender, balanced."""
    return (F.when(F.col("savings_rate") >= SAVER_RATE, F.lit(SUPER_SAVER))
            .when(F.col("subs_share") > SUBS_SHARE, F.lit(SUBSCRIPTION_HEAVY))
            .when(F.col("shopping_share") > SHOPPING_SHARE, F.lit(LIFESTYLE_SPENDER))
            .otherwise(F.lit(BALANCED)))


def threshold_profile(features: DataFrame) -> DataFrame:
    return features.select("user_id", "period", threshold_label().alias("label"))


def standardize_features(features: DataFrame) -> DataFrame:
    """Population z-scores of the four features across each user's months (0 when sd is 0)."""
    # Summed up in the order of months, so that the last digits don't depend on the order of rows.
    user = Window.partitionBy("user_id").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = features.withColumn("_months", F.count(F.lit(1)).over(user)).filter(F.col("_months") >= 2)
    cols = []
    for feat in FEATURES:
        mean = F.avg(feat).over(user)
        sd = F.stddev_pop(feat).over(user)
        cols.append(F.when(sd > 0, (F.col(feat) - mean) / sd).otherwise(F.lit(0.0)).alias(f"z_{feat}"))
    return out.select("user_id", "period", *cols)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    dist = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return dist.argmin(axis=1)


def _seed(points: np.ndarray, k: int) -> list[int]:
    chosen = [0]
    best = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < k:
        far = int(best.argmax())
        if best[far] <= 0.0:
            break
        chosen.append(far)
        best = np.minimum(best, ((points - points[far]) ** 2).sum(axis=1))
    return chosen


def _lloyd(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    assign = _nearest(points, centres)
    for _ in range(MAX_LLOYD_ROUNDS):
        for c in range(len(centres)):
            members = assign == c
            if members.any():
                centres[c] = points[members].mean(axis=0)
            else:
                # An empty cluster restarts at the point farthest from its centre.
                dist = ((points - centres[assign]) ** 2).sum(axis=1)
                centres[c] = points[int(dist.argmax())]
        new = _nearest(points, centres)
        if np.array_equal(new, assign):
            break
        assign = new
    return assign


def _renumber(assign: np.ndarray) -> np.ndarray:
    order = {}
    for label in assign:
        if label not in order:
            order[label] = len(order)
    return np.array([order[a] for a in assign], dtype=np.int32)


def kmeans_months(points: np.ndarray, k: int) -> np.ndarray:
    """Deterministic k-means of time-ordered points; ids by earliest member."""
    seeds = _seed(points, k)
    centres = points[seeds].copy()
    assign = _renumber(_lloyd(points, centres))
    # Renumbering changes which id is lowest; settle ties under the final ids.
    for _ in range(3):
        ids = np.unique(assign)
        centres = np.stack([points[assign == c].mean(axis=0) for c in ids])
        again = _renumber(_lloyd(points, centres))
        if np.array_equal(again, assign):
            break
        assign = again
    return assign


def _cluster_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        months, ends = batch["months"].flatten(), np.cumsum([0, *pc.list_value_length(batch["months"]).to_pylist()])
        points = np.column_stack([months.field(z).to_numpy(zero_copy_only=False) for z in Z_FEATURES])
        clusters = [kmeans_months(points[a:b], min(MAX_CLUSTERS, b - a)) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_pydict({
            "user_id": batch["user_id"].take(pa.array(np.repeat(np.arange(len(batch)), np.diff(ends)))),
            "period": months.field("period"), "cluster": pa.array(np.concatenate([np.zeros(0), *clusters]), pa.int32(), safe=False)})


def cluster_months(zscores: DataFrame) -> DataFrame:
    """k-means cluster per user-month, k = min(3, months)."""
    months = F.array_sort(F.collect_list(F.struct("period", *Z_FEATURES)))
    return (zscores.groupBy(F.col("user_id").cast("long").alias("user_id")).agg(months.alias("months"))
            .mapInArrow(_cluster_users, "user_id long, period string, cluster int"))


def label_clusters(clusters: DataFrame, features: DataFrame) -> DataFrame:
    """Raw feature means per (user, cluster) and the greedy label assignment."""
    means = (clusters.join(features, ["user_id", "period"])
             .groupBy("user_id", "cluster")
             .agg(*[F.avg(f).alias(f"mean_{f}") for f in FEATURES]))
    user = Window.partitionBy("user_id")
    saver = F.row_number().over(user.orderBy(F.desc("mean_savings_rate"), F.asc("cluster"))) == 1
    out = means.withColumn("_saver", saver)
    subs = F.row_number().over(user.orderBy(F.asc("_saver"), F.desc("mean_subs_share"), F.asc("cluster"))) == 1
    out = out.withColumn("_subs", subs & ~F.col("_saver"))
    taken = F.col("_saver") | F.col("_subs")
    shop = F.row_number().over(user.orderBy(taken.asc(), F.desc("mean_shopping_share"), F.asc("cluster"))) == 1
    out = out.withColumn("_shop", shop & ~taken)
    label = (F.when(F.col("_saver"), F.lit(SUPER_SAVER)).when(F.col("_subs"), F.lit(SUBSCRIPTION_HEAVY))
             .when(F.col("_shop"), F.lit(LIFESTYLE_SPENDER)).otherwise(F.lit(BALANCED)))
    return out.select("user_id", "cluster", *[f"mean_{f}" for f in FEATURES], label.alias("label"))


def label_description(label):
    expr = None
    for name, text in LABEL_DESCRIPTIONS.items():
        expr = F.when(label == name, F.lit(text)) if expr is None else expr.when(label == name, F.lit(text))
    return expr


def behaviour_profiles(features: DataFrame, clusters: DataFrame, labels: DataFrame) -> DataFrame:
    """Label and description for every user-month.

    One-month users get the threshold label; others get their month's
    cluster label, computed from the whole history.
    """
    months = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    base = features.withColumn("months", months.cast("int")).withColumn("_threshold", threshold_label())
    clustered = clusters.join(labels.select("user_id", "cluster", F.col("label").alias("_cluster_label")),
                              ["user_id", "cluster"])
    joined = base.join(clustered.select("user_id", "period", "_cluster_label"), ["user_id", "period"], "left")
    label = F.when(F.col("months") == 1, F.col("_threshold")).otherwise(F.col("_cluster_label"))
    return joined.select("user_id", "period", "months", label.alias("label"),
                         label_description(label).alias("description"))
