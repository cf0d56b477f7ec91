"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of `links` (a, b); component is the smallest node reachable.

    Alternates two steps that hang the neighbours of each node on the smallest of them, first
    the larger neighbours and then the smaller ones, until every component is a star around
    its smallest node.  The number of steps grows with the logarithm of a component's length.
    Nodes can be of any ordered type.  Links with a null end and loops are ignored.
    """
    a, b = F.col("a"), F.col("b")
    now = stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = None
    while (mark := _fingerprint(now)) != before:
        before = mark
        low = (now.union(now.select(b, a)).groupBy("a").agg(F.least(a, F.min(b)).alias("low"))
               .withColumnRenamed("a", "hub"))
        down = now.join(low, b == F.col("hub")).select(a, F.col("low").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min(b).alias("low")).withColumnRenamed("a", "node")
        moved = down.join(least, a == F.col("node")).where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        now = stored(moved.union(least).distinct())
    return now.select(a.alias("node"), b.alias("component")).union(now.select(b, b).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
