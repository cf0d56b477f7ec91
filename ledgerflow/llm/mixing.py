"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import WORD, read_table, stored, with_keys

WEIGHTS = (5, 2, 1)      # dealt to the sources in order, again and again
MOST = 3                 # times that a document can be taken
#: Rows of a source that are rounded together; larger sources are rounded in several groups.
GROUP = 20_000


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix_sources(read_table(spark, folder, "documents"))


def mix_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with their columns, the words taken and the copies these make; equal rows become one."""
    keyed = with_keys(docs.drop("taken", "copies"))
    taken = (mix_sources(keyed.select(F.col("_key").alias("doc_id"), "source", "text")).where("taken > 0")
             .select(F.col("doc_id").alias("_key"), "taken", (F.col("taken") / F.col("size")).alias("copies")))
    return keyed.join(taken, "_key").drop("_key")


def targets(sources: pd.DataFrame, weights: tuple[int, ...] = WEIGHTS) -> np.ndarray:
    """Words wanted of each source: all words shared by weight, at most MOST times what a source has.

    What a full source can't take is shared among the others by weight, until none is above.
    """
    size = sources["source_size"].to_numpy(dtype=float)
    share = np.array([weights[i % len(weights)] for i in range(len(size))], dtype=float)
    want, full = np.zeros(len(size)), size == 0
    while not full.all():
        left = size.sum() - MOST * size[full].sum()
        want = np.where(full, MOST * size, left * share / share[~full].sum())
        over = ~full & (want > MOST * size)
        if not over.any():
            break
        full |= over
    return np.where(full, MOST * size, want)


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken and its rate.

    Sources are ordered by code point with null last.  Within a source the rates are those
    closest to taking each document once, in relative entropy, whose words add up to the
    target; they have the form exp(tilt * size), at most MOST.  Rates are rounded to whole
    copies; what is left of a group of documents, less than its longest one, is taken as
    an excerpt.  Null texts have the size 0 and nothing is taken of them.
    """
    size = F.when(F.col("text").isNull(), F.lit(0)).otherwise(F.regexp_count("text", F.lit(WORD))).cast("long")
    sized = stored(documents.select(F.col("doc_id").cast("long"), "source", size.alias("size")))
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("documents"))
    # A mix has a weight for each source, so one row per source fits the driver.
    rows = totals.orderBy(F.col("source").isNull(), "source").toPandas()
    rows["target"] = targets(rows, weights)
    small = F.broadcast if len(rows) <= 100_000 else lambda df: df
    wanted = documents.sparkSession.createDataFrame(
        [(s if isinstance(s, str) else None, int(w), int(n), float(t)) for s, w, n, t in rows.itertuples(index=False, name=None)],
        "_source string, source_size long, documents long, target double")
    same = F.col("source").eqNullSafe(F.col("_source"))
    tilts = (lengths.join(small(wanted), same).groupBy("_source", "source_size", "documents", "target")
             .applyInPandas(_tilt, "_source string, source_size long, documents long, target double, tilt double"))
    group = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / GROUP))
    return (sized.join(small(tilts), same).withColumn("part", group).groupBy("source", "part")
            .applyInPandas(_round, "doc_id long, size long, source_size long, target double, taken long, rate double"))


def _tilt(lengths: pd.DataFrame) -> pd.DataFrame:
    """The tilt of one source, by Newton's method on the dual; a step that leaves the bracket halves it."""
    size, n = lengths["size"].to_numpy(dtype=float), lengths["n"].to_numpy(dtype=float)
    target, low, high, tilt = float(lengths["target"].iloc[0]), -50.0, float(np.log(MOST)), 0.0
    for _ in range(200):
        words = n * size * rates(size, tilt)
        over = words.sum() - target
        if abs(over) <= 1e-9 * max(1.0, target):
            break
        low, high = (low, tilt) if over > 0 else (tilt, high)
        slope = (words * size)[rates(size, tilt) < MOST].sum()
        tilt = tilt - over / slope if slope > 0 else high
        if not low < tilt < high:
            tilt = (low + high) / 2
    return lengths[["_source", "source_size", "documents", "target"]].head(1).assign(tilt=tilt)


def rates(size: np.ndarray, tilt: float) -> np.ndarray:
    """How often documents of these sizes are to be taken."""
    return np.exp(np.minimum(size * tilt, np.log(MOST)))


def _round(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies, longest documents first, each passing on what it was rounded by."""
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True]).reset_index(drop=True)
    size = rows["size"].to_numpy(dtype=np.int64)
    rate = rates(size.astype(float), float(rows["tilt"].iloc[0]))
    taken, due = np.zeros(len(rows), dtype=np.int64), 0.0
    for i, (words, times) in enumerate(zip(size.tolist(), rate.tolist())):
        if words:
            due += words * times
            taken[i] = words * min(MOST, int((due + 1e-6) // words))
            due -= taken[i]
    for i in np.flatnonzero(MOST * size > taken):
        if round(due) <= 0:
            break
        excerpt = min(int(round(due)), int(MOST * size[i] - taken[i]))
        taken[i] += excerpt
        due -= excerpt
    return rows[["doc_id", "size", "source_size", "target"]].assign(taken=taken, rate=np.where(size > 0, rate, 0.0))
