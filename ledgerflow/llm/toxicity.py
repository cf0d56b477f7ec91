"""Toxicity by the nearest labelled examples: exact TF-IDF cosine over a block-max inverted index.

Only terms tied to the toxic label enter the vectors, so an insult counts the same in a short
comment and in a long article.  Terms are words and their beginnings; the latter catch
inflections that no example holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import bounded_sample, held_out, read_table
from ledgerflow.llm.words import mixed

TOKENS = re.compile(r"\w+")
STEMS = (4, 5, 6)        # lengths of word beginnings used as terms
#: Labelled documents of each class that serve as examples at most.
EXAMPLES = 4000
#: Labelled documents of each class in which terms are counted at most; rare words need many to be told from rare insults.
COUNTED = 40_000
NEIGHBOURS = 15
BLOCK = 64               # examples per block of the index
MIN_SCORE = 0.3
MIN_TEXTS = 3            # different toxic examples that a term needs
MARKS = 5                # hashes by which near copies are told from different texts
MIN_EVIDENCE = 9.0       # nats by which a term's share of toxic documents must speak against chance


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    documents = read_table(spark, folder, "documents")
    return score_toxicity(documents, fit_toxicity(documents, read_table(spark, folder, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that aren't predicted to be toxic, with the columns they came with."""
    shared = spark.sparkContext.broadcast(fit_toxicity(docs, read_table(spark, folder, "labels")))

    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.judge(text)[0] >= MIN_SCORE for text in texts], dtype=bool)

    return docs.where(~toxic("text"))


def terms(text: str | None) -> set[str]:
    """Lower-cased words and, marked by an asterisk, the beginnings of longer words."""
    words = set(TOKENS.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


class Examples:
    """Labelled examples as unit vectors, in blocks that hold the largest weight of each term."""

    def __init__(self, idf: dict[str, float], rows: list[tuple[int, int, list[str]]], prior: float):
        self.column = {t: i for i, t in enumerate(sorted(idf))}
        self.idf = np.array([idf[t] for t in sorted(idf)])
        self.prior, self.curve = prior, (0.0, 0.0, 0.0)
        rows = sorted((sorted(ts, key=lambda t: (-idf[t], t)), doc, toxic) for doc, toxic, ts in rows if ts)
        self.ids = np.array([r[1] for r in rows], dtype=np.int64)
        self.toxic = np.array([r[2] for r in rows], dtype=float)
        self.postings: list[dict[int, np.ndarray]] = [{} for _ in idf]
        self.most = np.zeros((-(-len(rows) // BLOCK), len(idf)), dtype=np.float32)
        for low in range(0, len(rows), BLOCK):
            block = np.zeros((BLOCK, len(idf)), dtype=np.float32)
            for i, (ts, _, _) in enumerate(rows[low:low + BLOCK]):
                block[i] = self.vector(ts)
            self.most[low // BLOCK] = block.max(axis=0)
            for c in np.flatnonzero(self.most[low // BLOCK]):
                self.postings[c][low // BLOCK] = block[:, c].copy()

    def vector(self, found: list[str]) -> np.ndarray:
        out = np.zeros(len(self.idf), dtype=np.float32)
        columns = [self.column[t] for t in found]
        out[columns] = self.idf[columns]
        return out / max(1e-9, float(np.linalg.norm(out)))

    def nearest(self, found: list[str], but: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples with a common term, the best first.

        Blocks are read in order of the highest cosine they could hold, until no other block
        can improve the list.  `but` leaves out one example by its id.
        """
        query = self.vector(found)
        columns = np.flatnonzero(query)
        bounds = self.most[:, columns] @ query[columns]
        at, near = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(near) == NEIGHBOURS and bounds[b] < near[-1] - 1e-6:
                break
            cosines = sum(query[c] * self.postings[c][b] for c in columns if b in self.postings[c])
            hits = np.flatnonzero(cosines)
            place = hits + b * BLOCK
            keep = self.ids[place] != but if but is not None else slice(None)
            at, near = np.concatenate([at, place[keep]]), np.concatenate([near, cosines[hits][keep]])
            best = np.lexsort((at, -np.round(near, 6)))[:NEIGHBOURS]
            at, near = at[best], near[best]
        return at, near

    def signals(self, near: tuple[np.ndarray, np.ndarray]) -> tuple[float, float, float]:
        """The toxic share of the votes, each weighted by its cosine, their mean cosine, and one."""
        at, cosines = near
        vote = float(cosines @ self.toxic[at] / cosines.sum())
        return vote, vote * float(cosines.mean()), 1.0

    def judge(self, text: str | None) -> tuple[float, list[str], list[int]]:
        """The score of a text, its terms tied to toxicity, and the ids of the nearest examples."""
        found = sorted(terms(text) & self.column.keys())
        near = self.nearest(found) if found else (np.zeros(0, np.int64), np.zeros(0))
        return self.score(near), found, self.ids[near[0][:3]].tolist()

    def score(self, near: tuple[np.ndarray, np.ndarray]) -> float:
        if not len(near[0]):
            return self.prior
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.curve, self.signals(near)), -30, 30))))


def fit_toxicity(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Examples:
    """Chooses terms, indexes the examples and calibrates their votes on one another.

    A term is used when it occurs at least ten times as often in toxic examples as in others, more than chance explains,
    and in MIN_TEXTS or more toxic examples, near copies counting once.  That number
    doesn't grow with the examples, so rare insults and languages with few examples count, too.
    Held-out documents and rows without a label or text are not used.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].cast(pa.int64()), "toxic": batch["toxic"].cast(pa.int32()),
                                              "marks": pa.array([marks(ts) for ts in found], pa.list_(pa.int64())),
                                              "terms": pa.array([sorted(ts) for ts in found], pa.list_(pa.string()))})

    # The smaller sample is a part of the larger one.
    spread_rows, more_rows = (
        texts.join(F.broadcast(bounded_sample(known, "toxic", "doc_id", limit)), "doc_id")
        .mapInArrow(spread, "doc_id long, toxic int, marks array<long>, terms array<string>") for limit in (examples, max(examples, COUNTED)))
    totals = {r.toxic: r["count"] for r in spread_rows.groupBy("toxic").count().collect()}
    n = {k: totals.get(k, 0) for k in (0, 1)}
    if not n[1]:
        return Examples({}, [], 0.0)
    toxic = F.col("toxic") == 1
    # Toxic examples name the candidates; a term of clean examples alone is never counted.
    texts_of = F.sort_array(F.array(*[F.size(F.collect_set(F.col("marks")[i])) for i in range(MARKS)]))[MARKS // 2]
    candidates = (spread_rows.where(toxic).select("marks", F.explode("terms").alias("term"))
                  .groupBy("term").agg(texts_of.alias("texts")).where(F.col("texts") >= MIN_TEXTS).select("term"))
    # The row without a term counts the documents.
    counted = (more_rows.select("toxic", F.explode(F.concat("terms", F.array(F.lit("")))).alias("term"))
               .join(F.broadcast(candidates.union(candidates.sparkSession.createDataFrame([("",)], "term string"))), "term")
               .groupBy("term").agg(F.count("*").alias("n"), F.sum(toxic.cast("long")).alias("toxic")).toPandas())
    total, bad = counted.loc[counted["term"] == "", ["n", "toxic"]].iloc[0]
    often = counted["toxic"] / bad >= 10 * (counted["n"] - counted["toxic"] + 0.1) / (total - bad + 1)
    tied = counted[often & (_evidence(counted["toxic"], counted["n"], bad / total) >= MIN_EVIDENCE)]
    idf = {t: float(np.log((total + 1) / (k + 1)) + 1) for t, k in zip(tied["term"], tied["n"])}
    kept = F.array_intersect("terms", F.lit(sorted(idf)) if idf else F.lit([]).cast("array<string>"))
    vectors = [(r.doc_id, r.toxic, r.terms) for r in spread_rows.select("doc_id", "toxic", kept.alias("terms")).collect()]
    share = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    weigh = {k: share[k] / n[k] for k in n if n[k]}
    silent = {k: weigh.get(k, 0) * sum(1 for _, t, ts in vectors if t == k and not ts) for k in n}
    index = Examples(idf, vectors, silent[1] / max(1e-9, sum(silent.values())))
    judged = [(index.signals(near), t) for doc, t, ts in vectors if ts and len((near := index.nearest(ts, doc))[0])]
    if judged:
        index.curve = _curve(np.array([j[0] for j in judged]), np.array([float(j[1]) for j in judged]),
                             np.array([weigh[j[1]] for j in judged]))
    return index


def marks(found: set[str]) -> list[int]:
    """The smallest hash of a set of terms under each of MARKS hash functions; near copies share most of them, other texts few."""
    codes = np.array([zlib.crc32(t.encode()) for t in found] or [0], dtype=np.uint64)
    return [int(mixed(codes + np.uint64(i << 32)).min() >> np.uint64(1)) for i in range(1, MARKS + 1)]


def _evidence(toxic: pd.Series, n: pd.Series, share: float) -> pd.Series:
    """How unlikely so many toxic among `n` documents are at the usual share, as a negative logarithm (Chernoff's bound)."""
    clean = n - toxic
    return toxic * np.log(np.maximum(toxic, 1) / n / share) + clean * np.log(np.maximum(clean, 1) / n / max(1e-9, 1 - share))


def _curve(x: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, ...]:
    """Weighted logistic regression by Newton's method, held near a plain reading of the votes."""
    start = np.array([4.0, 4.0, -3.0])
    fit = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weights * (toxic - p)) - 0.5 * (fit - start)
        change = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(3), slope)
        fit += np.clip(change, -3, 3)
        if np.abs(change).max() < 1e-6:
            break
    return tuple(fit)


def score_toxicity(documents: DataFrame, index: Examples) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted, and as evidence the matched terms and nearest examples.

    A document without any term tied to toxicity, such as an empty or null text, gets the share
    of toxic documents among the examples that have none either.  Repeated rows are scored each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            scores, found, examples = zip(*[index.judge(t.as_py()) for t in batch["text"]]) if len(batch) else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64()),
                "terms": pa.array(found, pa.list_(pa.string())), "examples": pa.array(examples, pa.list_(pa.int64()))})

    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, terms array<string>, examples array<long>")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"), "terms", "examples")
