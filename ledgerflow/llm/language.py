"""Language identification: word frequencies first, shorter and shorter character n-grams for unseen words."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import bounded_sample, held_out, read_table

WORDS = re.compile(r"[^\W\d_]+")
LONGEST = 5              # characters of the longest n-gram tried for an unseen word
#: Labelled documents of each language that the word counts are taken from at most.
EXAMPLES = 1000
UNKNOWN = "und"


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters.  Fractions, superscripts and Roman numerals, which the pattern takes too, divide them."""
    words = WORDS.findall(text.lower())
    if not words or "".join(words).isalpha():
        return words
    return [part for word in words for part in "".join(c if c.isalpha() else " " for c in word).split()]


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    documents = read_table(spark, folder, "documents")
    return predict_language(documents, fit_language(documents))


def fit_language(documents: DataFrame, examples: int = EXAMPLES) -> tuple[list[str], dict[str, np.ndarray]]:
    """The languages, and per word or n-gram its log frequency in each of them.

    Words keep their boundaries as `^word$`; n-grams are parts of that form.  Only words seen
    in two documents and n-grams seen in three different words are kept.  Held-out documents
    and rows with a null language or text are not used.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    ids = bounded_sample(labelled.select("doc_id", "lang"), "lang", "doc_id", examples)
    texts = labelled.select("doc_id", "text", "lang").join(F.broadcast(ids.select("doc_id").distinct()), "doc_id")

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang.as_py(), f"^{w}$") for text, lang in zip(batch["text"], batch["lang"])
                    for w in set(words_of(text.as_py()))]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([r[0] for r in rows], pa.string()),
                                              "piece": pa.array([r[1] for r in rows], pa.string())})

    words = texts.mapInArrow(distinct_words, "lang string, piece string").groupBy("lang", "piece").count()
    grams = (words.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(LONGEST))))
             .withColumn("at", F.explode(F.expr("sequence(1, greatest(length(piece) - n + 1, 1))")))
             .select("lang", F.expr("substring(piece, at, n)").alias("piece"), "count")
             .groupBy("lang", "piece").agg(F.count("*").alias("words"), F.sum("count").alias("count"))
             .where("words >= 3 and piece not like '^%$'"))
    counted = words.where("count >= 2").union(grams.select("lang", "piece", "count")).toPandas()
    if counted.empty:
        return [], {}
    langs = sorted(counted["lang"].unique())
    pieces, rows = np.unique(counted["piece"].to_numpy(dtype=str), return_inverse=True)
    counts = np.zeros((len(pieces), len(langs)))
    counts[rows, np.searchsorted(langs, counted["lang"].to_numpy(dtype=str))] = counted["count"]
    sizes = np.array([len(p) if not (p[0] == "^" and p[-1] == "$" and len(p) > 2) else 0 for p in pieces])
    for n in set(sizes):  # words and each length of n-gram have frequencies of their own
        counts[sizes == n] = np.log((counts[sizes == n] + 0.1) / (counts[sizes == n].sum(axis=0) + 0.1 * (sizes == n).sum()))
    return langs, dict(zip(pieces.tolist(), counts.astype(np.float32)))


class WordScores(dict):
    """Row numbers of words in `table`; a word met for the first time gets its row when asked for."""

    def __init__(self, pieces: dict[str, np.ndarray], width: int):
        super().__init__()
        self.pieces, self.width, self.table = pieces, width, []

    def __missing__(self, word: str) -> int:
        piece = f"^{word}$"
        found = [self.pieces[piece]] if piece in self.pieces else []
        for n in range(LONGEST, 0, -1):
            if found:
                break
            found = [self.pieces[g] for i in range(len(piece) - n + 1) if (g := piece[i:i + n]) in self.pieces]
        self.table.append(np.mean(found, axis=0) if found else np.zeros(self.width, np.float32))
        self[word] = len(self.table) - 1
        return self[word]


def predict_language(documents: DataFrame, model: tuple[list[str], dict[str, np.ndarray]]) -> DataFrame:
    """One row per document: doc_id, held_out, `lang_pred` and its probability `score`.

    Null texts and texts without a letter get `und` and the score 0, as does every text when no
    language was learned.  Ties go to the language first in order.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, pieces = shared.value
        scores = WordScores(pieces, len(langs))
        for batch in batches:
            found: list[tuple[str, float]] = []
            for text in batch["text"]:
                rows = [scores[w] for w in words_of(text.as_py() or "")]
                if not rows or not langs:
                    found.append((UNKNOWN, 0.0))
                    continue
                each, times = np.unique(rows, return_counts=True)
                total = times @ np.array([scores.table[i] for i in each])
                best = int(total.argmax())
                found.append((langs[best], 1 / math.fsum(np.exp(np.maximum(total - total[best], -700)))))
                if len(scores) > 300_000:  # keeps memory bounded; scores don't depend on it
                    scores = WordScores(pieces, len(langs))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": pa.array([f[0] for f in found], pa.string()),
                                              "score": pa.array([f[1] for f in found], pa.float64())})

    predicted = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
    return predicted.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score")
