"""Quality rules: counts over whole texts, and a calibrated classifier judged against a fixed threshold."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import bounded_sample, held_out, read_table
from ledgerflow.llm.words import SAME, buffers, hashed_words

BUCKETS = 1 << 16
GRAM = 4                 # characters (bytes of UTF-8) in a character n-gram
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_QUALITY = 0.5
#: Labelled rows of each class that the classifier is fitted on at most.
EXAMPLES = 6000
PARTS = 8                # shards trained side by side; their weights are averaged


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and the classifier's verdict for every document."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return score_quality(documents, fit_quality(documents, labels))


def fit_quality(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> tuple[np.ndarray, float, float]:
    """Weights of hashed word and character n-grams, and the slope and offset that calibrate them.

    Logistic regression is trained on each of PARTS shards of the examples and the weights are
    averaged.  Each example is then scored by the mean of the other shards' models, and those
    scores fit the calibration.  Held-out documents and rows without a label or text are not
    used.  With fewer than two classes every document gets the probability 1.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
    chosen = bounded_sample(known, "quality", "doc_id", examples)
    rows = (documents.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id")
            .select(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"), "quality", "text"))
    fitted = rows.groupBy("part").applyInArrow(_train, "part int, weights binary").collect()
    models = {r.part: np.frombuffer(r.weights, dtype=np.float32) for r in fitted}
    if not models or not any(m.any() for m in models.values()):
        return np.zeros(2 * BUCKETS, np.float32), 0.0, 50.0
    total = sum(models.values())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].to_pylist()
            raw = [_raw(f, (total - models[p]) / max(1, len(models) - 1)) for f, p in zip(_features(batch["text"]), parts)]
            yield pa.RecordBatch.from_pydict({"raw": pa.array(raw, pa.float64()), "good": batch["quality"].cast(pa.int32())})

    judged = rows.mapInArrow(judge, "raw double, good int").toPandas()
    slope, offset = calibrated(judged["raw"].to_numpy(), judged["good"].to_numpy())
    return (total / len(models)).astype(np.float32), slope, offset


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the buckets of its words, then of its character n-grams."""
    data, ends = buffers(texts)
    for k, words in enumerate(hashed_words(texts, SAME)):
        chars = data[ends[k]:ends[k + 1]].astype(np.uint32)
        grams = np.zeros(max(0, len(chars) - GRAM + 1), np.uint32)
        for i in range(GRAM):
            grams = grams * np.uint32(1000003) + chars[i:i + len(grams)]
        yield np.concatenate([(words % np.uint64(BUCKETS)).astype(np.int64),
                              (grams * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64) + BUCKETS])


def _raw(features: np.ndarray, weights: np.ndarray) -> float:
    return float(weights[features].mean(dtype=np.float64)) if len(features) else 0.0


def _train(table: pa.Table) -> pa.Table:
    """Logistic regression on the mean weight of a text's n-grams, by Adagrad over several passes."""
    weights, seen = np.zeros(2 * BUCKETS), np.full(2 * BUCKETS, 1e-8)
    good = np.array(table["quality"].to_pylist(), dtype=float)
    balance = {g: len(good) / 2 / max(1, (good == g).sum()) for g in (0.0, 1.0)}
    texts = table["text"].combine_chunks()
    rows = [np.unique(f, return_counts=True) for f in _features(texts if isinstance(texts, pa.Array) else texts.chunk(0))]
    rows = [(f, n / n.sum()) for f, n in rows]
    order = np.random.default_rng(5).permutation(len(rows))
    for _ in range(5 if len(set(good)) > 1 else 0):
        for i in order:
            f, share = rows[i]
            if len(f):
                step = (1 / (1 + np.exp(-np.clip(weights[f] @ share, -30, 30))) - good[i]) * balance[good[i]] * share
                seen[f] += step * step
                weights[f] -= 0.5 * step / np.sqrt(seen[f])
    return pa.table({"part": table["part"][:1], "weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary())})


def calibrated(raw: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns raw scores into probabilities (Newton's method)."""
    if len(set(good)) < 2:
        return 0.0, 50.0 if len(good) == 0 or good[0] else -50.0
    x = np.stack([raw, np.ones(len(raw))], axis=1)
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (good - p) - 1e-3 * fit)
        fit += np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-6:
            break
    return float(fit[0]), float(fit[1])


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words inside repeated runs of five words."""
    raw = (text or "").encode()
    words = raw.split()
    chars = len(text or "") - sum(raw.count(c) for c in (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    runs = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        often, last = Counter(runs), 0
        for i, run in enumerate(runs):
            if often[run] > 1:
                repeated += i + 5 - max(i, last)
                last = i + 5
    return len(words), chars, sum(raw.count(s.encode()) for s in SYMBOLS), len(lines) - len(set(lines)), repeated


def score_quality(documents: DataFrame, model: tuple[np.ndarray, float, float], min_quality: float = MIN_QUALITY) -> DataFrame:
    """One row per document: its counts, `base_failed`, the probability `quality` and `kept`.

    A null text counts as empty and fails the base rules, having no words.  Repeated rows are
    scored each; other columns of `documents` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slope, offset = shared.value
        for batch in batches:
            counts = [text_counts(t.as_py()) for t in batch["text"]]
            raw = np.array([_raw(f, weights) for f in _features(batch["text"])])
            quality = 1 / (1 + np.exp(-np.clip(slope * raw + offset, -30, 30)))
            names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "quality": pa.array(quality, pa.float64())}
                                             | {n: pa.array([c[i] for c in counts], pa.int64()) for i, n in enumerate(names)})

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, quality double, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= min_quality)).alias("kept"), "quality")
