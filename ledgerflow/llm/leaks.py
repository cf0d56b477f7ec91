"""Finding benchmark passages in documents, also reworded ones, by latent semantic retrieval.

Passages of the benchmark are TF-IDF vectors over hashed words.  A randomised SVD of them gives the
latent space in which windows of every document are compared with them.  What is close enough is
then checked word by word: the longest common subsequence must cover the passage, or most of it
together with its answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_table, stored, with_keys
from ledgerflow.llm.words import hashed_words

BUCKETS = 1 << 18
RANK = 256
WINDOW = 16              # words compared at once
DOC_STEP, ITEM_STEP = 4, 4
MIN_COSINE = 0.43        # half of the words in common, seen through windows that are two words apart
MIN_COMMON = 0.75        # of a passage's words in common order, without further evidence
MIN_REWORDED = 0.5       # the same, if the answer is there too
#: Benchmark items searched for in one pass over the documents; more items take more passes.
BLOCK = 20_000


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it holds."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without any benchmark passage, with the columns they came with; equal rows become one."""
    keyed = with_keys(docs)
    leaks = find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(docs.columns)


def word_rarity(documents: DataFrame) -> np.ndarray:
    """The inverse document frequency of each word bucket over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for words in hashed_words(batch["text"]):
                seen[np.unique(buckets_of(words))] += 1
                n += 1
        places = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.append(places, -1), pa.int64()),
                                          "n": pa.array(np.append(seen[places], n), pa.int64())})

    counts = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(counts["bucket"], counts["n"]))
    total = counts.pop(-1, 0)
    held = np.zeros(BUCKETS)
    held[list(counts)] = list(counts.values())
    return np.log((total + 1) / (held + 1)) + 1


def buckets_of(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(BUCKETS)).astype(np.int64)


def windows(words: np.ndarray, step: int) -> np.ndarray:
    """Where windows begin: every `step` words, and one that ends with the text."""
    last = max(0, len(words) - WINDOW)
    return np.unique(np.append(np.arange(0, last + 1, step), last)) if len(words) else np.zeros(0, np.int64)


def latent_space(items: DataFrame, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The benchmark's word buckets, and an orthonormal basis (a row for each) of its passages' strongest directions.

    Each round multiplies the basis by the passages' matrix and its transpose, summed up over
    partitions of the items, and orthogonalises the result.
    """
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"]):
                yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.unique(buckets_of(words)))})

    columns = items.mapInArrow(held, "bucket long").distinct().toPandas()["bucket"].sort_values().to_numpy(dtype=np.int64)
    basis = np.random.default_rng(3).standard_normal((len(columns), RANK))
    for _ in range(3):
        shared = items.sparkSession.sparkContext.broadcast((columns, rarity[columns], basis))

        def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            columns, rarity, basis = shared.value
            out = np.zeros_like(basis)
            for batch in batches:
                for words in hashed_words(batch["text"]):
                    places = np.searchsorted(columns, buckets_of(words))
                    for start in windows(words, ITEM_STEP):
                        part = places[start:start + WINDOW]
                        weights = rarity[part] / np.linalg.norm(rarity[part])
                        np.add.at(out, part, weights[:, None] * (weights @ basis[part]))
            rows = np.flatnonzero(out.any(axis=1))
            yield pa.RecordBatch.from_pydict({"place": pa.array(rows, pa.int64()), "row": pa.array([out[r].tobytes() for r in rows], pa.binary())})

        product = np.zeros_like(basis)
        for place, row in items.mapInArrow(multiply, "place long, row binary").toLocalIterator():
            product[place] += np.frombuffer(row)
        basis = np.linalg.qr(product)[0] if len(columns) >= RANK else np.eye(len(columns))
    return columns, basis


def common(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence; one bit per word of `a`, all moved at once."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for word in b:
        if hit := free & places.get(word, 0):
            free = (free + hit | free - hit) & full
    return len(a) - free.bit_count()


class Passages:
    """The benchmark's passages as words, with their windows in latent space."""

    def __init__(self, items: list[tuple[int, np.ndarray]], rarity: np.ndarray, columns: np.ndarray, basis: np.ndarray):
        self.items = [(item, words.tolist()) for item, words in items]
        self.sizes = np.array([len(words) for _, words in items], dtype=np.int64)
        self.mass = (rarity ** 2).astype(np.float32)
        self.known = np.zeros(BUCKETS, dtype=np.float32)     # mass of words that the benchmark has
        self.known[columns] = self.mass[columns]
        self.place = np.full(BUCKETS, len(columns), dtype=np.int32)
        self.place[columns] = np.arange(len(columns))
        self.terms = np.vstack([rarity[columns][:, None] * basis, np.zeros((1, basis.shape[1]))]).astype(np.float32)
        owner, starts, rows, least = [], [], [], []
        for k, (_, words) in enumerate(items):
            for start in windows(words, ITEM_STEP):
                part = buckets_of(words[start:start + WINDOW])
                rows.append(self.terms[self.place[part]].sum(axis=0) / np.sqrt(self.mass[part].sum()))
                owner.append(k)
                starts.append(int(start))
                least.append(MIN_COSINE * (len(part) / WINDOW) ** 0.5)
        rows = np.array(rows, dtype=np.float32).reshape(len(rows), basis.shape[1])
        energy = (rows ** 2).sum(axis=1)
        best = np.zeros(len(items))
        owner = np.array(owner, dtype=np.int64)
        np.maximum.at(best, owner, energy)
        # Windows that the latent space hardly holds resemble anything; others of the item stand for them.
        clear = np.flatnonzero((energy > 0) & (energy >= 0.5 * best[owner]))
        self.start = np.array(starts, dtype=np.int64)[clear]
        self.rows = rows[clear] / energy[clear, None]     # an exact copy scores 1
        self.least = np.array(least, dtype=np.float32)[clear]
        self.owners = owner[clear]
        # For each word of the benchmark the items that have it, and how often.
        self.words_of = [self.place[buckets_of(words)] for _, words in items]
        pairs, self.times = np.unique(np.concatenate([np.int64(len(items)) * w + k for k, w in enumerate(self.words_of)] or [owner]), return_counts=True)
        self.having = pairs % max(1, len(items))
        self.first = np.searchsorted(pairs, np.arange(len(columns) + 1) * len(items))

    def possible(self, places: np.ndarray) -> np.ndarray:
        """Whether enough of each item's words stand anywhere in the text."""
        held = np.unique(places)
        held = held[held < len(self.first) - 1]
        sizes = self.first[held + 1] - self.first[held]
        at = np.repeat(self.first[held] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.having[at], self.times[at], len(self.items)) >= MIN_REWORDED * self.sizes

    def candidates(self, buckets: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and where in the text each would begin, judged by the cosine of windows."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        rows = np.flatnonzero(self.possible(places)[self.owners])
        if not len(rows):
            return none
        edges = np.arange(0, len(buckets), DOC_STEP)
        known, mass = np.add.reduceat(self.known[buckets], edges), np.add.reduceat(self.mass[buckets], edges)
        steps = min(len(edges), WINDOW // DOC_STEP)
        known, mass = (np.convolve(x, np.ones(steps, np.float32), "valid") for x in (known, mass))
        # Words that the benchmark lacks add nothing to a cosine, which so can't exceed the root of the known share.
        near = np.flatnonzero(known >= 0.999 * mass * float(self.least[rows].min()) ** 2)
        vectors, least, found = self.rows[rows].T, self.least[rows], [none]
        for low in range(0, len(near), 4096):
            part = near[low:low + 4096]
            # Each window is the sum of a few groups of words, which neighbouring windows share.
            groups = np.unique(part[:, None] + np.arange(steps))
            words = groups[:, None] * DOC_STEP + np.arange(DOC_STEP)
            terms = self.terms[np.where(words < len(places), places[np.minimum(words, len(places) - 1)], len(self.terms) - 1)].sum(axis=1)
            first = np.searchsorted(groups, part)
            sums = sum(terms[first + k] for k in range(steps))
            at, row = np.nonzero((sums / np.sqrt(mass[part])[:, None]) @ vectors >= least)
            found.append((self.owners[rows[row]], edges[part[at]] - self.start[rows[row]]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def matches(self, words: np.ndarray) -> dict[int, float]:
        """Items that the text holds, and the share of each that it holds in order."""
        best: dict[int, float] = {}
        if not len(words) or not self.items:
            return best
        buckets = buckets_of(words)
        places = self.place[buckets]
        owners, starts = self.candidates(buckets, places)
        for k in np.unique(owners).tolist():
            item, passage = self.items[k]
            size = len(passage)
            # No subsequence is longer than the number of words there that the passage has.
            shared = np.append(0, np.cumsum(np.isin(places, self.words_of[k])))
            begin = np.unique(starts[owners == k])
            low, high = np.clip(begin - WINDOW, 0, len(words)), np.clip(begin + size + WINDOW, 0, len(words))
            most = np.minimum(1, (shared[high] - shared[low]) / size)
            answer = passage[-max(1, size // 4):]
            for i in np.argsort(-most, kind="stable").tolist():
                if most[i] < MIN_REWORDED or most[i] <= best.get(item, 0):
                    break
                near = words[low[i]:high[i]].tolist()
                held = set(near)
                if sum(word in held for word in passage) < MIN_REWORDED * size:
                    continue
                share = common(passage, near) / size
                if share >= MIN_COMMON or share >= MIN_REWORDED and common(answer, near) >= MIN_COMMON * len(answer):
                    best[item] = max(share, best.get(item, 0))
        return best


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row (doc_id, item_id, share) for each document and benchmark item that it holds.

    `share` is the part of the item's words that stands in the document in the same order.
    An item's last quarter counts as its answer.  Letter case of A-Z doesn't matter.  Null and
    empty texts match nothing on either side.  Repeated rows give one pair.
    """
    items = stored(benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).distinct())
    rarity = word_rarity(documents)
    columns, basis = latent_space(items, rarity)
    blocks = -(-items.count() // BLOCK)
    found = None
    for block in range(max(1, blocks)):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks))) == block).toPandas().sort_values(["item_id", "text"])
        held = list(zip(rows["item_id"].tolist(), hashed_words(pa.array(rows["text"], pa.string()))))
        shared = documents.sparkSession.sparkContext.broadcast(Passages(held, rarity, columns, basis))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = [(doc, item, share) for doc, words in zip(batch["doc_id"].to_pylist(), hashed_words(batch["text"]))
                         for item, share in shared.value.matches(words).items()]
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                                 ["doc_id", "item_id", "share"])

        part = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, share double")
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))
