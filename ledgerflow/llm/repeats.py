"""Removing long strings that stand more than once in a corpus, by induced sorting of suffixes.

A few suffixes are sorted first: in each string of the given length one place, its anchor, is chosen by what
stands there, so that equal strings have the same anchor.  An anchor stands for all strings that chose it.
Most are settled by checksums: either nothing else has the text that these strings share, or all of
them together stand elsewhere.  What is left lies at the ends of matches.  There the suffixes at the anchors
are sorted, and the order of the suffixes before them is induced from it one byte at a time, together with
the length of their common prefixes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import join_kinds, read_table, written
from ledgerflow.llm.words import buffers, mixed

LENGTH = 400             # bytes of a string that must not stand twice
REACH = 200              # bytes in which an anchor is chosen, less than the length by GRAM or more
GRAM = 16                # bytes that decide whether a place is an anchor
PART = 1 << 18           # bytes read at once
_INDEX = np.uint64((1 << 20) - 1)
#: Suffixes sorted at once, if no anchor has more, and the bytes of them that may stay in memory.
BLOCK, IN_MEMORY = 50_000, 1 << 26

_CODES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
KEY = ["doc_id", "digest"]


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere too, and a checksum of the rest."""
    return (without_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of `documents` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and the bytes that are `kept`.

    A byte goes if it lies in a string of `length` bytes that also begins anywhere else, be it in the same text and
    overlapping.  Strings don't reach from one text into another.  Null texts are empty; repeated rows are
    texts like others, so both lose what they share.  Cuts can fall inside a character.  Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("digest", F.xxhash64("text"))
    spans = repeated_spans(docs, length).groupBy(*KEY).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return (docs.join(spans, KEY, "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of bytes (doc_id, digest, begin, end) to remove from `docs` (doc_id, digest, text); they can overlap."""
    if length < REACH + GRAM:
        raise ValueError(f"strings must have {REACH + GRAM} bytes at least")
    anchors = written(docs.select(*KEY, "text").mapInArrow(
        _anchors(length), "doc_id long, digest long, core long, whole long, place long"), "anchors")
    # Text that repeats itself gives one anchor over and over, so equal ones are counted before they meet.
    kinds = anchors.groupBy("core", "whole").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in (*KEY, "place")])
    core = Window.partitionBy("core")
    kinds = written(kinds.select("*", F.count("*").over(core).alias("kinds"), F.min("copies").over(core).alias("fewest"))
                    .where("copies > 1 or kinds > 1"), "anchors")
    at, most, least = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(255), F.col("place").bitwiseAND(255)
    settled = (join_kinds(anchors, kinds.where("copies > 1").select("core", "whole", "copies"), ["core", "whole"], "copies", anchors.count())
               .select(*KEY, (at - most).alias("begin"), (at - least + length).alias("end")))
    # Others can share a part of what is settled, so one of each kind is sorted with them.
    open_ = kinds.where("fewest = 1 and kinds > 1").groupBy(*KEY).agg(F.collect_list(F.struct("core", "place")).alias("anchors"))
    suffixes = (docs.join(open_, KEY).select(*KEY, "text", "anchors")
                .mapInArrow(_suffixes(length), "core long, doc_id long, digest long, place long, before binary, suffix binary"))
    induced = (suffixes.repartition("core").sortWithinPartitions("core", "suffix")
               .mapInArrow(_induce(length), "doc_id long, digest long, begin long, end long"))
    return settled.unionAll(induced)


def _anchors(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each anchor the checksums of what its strings share (core) and of all that they cover (whole).

    `place` holds the anchor's byte and how far before it the first and the last of its strings begin.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, inverse = (np.cumprod(np.array([1] + [step % 2**64] * (PART + length), dtype=np.uint64)) for step in (_STEP, pow(_STEP, -1, 2**64)))
        for batch in batches:
            data, ends = buffers(batch.column("text"))
            first = int(ends[0])
            while first + length <= ends[-1]:
                part = data[first:first + PART + length - 1]
                starts = np.arange(len(part) - length + 1)
                row = np.searchsorted(ends, first + starts, side="right") - 1
                starts = starts[first + starts + length <= ends[row + 1]]
                following = first + PART
                if len(starts):
                    chosen = _chosen(part)[starts]
                    cuts = np.flatnonzero(np.diff(chosen)) + 1
                    low, high = starts[np.append(0, cuts)], starts[np.append(cuts - 1, len(starts) - 1)]
                    at = chosen[np.append(0, cuts)]
                    if high[-1] == PART - 1:     # the last anchor's strings may go on, so it is read again
                        following = first + int(low[-1])
                        low, high, at = low[:-1], high[:-1], at[:-1]
                    sums = np.append(np.uint64(0), np.cumsum(_CODES[part] * powers[:len(part)]))
                    row = np.searchsorted(ends, first + at, side="right") - 1
                    core = mixed((sums[at + length - REACH + 1] - sums[at]) * inverse[at])
                    whole = mixed((sums[high + length] - sums[low]) * inverse[low] + (high - low).astype(np.uint64))
                    place = ((first + at - ends[row]) << 16) | ((at - low) << 8) | (at - high)
                    yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(row)), "digest": batch.column("digest").take(pa.array(row)),
                                           "core": core.view(np.int64), "whole": whole.view(np.int64), "place": place})
                first = following
    return read


def _chosen(part: np.ndarray) -> np.ndarray:
    """For each place the anchor among the REACH places from there: the first with the least checksum of GRAM bytes."""
    grams, width = _CODES[part], 1
    while width < GRAM:
        grams = grams[:-width] * np.uint64(pow(_STEP, width, 2**64)) + grams[width:]
        width *= 2
    least = (mixed(grams) & ~_INDEX) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < REACH:
        least = np.minimum(least[:width - REACH], least[REACH - width:])
    return (least & _INDEX).astype(np.int64)


def _suffixes(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bytes from each anchor on, and those before it from the nearest on, as far as its strings reach."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["core", "doc_id", "digest", "place", "before", "suffix"]
        for batch in batches:
            rows = []
            for doc_id, digest, text, anchors in zip(*[c.to_pylist() for c in batch.columns]):
                data = text.encode()
                for anchor in anchors:
                    at, most, least = anchor["place"] >> 16, anchor["place"] >> 8 & 255, anchor["place"] & 255
                    rows.append((anchor["core"], doc_id, digest, anchor["place"], data[at - most:at][::-1], data[at:at - least + length]))
                    if len(rows) == BLOCK:
                        yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)
                        rows = []
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)
    return cut


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings of at most `width` bytes as rows of a matrix, and their lengths."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in values), dtype=np.uint8).reshape(-1, width), np.array([len(v) for v in values])


class _Queue:
    """Sorted suffixes with the lengths of the prefixes they share; the bytes before them go to disk if there are many."""

    def __init__(self) -> None:
        self.file = SpooledTemporaryFile(max_size=IN_MEMORY)
        self.parts: list[dict[str, np.ndarray]] = []
        self.rows = 0

    def add(self, before: np.ndarray, **columns: np.ndarray) -> None:
        self.file.seek(0, 2)
        self.file.write(np.ascontiguousarray(before.T).tobytes())
        self.parts.append(columns)
        self.rows += len(before)

    def bytes_before(self, distance: int) -> np.ndarray:
        """The byte so far before each suffix, from 1."""
        out, start = [], 0
        for part in self.parts:
            n = len(part["core"])
            self.file.seek(start + (distance - 1) * n)
            out.append(np.frombuffer(self.file.read(n), dtype=np.uint8))
            start += n * REACH
        return np.concatenate(out)


def _induce(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds repeated strings among suffixes that come sorted by core and text."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, last = _Queue(), None
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK):
                part = batch.slice(k, BLOCK)
                core = part.column("core").to_numpy()
                suffix, sizes = _matrix(part.column("suffix"), length)
                if last is None:
                    last = core[:1] ^ 1, suffix[:1], sizes[:1]
                cores, texts, ends = (np.concatenate([a, b]) for a, b in zip(last, (core, suffix, sizes)))
                differ = texts[1:] != texts[:-1]
                common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
                common = np.where(cores[1:] == cores[:-1], np.minimum(common, np.minimum(ends[1:], ends[:-1])), 0)
                last = cores[-1:], texts[-1:], ends[-1:]
                before, _ = _matrix(part.column("before"), REACH)
                columns = {"core": core, "common": common} | {c: part.column(c).to_numpy() for c in (*KEY, "place")}
                # The queue is emptied before the last anchor that is new here, if it is full by then.
                fresh = np.flatnonzero(np.append(cores[0] != core[0], core[1:] != core[:-1]))
                cut = int(fresh[-1]) if len(fresh) and queue.rows + fresh[-1] >= BLOCK else 0
                if cut or (len(fresh) and fresh[-1] == 0 and queue.rows >= BLOCK):
                    queue.add(before[:cut], **{c: v[:cut] for c, v in columns.items()})
                    yield _repeated(queue, length)
                    queue = _Queue()
                queue.add(before[cut:], **{c: v[cut:] for c, v in columns.items()})
        if queue.rows:
            yield _repeated(queue, length)
    return sort


def _repeated(queue: _Queue, length: int) -> pa.RecordBatch:
    core, common, doc_id, digest, place = (np.concatenate([p[c] for p in queue.parts]) for c in ("core", "common", *KEY, "place"))
    at, most, least = place >> 16, place >> 8 & 255, place & 255
    group = np.cumsum(np.append(0, core[1:] != core[:-1]))
    first, last = np.full(len(core), REACH), np.full(len(core), -1)
    order = np.arange(len(core))                 # suffixes that begin `distance` bytes before their anchors, sorted
    for distance in range(REACH):
        if distance:
            # Those before them are sorted by one more byte and else as they are.
            far = np.maximum(common, np.append(common[1:], 0)) + most[order] - distance + 1
            ranks = np.flatnonzero((most[order] >= distance) & (far >= length))
            if not len(ranks):
                break
            key = (group[order[ranks]] << 8) | queue.bytes_before(distance)[order[ranks]]
            moved = np.argsort(key, kind="stable")
            ranks, key = ranks[moved], key[moved]
            same = np.append(False, key[1:] == key[:-1])
            shared = np.zeros(len(ranks), dtype=np.int64)
            shared[same] = 1 + _range_minima(common, ranks[:-1][same[1:]] + 1, ranks[same])
            order, common = order[ranks], shared
        twice = order[(np.maximum(common, np.append(common[1:], 0)) >= length) & (least[order] <= distance)]
        first[twice] = np.minimum(first[twice], distance)
        last[twice] = distance
    found = np.flatnonzero(last >= 0)
    return pa.record_batch({"doc_id": doc_id[found], "digest": digest[found], "begin": (at - last)[found], "end": (at - first + length)[found]})


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of values[low..high], both included, for each range."""
    out, level, width = values[low].copy(), values, 1
    sizes = high - low + 1
    while width <= sizes.max(initial=0):
        now = (sizes >= width) & (sizes < 2 * width)
        out[now] = np.minimum(level[low[now]], level[high[now] - width + 1])
        level, width = np.minimum(level[:-width], level[width:]), 2 * width
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*[c.to_pylist() for c in batch.columns]):
            data, kept, done, removed, runs = text.encode(), [], 0, 0, 0
            for begin, end in sorted((s["begin"], s["end"]) for s in spans or []):
                if begin > done or not runs:
                    runs += 1
                    kept.append(data[done:begin])
                    removed += end - begin
                elif end > done:
                    removed += end - done
                done = max(done, end)
            rows.append((doc_id, len(data), removed, runs, b"".join([*kept, data[done:]])))
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
