"""Near-duplicate documents by a MinHash LSH forest.

Every document gets one MinHash signature, read in several orders.  In each order documents that
share a long enough prefix are neighbours; regions that hold many documents are read deeper, by
sorting them and comparing each document with those next to it.  Links are confirmed on full sets
of shingles.  What sorting can miss in a large region is found by an exact join on rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.graphs import connected_components
from ledgerflow.llm.tables import join_kinds, read_table, stored, with_keys
from ledgerflow.llm.words import hashed_words, mixed, shingles

HASHES = 128
ORDERS = 24
#: Documents compared with one another at a time; larger regions are sorted and read in runs.
RUN = 512
DEEP_ORDERS = 12         # sorted orders in which a large region is read

_SEEDS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_ORDERS = np.array([np.random.default_rng(t).permutation(HASHES) for t in range(ORDERS)])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of three words."""
    return near_copies(read_table(spark, folder, "documents"), width=3, percent=85)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, and every other document, with all columns.

    Equal rows are copies of each other; different texts may share a doc_id.
    """
    keyed = with_keys(docs)
    copies = near_copies(keyed.select(F.col("_key").alias("doc_id"), "text")).where(~F.col("kept"))
    return keyed.join(copies.select(F.col("doc_id").alias("_key")), "_key", "left_anti").select(docs.columns)


def depth(percent: int) -> int:
    """The longest prefix at which a pair just similar enough is missed in fewer than one of 10,000 cases."""
    return max(d for d in range(1, 12) if d == 1 or (1 - (percent / 100) ** d) ** ORDERS < 1e-4)


def signature(runs: np.ndarray) -> np.ndarray:
    """The smallest hash of the runs under each of HASHES hash functions."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(runs), 4096):
        part = runs[i:i + 4096, None] * _SEEDS
        least = np.minimum(least, (part ^ (part >> np.uint64(31))).min(axis=0))
    return (mixed(least) >> np.uint64(32)).astype(">u4")


def near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and `kept`.

    Documents are linked when the runs of `width` words that both hold are `percent` of the runs
    that either holds, letter case of A-Z aside.  component_id is the smallest doc_id reachable
    over links, and that document is kept.  Texts that are null or have no word are linked with
    nothing.  Repeated rows of one doc_id count as one document per distinct text.
    """
    prefix = depth(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(w, width) for w in hashed_words(batch["text"])]
            marks = np.array([[mixed(s).sum(), mixed(s ^ np.uint64(99)).sum()] if len(s) else [0, 0] for s in sets],
                             dtype=np.uint64).view(np.int64)
            regions = []
            for s in sets:
                picked = signature(s)[_ORDERS[:, :prefix]].astype(np.uint64) if len(s) else np.zeros((0, prefix), np.uint64)
                region = np.arange(len(picked), dtype=np.uint64)
                for d in range(prefix):
                    region = mixed(region * np.uint64(31) + picked[:, d])
                regions.append(region.view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": pa.array(marks[:, 0]), "set_b": pa.array(marks[:, 1]),
                "regions": pa.array(regions, pa.list_(pa.int64()))})

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    signed = stored(texts.mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, regions array<long>"))
    # Equal sets are one document from here on, so that copies never meet in a region.
    firsts = (signed.where("n_shingles > 0").groupBy("set_a", "set_b")
              .agg(F.min(F.struct("doc_id", "regions")).alias("first")).select("set_a", "set_b", "first.*"))
    placed = firsts.select("doc_id", F.explode("regions").alias("region"))
    shared = placed.groupBy("region").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = placed.join(shared, "region").where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    areas = connected_components(near).withColumnRenamed("component", "area")
    links = _confirmed(texts, areas, width, percent)
    groups = connected_components(links)
    named = (firsts.join(groups, F.col("doc_id") == F.col("node"))
             .select("set_a", "set_b", "component"))
    first = firsts.select("set_a", "set_b", F.col("doc_id").alias("first"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "first"))
    return (signed.drop("regions").join(first, ["set_a", "set_b"], "left").join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def _confirmed(texts: DataFrame, areas: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between similar documents of one area, enough of them to connect all that are linked.

    An area of up to RUN documents is compared pair by pair.  A larger one is sorted by each of
    DEEP_ORDERS signature orders, and each run of RUN neighbours is compared; `_missed` adds links
    between documents that this leaves apart.
    """
    sizes = areas.groupBy("area").agg(F.count("*").alias("size"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words, doc, area, size in zip(hashed_words(batch["text"]), *(batch[c].to_pylist() for c in ("doc_id", "area", "size"))):
                runs = shingles(words, width)
                marks = [b""] if size <= RUN else [signature(runs)[o].tobytes() for o in _ORDERS[:DEEP_ORDERS]]
                rows += [(area, order, mark, doc, runs.view(np.int64)) for order, mark in enumerate(marks)]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.list_(pa.int64())))], ["area", "place", "mark", "doc_id", "runs"])

    placed = stored(areas.join(sizes, "area"))
    rows = (texts.join(placed, F.col("doc_id") == F.col("node"))
            .mapInArrow(spread, "area long, place int, mark binary, doc_id long, runs array<long>"))
    links = (rows.repartitionByRange("area", "place", "mark").sortWithinPartitions("area", "place", "mark", "doc_id")
             .mapInArrow(_comparison(percent, RUN), "a long, b long"))
    large = placed.where(F.col("size") > RUN)
    if large.isEmpty():
        return links
    links = stored(links)
    return links.union(_missed(texts, large, links, width, percent))


def _comparison(percent: int, most: int | None = None):
    """A step over sorted rows that links the similar documents of each (area, place), `most` neighbours at a time."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray]] = []
        where = None
        for batch in batches:
            links: list[tuple[int, int]] = []
            values, ends = batch["runs"].values.to_numpy(), batch["runs"].offsets.to_pylist()
            for i, (area, place, doc) in enumerate(zip(*(batch[c].to_pylist() for c in ("area", "place", "doc_id")))):
                if (area, place) != where or len(held) == most:
                    links += similar(held, percent)
                    held, where = [], (area, place)
                held.append((doc, values[ends[i]:ends[i + 1]].copy()))
            yield _pairs(links)
        yield _pairs(similar(held, percent))

    return compare


def _missed(texts: DataFrame, areas: DataFrame, links: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between similar documents of one area that `links` doesn't connect: every such pair is compared.

    Only shingles that stand in several components can be common to such a pair.  Each document
    sorts its own from rare to frequent.  A similar pair has so many in common that the first of
    them stands early in both lists, and earlier still in the smaller document.  So documents meet
    at early shingles, those of the smaller ones or those outside the area's main component with
    all others, whichever are fewer.  Where many meet, they are compared in blocks.
    """
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [shingles(words, width).view(np.int64) for words in hashed_words(batch["text"])]
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("area", "doc_id", "component", "other")}
                                             | {"runs": pa.array(runs, pa.list_(pa.int64()))})

    groups = connected_components(links).withColumnRenamed("node", "member")
    placed = (areas.join(groups, F.col("node") == F.col("member"), "left")
              .select("area", "node", F.coalesce("component", "node").alias("component")))
    main = (placed.groupBy("area", "component").count().groupBy("area")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components"))
            .where("components > 1").drop("components"))
    parts = stored(placed.groupBy("area").agg(F.ceil(F.count("*") * 2 / RUN).alias("parts")))
    split = stored(placed.join(main, "area").select("area", "node", "component", (F.col("component") != F.col("main")).alias("other")))
    sets = stored(texts.join(split, F.col("doc_id") == F.col("node"))
                  .mapInArrow(shingled, "area long, doc_id long, component long, other boolean, runs array<long>")
                  .withColumn("set", F.xxhash64("doc_id", "runs")))
    held = sets.select("set", F.explode("runs").alias("run"), "area", "component")
    held = held.select("set", F.xxhash64("area", "run").alias("run"), "component")
    apart = F.min("component") < F.max("component")
    kinds = stored(held.groupBy("run").agg(F.count("*").alias("holders"), apart.alias("apart")).where("apart").drop("apart"))
    total = sets.agg(F.coalesce(F.sum(F.size("runs")), F.lit(0))).first()[0]
    common = (join_kinds(held.drop("component"), kinds, ["run"], "holders", total).groupBy("set")
              .agg(F.sort_array(F.collect_set(F.struct("holders", "run"))).alias("common")))
    # Two sets of sizes a <= b share percent / (100 + percent) of a + b, so at least these numbers of shingles.
    as_larger, as_smaller = F.ceil(F.col("n") * percent / 100), F.ceil(F.col("n") * 2 * percent / (100 + percent))
    ranked = (common.join(sets.select("set", "area", "component", "other", F.size("runs").alias("n")).distinct(), "set")
              .withColumn("early", F.slice("common", F.lit(1), F.greatest(F.lit(0), F.size("common") - as_larger + 1).cast("int"))))
    met = stored(ranked.select("set", "area", "component", "other", F.posexplode("early.run").alias("place", "run"),
                               (F.size("common") - as_smaller + 1).alias("first"))
                 .select("run", "set", "area", "component", "other", (F.col("place") < F.col("first")).alias("smaller")))
    mark = F.xxhash64("set", "smaller")
    # Shingles at which the same documents meet count once.
    places = (met.groupBy("run").agg(F.count("*").alias("all"), F.count_if("smaller").alias("smallers"), F.count_if("other").alias("others"),
                                     apart.alias("apart"), F.bit_xor(mark).alias("who"), F.bit_xor(F.xxhash64(F.lit(1), mark)).alias("also"))
              .where("apart and smallers > 0").groupBy("all", "smallers", "others", "who", "also").agg(F.min("run").alias("run")))
    by_size = F.col("smallers") <= F.col("others")
    meeting = met.join(places.select("run", by_size.alias("by_size")), "run").join(parts, "area")
    block = F.pmod("set", "parts")
    meeting = stored(meeting.select("area", "run", "set", block.alias("block"), F.when(F.col("by_size"), F.col("smaller")).otherwise(F.col("other")).alias("few")))
    # Blocks are fixed for an area, so documents that meet at many shingles are compared once.
    seen = meeting.groupBy("run").agg(F.collect_set("block").alias("all"), F.collect_set(F.when(F.col("few"), F.col("block"))).alias("some"))
    across = meeting.join(seen, "run").withColumn("facing", F.explode(F.when(F.col("few"), F.col("all")).otherwise(F.col("some"))))
    blocks = across.select("set", "area", F.xxhash64(F.least("block", "facing"), F.greatest("block", "facing")).alias("place")).distinct()
    return (blocks.join(sets.select("set", "doc_id", "runs"), "set").select("area", "place", "doc_id", "runs").repartition("area", "place")
            .sortWithinPartitions("area", "place", "doc_id").mapInArrow(_comparison(percent), "a long, b long"))


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def similar(sets: list[tuple[int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links from each document to the smallest one that it is connected with by similar pairs."""
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for _, s in sets])
    _, column, times = np.unique(np.concatenate([s for _, s in sets]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    often = times[column] > 1
    _, column = np.unique(column[often], return_inverse=True)
    row, both = row[often], np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 8192):
        part = (column >= low) & (column < low + 8192)
        held = np.zeros((len(sets), 8192), dtype=np.float32)
        held[row[part], column[part] - low] = 1
        both += held @ held.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    ids = np.array([d for d, _ in sets])
    low = ids.copy()
    while True:
        least = np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (least == low).all():
            return [(int(d), int(c)) for d, c in zip(ids, low) if d != c]
        low = least
