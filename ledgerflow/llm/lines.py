"""Removing lines that repeat across documents, also when a few characters differ.

Each line is cut into one segment more than the edits allowed, so two lines within that many edits
share a segment.  Segments are matched at the few places where they can have moved to, for lines
of fitting length, and every match is verified with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.graphs import connected_components
from ledgerflow.llm.tables import read_table, small, stored, with_keys

MAX_EDITS = 1
#: Shorter lines are only compared exactly: one edit can change what they say.
MIN_CHARS = 40
#: Lines that share a segment with more others are compared by what is left of them without one character.
CROWD = 200
#: Longer lines are not, as that takes their length squared.
MAX_TRIMMED = 1000


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document with its group of equal or nearly equal lines."""
    return repeated_lines(read_table(spark, folder, "documents"))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without lines that stand elsewhere already, in their columns.

    A document whose every line stands elsewhere is left out.  Documents without repeated
    lines come back unchanged.  Equal rows are one document; different texts may share a doc_id.
    """
    keyed = with_keys(docs)
    lines = repeated_lines(keyed.select(F.col("_key").alias("doc_id"), "text"))
    gone = lines.where(~F.col("kept")).groupBy(F.col("doc_id").alias("_key")).agg(F.collect_list("line_no").alias("_gone"))
    lines = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone")
    text = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    cut = keyed.join(gone, "_key", "left").withColumn("_text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(text))
    cut = cut.where(F.col("_gone").isNull() | F.col("_text").rlike(r"[^\x20\x09-\x0D]")).withColumn("text", F.col("_text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def segment_bounds(length: Column, segment: int, parts: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a segment when a line is cut as evenly as possible, the longer ones last."""
    short = F.floor(length / parts).cast("int")
    longer = length - short * parts
    before = F.greatest(F.lit(0), segment - (parts - longer))
    return short * segment + before + 1, short + F.when(F.lit(segment) >= parts - longer, 1).otherwise(0)


def segment_keys(line: Column, length: Column, edits: int) -> Column:
    """Hashes of a line's own segments first, then of substrings that can equal a segment of a shorter line.

    If a segment is the first to match, fewer edits than segments stand before it, and the rest
    after it; so its place can differ by no more than the smaller of both counts allows.
    """
    own, others = [], []
    for shorter in range(edits + 1):
        for k in range(edits + 1):
            start, size = segment_bounds(length - shorter, k, edits + 1)
            for move in range(max(-k, shorter - (edits - k)), min(k, shorter + (edits - k)) + 1):
                key = F.xxhash64(length - shorter, F.lit(k), line.substr(start + move, size))
                (others if shorter or move else own).append(key)
    return F.array(*own, *others)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether `a` turns into `b` by at most so many insertions, deletions and replacements of characters.

    One bit mask per number of edits holds the diagonals of the band that can be reached; each
    character of `a` moves all diagonals of a mask at once.
    """
    width = 2 * edits + 1
    band = (1 << width) - 1

    def step(pair: Column, state: Column, i: Column) -> Column:
        char = F.get(pair["a"], i)
        same = sum((F.when(F.get(pair["b"], i + (d - edits)) == char, 1 << d).otherwise(0) for d in range(width)), F.lit(0))
        masks: list[Column] = []
        for e in range(edits + 1):
            now = F.get(state, F.lit(e)).bitwiseAND(same)
            if e:
                fewer = F.get(state, F.lit(e - 1))
                now = now.bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(F.shiftleft(masks[-1], 1)).bitwiseAND(F.lit(band))
            masks.append(now)
        return F.array(*masks)

    start = F.array(*[F.lit(sum(1 << (edits + d) for d in range(e + 1))) for e in range(edits + 1)])
    places = F.when(F.length(a) > 0, F.sequence(F.lit(0), F.length(a) - 1)).otherwise(F.array().cast("array<int>"))
    # One struct in an array binds the split texts once, not again for every character.
    texts = F.array(F.struct(F.split(a, "").alias("a"), F.split(b, "").alias("b")))
    walked = F.get(F.transform(texts, lambda pair: F.aggregate(places, start, lambda state, i: step(pair, state, i))), F.lit(0))
    apart = F.length(b) - F.length(a)
    return (F.abs(apart) <= edits) & (F.get(walked, F.lit(edits)).bitwiseAND(F.call_function("shiftleft", F.lit(1), apart + edits)) != 0)


def repeated_lines(documents: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line with a word: doc_id, line_no (from 0), first_doc, first_line, copies and `kept`.

    Lines are grouped when they are equal, or have `min_chars` characters and are connected by
    steps of at most `edits` edits; white space at the ends doesn't count.  first_doc and
    first_line name the group's first line, which is the one kept; copies counts lines equal
    to this one.  Null and blank texts have no lines.  Repeated rows of a doc_id are one document.
    """
    lines = _lines(documents)
    # One struct in an array binds the line and its length once, not again for every segment.
    long = F.filter(F.array(F.struct("line", F.length("line").alias("size"))), lambda x: x["size"] >= min_chars)
    keys = F.get(F.transform(long, lambda x: segment_keys(x["line"], x["size"], edits)), F.lit(0))
    marked = stored(lines.select("doc_id", "line_no", "id", keys.alias("keys")))
    equal = marked.groupBy("id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    links = _near_lines(lines, marked, edits)
    near = connected_components(links).withColumnRenamed("node", "id")
    firsts = marked.join(small(near), "id").groupBy("component", "id").agg(F.min(F.struct("doc_id", "line_no")).alias("own_first"))
    heads = firsts.groupBy("component").agg(F.min("own_first").alias("group_first")).join(firsts, "component")
    groups = (equal.join(heads.select("id", "group_first"), "id", "full")
              .select("id", F.coalesce("copies", F.lit(1)).alias("copies"), F.coalesce("group_first", "first").alias("first")))
    own = F.struct("doc_id", "line_no")
    return (marked.join(small(groups), "id", "left").withColumn("first", F.coalesce("first", own))
            .select("doc_id", "line_no", F.col("first.doc_id").alias("first_doc"), F.col("first.line_no").alias("first_line"),
                    F.coalesce("copies", F.lit(1)).alias("copies"), (F.col("first") == own).alias("kept")))


def _lines(documents: DataFrame) -> DataFrame:
    """Lines with a word, without white space at their ends; 128 bits name each text, so that it needn't be moved."""
    line = F.expr(r"btrim(col, ' \t\n\r\u000b\u000c')")
    return (documents.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n", -1)))
            .select("doc_id", F.col("pos").alias("line_no"), line.alias("line")).where("line != ''")
            .withColumn("id", F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))))


def _without_crowds(lines: DataFrame, found: DataFrame) -> DataFrame:
    """`found` with finer keys in place of those that a crowd shares, such as the lines of a log.

    Two lines within one edit are equal once the right character is taken from one or both.  So every
    pair still shares a key, and only lines that differ at one place do.
    """
    crowds = stored(found.groupBy("key").agg(F.count("*").alias("lines")).where(F.col("lines") > CROWD).select("key"))
    if crowds.isEmpty():
        return found
    crowds = small(crowds)
    size = F.length("line")
    members = found.join(crowds, "key", "left_semi").select("id").distinct()
    texts = stored(lines.join(small(members), "id", "left_semi").select("id", "line").distinct().where(size <= MAX_TRIMMED))
    def rests(first: int, taken: int) -> Column:
        """Hashes of what stands before and after each place, without the character there if one is taken."""
        return F.transform(F.sequence(F.lit(first), size), lambda i: F.xxhash64(
            F.lit("rest"), F.col("line").substr(F.lit(1), i - taken), F.col("line").substr(i + 1, size)))

    # What is left of a longer line meets the shorter one as a whole.
    finer = texts.select("id", F.explode(F.array_distinct(F.concat(rests(1, 1), rests(0, 0)))).alias("key"), F.lit(True).alias("own"))
    shared = finer.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1").select("key")
    fine = stored(finer.join(shared, "key", "left_semi"))
    long = found.join(crowds, "key", "left_semi").join(small(texts.select("id")), "id", "left_anti")
    return found.join(crowds, "key", "left_anti").unionByName(long).unionByName(fine)


def _near_lines(lines: DataFrame, marked: DataFrame, edits: int) -> DataFrame:
    """Links (a, b) between different lines within the edits allowed, each line named by its id."""
    keys = marked.select("id", F.posexplode("keys").alias("place", "key")).withColumn("own", F.col("place") <= edits)
    shared = (keys.groupBy("key").agg(F.min("id.a").alias("low"), F.max("id.a").alias("high"), F.max("own").alias("own"))
              .where("own and low != high").select("key"))
    found = stored(keys.join(small(shared), "key").select("id", "key", "own").distinct())
    if edits == 1:
        found = _without_crowds(lines, found)
    # A word toggles one of 64 bits.  An edit changes at most two words into one or one into two.
    words = F.aggregate(F.split("line", " ", -1), F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(word), F.lit(64)))))
    texts = stored(lines.join(small(found.select("id").distinct()), "id", "left_semi").select("id", "line").distinct()
                   .withColumn("words", words))
    known = found.join(texts.select("id", "words"), "id")
    a, b = known.where("own").alias("a"), known.alias("b")
    close = (F.col("a.id") != F.col("b.id")) & (F.bit_count(F.col("a.words").bitwiseXOR(F.col("b.words"))) <= 3 * edits)
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & close).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b"))
    return both.where(within_edits(F.col("line_a"), F.col("line_b"), edits)).select("a", "b")
