"""Scanning for secrets through a ledger of text contents: each content is scanned once per rule version.

Versions of files are addressed by the SHA-256 of their content.  Only pairs of content and rule that the ledger
doesn't hold are scanned; findings are joined back to every version with that content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerflow.llm.tables import read_table, small, stored
from ledgerflow.session import fresh_folder


@dataclass(frozen=True)
class Rule:
    """A pattern and how many characters one of its groups needs; a new version is scanned for anew."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
LEDGER = "blob binary, kind string, version int, spans array<struct<start:long,end:long>>"


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, scanned into a ledger of its own."""
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return finding_digests(scan_versions(documents, "doc_id", "text", fresh_folder(spark, "secret-ledger")))


def scan_versions(versions: DataFrame, key: str, text: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per version: its key, blob and findings (start, place, kind, end), ordered by start and rule.

    Positions count characters from 0, the end excluded.  Matches are the leftmost ones that
    don't overlap within a kind.  Null texts count as empty.  `ledger` is a folder that grows with each
    call; a scan that was stopped has added nothing and can be repeated.  Keys may be null.  Repeated rows are
    reported each; other columns are ignored.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    contents = versions.select(F.col(key).alias("_key"), F.unhex(F.sha2(content, 256)).alias("blob"), content.alias("_text"))
    addressed = stored(contents.select("_key", "blob"))
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    pending = (addressed.groupBy("blob").agg(F.min("_key").alias("_key")).select("blob", "_key", F.inline(wanted))
               .join(_read(spark, ledger).select("blob", "kind", "version"), ["blob", "kind", "version"], "left_anti"))
    first = pending.groupBy(F.col("blob").alias("_blob"), F.col("_key").alias("_first")).agg(F.collect_set("kind").alias("_kinds"))
    # As many rows as there are new contents: texts are always dealt by key, whatever the size.  A null key is a key, too.
    unseen = contents.join(first.hint("merge"), F.col("_key").eqNullSafe(F.col("_first")) & (F.col("blob") == F.col("_blob")))
    found = unseen.select("blob", F.inline(F.array(*[_lengths(r) for r in rules]))).where("pieces is not null").distinct()
    (pending.select("blob", "kind", "version").join(small(_spans(found)), ["blob", "kind"], "left")
     .select("blob", "kind", "version", F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"))
     .write.mode("append").parquet(ledger))
    place = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    current = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.version)])
    known = (_read(spark, ledger).where(F.size("spans") > 0).where(F.col("version") == current[F.col("kind")])
             .select("blob", F.transform("spans", lambda s: F.struct(s["start"].alias("start"), place[F.col("kind")].alias("place"),
                                                                     F.col("kind").alias("kind"), s["end"].alias("end"))).alias("spans"))
             .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("findings")))
    return (addressed.join(small(known), "blob", "left")
            .select(F.col("_key").alias(key), "blob", F.coalesce("findings", F.array().cast(known.schema["findings"].dataType)).alias("findings")))


def _read(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def _lengths(rule: Rule) -> Column:
    """Lengths of the text between a rule's matches, of the matches, and of their decisive group; null without a match."""
    text, pattern = F.col("_text"), F.lit(rule.pattern)
    hit = F.array_contains("_kinds", rule.kind) & text.rlike(rule.pattern)
    parts = [F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
             F.regexp_extract_all(text, pattern, F.lit(rule.group))]
    return F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.least).alias("least"),
                    *[F.when(hit, F.transform(p, F.length)).alias(n) for p, n in zip(parts, ("pieces", "matches", "groups"))])


def _spans(found: DataFrame) -> DataFrame:
    """Positions of the matches, summed up from the lengths of all that stands before each."""
    each = found.select("blob", "kind", "least", F.posexplode(F.arrays_zip("pieces", "matches", "groups")).alias("n", "x")).select(
        "blob", "kind", "least", "n", "x.*").where("matches is not null")
    before = Window.partitionBy("blob", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("pieces") + F.col("matches")).over(before)
    return (each.withColumn("end", end).where("groups >= least")
            .groupBy("blob", "kind").agg(F.array_sort(F.collect_set(F.struct((F.col("end") - F.col("matches")).alias("start"), "end"))).alias("spans")))


def finding_digests(scanned: DataFrame) -> DataFrame:
    """Counts of findings per kind, their positions as text, and its checksum."""
    told = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    kinds = F.col("findings.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return scanned.select("doc_id", *counts, F.sha2(told, 256).alias("base_sha256"), told.alias("spans"))
