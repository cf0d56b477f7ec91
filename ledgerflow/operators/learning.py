"""Categories learned from those that users gave their transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import is_blank, squash_spaces, trim_unicode

#: Rows are dealt into this many parts by what they say; each part learns from the others only.
PARTS = 8
#: Votes that a key needs before its share counts for much.
DOUBT = 2.0
_CONTENT = ["user_id", "ts", "amount", "is_income", "description", "source", "account_name"]


def _hash(columns: list[str]):
    # Hashes pass over NULLs, so where they stand is hashed too.
    return F.xxhash64(F.array(*[F.col(c).isNull() for c in columns]), *columns)


def _best(votes: DataFrame, *keys: str) -> DataFrame:
    """The category with most votes per key, for each part from the votes of all others: label, spelling, share."""
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: p != F.col("part"))).alias("part")
    label = (votes.select(*keys, "label", "spelling", "votes", others).groupBy(*keys, "part", "label")
             .agg(F.sum("votes").alias("votes"), F.min("spelling").alias("spelling")))
    # Ties go to the category that comes first by name.
    top = F.min(F.struct((-F.col("votes")).alias("votes"), "label", "spelling")).alias("top")
    return (label.groupBy(*keys, "part").agg(top, F.sum("votes").alias("all"))
            .select(*keys, "part", F.col("top.spelling").alias("spelling"), (-F.col("top.votes") / (F.col("all") + DOUBT)).alias("share")))


def learned_categories(txns: DataFrame) -> DataFrame:
    """(id, suggested_category) for every row, learned from the rows whose category isn't blank.

    A description votes as a whole and by its words, all without words that hold a digit, apart for
    income and expense; whichever names one category most clearly decides, and the most frequent
    category where none is known.  A row never learns from itself or from rows that equal it but
    for id and category, so its own category can't change its suggestion.  Spellings that differ in case
    or outer white space are one category.  NULL only if no other row has a category.
    """
    words = F.filter(F.split(squash_spaces(F.coalesce("description", F.lit(""))), " "), lambda w: ~w.rlike("[0-9]") & (w != ""))
    rows = txns.select("id", "is_income", F.array_join(words, " ").alias("payee"), _hash(_CONTENT).alias("content"), "category",
                       F.when(~is_blank(F.col("category")), F.lower(trim_unicode(F.col("category")))).alias("label"))
    rows = rows.withColumn("part", F.pmod("content", F.lit(PARTS)).cast("int"))
    payees = (rows.groupBy("is_income", "payee", "part", "label")
              .agg(F.count("*").alias("votes"), F.min("category").alias("spelling")))
    # The whole text is a key of its own, told from a single word by the space before it.
    keys = F.explode(F.array_distinct(F.concat(F.array(F.concat(F.lit(" "), "payee")), F.split("payee", " ")))).alias("key")
    named = payees.where("label is not null")
    by_key = _best(named.select("*", keys).groupBy("is_income", "key", "part", "label")
                   .agg(F.sum("votes").alias("votes"), F.min("spelling").alias("spelling")), "is_income", "key")
    asked = payees.where("payee != ''").select("is_income", "payee", "part").distinct().select("*", keys)
    found = (asked.join(by_key, ["is_income", "key", "part"]).groupBy("is_income", "payee", "part")
             .agg(F.max(F.struct("share", "key", "spelling"))["spelling"].alias("known")))
    rest = named.groupBy("part", "label").agg(F.sum("votes").alias("votes"), F.min("spelling").alias("spelling"))
    usual = {r.part: r.spelling for r in _best(rest).collect()}
    # Where all categories stand in one part, its rows take that of one row, or of another if it is their own.
    spare = ([] if len(usual) == PARTS else
             rows.where("label is not null").groupBy("content").agg(F.min("category").alias("category")).orderBy("content").limit(2).collect())
    fallback = F.lit(None).cast("string")
    for row in reversed(spare):
        fallback = F.when(F.col("content") != row.content, F.lit(row.category)).otherwise(fallback)
    for part, spelling in usual.items():
        fallback = F.when(F.col("part") == part, F.lit(spelling)).otherwise(fallback)
    return (rows.join(found, ["is_income", "payee", "part"], "left")
            .select("id", F.coalesce("known", fallback).alias("suggested_category")))
