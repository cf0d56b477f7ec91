"""Reading corpus tables, bounded samples of labelled rows, and cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import fresh_folder, storage_root

#: ASCII white space; every other character belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the shared checkpoint folder."""
    storage_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, computed now and read back from a new Parquet table in the shared folder."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_keys(docs: DataFrame) -> DataFrame:
    """The documents with `_key`, a number that only they have: the doc_id, unless rows share it or it is null.

    Rows equal in doc_id and text are one document, with the other columns of any of them.
    """
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    again = stored(keyed.groupBy("_key").count().where("count > 1").select("_key"))
    if again.isEmpty():
        return keyed
    again = small(again)
    texts = keyed.join(again, "_key", "left_semi").dropDuplicates(["_key", "text"])
    return keyed.join(again, "_key", "left_anti").unionByName(texts.withColumn("_key", F.xxhash64("_key", "text")))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of the id, on which no model is fitted."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def bounded_sample(rows: DataFrame, stratum: str, key: str, limit: int) -> DataFrame:
    """At most about `limit` rows of each stratum, chosen by a hash of the key.

    The same rows are chosen on every run and under any partitioning; a stratum with fewer
    rows is taken whole.
    """
    sizes = rows.groupBy(stratum).count().limit(1001).collect()
    if len(sizes) > 1000:
        raise ValueError(f"{stratum} has more than 1000 values, so it can't be a label")
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1e6
    chosen = F.lit(False)
    for value, count in sizes:
        chosen = chosen | (F.col(stratum).eqNullSafe(F.lit(value)) & (draw * count < limit))
    return rows.where(chosen)


def small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """The stored rows of `df`, marked for a broadcast join if they are few; else Spark shuffles both sides."""
    df = stored(df)
    return F.broadcast(df) if df.count() <= rows else df


#: Keys that more than one in so many rows have are joined by broadcast; there are fewer than that.
COMMON = 1000


def join_kinds(rows: DataFrame, kinds: DataFrame, on: list[str], copies: str, total: int) -> DataFrame:
    """`rows` joined with `kinds`, which has each key once and how many of the `total` rows have it.

    No task gets more than a COMMON-th of all rows for one key.
    """
    is_common = F.col(copies) * COMMON > total
    common = F.broadcast(kinds.where(is_common))
    return rows.join(common, on).unionByName(rows.join(common, on, "left_anti").join(kinds.where(~is_common), on))
