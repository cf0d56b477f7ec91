"""Licences of files: TF-IDF cosine of notices to templates, then inheritance from the nearest folder above."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.licence_texts import RESERVED, TEMPLATES
from ledgerflow.llm.tables import small, stored

#: A line or paragraph can only be a notice if it has one of these.
NOTICE = r"(?i)licen[cs]e|copyright|rights reserved|creative commons|cc0|spdx|permission is hereby|permission to use|redistribution and use|endorse"
#: What stands before the name in an SPDX line; it is the same for all licences.
SPDX = r"(?i)spdx-license-identifier\s*:"
#: Lines without a letter or digit, such as those of an empty comment, part paragraphs.
PARAGRAPHS = r"\n[^\p{L}\p{N}\n]*\n"
FOLDER_FILES = r"(?i)^(licen[cs]e|copying|notice)"
MIN_COSINE = 0.6


def file_licences(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per file: path, licence, cosine, and whether it is the file's own, inherited or unknown (`origin`).

    Every line and paragraph of `files` (path, text) that can be a notice, and all such paragraphs of a file
    together, are compared with the templates; the most similar one decides, ties by name.  "All rights
    reserved" counts only if nothing else is similar.  A file without a notice takes the licence of the nearest
    folder above it that holds a licence file.  Null paths have no folder, null texts no notice.  A path
    that is repeated counts once.  Other columns are ignored.
    """
    noted = files.where(F.col("text").rlike(NOTICE))
    blocks = F.filter(F.split("text", PARAGRAPHS, -1), lambda b: b.rlike(NOTICE))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(NOTICE))
    parts = noted.select("path", F.explode(F.array_distinct(F.concat(lines, blocks, F.array(F.array_join(blocks, "\n"))))).alias("text"))
    # Long notices are carried once; everything after them goes by their digest.
    notices = stored(parts.select("path", F.lower(F.regexp_replace("text", SPDX, "")).alias("text")).withColumn("notice", F.md5("text")))
    best = _similar(notices.select("notice", "text").dropDuplicates(["notice"]), min_cosine)
    own = stored(notices.select("path", "notice").join(small(best), "notice").groupBy("path")
                 .agg(F.min_by(F.struct("licence", "cosine"), _order("licence")).alias("own")))
    folder = F.regexp_replace("path", "[^/]*$", "")
    held = (own.where(F.element_at(F.split("path", "/"), -1).rlike(FOLDER_FILES)).select(folder.alias("folder"), "path", "own.*")
            .groupBy("folder").agg(F.min_by(F.struct("licence", "cosine"), _order("path")).alias("above")))
    paths = files.select("path").distinct().join(own, "path", "left")
    folders = paths.where("own is null and path is not null").select(folder.alias("own_folder")).distinct()
    depths = F.sequence(F.lit(1), F.size(F.split("own_folder", "/")) - 1)
    folders = (folders.where("own_folder != ''").select("own_folder", F.explode(depths).alias("depth"))
               .withColumn("folder", F.expr("concat(substring_index(own_folder, '/', depth), '/')")))
    near = folders.join(small(held), "folder").groupBy("own_folder").agg(F.max_by("above", "depth").alias("above"))
    found = F.coalesce("own", "above")
    origin = F.when(F.col("own").isNotNull(), "own").when(F.col("above").isNotNull(), "inherited").otherwise("unknown")
    return (paths.withColumn("own_folder", folder).join(small(near), "own_folder", "left")
            .select("path", found["licence"].alias("licence"), found["cosine"].alias("cosine"), origin.alias("origin")))


def _order(tie: str) -> Column:
    return F.struct(F.col("licence") == RESERVED, -F.round("cosine", 6), tie)


def _similar(notices: DataFrame, min_cosine: float) -> DataFrame:
    """The licence and cosine of the most similar template for each notice, where one is similar enough."""
    texts = [(name, i, text.lower()) for name, known in TEMPLATES.items() for i, text in enumerate(known)]
    templates = (notices.sparkSession.createDataFrame(texts, "licence string, i int, text string")
                 .select(F.struct("licence", "i").alias("template"), "text"))

    def words(df: DataFrame, name: str) -> DataFrame:
        return df.select(name, F.explode(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}.]*[\p{L}\p{N}]"), F.lit(0))).alias("word")).groupBy(name, "word").count()

    used = stored(words(notices, "notice"))
    known = words(templates, "template")
    n = used.select("notice").distinct().count() + len(texts)
    rare = (used.select("word").union(known.select("word")).groupBy("word").agg((F.log((n + 1) / (F.count("*") + 1)) + 1).alias("idf")))
    weighed = used.join(small(rare), "word").withColumn("weight", F.col("count") * F.col("idf"))
    model = known.join(small(rare), "word").withColumn("model", F.col("count") * F.col("idf")).select("template", "word", "model")
    norms = weighed.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    model_norms = model.groupBy("template").agg(F.sqrt(F.sum(F.col("model") ** 2)).alias("model_norm"))
    products = weighed.join(F.broadcast(model), "word").groupBy("notice", "template").agg(F.sum(F.col("weight") * F.col("model")).alias("product"))
    cosine = F.col("product") / F.col("norm") / F.col("model_norm")
    scored = (products.join(norms, "notice").join(F.broadcast(model_norms), "template").withColumn("cosine", cosine)
              .where(F.col("cosine") >= min_cosine).withColumn("licence", F.col("template.licence")))
    return (scored.groupBy("notice").agg(F.min_by(F.struct("licence", "cosine"), _order("licence")).alias("best"))
            .select("notice", "best.*"))
