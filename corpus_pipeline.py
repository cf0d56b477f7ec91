"""Cleans a corpus of documents for training and mixes its sources.

Each stage gets what the one before it kept, read back from Parquet.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import leaks, lines, mixing, near_copies, toxicity
from ledgerflow.session import fresh_folder

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("line_dedup", lines.drop_lines),
    ("near_dedup", near_copies.drop_copies),
    ("decontamination", leaks.drop_leaks),
    ("mixing", mixing.mix_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in the folder; the result is stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
