"""Streaming imports: JSON records and statement files appended to the ledger store.

Every micro-batch is one ledger run named after its batch id, written with
overwrite, so a micro-batch replayed after a restart replaces its own run
and no record or file lands twice.  Records or files already committed in
earlier runs are skipped.  Receipts, invalid records and the lines of
rejected files are committed with the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources import json_records, statements
from ledgerflow.sources.ledger_store import LedgerStore

RECORD_SCHEMA = "record_id long, owner_id long, received_at timestamp_ntz, payload string"


def record_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def start_json_import(stream: DataFrame, store: LedgerStore, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    def apply(batch: DataFrame, epoch: int) -> None:
        # The micro-batch feeds several writes; keep it once instead of re-reading its files.
        batch = batch.persist()
        try:
            json_records.import_json_records(batch, store, run_id=f"epoch-{epoch:012d}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def statement_stream(spark: SparkSession, source: str, files_per_batch: int = 5) -> DataFrame:
    """Raw records of statement files landing under ``source`` (owner_id=/batch_id= folders)."""
    files = (spark.readStream.schema(statements.raw_schema()).options(**statements.CSV_OPTIONS)
             .option("maxFilesPerTrigger", files_per_batch).csv(source))
    return statements.with_all_cells(files).withColumn("file", F.col("_metadata.file_path"))


def start_statement_import(stream: DataFrame, store: LedgerStore, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    def apply(batch: DataFrame, epoch: int) -> None:
        # The files are parsed once; all else reads the parsed records.
        run = f"epoch-{epoch:012d}"
        raw = statements.stored_raw(batch.withColumn("_pos", F.monotonically_increasing_id()), f"{store.folder}/staging/raw-{run}")
        files = raw.select("file", "owner_id", "batch_id").distinct().persist()
        try:
            # A micro-batch has a set number of files, so their paths fit the driver.
            paths = [statements.readable_path(row["file"]) for row in files.select("file").collect()]
            if paths:
                broken = statements.unreadable_files(raw, paths)
                statements.import_files(files, raw, broken, store, run_id=run)
        finally:
            files.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
