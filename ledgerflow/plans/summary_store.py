"""A stored per-user monthly summary kept current as imports reach the ledger.

Totals add up, so a merge only sums the rows of import runs that are new and stores these sums beside the
others; neither the ledger nor the summary is read or rewritten.  Each run's sums are committed under the
run's own id.  A merge that stops leaves nothing half done, and running it again adds what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import TOTAL
from ledgerflow.operators.cashflow import monthly_summary
from ledgerflow.sources.ledger_store import LedgerStore, commit_run, committed_ids, committed_runs

TOTALS = ["total_income", "total_expense", "net"]
SUMMARY_SCHEMA = "user_id long, period string, " + ", ".join(f"{name} {TOTAL}" for name in TOTALS)
_FIRST = "first"


def _add(spark: SparkSession, rows: DataFrame, path: str, run: str) -> None:
    monthly_summary(rows).select("user_id", "period", *TOTALS).write.mode("overwrite").parquet(f"{path}/run={run}")
    commit_run(spark, path, run)


def write_summary(ledger: DataFrame, path: str) -> None:
    """Start a summary in the new folder ``path`` with the rows of a whole ledger."""
    spark = ledger.sparkSession
    if committed_ids(spark, path):
        raise ValueError(f"there is a summary in {path} already")
    _add(spark, ledger, path, _FIRST)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Income, expense and net per user and month, with every merged import."""
    runs = committed_runs(spark, path)
    if not runs:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return (spark.read.schema(SUMMARY_SCHEMA).parquet(*runs).groupBy("user_id", "period")
            .agg(*[F.sum(name).cast(TOTAL).alias(name) for name in TOTALS]))


def merge_imports(spark: SparkSession, summary_path: str, store: LedgerStore) -> int:
    """Add every committed import run of ``store`` that the summary lacks; returns how many there were."""
    pending = sorted(set(committed_ids(spark, store.appends_folder)) - set(committed_ids(spark, summary_path)))
    for run in pending:
        _add(spark, spark.read.parquet(f"{store.appends_folder}/run={run}"), summary_path, run)
    return len(pending)
