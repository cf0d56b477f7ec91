"""A stored dashboard table that is kept current while ledger rows arrive.

The state is the ledger cube: sums per user, day and category.  Each micro-batch adds the sums of its own rows
as one more set of Parquet files, so rows are never read again and a late row is like any other.  Then the
dashboards of the users in the micro-batch, all their months, are computed from their sums and stored; other
users are left alone.  A micro-batch that is replayed after a restart replaces its own files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.cashflow import ledger_cube
from ledgerflow.operators.categories import Rule, with_flags
from ledgerflow.plans.monthly import LedgerAnalysis
from ledgerflow.plans.reports import dashboard_months
from ledgerflow.sources.ledger_store import commit_run, committed_ids
from ledgerflow.streaming.results import latest, maybe_snapshot, write_epoch

#: Users are dealt over so many folders, of which a micro-batch reads only those with its own users.
PARTS = 64
KEYS = ["user_id", "period"]
DASHBOARD_SCHEMA = (
    "user_id long, period string, name string, periods array<string>, total_income decimal(28,2), "
    "total_expense decimal(28,2), net decimal(28,2), savings_rate double, "
    "categories array<struct<category:string,total_spend:decimal(28,2)>>, fee_total decimal(28,2), "
    "spike_days_list array<string>, extra_spend decimal(28,2), subs_total decimal(28,2), cashflow_flag string, "
    "profile_label string, actions array<string>, movers array<struct<category:string,current:decimal(28,2),"
    "baseline:decimal(28,2),delta:decimal(28,2),delta_pct:double>>, budgets array<struct<category:string,"
    "budget:decimal(18,2),actual:decimal(28,2),utilisation:double,status:string>>, story string")


def start_dashboards(stream: DataFrame, rules: Sequence[Rule], users: DataFrame, budget_rows: DataFrame, drafts: DataFrame,
                     folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``folder``/dashboard current; read it with current_dashboards."""
    def apply(batch: DataFrame, epoch: int) -> None:
        spark, sums = batch.sparkSession, f"{folder}/sums"
        (ledger_cube(with_flags(batch, rules)).withColumn("part", F.pmod(F.hash("user_id"), F.lit(PARTS)))
         .repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("part").parquet(f"{sums}/epoch={epoch:012d}"))
        new = spark.read.option("basePath", sums).parquet(f"{sums}/epoch={epoch:012d}")
        touched = new.select("user_id").distinct()
        parts = [row["part"] for row in new.select("part").distinct().collect()]
        if not parts:
            return
        commit_run(spark, sums, f"{epoch:012d}")
        cube = (spark.read.option("basePath", sums).parquet(*[f"{sums}/epoch={run}" for run in committed_ids(spark, sums)])
                .filter(F.col("part").isin(parts)).drop("part", "epoch").join(touched, "user_id", "left_semi"))
        analysis = LedgerAnalysis.of_cube(cube)
        only = [df.join(touched, "user_id", "left_semi") for df in (budget_rows, drafts)]
        write_epoch(dashboard_months(analysis, users, *only), f"{folder}/dashboard", epoch)
        analysis.release()
        maybe_snapshot(spark, f"{folder}/dashboard", KEYS, DASHBOARD_SCHEMA, epoch)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard of every user and month with data, as of the last finished micro-batch."""
    return latest(spark, f"{folder}/dashboard", KEYS, DASHBOARD_SCHEMA)
