"""The stored tables of a ledger folder.

A folder holds one Parquet table per name (``txns.parquet``,
``budgets.parquet``, ...).  Each reader projects the declared columns, so a
query that uses two of them scans only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TXN_COLUMNS = ["id", "user_id", "ts", "amount", "is_income", "category",
               "description", "source", "account_name"]
USER_COLUMNS = ["id", "name", "email"]
BUDGET_COLUMNS = ["id", "user_id", "category", "amount"]
RULE_COLUMNS = ["priority", "keyword", "category"]
STATEMENT_LINE_COLUMNS = ["batch_id", "line_no", "owner_id", "timestamp", "amount", "currency",
                          "description", "source", "account_name", "is_income", "category"]
RECORD_COLUMNS = ["record_id", "owner_id", "received_at", "payload"]
DRAFT_COLUMNS = ["draft_id", "user_id", "period", "created_at", "text"]
REPLY_COLUMNS = ["reply_id", "user_id", "period", "received_at", "body"]
REQUEST_COLUMNS = ["request_id", "user_id", "year", "month", "requested_at"]


class LedgerTables:
    """Lazy readers for the tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, columns: list[str]) -> DataFrame:
        return self.spark.read.parquet(self.path(name)).select(*columns)

    def txns(self) -> DataFrame:
        return self.read("txns", TXN_COLUMNS)

    def users(self) -> DataFrame:
        return self.read("app_users", USER_COLUMNS)

    def budgets(self) -> DataFrame:
        return self.read("budgets", BUDGET_COLUMNS)

    def rules(self) -> DataFrame:
        return self.read("keyword_rules", RULE_COLUMNS)

    def statement_lines(self) -> DataFrame:
        return self.read("statement_lines", STATEMENT_LINE_COLUMNS)

    def records(self) -> DataFrame:
        return self.read("txn_records", RECORD_COLUMNS)

    def drafts(self) -> DataFrame:
        return self.read("story_drafts", DRAFT_COLUMNS)

    def replies(self) -> DataFrame:
        return self.read("model_replies", REPLY_COLUMNS)

    def requests(self) -> DataFrame:
        return self.read("dashboard_requests", REQUEST_COLUMNS)
