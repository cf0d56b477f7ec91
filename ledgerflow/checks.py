"""Reference SQL kept beside the queries, and a row-set comparison helper.

Some queries have an independent statement of their result as DuckDB SQL
in a ``<query>.sql`` file beside the module that implements it.  The SQL
reads the ledger tables as views named after them.  These helpers load the
statements and compare a Spark result with a SQL result as row multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

SQL_FOLDERS = [Path(__file__).parent / "operators", Path(__file__).parent / "sources",
               Path(__file__).parent / "plans"]
TABLES = ["txns", "app_users", "budgets", "keyword_rules", "statement_lines", "txn_records",
          "story_drafts", "dashboard_requests", "model_replies"]


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file beside the modules."""
    out = {}
    for folder in SQL_FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out


def run_sql(folder: str, sql: str):
    """Run ``sql`` in DuckDB over the tables of ``folder``; returns (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple((k, _norm(v, places)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value.asDict(recursive=False).values())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def diff_rows(left, right, places: int = 6, limit: int = 5):
    """Rows only in ``left`` and only in ``right`` (as multisets), up to ``limit`` each."""
    from collections import Counter

    a = Counter(tuple(_norm(v, places) for v in row) for row in left)
    b = Counter(tuple(_norm(v, places) for v in row) for row in right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
