import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerflow.session import build_session

LEDGER_SCHEMA = ("id long, user_id long, ts timestamp_ntz, amount decimal(18,2), is_income boolean, "
                 "category string, description string, source string, account_name string")
RULE_SCHEMA = "priority int, keyword string, category string"


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="ledgerflow-tests-")
    session = build_session("local[4]", "ledgerflow-tests", 4,
                            {"spark.checkpoint.dir": folder, "spark.sql.session.timeZone": "UTC"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def ledger(spark, rows):
    """Ledger rows from (user, 'yyyy-mm-dd[ hh:mm:ss]', amount, is_income, category, description[, source, account])."""
    out = []
    for i, row in enumerate(rows, start=1):
        user, when, amount, income, category, description, *rest = row
        source, account = (rest + [None, None])[:2]
        ts = datetime.fromisoformat(when if " " in when else when + " 12:00:00")
        out.append((i, user, ts, Decimal(str(amount)), income, category, description, source, account))
    return spark.createDataFrame(out, LEDGER_SCHEMA)


# A few keyword rules in priority order, made up for the tests: keyword, then the category it gives.
RULES = [("cinema", "Leisure"), ("train", "Transport"), ("stream", "Subscriptions"), ("book", "Shopping"),
         ("rent", "Housing"), ("late", "Fees & Charges"), ("wage", "Salary")]


@pytest.fixture(scope="session")
def rules_df(spark):
    return spark.createDataFrame([(i + 1, k, c) for i, (k, c) in enumerate(RULES)], RULE_SCHEMA)


@pytest.fixture(scope="session")
def rules(rules_df):
    from ledgerflow.operators.categories import load_rules

    return load_rules(rules_df)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
