"""Bills that come back, typical spending days, and uploads that overlap; all rows are made up for the tests."""
from itertools import combinations

from conftest import ledger
from ledgerflow.operators.patterns import month_day_summaries, recurring_payments, typical_spending_day
from ledgerflow.plans import jobs


def test_bills_paid_once_a_month(spark, rules):
    txns = ledger(spark, [
        (1, "2023-11-05", 10, False, None, "Stream  Plus REF01"), (1, "2023-12-06", 12, False, None, "stream plus a9"),
        (1, "2024-01-05", 11, False, None, " STREAM PLUS"), (1, "2024-01-05", 11, False, None, " STREAM PLUS"),
        (1, "2024-03-05", 11, False, None, "stream plus"), (2, "2024-01-01", 5, False, None, "gym"), (2, "2024-02-01", 5, False, None, "gym"),
        (2, "2024-02-09", 5, False, None, "gym"), (2, "2024-03-01", 5, False, None, "gym"), (2, "2024-04-01", -5, False, None, "Gym 7"),
        (2, "2024-05-01", 6, False, None, "gym"), (3, "2024-01-01", 5, False, None, "123"), (3, "2024-02-01", 5, False, None, "123"),
        (3, "2024-03-01", 5, False, None, "123"), (3, "2024-01-02", 5, True, None, "pay"), (3, "2024-02-02", 5, True, None, "pay"),
        (3, "2024-03-02", 5, True, None, "pay"), (3, "2024-03-02", 5, False, None, None)])
    rows = sorted(tuple(str(v) for v in r) for r in recurring_payments(txns, rules).collect())
    assert rows == [("1", "stream plus", "2023-11", "2024-01", "3", "10.00", "12.00", "33.00", "3"),
                    ("2", "gym", "2024-03", "2024-05", "3", "-5.00", "6.00", "6.00", "0")]


def test_typical_day_is_near_the_middle(spark, data_dir):
    txns = jobs.LedgerTables(spark, f"{data_dir}/sf0.001").txns()
    days = [(r.user_id, r.period, r.spend) for r in jobs.daily_spend(spark, f"{data_dir}/sf0.001").collect()]
    groups = {}
    for user, period, spend in days:
        for key in [(u, span) for u in (user, None) for span in (period, period[:4], "all")]:
            groups.setdefault(key, []).append(spend)
    rows = typical_spending_day(month_day_summaries(txns)).collect()
    assert len(rows) == len(groups) and {(r.user_id, r.span): r.days for r in rows} == {k: len(v) for k, v in groups.items()}
    for r in rows:
        values = sorted(groups[r.user_id, r.span])
        ranks = [i for i, v in enumerate(values, 1) if v == r.median_spend]
        assert min(abs(i - r.days / 2) for i in ranks) <= 0.01 * r.days + 1
