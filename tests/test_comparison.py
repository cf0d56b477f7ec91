"""Comparing users, dashboards of chosen users, and answers of a text model."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from ledgerflow.operators.comparison import rank_in_period
from ledgerflow.operators.narrative import story_generation_results
from ledgerflow.plans import jobs


def test_ranks_are_exact_with_many_equal_values(spark):
    """More distinct values than ranges, and one value that half of the rows share."""
    values = [0 if i % 2 else i * 7 % 3001 - 500 for i in range(3000)]
    rows = spark.createDataFrame([("2024-01", v) for v in values], "period string, spend long")
    got = {r.spend: r.place for r in rank_in_period(rows, "spend", "place").collect()}
    ordered = sorted(values, reverse=True)
    assert got == {v: ordered.index(v) + 1 for v in set(values)}


def test_selected_users_see_their_stored_dashboard(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    everyone = jobs.dashboard_all_user_months(spark, folder, str(tmp_path / "all"))
    want = everyone.where(F.col("user_id").isin(1, 2, 3) & (F.col("period") == "2024-12"))
    got = jobs.dashboard_for_selected_users(spark, folder, [3, 1, 2, 1, -5])
    assert got.columns == want.columns and want.count() > 0
    assert rows_of(got, *got.columns) == rows_of(want, *got.columns)
    with pytest.raises(ValueError):
        jobs.dashboard_for_selected_users(spark, folder, [1], 2024, 13)


def test_only_a_whole_answer_with_text_counts(spark):
    """The answers are made up for the test."""
    good = '{"choices": [{"message": {"content": "\\u00a0 Saved a lot. \\n"}}]}'
    bodies = {1: [good, None], 2: [good[:-2], good + " more", '{"error": {"code": 1}}'],
              3: ['{"choices": [{"message": {"content": 5}}, {"message": {"content": "second"}}]}', '{"choices": []}'],
              4: [], 5: [good.replace("lot", "bit"), good]}
    replies = [(10 * u + i, u, "2024-01", datetime(2024, 2, 1), b) for u, found in bodies.items() for i, b in enumerate(found)]
    replies = spark.createDataFrame(replies, "reply_id long, user_id long, period string, received_at timestamp_ntz, body string")
    months = spark.createDataFrame([(u, "2024-01") for u in bodies], "user_id long, period string")
    got = {r.user_id: (r.status, r.reply_id, r.text) for r in story_generation_results(months, replies).collect()}
    assert got == {1: ("generated", 10, "Saved a lot."), 2: ("failed", None, None), 3: ("failed", None, None),
                   4: ("unanswered", None, None), 5: ("generated", 51, "Saved a lot.")}
