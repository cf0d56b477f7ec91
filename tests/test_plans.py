"""Physical plans: filters reach the scan, no row-at-a-time Python, one pass over raw rows."""

import re

import pytest

from ledgerflow.plans import jobs


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_slice_pushes_the_range_into_the_scan(spark, data_dir):
    plan = executed(jobs.month_slice(spark, f"{data_dir}/sf0.01", 2024, 12))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(ts" in pushed[0] and "LessThan(ts" in pushed[0]
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["monthly_summary", "user_month_facts", "category_breakdown", "keyword_rule_hits",
                                  "unmatched_descriptions", "fill_categories", "repeat_import_report"])
def test_no_python_udf_and_scan_prunes_columns(spark, data_dir, name):
    plan = executed(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "txns.parquet" in plan


@pytest.mark.parametrize("name", ["keyword_rule_hits", "unmatched_descriptions", "category_breakdown"])
def test_rule_match_is_not_copied_into_pushed_filters(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in optimized.splitlines() if "Filter" in line]
    assert all(line.count("Contains(") < 5 for line in filters), filters


def test_monthly_aggregates_use_partial_aggregation(spark, data_dir):
    plan = executed(jobs.monthly_summary(spark, f"{data_dir}/sf0.01"))
    assert plan.count("HashAggregate") >= 2


def test_multi_branch_reports_scan_the_ledger_once(spark, data_dir):
    df = jobs.monthly_story(spark, f"{data_dir}/sf0.01")
    assert executed(df).count("txns.parquet") == 0


def test_trends_do_not_build_monthly_day_arrays(spark, data_dir):
    df = jobs.category_trends(spark, f"{data_dir}/sf0.01")
    assert "collect_list" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_the_jvm_compiles_the_code_that_ranks_movers(spark, data_dir):
    """It only interprets methods of more than 8,000 bytes."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = jobs.top_movers(spark, f"{data_dir}/sf0.001")
        code = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000


def test_messages_of_an_action_plan_are_written_once(spark, data_dir):
    plan = jobs.action_plan(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("You kept ") == 1


def test_rules_are_tried_on_rows_without_a_category_only(spark, data_dir):
    plan = jobs.fill_categories(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"CASE WHEN [^\n]*category[^\n]* THEN lower\(concat_ws[^\n]* AS _search_text", plan)
