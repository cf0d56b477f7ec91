"""Story text, prompts, display strings and notes on the sf0.01 tables."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import narrative
from ledgerflow.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_story_sections_in_order(spark, folder):
    rows = jobs.template_story(spark, folder).join(
        jobs.spending_patterns(spark, folder), ["user_id", "period"]).limit(200).collect()
    for r in rows:
        story = r["story"]
        parts = [r["period"], r["income_text"], r["expense_text"], r["net_text"], r["rate_text"] + "%",
                 narrative.TONE_SENTENCES[r["tone"]],
                 r["cats_text"] if r["cats_text"] is not None else narrative.NO_EXPENSE_SENTENCE,
                 r["fee_text"], f"{r['fee_count']} payments", f"{len(r['spike_days_list'])} unusually",
                 r["extra_text"], r["subs_text"], f"{r['subs_count']} payments", narrative.CLOSING_TIP]
        position = 0
        for part in parts:
            found = story.find(part, position)
            assert found >= 0, (part, story)
            position = found + len(part)


def test_prompt_facts_are_json_with_all_categories(spark, folder):
    prompts = jobs.story_prompts(spark, folder)
    breakdown = jobs.category_breakdown(spark, folder).groupBy("user_id", "period").count()
    for r in prompts.join(breakdown, ["user_id", "period"]).limit(100).collect():
        facts = json.loads(r["facts"])
        assert set(facts) == {"period", "stats", "categories", "patterns"}
        assert len(facts["categories"]) == r["count"]
        spends = [c["total_spend"] for c in facts["categories"]]
        assert spends == sorted(spends, reverse=True)
        assert "300 words" in r["user_prompt"] and r["facts"] in r["user_prompt"]


def test_display_text(spark, folder):
    rows = jobs.display_text(spark, folder)
    trends = rows.filter("kind = 'trend'").collect()
    assert all(r["caption"] is None for r in trends)
    assert any(r["pct_text"] is not None and r["pct_text"].startswith("+") for r in trends)
    assert all(r["pct_text"] is None or r["pct_text"].endswith("%") for r in trends)
    budgets = rows.filter("kind = 'budget'").collect()
    assert {r["caption"] for r in budgets} <= {"Under budget", "On track", "Over budget"}
    assert all(r["pct_text"].endswith("%") and "." not in r["pct_text"] for r in budgets)
    assert rows.filter("category_label = ''").count() == 0


def test_pattern_notes_follow_the_flags(spark, folder):
    for r in jobs.pattern_notes(spark, folder).collect():
        assert r["fee_found"] == ("No fees" not in r["fee_note"])
        assert r["spike_found"] == ("No spending spikes" not in r["spike_note"])
        if r["spike_found"]:
            assert r["spike_dates"] in r["spike_note"]


def test_generated_stories_fall_back_on_failure(spark, folder):
    prompts = jobs.story_prompts(spark, folder).limit(20)

    # A stand-in generator made up for the test: echoes the period, fails for one month.
    def fake(batch):
        if any("2023-01" in p for p in batch["user_prompt"]):
            raise RuntimeError("service unavailable")
        return ["Story about " + p.split('"period":"')[1][:7] for p in batch["user_prompt"]]

    drafts = narrative.generate_stories(prompts.repartition(20), fake).withColumn("draft_id", F.monotonically_increasing_id())
    picked = narrative.latest_story_drafts(drafts.select("draft_id", "user_id", "period", "created_at", "text"))
    for r in picked.collect():
        assert r["text"] == f"Story about {r['period']}"
