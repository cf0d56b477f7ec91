"""Monthly stories, prompts for offline generation, and display text.

The template story is deterministic: it always states the period, the
totals and savings rate, a sentence chosen by the cash-flow flag, the top
three categories, fees, spike days, subscriptions and a closing tip, in
that order, even when a value is zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.formatting import percent_one_decimal, percent_whole, plain_whole, whole_rupees
from ledgerflow.functions.parsing import json_object
from ledgerflow.functions.text import has_content, trim_unicode

TOP_STORY_CATEGORIES = 3

TONE_SENTENCES = {
    "ok": "Your cash flow looks healthy this month.",
    "warning": "You stayed in the black, but only a thin slice of income was saved.",
    "critical": "You spent more than you earned this month, so the gap came from savings or credit.",
}
NO_EXPENSE_SENTENCE = "No categorised spending was recorded this month."
CLOSING_TIP = "Tip: decide next month's savings amount on payday, before spending starts."

SYSTEM_PROMPT = ("You are a personal-finance coach. Talk like a good friend at the kitchen table: "
                 "warm and practical, and never judge how anyone spends.")
# The facts stand between these two parts.
USER_PROMPT_HEAD = "My month, with amounts in rupees:\n"
USER_PROMPT_TAIL = """

Answer with three short paragraphs in everyday words, less than 300 words in all:
1. The month: what came in, what went out, and where most of it went.
2. Savings: one kind remark on what was left.
3. Next month: two or three steps, each small enough to take within a day."""

BUDGET_CAPTIONS = {"under": "Under budget", "near": "On track", "over": "Over budget"}
EMPTY_CATEGORY_LABEL = "Uncategorised"


def _rupees(col: Column) -> Column:
    return F.concat(F.lit("₹"), col)


def story_slots(month: DataFrame) -> DataFrame:
    """Adds the rendered text slots of the template story.

    ``month`` needs the month stats, pattern columns and ``top3``: an array
    of {category, total_spend} of the three largest categories in order.
    """
    cats = F.array_join(F.transform("top3", lambda c: F.concat(
        c["category"], F.lit(" ("), plain_whole(c["total_spend"]), F.lit(")"))), "; ")
    return (month
            .withColumn("income_text", whole_rupees(F.col("total_income")))
            .withColumn("expense_text", whole_rupees(F.col("total_expense")))
            .withColumn("net_text", whole_rupees(F.col("net")))
            .withColumn("rate_text", percent_one_decimal(F.col("savings_rate")))
            .withColumn("cats_text", F.when(F.size("top3") > 0, cats))
            .withColumn("fee_text", whole_rupees(F.col("fee_total")))
            .withColumn("extra_text", whole_rupees(F.col("extra_spend")))
            .withColumn("subs_text", whole_rupees(F.col("subs_total")))
            .withColumn("tone", F.col("cashflow_flag")))


def _tone_sentence(tone: Column) -> Column:
    expr = None
    for name, text in TONE_SENTENCES.items():
        expr = F.when(tone == name, F.lit(text)) if expr is None else expr.when(tone == name, F.lit(text))
    return expr


def template_story_text() -> Column:
    """The story from the slot columns of story_slots."""
    return F.concat(
        F.lit("Money story for "), F.col("period"), F.lit(". You earned "), _rupees(F.col("income_text")),
        F.lit(", spent "), _rupees(F.col("expense_text")), F.lit(" and were left with "),
        _rupees(F.col("net_text")), F.lit(", a savings rate of "), F.col("rate_text"), F.lit("%. "),
        _tone_sentence(F.col("tone")), F.lit(" "),
        F.coalesce(F.concat(F.lit("Your biggest spending areas were "), F.col("cats_text"), F.lit(".")),
                   F.lit(NO_EXPENSE_SENTENCE)),
        F.lit(" Fees and charges came to "), _rupees(F.col("fee_text")), F.lit(" over "),
        F.col("fee_count").cast("string"), F.lit(" payments. You had "),
        F.col("spike_days").cast("string"), F.lit(" unusually heavy spending days, "),
        _rupees(F.col("extra_text")), F.lit(" above a typical day. Subscriptions cost "),
        _rupees(F.col("subs_text")), F.lit(" over "), F.col("subs_count").cast("string"),
        F.lit(" payments. "), F.lit(CLOSING_TIP))


def template_story(month: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    slots = story_slots(month).withColumn("story", template_story_text())
    return slots.select(*keys, "period", "income_text", "expense_text", "net_text", "rate_text", "cats_text",
                        "fee_text", "extra_text", "subs_text", "tone", "story")


def story_facts() -> Column:
    """The month's facts as one JSON object for a generation prompt."""
    stats = F.struct("total_income", "total_expense", "net", "savings_rate")
    patterns = F.struct("fee_count", "fee_total", "spike_days_list", "extra_spend", "subs_count",
                        "subs_total", "cashflow_flag")
    return F.to_json(F.struct(F.col("period"), stats.alias("stats"), F.col("categories"),
                              patterns.alias("patterns")))


def story_prompts(month: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """One generation prompt per month: facts JSON, system and user prompts."""
    return (month.withColumn("facts", story_facts())
            .select(*keys, "period", "facts", F.lit(SYSTEM_PROMPT).alias("system_prompt"),
                    F.concat(F.lit(USER_PROMPT_HEAD), F.col("facts"), F.lit(USER_PROMPT_TAIL)).alias("user_prompt")))


def latest_story_drafts(drafts: DataFrame) -> DataFrame:
    """The newest usable draft per (user_id, period), text trimmed.

    A draft is usable when its text holds a character that is not white
    space.  One aggregation picks max(created_at, draft_id) per pair.
    """
    newest = F.max(F.struct("created_at", "draft_id", "text"))
    return (drafts.filter(has_content(F.col("text")))
            .groupBy("user_id", "period").agg(newest.alias("d"))
            .select("user_id", "period", F.col("d.draft_id").alias("draft_id"),
                    F.col("d.created_at").alias("created_at"), trim_unicode(F.col("d.text")).alias("text")))


def story_with_fallback(stories: DataFrame, drafts: DataFrame) -> DataFrame:
    """The generated draft when usable, else the template story.

    ``stories``: user_id, period, story (template).  ``drafts``:
    latest_story_drafts.
    """
    picked = drafts.select("user_id", "period", F.col("text").alias("_draft"))
    joined = stories.join(picked, ["user_id", "period"], "left")
    generated = F.col("_draft").isNotNull()
    return joined.select("user_id", "period",
                         F.when(generated, F.lit("generated")).otherwise(F.lit("template")).alias("origin"),
                         F.when(generated, F.col("_draft")).otherwise(F.col("story")).alias("story"))


def story_generation_results(months: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per (user_id, period) of ``months``: the newest usable answer of the text model, if any.

    ``replies``: reply_id, user_id, period, received_at and body, a JSON object whose first choice
    carries the story.  An answer that is cut off, refused or blank counts as failed and never
    hides a usable one.
    """
    content = F.try_variant_get("_reply", "$.choices[0].message.content", "variant")
    told = (replies.withColumn("_reply", json_object(F.col("body")))
            .withColumn("_text", F.when(F.schema_of_variant(content) == "STRING", content.cast("string"))))
    usable = has_content(F.col("_text"))
    newest = F.max(F.when(usable, F.struct("received_at", "reply_id", "_text")))
    answers = told.groupBy("user_id", "period").agg(newest.alias("_best"), F.lit(True).alias("_answered"))
    status = (F.when(F.col("_best").isNotNull(), "generated").when(F.col("_answered"), "failed").otherwise("unanswered"))
    return (months.select("user_id", "period").join(answers, ["user_id", "period"], "left")
            .select("user_id", "period", status.alias("status"), F.col("_best.reply_id").alias("reply_id"),
                    F.col("_best.received_at").alias("created_at"), trim_unicode(F.col("_best._text")).alias("text")))


def pattern_notes(patterns: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """One sentence each about fees, spikes and subscriptions per month."""
    fee_found = F.col("fee_total") > 0
    spike_found = (F.size("spike_days_list") > 0) & (F.col("extra_spend") > 0)
    subs_found = F.col("subs_total") > 0
    dates = F.array_join("spike_days_list", ", ")
    return patterns.select(
        *keys, "period", fee_found.alias("fee_found"), spike_found.alias("spike_found"),
        subs_found.alias("subs_found"), dates.alias("spike_dates"),
        F.when(fee_found, F.concat(F.col("fee_count").cast("string"), F.lit(" fee or charge payments totalling "),
                                   _rupees(whole_rupees(F.col("fee_total"))), F.lit(".")))
        .otherwise(F.lit("No fees or charges found.")).alias("fee_note"),
        F.when(spike_found, F.concat(F.lit("Spending spikes on "), dates, F.lit(", "),
                                     _rupees(whole_rupees(F.col("extra_spend"))), F.lit(" above a typical day.")))
        .otherwise(F.lit("No spending spikes found.")).alias("spike_note"),
        F.when(subs_found, F.concat(F.col("subs_count").cast("string"), F.lit(" subscription payments totalling "),
                                    _rupees(whole_rupees(F.col("subs_total"))), F.lit(".")))
        .otherwise(F.lit("No subscriptions found.")).alias("subs_note"))


def category_label(category: Column) -> Column:
    return F.when(category == F.lit(""), F.lit(EMPTY_CATEGORY_LABEL)).otherwise(category)


def display_text(trends: DataFrame, tracking: DataFrame) -> DataFrame:
    """Display strings for trend rows and budget rows."""
    sign = F.when(F.col("delta") > 0, F.lit("+")).otherwise(F.lit(""))
    trend_rows = trends.select(
        F.lit("trend").alias("kind"),
        F.concat_ws("|", F.col("user_id").cast("string"), "period", "category").alias("item_key"),
        category_label(F.col("category")).alias("category_label"),
        F.when((F.col("baseline") > 0) & F.col("delta_pct").isNotNull(),
               F.concat(sign, percent_one_decimal(F.col("delta_pct")), F.lit("%"))).alias("pct_text"),
        F.lit(None).cast("string").alias("caption"))
    caption = None
    for status, text in BUDGET_CAPTIONS.items():
        cond = F.col("status") == status
        caption = F.when(cond, F.lit(text)) if caption is None else caption.when(cond, F.lit(text))
    budget_rows = tracking.select(
        F.lit("budget").alias("kind"),
        F.concat_ws("|", F.col("budget_id").cast("string"), "period").alias("item_key"),
        category_label(F.col("category")).alias("category_label"),
        F.concat(percent_whole(F.col("utilisation")), F.lit("%")).alias("pct_text"),
        caption.alias("caption"))
    return trend_rows.unionByName(budget_rows)


GENERATED_SCHEMA = "user_id long, period string, created_at timestamp_ntz, text string"


def generate_stories(prompts: DataFrame, generate_batch, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Runs a text generator over the prompt table, one Arrow batch at a time.

    ``generate_batch`` receives a pandas DataFrame with ``system_prompt`` and
    ``user_prompt`` columns and returns a list of texts (or None) of the same
    length; it is where a team plugs in its model client.  A batch whose call
    raises yields NULL texts, which story_with_fallback replaces by the
    template story.  The output has the shape of story drafts.
    """
    import datetime as dt

    import pandas as pd

    def run(batches):
        for pdf in batches:
            try:
                texts = list(generate_batch(pdf[["system_prompt", "user_prompt"]]))
            except Exception:
                texts = [None] * len(pdf)
            now = dt.datetime.now()
            yield pd.DataFrame({"user_id": pdf["user_id"], "period": pdf["period"],
                                "created_at": [now] * len(pdf), "text": texts})

    return prompts.select(*keys, "period", "system_prompt", "user_prompt").mapInPandas(run, GENERATED_SCHEMA)
