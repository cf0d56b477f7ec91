"""Formatting conversations for training: one text per conversation, and which parts the loss counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BREAK, END = "<|start|>", "<|next|>", "<|end|>"
#: Control strings of this and other common chat templates, behind any number of backslashes.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"
LEARNED = "assistant"


def escaped(text: Column) -> Column:
    """The text with a backslash put into each control string, also into those that have some already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Takes the backslash of `escaped` out again."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, `formatted` and its `segments` (text, loss).

    Turns are put in order of turn, then role and text, nulls first.  Neighbouring turns of one role
    become one message whose parts are divided by BREAK.  The segments joined together are the formatted text;
    those with `loss` are the assistant's texts, still escaped.  Null texts and roles are empty.
    Repeated rows are turns like others.  Other columns of `turns` are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def parts(turn: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("turns", i - 1)["role"])
        head = (F.when(before.eqNullSafe(turn["role"]), F.lit(BREAK))
                .otherwise(F.concat(F.when(i > 0, F.lit(END + "\n")).otherwise(F.lit("")), F.lit(START), escaped(turn["role"]), F.lit("\n"))))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == LEARNED).alias("loss")))

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    segments = ordered.select("conv_id", F.concat(F.flatten(F.transform("turns", parts)), last).alias("segments"))
    return segments.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns (role, text) of each formatted conversation, and the text that the loss counts."""
    messages = F.expr(r"filter(split(formatted, '<\\|start\\|>'), (m, i) -> i > 0)")
    body = F.expr(r"""transform(messages, m -> struct(
        substring_index(m, '\n', 1) as role,
        split(regexp_replace(substring(m, locate('\n', m) + 1), '<\\|end\\|>\\n?$', ''), '<\\|next\\|>', -1) as texts))""")
    flat = F.flatten(F.transform("bodies", lambda m: F.transform(m["texts"], lambda t: F.struct(
        unescaped(m["role"]).alias("role"), unescaped(t).alias("text")))))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    return (formatted.withColumn("messages", messages).withColumn("bodies", body)
            .select("conv_id", flat.alias("turns"), F.array_join(learned, "").alias("learned"), "formatted"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and checksums of each formatted conversation, taken from what can be read back out of it."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
