"""Keyword categorisation, category filling and category breakdowns.

A row's search text is its description (a NULL description reads as
'none'), source and account name, joined by single spaces and lower-cased.
The first rule, by ascending priority, whose keyword occurs in that text as
a plain substring decides the category.  Keywords are compared exactly as
stored, so a keyword with capitals never matches the lower-cased text.

The rule table is a small dimension.  Up to ``MAX_INLINE_RULES`` rules are
compiled into one CASE expression, which runs inside whole-stage code
generation with no join and no shuffle.  For a larger rule table, keywords lie
in an index under their rarest three letters; a text is only searched for the
keywords that its own letters lead to.  Both give the same answer.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import month_key
from ledgerflow.functions.money import TOTAL
from ledgerflow.functions.text import is_blank, lower_contains_any, squash_spaces

MAX_INLINE_RULES = 256
# Letters by which keywords of a larger rule table are looked up.
LETTERS = 3
# Rule tables beyond this size are refused rather than shipped to every task.
MAX_RULES = 200_000

# Words that mark an expense as a fee; matched in the lower-cased description.
FEE_WORDS = ["fee", "charge", "penalty", "fine", "interest"]
SUBSCRIPTION_CATEGORY = "subscriptions"
SUBSCRIPTION_WORD = "subscription"
SHOPPING_CATEGORY = "shopping"

Rule = tuple[int, str, str]


def load_rules(rules: DataFrame) -> list[Rule]:
    """The rules in ascending priority, read once on the driver.

    The rule table is a configuration table (tens of rows); reading more
    than MAX_RULES rows is refused.
    """
    rows = (rules.select("priority", "keyword", "category")
            .orderBy("priority").limit(MAX_RULES + 1).collect())
    if len(rows) > MAX_RULES:
        raise ValueError(f"keyword rule table has more than {MAX_RULES} rows")
    loaded: list[Rule] = []
    seen: set[int] = set()
    for r in rows:
        if int(r["priority"]) not in seen:
            seen.add(int(r["priority"]))
            loaded.append((int(r["priority"]), r["keyword"], r["category"]))
    return loaded


def search_text(description: Column, source: Column, account_name: Column) -> Column:
    """The lower-cased text the keyword rules are matched against."""
    return F.lower(F.concat_ws(" ", F.coalesce(description, F.lit("none")), source, account_name))


def _first_rule_inline(text: Column, rules: Sequence[Rule]) -> Column:
    expr = None
    for priority, keyword, _ in rules:
        cond = text.contains(F.lit(keyword))
        expr = F.when(cond, F.lit(priority)) if expr is None else expr.when(cond, F.lit(priority))
    return expr if expr is not None else F.lit(None).cast("int")


def _buckets(rows: Iterable[tuple[int, dict]], size: int, fields: str) -> Column:
    """``rows`` under their number modulo ``size``, as one constant that Spark reads from JSON once."""
    buckets: list[list[dict]] = [[] for _ in range(size)]
    for number, row in rows:
        buckets[number % size].append(row)
    return F.from_json(F.lit(json.dumps(buckets)), f"array<array<struct<{fields}>>>")


def _index_size(rules: Sequence[Rule]) -> int:
    return 2 * len(rules) + 1


def _matches_by_index(text: Column, rules: Sequence[Rule]) -> Column:
    """matched_priorities by way of the letters that a keyword shares with the fewest others."""
    groups = {k: [k[i:i + LETTERS] for i in range(max(len(k) - LETTERS, 0) + 1)] for _, k, _ in rules}
    shared = Counter(g for found in groups.values() for g in set(found))
    rarest = {k: min(found, key=lambda g: (shared[g], g)) for k, found in groups.items()}
    size = _index_size(rules)
    index = _buckets(((zlib.crc32(rarest[k].encode()), {"priority": p, "keyword": k}) for p, k, _ in rules if k), size,
                     "priority int, keyword string")

    # Text and letters are arguments of a function, so that they are computed once and not for every letter.
    def search(bound: Column) -> Column:
        def at(width: int):
            def found(_, i: Column) -> Column:
                group = F.array_join(F.slice(bound["letters"], i + 1, width), "")
                near = F.get(index, (F.crc32(group) % size).cast("int"))
                return F.filter(near, lambda rule: bound["text"].contains(rule["keyword"]))
            return found

        widths = sorted({len(g) for g in rarest.values() if g}) or [LETTERS]
        return F.flatten(F.concat(*[F.transform(bound["letters"], at(w)) for w in widths]))["priority"]

    always = F.array(*[F.lit(p) for p, k, _ in rules if k == ""]).cast("array<int>")
    hits = F.transform(F.array(F.struct(text.alias("text"), F.split(text, "").alias("letters"))), search)
    return F.array_sort(F.array_distinct(F.concat(F.get(hits, 0), always)))


def first_rule_priority(text: Column, rules: Sequence[Rule]) -> Column:
    """Priority of the first rule whose keyword occurs in ``text``, else NULL."""
    if len(rules) <= MAX_INLINE_RULES:
        return _first_rule_inline(text, rules)
    return F.try_element_at(_matches_by_index(text, rules), F.lit(1))


def rule_category(priority: Column, rules: Sequence[Rule]) -> Column:
    """The category of the rule with the given priority (a literal map lookup)."""
    if not rules:
        return F.lit(None).cast("string")
    if len(rules) > MAX_INLINE_RULES:
        size = _index_size(rules)
        index = _buckets(((p, {"priority": p, "category": c}) for p, _, c in rules), size, "priority int, category string")
        near = F.get(index, F.pmod(priority, F.lit(size)))
        return F.get(F.filter(near, lambda rule: rule["priority"] == priority), 0)["category"]
    pairs = []
    for rule_priority, _, category in rules:
        pairs += [F.lit(rule_priority), F.lit(category)]
    return F.try_element_at(F.create_map(*pairs), priority)


TEXT_COLUMN = "_search_text"


def with_guess(txns: DataFrame, rules: Sequence[Rule], blank_only: bool = False) -> DataFrame:
    """Adds rule_priority and guessed_category to every row, or with ``blank_only`` to rows without a category.

    The search text is its own column, so the rule tests share one
    computed string instead of each rebuilding it.
    """
    text = search_text(F.col("description"), F.col("source"), F.col("account_name"))
    if blank_only:
        text = F.when(is_blank(F.col("category")), text)
    return (txns.withColumn(TEXT_COLUMN, text)
            .withColumn("rule_priority", first_rule_priority(F.col(TEXT_COLUMN), rules))
            .withColumn("guessed_category", rule_category(F.col("rule_priority"), rules))
            .drop(TEXT_COLUMN))


def keyword_category(txns: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """id, guessed_category, rule_priority for every ledger row."""
    return with_guess(txns, rules).select("id", "guessed_category", "rule_priority")


def with_filled_category(txns: DataFrame, rules: Sequence[Rule], blank_only: bool = False) -> DataFrame:
    """Replaces ``category`` by its filled value and adds ``filled``.

    Only NULL or white-space categories are filled, and only when a rule
    matches; every other value is kept exactly as stored.  With ``blank_only``,
    rules are tried on no other rows, so guessed_category is NULL there.
    """
    guessed = with_guess(txns, rules, blank_only)
    fill = is_blank(F.col("category")) & F.col("guessed_category").isNotNull()
    return (guessed
            .withColumn("filled", fill)
            .withColumn("stored_category", F.col("category"))
            .withColumn("category", F.when(fill, F.col("guessed_category")).otherwise(F.col("category"))))


def fill_categories(txns: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """id, filled category and whether a rule supplied it."""
    return with_filled_category(txns, rules, blank_only=True).select("id", "category", "filled")


def with_flags(txns: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows with period, filled category and the analysis marks.

    income_amount / expense_amount split the amount by is_income (signs
    kept).  is_fee, is_subscription and is_shopping are false for income.
    """
    expense = ~F.col("is_income")
    low_cat = F.lower(F.col("category"))
    is_fee = expense & lower_contains_any(F.col("description"), FEE_WORDS)
    # Either side of the OR may be NULL; coalesce each so a TRUE side wins.
    is_subs = expense & (F.coalesce(low_cat == F.lit(SUBSCRIPTION_CATEGORY), F.lit(False))
                         | F.coalesce(F.lower(F.col("description")).contains(F.lit(SUBSCRIPTION_WORD)),
                                      F.lit(False)))
    is_shop = expense & F.coalesce(low_cat == F.lit(SHOPPING_CATEGORY), F.lit(False))
    zero = F.lit(0).cast("decimal(18,2)")
    return (with_filled_category(txns, rules, blank_only=True)
            .withColumn("period", month_key(F.col("ts")))
            .withColumn("date", F.to_date(F.col("ts")))
            .withColumn("income_amount", F.when(F.col("is_income"), F.col("amount")).otherwise(zero))
            .withColumn("expense_amount", F.when(F.col("is_income"), zero).otherwise(F.col("amount")))
            .withColumn("is_fee", is_fee)
            .withColumn("is_subscription", is_subs)
            .withColumn("is_shopping", is_shop))


def transaction_flags(txns: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per-row split, filled category and marks, as the analyses use them."""
    return with_flags(txns, rules).select(
        "id", "user_id", "period", "income_amount", "expense_amount", "category",
        "is_fee", "is_subscription", "is_shopping")


def category_spend(cube: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Expense per (keys, period, category) for non-NULL filled categories, from the ledger cube."""
    # "Has a category" is tested on an aggregate (count of non-NULL values), not
    # as a filter on the grouping key, which the optimizer would push down and
    # turn into a second evaluation of the rule match.
    return (cube.filter(F.col("expense_rows") > 0)
            .groupBy(*keys, "period", "category")
            .agg(F.sum("expense").cast(TOTAL).alias("total_spend"), F.count("category").alias("_named"))
            .filter(F.col("_named") > 0)
            .drop("_named"))


def rank_categories(spend: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Adds rank: largest total first, ties by category in binary order."""
    window = Window.partitionBy(*keys, "period").orderBy(F.desc("total_spend"), F.asc("category"))
    return spend.withColumn("rank", F.row_number().over(window))


def category_breakdown(cube: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Each month's expense per filled category (from the ledger cube), ranked largest first."""
    return rank_categories(category_spend(cube, keys), keys).select(
        *keys, "period", "category", "total_spend", "rank")


def top_categories(breakdown: DataFrame, n: int = 3, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """The n largest categories of each month."""
    return breakdown.filter(F.col("rank") <= n).select(*keys, "period", "rank", "category", "total_spend")


def category_lists(breakdown: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per month, all categories as an array of {category, total_spend} in rank order."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "category", "total_spend")))
    return (breakdown.groupBy(*keys, "period")
            .agg(F.transform(ranked, lambda c: F.struct(
                c["category"].alias("category"), c["total_spend"].alias("total_spend"))).alias("categories")))


def matched_priorities(text: Column, rules: Sequence[Rule]) -> Column:
    """Ascending priorities of every rule whose keyword occurs in ``text``."""
    if not rules:
        return F.array().cast("array<int>")
    if len(rules) > MAX_INLINE_RULES:
        return _matches_by_index(text, rules)
    return F.array_compact(F.array(*[F.when(text.contains(F.lit(k)), F.lit(p)) for p, k, _ in rules]))


MASK_BITS = 63


def _rule_hit_rows(rules_df: DataFrame, counts: DataFrame) -> DataFrame:
    return (rules_df.select("priority", "keyword", "category")
            .join(counts, "priority", "left")
            .select("priority", "keyword", "category",
                    F.coalesce("rows_decided", F.lit(0)).cast("long").alias("rows_decided"),
                    F.coalesce("amount_decided", F.lit(0)).cast(TOTAL).alias("amount_decided"),
                    F.coalesce("shadowed_rows", F.lit(0)).cast("long").alias("shadowed_rows")))


def _rule_hits_from_masks(txns: DataFrame, rules: Sequence[Rule], rules_df: DataFrame) -> DataFrame:
    """Rule hits through one 64-bit mask per row (up to 63 rules).

    Bit i is set when the i-th rule (in priority order) matches.  Rows are
    counted per distinct (mask, blank) pair with partial aggregation, which
    leaves a table of a few hundred rows; each rule's decided and shadowed
    counts are read off it.  No filter is placed on the mask before the
    aggregation: the optimizer would push it below the projection and
    rebuild the search text once per rule.
    """
    text = search_text(F.col("description"), F.col("source"), F.col("account_name"))
    mask = F.lit(0).cast("long")
    for i, (_, keyword, _) in enumerate(rules):
        mask = mask + F.when(F.col(TEXT_COLUMN).contains(F.lit(keyword)), F.lit(1 << i)).otherwise(F.lit(0))
    masks = (txns.select(is_blank(F.col("category")).alias("_blank"), "amount", text.alias(TEXT_COLUMN))
             .select("_blank", "amount", mask.alias("_mask"))
             .groupBy("_mask", "_blank")
             .agg(F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_amount")))
    positions = F.array(*[F.struct(F.lit(p).alias("priority"), F.lit(1 << i).cast("long").alias("bit"))
                          for i, (p, _, _) in enumerate(rules)])
    per_rule = masks.select("*", F.explode(positions).alias("r"))
    bit = F.col("r.bit")
    below = bit - F.lit(1)
    has_bit = F.col("_mask").bitwiseAND(bit) != 0
    first = has_bit & (F.col("_mask").bitwiseAND(below) == 0)
    shadow = has_bit & (F.col("_mask").bitwiseAND(below) != 0)
    counts = per_rule.groupBy(F.col("r.priority").alias("priority")).agg(
        F.sum(F.when(first & F.col("_blank"), F.col("_rows"))).alias("rows_decided"),
        F.sum(F.when(first & F.col("_blank"), F.col("_amount"))).alias("amount_decided"),
        F.sum(F.when(shadow, F.col("_rows"))).alias("shadowed_rows"))
    return _rule_hit_rows(rules_df, counts)


def keyword_rule_hits(txns: DataFrame, rules: Sequence[Rule], rules_df: DataFrame) -> DataFrame:
    """Rows and money each rule decides when filling, and rows it loses to an earlier rule.

    A row's first matching rule decides it (counted only when its stored
    category is blank); every later matching rule is shadowed by it.
    """
    if len(rules) <= MASK_BITS:
        return _rule_hits_from_masks(txns, rules, rules_df)
    text = search_text(F.col("description"), F.col("source"), F.col("account_name"))
    events = (txns.select("category", "amount", text.alias(TEXT_COLUMN))
              .select("amount", is_blank(F.col("category")).alias("_blank"),
                      F.posexplode(matched_priorities(F.col(TEXT_COLUMN), rules)).alias("_pos", "priority")))
    counts = events.groupBy("priority").agg(
        F.count_if((F.col("_pos") == 0) & F.col("_blank")).alias("rows_decided"),
        F.sum(F.when((F.col("_pos") == 0) & F.col("_blank"), F.col("amount"))).alias("amount_decided"),
        F.count_if(F.col("_pos") > 0).alias("shadowed_rows"))
    return _rule_hit_rows(rules_df, counts)


def preview_rule_change(txns: DataFrame, rules: Sequence[Rule], new_rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows, users and money per pair of old and new category if ``new_rules`` were tried before ``rules``.

    ``new_rules`` are (keyword, category) in the order in which they are tried.  Only rows that
    a new rule matches can change, so the stored rules are tried on those alone.
    """
    front = [(i, keyword, category) for i, (keyword, category) in enumerate(new_rules)]
    text = search_text(F.col("description"), F.col("source"), F.col("account_name"))
    touched = txns.where(is_blank(F.col("category")) & first_rule_priority(text, front).isNotNull())
    moved = (with_filled_category(touched, rules)
             .withColumn("new_category", F.coalesce(rule_category(first_rule_priority(text, front), front), "category")))
    income, none = F.col("is_income"), F.lit(0).cast("decimal(18,2)")
    return (moved.groupBy(F.col("category").alias("old_category"), "new_category")
            .agg(F.count("*").alias("rows"), F.countDistinct("user_id").alias("users"),
                 F.sum(F.when(income, F.col("amount")).otherwise(none)).cast(TOTAL).alias("income"),
                 F.sum(F.when(income, none).otherwise(F.col("amount"))).cast(TOTAL).alias("expense"))
            .where(~F.col("old_category").eqNullSafe(F.col("new_category"))))


def unmatched_descriptions(txns: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Descriptions of rows whose category stays blank after filling, grouped.

    The blank test is a condition inside the aggregates rather than a filter
    before them, so the optimizer cannot copy the rule match into a pushed
    filter; groups without a blank row are dropped afterwards.
    """
    blank = is_blank(F.col("category"))
    return (with_filled_category(txns, rules)
            .select(squash_spaces(F.col("description")).alias("description_key"), blank.alias("_blank"),
                    "user_id", "amount")
            .groupBy("description_key")
            .agg(F.count_if(F.col("_blank")).alias("rows"),
                 F.countDistinct(F.when(F.col("_blank"), F.col("user_id"))).alias("users"),
                 F.sum(F.when(F.col("_blank"), F.col("amount"))).cast(TOTAL).alias("total_amount"))
            .filter(F.col("rows") > 0))
