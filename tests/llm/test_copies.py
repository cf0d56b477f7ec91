"""Near-duplicate documents and lines against brute force, on texts made up for the test."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.graphs import connected_components
from ledgerflow.llm.lines import drop_lines, repeated_lines, within_edits
from ledgerflow.llm.mixing import mix_stage
from ledgerflow.llm.near_copies import drop_copies, near_copies

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def components(nodes, linked):
    """Smallest member of each node's component, by plain search."""
    root = {n: n for n in nodes}
    for a, b in itertools.combinations(sorted(nodes), 2):
        if linked(a, b):
            low, high = sorted((root[a], root[b]))
            root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_copies_equal_all_pairs(spark, width, percent):
    draw = random.Random(4)
    texts = [None, "", " \n", "One", "one", "two Words", "a b a b a b"]
    for _ in range(12):
        words = [str(draw.randrange(500)) for _ in range(draw.choice([20, 60, 200]))]
        for _ in range(6):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = "x" + str(draw.random())
            texts.append(" ".join(copy))
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        width_now = min(width, len(words))
        sets[i] = {tuple(words[k:k + width_now]) for k in range(len(words) - width_now + 1)} if words else set()
    expected = components(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component", F.lit(1))
    rows = near_copies(docs, width, percent).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_pairs_within_a_large_area_of_one_template(spark):
    """6,000 pages of one template that are about three quarters alike, each with one partner that is closer."""
    draw = random.Random(6)
    template = [f"t{i}" for i in range(200)]
    texts, sets = [], []
    for pair in range(3000):
        words = list(template)
        for k in draw.sample(range(66), 8):
            words[3 * k] = f"p{pair}x{k}"
        other = list(words)
        for k in draw.sample(range(66), draw.choice([3, 4, 5, 6])):
            other[3 * k + 1] = f"q{pair}x{k}"
        texts += [" ".join(words), " ".join(other)]
    for text in texts:
        words = text.split()
        sets.append({tuple(words[k:k + 3]) for k in range(198)})
    linked = {i: 100 * len(sets[i] & sets[i + 1]) >= 85 * len(sets[i] | sets[i + 1]) for i in range(0, 6000, 2)}
    assert 500 < sum(linked.values()) < 2900
    rows = near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85).collect()
    got = {r.doc_id: r.component_id for r in rows}
    # Pages of different pairs share at most 174 of at least 222 shingles.
    assert {i: got[i] == got[i + 1] for i in linked} == linked
    assert sum(r.kept for r in rows) == 6000 - sum(linked.values())


def test_edit_distance_within_a_band(spark):
    draw = random.Random(1)
    pairs = [tuple("".join(draw.choice("abé") for _ in range(draw.randrange(8))) for _ in "ab") for _ in range(800)]
    rows = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2, 3):
        assert rows.where(within_edits(F.col("a"), F.col("b"), edits) != (F.levenshtein("a", "b") <= edits)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_near_lines_equal_all_pairs(spark, most):
    draw = random.Random(2)
    lines = set()
    for _ in range(40):
        line = [draw.choice("abc") for _ in range(12)]
        for _ in range(4):
            lines.add("".join(line))
            line[draw.randrange(len(line)):][:1] = draw.choice(["", "a", "bc"])
            line.insert(draw.randrange(len(line)), draw.choice("abc "))
    lines = sorted({" ".join(x.split(" ")).strip() for x in lines})
    expected = components(range(len(lines)), lambda a, b: edits(lines[a], lines[b]) <= most)
    got = repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), most, 1).collect()
    assert {r.doc_id: r.first_doc for r in got} == expected


def test_crowds_of_similar_lines_equal_all_pairs(spark):
    # Log lines made up for the test; their first halves are all equal.
    draw = random.Random(8)
    lines = sorted({f"worker one has finished the job with number {draw.randrange(10**7):07d}{'!' * draw.randrange(2)}" for _ in range(900)}
                   | {f"worker one has finished the job with number 55{i:02d}" for i in range(60)})
    expected = components(range(len(lines)), lambda a, b: sum(x != y for x, y in zip(lines[a], lines[b])) < 3 and edits(lines[a], lines[b]) <= 1)
    got = repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.first_doc for r in got} == expected


def test_stages_keep_one_of_equal_rows_and_all_unique_text(spark):
    """Rows that repeat, or share a doc_id, through the stages that drop or mix documents; made up for the test."""
    own = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]
    docs = spark.createDataFrame([
        (1, "alpha line of the first text\nbeta line", "en", "a", 1), (1, "gamma line\nalpha line of the first text", "en", "a", 1),
        (2, own[0], "en", "a", 1), (2, own[0], "en", "a", 1), (3, own[1], "en", None, 1), (3, own[2], "en", "b", 1),
        (None, own[3], None, None, None), (None, own[3], None, None, None), (4, None, None, None, None)], DOC)
    lines = sorted(line for r in drop_lines(spark, docs, "").collect() if r.text for line in r.text.split("\n"))
    assert lines == sorted(["alpha line of the first text", "beta line", "gamma line", *own])
    kept = drop_copies(spark, docs, "")
    assert sorted(r.text for r in kept.collect() if r.text) == sorted({r.text for r in docs.collect() if r.text})
    mixed = mix_stage(spark, docs, "").collect()
    assert len(mixed) <= 7 and all(r.taken <= 3 * len(r.text.split()) for r in mixed)


def test_repeated_lines_go_and_other_texts_stay(spark):
    long = "This line is made up for the test and is long enough to count, item 1."
    docs = spark.createDataFrame([
        (1, f"{long}\n\nown words", "en", "a", 5), (2, f"first\n {long}\t\nlast", None, None, None), (3, long.replace("1", "2"), "en", "a", 1),
        (4, None, "en", "a", 0), (5, "\n\n", "en", "a", 2), (6, "short\nshorT", "en", "a", 11)], DOC)
    rows = {r.doc_id: r for r in drop_lines(spark, docs, "").collect()}
    assert {k: r.text for k, r in rows.items()} == {1: f"{long}\n\nown words", 2: "first\nlast", 4: None, 5: "\n\n", 6: "short\nshorT"}
    assert rows[2].n_chars == 10 and rows[1].n_chars == 5
    assert drop_lines(spark, docs.limit(0), "").count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(3, text, "en", "a", 1), (2, text.upper(), "en", "b", 1), (9, "else", "en", "a", 1), (10, None, None, None, None)], DOC)
    kept = drop_copies(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 9, 10}
    assert drop_copies(spark, docs.limit(0), "").count() == 0
