"""Fitted operators on held-out rows, and leaked benchmark passages; all texts are made up for the test."""

import random
import zlib

import pytest

from ledgerflow.llm import language, leaks, quality, toxicity

DOC = "doc_id long, text string, lang string, source string, quality string"


def sentence(draw, words, n=60):
    return " ".join(draw.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Two languages; toxic texts hold a made-up insult, poor ones are full of symbols."""
    draw = random.Random(8)
    vocabulary = {"en": [f"{a}{b}ing" for a in "bcdfgh" for b in "aeiou"], "de": [f"{a}{b}ung" for a in "klmnpr" for b in "aeiou"]}
    docs, labels = [], []
    for i in range(400):
        lang = draw.choice(["en", "de"])
        text, toxic, good = sentence(draw, vocabulary[lang]), draw.random() < 0.2, draw.random() < 0.7
        text += f" {draw.choice(['zorglump', 'zorglumpen', 'quixnard'])} " * toxic
        text = text if good else " ".join(f"{w}{draw.choice(['%%%', '|', '&&'])}" for w in text.split())
        docs.append((i, text, lang, "s", None))
        labels.append((i, int(good), int(toxic)))
    odd = [(1000, None, "en", None, None), (1001, "", None, "s", None), (1002, "12 34 !!", "de", "s", None)]
    return spark.createDataFrame(docs + odd, DOC), spark.createDataFrame(labels + [(1000, None, None), (5000, 1, 1)], "doc_id long, quality int, toxic int")


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_toxicity_of_unseen_documents(spark, corpus):
    docs, labels = corpus
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    told = {r.doc_id: r.toxic for r in labels.collect() if held_out(r.doc_id) and r.doc_id < 1000}
    assert sum(got[k].predicted == v for k, v in told.items()) >= 0.97 * len(told)
    assert all(r.held_out == held_out(k) and 0 <= r.score <= 1 for k, r in got.items())
    assert got[1000].predicted == got[1001].predicted == 0


def test_rare_insults_count_among_many(spark):
    draw = random.Random(5)
    # Made up for the test: 60 insults, each in under 2% of the toxic texts, which have no other words in common.
    insults = [f"z{a}{b}x" for a in "aeiouy" for b in "bcdfghklmn"]
    docs = [(i, " ".join(f"{draw.getrandbits(64):x}" for _ in range(12)) + (f" {insults[i // 10 % 60]}" if i % 10 == 0 else "")) for i in range(4000)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i, _ in docs], "doc_id long, toxic int")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    rows = [r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect() if r.held_out]
    bad = [r.predicted for r in rows if r.doc_id % 10 == 0]
    assert sum(bad) >= 0.8 * len(bad) and sum(r.predicted for r in rows) - sum(bad) <= 0.02 * len(rows)


def test_nearest_examples_equal_a_full_scan():
    draw = random.Random(3)
    idf = {f"t{i}": 1 + draw.random() for i in range(12)}
    rows = [(i, i % 2, draw.sample(sorted(idf), draw.randrange(1, 5))) for i in range(500)]
    index = toxicity.Examples(idf, rows, 0.1)
    for _ in range(40):
        query = draw.sample(sorted(idf), 3)
        _, near = index.nearest(query)
        full = sorted((float(index.vector(query) @ index.vector(ts)) for _, _, ts in rows), reverse=True)
        assert near.tolist() == pytest.approx(full[:toxicity.NEIGHBOURS], abs=1e-5)


def test_language_of_unseen_documents(spark, corpus):
    docs, _ = corpus
    got = {r.doc_id: r for r in language.predict_language(docs, language.fit_language(docs)).collect()}
    told = {r.doc_id: r.lang for r in docs.collect() if held_out(r.doc_id) and r.doc_id < 1000}
    assert sum(got[k].lang_pred == v for k, v in told.items()) >= 0.97 * len(told)
    assert {got[k].lang_pred for k in (1000, 1001, 1002)} == {"und"}


def test_signs_are_no_letters():
    assert language.words_of("½ ² Ⅷ ๓ _ 7") == [] and language.words_of("X² été — ж½ж") == ["x", "été", "ж", "ж"]


def test_quality_of_unseen_documents(spark, corpus):
    docs, labels = corpus
    got = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    told = {r.doc_id: r.quality for r in labels.collect() if held_out(r.doc_id) and r.doc_id < 1000}
    assert sum((got[k].quality >= quality.MIN_QUALITY) == v for k, v in told.items()) >= 0.95 * len(told)
    assert got[1000].base_failed and not got[1000].kept and got[1000].n_words == 0


def test_counts_over_a_text():
    assert quality.text_counts(None) == (0, 0, 0, 0, 0)
    # Ten words, of which a run of five occurs twice; the second and third line are equal.
    assert quality.text_counts("a b c d é\na b c d é\na b c d é\n\n") == (15, 15, 0, 2, 15)
    assert quality.text_counts("one\xa0word #|") == (2, 10, 2, 0, 0)


def test_models_without_rows(spark, corpus):
    docs, labels = (df.limit(0) for df in corpus)
    full, _ = corpus
    assert toxicity.score_toxicity(full, toxicity.fit_toxicity(docs, labels)).where("predicted = 1").count() == 0
    assert language.predict_language(full, language.fit_language(docs)).where("lang_pred != 'und'").count() == 0
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).count() == 0


def test_leaks_are_found_whole_and_reworded(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, sentence(draw, words, draw.choice([15, 25, 50]))) for i in range(30)]
    docs, told = [], set()
    for d in range(200):
        text = sentence(draw, words, 300).split()
        if d % 4 == 0:
            item, passage = draw.choice(items)
            passage = [w if draw.random() > 0.1 * (d % 8 == 0) else "else" for w in passage.upper().split()]
            at = draw.randrange(300)
            text[at:at] = passage
            told.add((d, item))
        docs.append((d, " ".join(text)))
    docs, items = spark.createDataFrame(docs + [(900, None), (901, "")], "doc_id long, text string"), spark.createDataFrame(items + [(99, None), (98, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items).collect()}
    assert len(got & told) >= 0.9 * len(told) and not got - told
    assert leaks.find_leaks(docs, items.limit(0)).count() == 0 and leaks.find_leaks(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("replaced", [0.4, 0.5])
def test_leaks_with_half_their_words_replaced(spark, replaced):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, sentence(draw, words, draw.choice([16, 30, 50]))) for i in range(60)]
    docs = []
    for d in range(240):
        passage, text = items[d % 60][1].split(), sentence(draw, words, 200).split()
        asked = len(passage) - len(passage) // 4  # the answer, which follows, stays
        for i in draw.sample(range(asked), int(replaced * asked)):
            passage[i] = draw.choice(words)
        at = draw.randrange(200)
        docs.append((d, " ".join(text[:at] + passage + text[at:])))
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(d, d % 60) for d in range(240)}


def test_longest_common_subsequence():
    assert [leaks.common(list(a), list(b)) for a, b in [("abcbdab", "bdcaba"), ("", "a"), ("aaaa", "aa"), ("abc", "xyz")]] == [4, 0, 2, 0]
