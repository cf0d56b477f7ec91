"""Repeated strings against all strings of their length, on texts made up for the test."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import repeats
from ledgerflow.llm.repeats import without_repeats


def by_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()), kept))
    return out


def made_up_texts(seed, length):
    draw = random.Random(seed)

    def text(n, letters="abcdé ☃\n"):
        return "".join(draw.choice(letters) for _ in range(n))

    passages = [text(draw.choice([length - 60, length // 2, length, 2 * length])) for _ in range(6)] + ["-" * (length + 30), "ab" * length]
    texts = [None, "", "short", text(length), "x" * (length - 1), "y" * length, "z" * (length + 1)]
    for _ in range(40):
        parts = []
        for _ in range(draw.randrange(1, 5)):
            passage = draw.choice(passages)
            begin = draw.randrange(len(passage) // 2)
            parts += [text(draw.randrange(120)), passage[begin:] if draw.random() < 0.5 else passage]
        texts.append("".join(parts))
    return [*texts, texts[-1], texts[-2] + "?"]


@pytest.mark.parametrize("length, part, block", [(400, 1 << 18, 50_000), (230, 3000, 7), (400, 1500, 40)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, length, part, block):
    monkeypatch.setattr(repeats, "PART", part)
    monkeypatch.setattr(repeats, "BLOCK", block)
    texts = made_up_texts(length + part, length)
    expected = by_force(texts, length)
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "digest": pa.array(range(len(texts))), "text": pa.array([t or "" for t in texts])})
    anchors = [r for b in repeats._anchors(length)(iter([batch])) for r in b.to_pylist()]
    assert len({(r["doc_id"], r["place"] >> 16) for r in anchors}) == len(anchors)
    rows = without_repeats(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string"), length).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert [got[i] for i in range(len(texts))] == expected


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(str(i) for i in range(300))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other"), (2, text[:399])], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in without_repeats(docs).collect()) == [(1, 0), (1, len(text)), (1, len(text)), (2, 0)]
    assert without_repeats(docs.limit(0)).count() == 0
