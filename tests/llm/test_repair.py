"""Repaired conversations against all possible edits, on turns made up for the test."""

import hashlib
import heapq
import itertools
import random
import re

from ledgerflow.llm.repair import audited, cheapest_edits, repair_report, repaired

TURNS = "conv_id long, turn long, role string, text string, place string"


def by_force(letters):
    """The cheapest and then first edits, by looking at all of them in order of cost and alphabet."""
    heap = [(0, "", "", 0)]
    while True:
        cost, edits, roles, place = heapq.heappop(heap)
        if place == len(letters) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 2, edits + "I", roles + role, place))
        if place < len(letters):
            letter = letters[place]
            heapq.heappush(heap, (cost + 3, edits + "D", roles, place + 1))
            if letter != "x":
                cut = letter.isupper()
                heapq.heappush(heap, (cost + cut, edits + "K", roles + letter.lower(), place + 1))
                for role in "ua":
                    heapq.heappush(heap, (cost + cut + 2, edits + "R", roles + role, place + 1))


def test_edits_equal_brute_force():
    for size in range(4):
        for letters in map("".join, itertools.product("suaoxSUA", repeat=size)):
            assert cheapest_edits(letters) == by_force(letters), letters
    draw = random.Random(3)
    for _ in range(150):
        letters = "".join(draw.choice("suaoxUAuaua") for _ in range(draw.randrange(4, 8)))
        assert cheapest_edits(letters) == by_force(letters), letters


def test_very_long_conversations_are_repaired():
    cost, edits = cheapest_edits("s" + "uaxuuaAs" * 20_000)
    assert cost > 20_000 and len(edits) >= 160_001


def test_faults_are_counted_and_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "cut off here"),
        (2, None, None, None), (2, 3, "user", " \t"), (2, 5, "assistant", "Alone.\n"), (3, None, "user", "Hi."), (3, None, "assistant", "Hi.")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], TURNS)
    got = {r.conv_id: r for r in audited(turns).collect()}
    assert got[1][1:] == (2, 0, 1, 1, 1, 4, "KKDK")
    assert got[2][1:] == (1, 2, 0, 0, 1, 8, "DDIK")
    assert got[3][1:] == (0, 0, 0, 0, 0, 4, "IKKI")
    left = sorted(tuple(r) for r in repaired(turns, audited(turns)).collect())
    assert left[:3] == [(1, 0, "K", "system", "Be kind."), (1, 1, "K", "user", "Hello?"), (1, 2, "K", "assistant", "cut off here")]
    assert left[3:5] == [(2, 0, "I", "user", ""), (2, 1, "K", "assistant", "Alone.\n")]
    named = spark.createDataFrame([(1,), (9,)], "conv_id long")
    report = {r.conv_id: r for r in repair_report(turns, named).collect()}
    assert set(report) == {1, 2, 3, 9}
    assert report[9][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert report[2].repaired_sha256 == hashlib.sha256(b"user:\nassistant:Alone.\n").hexdigest()


def test_no_turns_give_no_rows(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
