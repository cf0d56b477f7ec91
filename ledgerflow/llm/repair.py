"""Repairing the turns of conversations, so that user and assistant alternate after an optional system turn.

The cheapest edits are found by iterative-deepening A*.  Texts stream through the tasks in the order of
their conversation; of one conversation only a letter and a checksum for each turn are held in memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"     # tried in this order
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_OFF = 1              # what keeping a truncated text costs
NAMES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\x0c\r"
FOLLOWS = ("su", "ua", "au")
# Where a conversation can stand: nothing yet, after the system turn, after a user's turn, after an assistant's.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
WANTED = "uuau"          # the role that comes next there
AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _in_order(turns: DataFrame) -> DataFrame:
    """Conversations one after the other in each partition, their turns in order, nulls first."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *[c for c in ("turn", "role", "text") if c in turns.columns])


def _clean(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def audited(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text): its faults and the cheapest edits that repair it.

    Turns are taken by turn, then role and text, nulls first; null roles and texts are one space.  A turn counts as
    blank without a character other than ASCII white space, else as duplicate if role and text stood earlier in the
    conversation, else as truncated if it doesn't end in `.`, `!` or `?`.  gaps are the numbers missing between the
    first and the last turn, illegal the neighbours whose roles can't follow each other.  audit has a letter for each
    edit in order: K keeps a turn, R makes it the user's or the assistant's, D deletes it, which blank and duplicate
    turns need, and I inserts an empty one.  Of equally cheap edits the first in order of the alphabet are taken.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _in_order(_clean(turns)).mapInArrow(_audit, f"conv_id {kind}, {AUDIT}")


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that are left after the edits of `audits`: conv_id, place (from 0), edit, role and text."""
    return _edited(turns, audits).select("conv_id", "place", "edit", "role", "text")


def _edited(turns: DataFrame, audits: DataFrame) -> DataFrame:
    # The edits of a conversation come before its turns, so neither has to be joined or held as a whole.
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = (audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
            .unionAll(_clean(turns)))
    return _in_order(rows).mapInArrow(_edit, f"conv_id {kind}, place long, edit string, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The audit of each conversation, and a checksum of its repaired `role:text` lines.

    `conversations` (conv_id) can name more of them; one without turns has no faults, no edits and the checksum of nothing.
    """
    audits = written(audited(turns), "repairs")
    kind = turns.schema["conv_id"].dataType.simpleString()
    sums = _edited(turns, audits).mapInArrow(_checksums, f"same {kind}, repaired_sha256 string")
    ids = audits.select("conv_id") if conversations is None else conversations.select("conv_id").union(audits.select("conv_id")).distinct()
    ids = ids.withColumnRenamed("conv_id", "id")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (ids.join(audits, F.col("id").eqNullSafe(F.col("conv_id")), "left").join(sums, F.col("id").eqNullSafe(F.col("same")), "left")
            .select(F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and an iterator of its rows."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    return groupby(rows, key=itemgetter(0))


def _batches(rows: Iterator[tuple], names: str) -> Iterator[pa.RecordBatch]:
    """Batches of the rows, cut by their number and the length of their last column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1])
        if size > 1 << 22:
            yield pa.record_batch([pa.array(column) for column in zip(*held)], names.split())
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(column) for column in zip(*held)], names.split())


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(conv_id: object, turns: Iterator[tuple]) -> tuple:
        seen, letters, faults, illegal, before = set(), [], Counter(), 0, None
        first = last = None
        for _, turn, role, text in turns:
            end = text.rstrip(BLANKS)[-1:]
            mark = blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
            fault = "blank" if not end else "duplicate" if mark in seen else "truncated" if end not in ".!?" else None
            seen.add(mark)
            faults[fault] += 1
            illegal += before is not None and before + role[:1] not in FOLLOWS
            before = role[:1]
            letter = before if before in ("s", "u", "a") else "o"
            letters.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
            if turn is not None and turn != last:
                first, last = turn if first is None else first, turn
                faults["turns"] += 1
        gaps = 0 if first is None else last - first + 1 - faults["turns"]
        cost, audit = cheapest_edits("".join(letters))
        return conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit

    yield from _batches((row(*group) for group in _by_conversation(batches)), "conv_id gaps blank duplicate truncated illegal cost audit")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conv_id, turns in _by_conversation(batches):
            state, place = EMPTY, 0
            for edit in next(turns)[3]:
                role, text = ("", "") if edit == INSERT else next(turns)[2:]
                if edit == DELETE:
                    continue
                role = role if edit == KEEP else NAMES[WANTED[state]]
                yield conv_id, place, edit, role, text
                state, place = _after(role[0]), place + 1

    yield from _batches(rows(), "conv_id place edit role text")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(conv_id: object, turns: Iterator[tuple]) -> tuple:
        total = sha256()
        for _, place, _, role, text in turns:
            total.update(("\n" * (place > 0) + f"{role}:{text}").encode())
        return conv_id, total.hexdigest()

    yield from _batches((row(*group) for group in _by_conversation(batches)), "same repaired_sha256")


def _after(initial: str) -> int:
    return OPENED if initial == "s" else ASKED if initial == "u" else ANSWERED


@lru_cache(maxsize=100_000)
def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, the first in order of the alphabet among equals.

    It has a letter for each turn: the initial of its role or o for another, as a capital if the text is truncated,
    or x if the turn must go.
    """
    rest = _least_costs(letters)
    bound, edits = 0, None
    while edits is None:
        bound, edits = _search(letters, rest, bound)
    return bound, edits


def _least_costs(letters: str) -> list[tuple[int, int]]:
    """For each place, what the turns from there on cost at least if the user comes next, and if the assistant does.

    No system turn is kept here, as only the first turn that stays can be one; the search allows for that.
    """
    asks, answers = 0, COST[INSERT]
    rest = [(asks, answers)]
    for letter in reversed(letters):
        costs = []
        for initial, same, other in (("u", asks, answers), ("a", answers, asks)):
            cost = COST[DELETE] + same
            if letter != "x":
                cost = min(cost, CUT_OFF * letter.isupper() + COST[KEEP if letter.lower() == initial else REROLE] + other)
            costs.append(cost)
        asks, answers = min(costs[0], COST[INSERT] + costs[1]), min(costs[1], COST[INSERT] + costs[0])
        rest.append((asks, answers))
    return rest[::-1]


def _steps(letters: str, place: int, state: int) -> list[tuple[str, int, int, int]]:
    """The edits possible here, in order: edit, place and state after it, and its cost."""
    wanted, steps = WANTED[state], []
    letter = letters[place] if place < len(letters) else None
    if letter:
        steps.append((DELETE, place + 1, state, COST[DELETE]))
    steps.append((INSERT, place, _after(wanted), COST[INSERT]))
    if letter and letter != "x":
        initial, cut_off = letter.lower(), CUT_OFF * letter.isupper()
        if initial == wanted or (initial == "s" and state == EMPTY):
            steps.append((KEEP, place + 1, _after(initial), COST[KEEP] + cut_off))
        steps.append((REROLE, place + 1, _after(wanted), COST[REROLE] + cut_off))
    return steps


def _search(letters: str, rest: list[tuple[int, int]], bound: int) -> tuple[int, str | None]:
    """The first edits that cost no more than `bound`, or None and the next bound to try."""
    failed: dict[tuple[int, int], int] = {}      # where no way was found, and what it could have cost
    path, costs, nodes, beyond = [], [0], [(0, EMPTY)], float("inf")
    steps = [iter(_steps(letters, 0, EMPTY))]
    if not letters:
        return 0, ""
    while steps:
        for edit, place, state, price in steps[-1]:
            cost = costs[-1] + price
            saved = COST[DELETE] if state == EMPTY else 0
            least = cost + max(0, rest[place][state == ASKED] - saved)
            if least > bound:
                beyond = min(beyond, least)
            elif place == len(letters) and state in (EMPTY, ANSWERED):
                return bound, "".join(path) + edit
            elif failed.get((place, state), -1) < bound - cost:
                path.append(edit)
                costs.append(cost)
                nodes.append((place, state))
                steps.append(iter(_steps(letters, place, state)))
                break
        else:
            failed[nodes.pop()] = bound - costs.pop()
            steps.pop()
            if path:
                path.pop()
    return beyond, None
