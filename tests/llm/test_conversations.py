"""Repair of conversations against an exhaustive search over made-up turns."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from ecopanel.llm import conversations as repair

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def faults_of(turns: list[tuple]) -> list[str]:
    """The first fault of every (role, text), as the words blank, duplicate, truncated or fine."""
    found, seen = [], set()
    for role, text in turns:
        words = (text or "").strip(" \t\n\v\f\r")
        if not words:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("fine" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def exhaustive(turns: list[tuple]) -> tuple[int, str, str]:
    """Cost, audit and digest of the cheapest repair, by trying every edit everywhere."""
    faults = faults_of(turns)

    @lru_cache(None)
    def rest(at: int, last: str, inserts: int) -> tuple[int, str, tuple] | None:
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def add(cost, initial, made, then):
            if then is not None:
                ways.append((cost + then[0], initial + then[1], made + then[2]))

        if inserts < 3:
            for role in AFTER[last]:
                if role in ROLES:
                    add(5, "I", ((ROLES[role], ""),), rest(at, role, inserts + 1))
        if at < len(turns):
            role, text = turns[at]
            add(2, "D", (), rest(at + 1, last, 0))
            if faults[at] in ("fine", "truncated"):
                more = 5 * (faults[at] == "truncated")
                for to in AFTER[last]:
                    if role and role[0] == to:
                        add(more, "K", ((role, text),), rest(at + 1, to, 0))
                    if to in ROLES:
                        add(more + 1, "R", ((ROLES[to], text),), rest(at + 1, to, 0))
        return min(ways, default=None)

    cost, audit, made = rest(0, "", 0)
    return cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()


def expected(rows: list[tuple]) -> dict:
    """What the repair of (conv_id, turn, role, text) rows has to report, by conversation."""
    found = {}
    for conv in {r[0] for r in rows}:
        own = sorted(
            (r[1:] for r in rows if r[0] == conv),
            key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""),
        )
        turns = [r[1:] for r in own]
        numbers = {r[0] for r in own} - {None}
        faults = faults_of(turns)
        pairs = ["".join((r[0] or " ")[0] for r in pair) for pair in zip(turns, turns[1:])]
        found[conv] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs),
            *exhaustive(turns),
        )
    return found


def reported(spark, rows: list[tuple]) -> dict:
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    repairs = repair.find_repairs(turns)
    repaired = repair.apply_repairs(turns, repairs)
    digests = {r["conv_id"]: r["sha256"] for r in repair.conversation_digests(repaired).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    return {r["conv_id"]: (*r[1:], digests.get(r["conv_id"], empty)) for r in repairs.collect()}


def made_up_rows(seed: int, conversations: int, length: int) -> list[tuple]:
    """Chat turns invented for the test, with every kind of fault and odd values."""
    rnd = random.Random(seed)
    texts = ["Hi.", "Yes!", "Well", "Why?\n ", "", " \t", None, "Ok. so", "éa."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    return [
        (conv, rnd.choice([None, *range(length)]) if rnd.random() < 0.3 else turn, rnd.choice(roles), rnd.choice(texts) if rnd.random() < 0.5 else f"Turn {turn}.")
        for conv in range(conversations)
        for turn in range(rnd.randint(1, length))
    ]


def test_repairs_equal_an_exhaustive_search(spark):
    rows = made_up_rows(1, 150, 9)
    assert reported(spark, rows) == expected(rows)


def test_long_conversation_is_repaired_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(repair, "PIECE_BITS", 3)
    rows = made_up_rows(2, 4, 120) + [(9, 5, "user", "The same turn again.")] * 40
    assert reported(spark, rows) == expected(rows)


def test_joined_pieces_equal_one_search():
    rnd = random.Random(3)
    for _ in range(500):
        rows = "".join(chr(65 + rnd.randrange(16)) for _ in range(rnd.randint(3, 14)))
        cuts = [0, *sorted(rnd.sample(range(1, len(rows)), 2)), len(rows)]
        parts = [rows[a:b] for a, b in zip(cuts, cuts[1:])]
        pieces = [repair.piece_edits(p, i == 0, i == 2) for i, p in enumerate(parts)]
        assert repair.join_pieces(pieces) == repair.cheapest_edits(rows, repair.NOTHING, repair.COMPLETE, True)


def test_empty_table_and_extra_columns(spark):
    schema = "conv_id long, turn long, role string, text string, audit string, place long, piece int"
    empty = spark.createDataFrame([], schema)
    repairs = repair.find_repairs(empty)
    assert repairs.count() == 0
    assert repair.apply_repairs(empty, repairs).count() == 0
    one = spark.createDataFrame([(None, 0, "user", "Hi.", "x", 1, 2)], schema)
    repairs = repair.find_repairs(one)
    assert [tuple(r) for r in repairs.collect()] == [(None, 0, 0, 0, 0, 0, 2, "D")]
