"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from stationflow.llm import conversations
from stationflow.llm.conversations import repair_report, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string"


def _cheapest(turns: list[tuple[str, str, bool, bool]]) -> tuple[int, str, str]:
    """(cost, edits, repaired text) by trying all edits; a turn is role, text, must go, truncated."""
    found = []

    def go(at: int, cost: int, edits: str, kept: tuple) -> None:
        if cost > limit or not re.fullmatch("(s?(ua)*u?)?", "".join(role[:1] or "-" for role, _ in kept)):
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in kept)):
            found.append((cost, edits, "\n".join(map(":".join, kept))))
        for role in ("user", "assistant"):
            go(at, cost + 5, edits + "I", (*kept, (role, "")))
        if at < len(turns):
            role, text, must_go, cut = turns[at]
            go(at + 1, cost + 2, edits + "D", kept)
            if not must_go:
                go(at + 1, cost + 5 * cut, edits + "K", (*kept, (role or "", text)))
                for other in ("user", "assistant"):
                    go(at + 1, cost + 1 + 5 * cut, edits + "R", (*kept, (other, text)))

    limit = 2 * len(turns)  # deleting everything is always possible
    go(0, 0, "", ())
    return min(found)


def _expected(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, turns, counts = set(), [], [0, 0, 0]
    for _, role, text in rows:
        end = re.findall(r"[^\x20\x09-\x0D]", text or "")[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end[0] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        turns.append((role, text, fault in (0, 1), fault == 2))
    initials = [(role or "")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {turn for turn, *_ in rows if turn is not None}
    cost, edits, text = _cheapest(turns)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *counts, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def talks() -> dict[int, list[tuple]]:
    """Short conversations with missing, repeated and null turns, odd roles and broken texts."""
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", None, "tool"], ["Hi.", "So?", "Well", " \n", "", None, "Ja! ", "Oh.", "No."]
    return {n: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for n in range(150)}


def test_repairs_match_a_search_through_all_edits(spark, talks):
    table = spark.createDataFrame([(n, *row) for n, rows in talks.items() for row in rows], SCHEMA).repartition(3)
    found = {row.conv_id: tuple(row)[1:] for row in repair_report(table).collect()}
    assert found == {n: _expected(rows) for n, rows in talks.items()}


@pytest.mark.parametrize("settle_after", [1, 7])
def test_a_long_conversation_settles_as_it_goes(settle_after, monkeypatch, talks):
    rows = [(n, *row[1:]) for n, row in enumerate(row for talk in talks.values() for row in talk)]

    @cache
    def repaired(after: int) -> tuple:
        monkeypatch.setattr(conversations, "_SETTLE_AFTER", after)
        turns: list = []
        repair = conversations.Repair(lambda *turn: turns.append(turn))
        for row in rows:
            repair.add(*row, False)
        return repair.finish(), repair.cost, turns

    assert repaired(settle_after) == repaired(10**9)


def test_repaired_turns_and_the_report_agree(spark, talks):
    table = spark.createDataFrame([(n, *row) for n, rows in talks.items() for row in rows], SCHEMA)
    texts: dict[int, list[str]] = {}
    for row in sorted(repaired_turns(table).collect(), key=lambda row: (row.conv_id, row.position)):
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    for row in repair_report(table).collect():
        assert row.repaired_sha256 == hashlib.sha256("\n".join(texts.get(row.conv_id, [])).encode()).hexdigest()


def test_an_empty_table_has_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
