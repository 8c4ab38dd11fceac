"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from stationflow.llm import spelling
from stationflow.llm.spelling import count_words, near_words, spelling_variants


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


@pytest.fixture(scope="module")
def words() -> list[str]:
    """Words of few letters, so that many are near each other, with runs of one letter and long ones."""
    rng = random.Random(8)
    short = {"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(250)} | {"a" * n for n in range(6, 14)}
    stems = ["".join(rng.choices("abcdefghÿ", k=n)) for n in (23, 24, 25, 60, 400)]
    edited = {s[:at] + put + s[at + gone :] for s in stems for at in (0, 1, 20, len(s) - 1) for put, gone in (("", 1), ("z", 0), ("z", 1), ("y", 1), (s[at], 0))}
    return sorted(short | set(stems) | edited)


@pytest.mark.parametrize("broadcast", [0, 100_000])
def test_near_words_match_brute_force(spark, words, broadcast, monkeypatch):
    monkeypatch.setattr(spelling, "_BROADCAST_EDGES", broadcast)
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert Counter(map(tuple, found)) == Counter((a, b) for a in words for b in words if _one_edit(a, b))


def test_forms_and_roots(spark):
    counts = {"receive": 1000, "recieve": 9, "receeve": 100, "receeven": 20, "reeceeven": 4, "treceeven": 5, "other": 7000, "receivd": 200, "rezeive": 1000}
    found = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found == {
        "receive": (None, "receive", 1000, 3, None),
        "rezeive": (None, "rezeive", 1000, 1, None),
        "recieve": ("receeve", "receive", 9, 1, 100),
        "receivd": ("receive", "receive", 200, 1, 1000),
        "receeve": ("receive", "receive", 100, 3, 1000),
        "receeven": ("receeve", "receive", 20, 2, 100),
        "treceeven": (None, "treceeven", 5, 1, None),
    }


@pytest.mark.parametrize("respell", [None, lambda doc_id, word: f"{word}{doc_id % 2}"])
def test_words_are_counted_as_the_pattern_finds_them(spark, respell, monkeypatch):
    monkeypatch.setattr(spelling, "_PIECE", 10)
    texts = [None, "", "12 !", "Über ÜBER über—ΑΒΓ naïve×÷x Straße", "a1b\nA\tB" * 50, "“quoted” ſ İ", "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected: Counter = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            expected[respell(doc_id, word) if respell else word] += 1
    assert dict(map(tuple, count_words(docs, respell).collect())) == expected


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
