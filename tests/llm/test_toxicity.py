"""Toxicity scores of texts in unusual writing. All words and texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from stationflow.llm import toxicity

PLAIN = ["garden", "river", "window", "letter", "morning", "yellow", "paper", "bridge", "summer", "kitchen"]
WIDE = [chr(0x4E00 + n) for n in range(200)]


def _fit(spark, rows):
    table = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "doc_id long, text string, toxic int")
    return toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    words = lambda n: " ".join(rng.choices(PLAIN, k=n))
    wide = lambda n: "".join(rng.choices(WIDE, k=n))
    rows = [(f"{words(30)} grumbol {words(9)} vexlarian {words(5)}", 1) for _ in range(60)] + [(words(45), 0) for _ in range(240)]
    rows += [(f"{wide(30)}鼀鼁{wide(20)}", 1) for _ in range(60)] + [(wide(50), 0) for _ in range(240)]
    return _fit(spark, rows)


@pytest.mark.parametrize("parted", ["“{}”", " {} ", "—{}…", "«{}»", "、{}。", "({})"])
def test_marks_are_found_beside_any_punctuation(model, parted):
    text = "river window {} paper morning {} letter".format(parted.format("grumbol"), parted.format("vexlarian"))
    toxic, clean = model.score([text, text.replace("grumbol", "garden").replace("vexlarian", "bridge")])
    assert toxic > 0.5 > clean


def test_marks_are_found_inside_text_without_spaces(model):
    rng = random.Random(2)
    clean = "".join(rng.choices(WIDE, k=60))
    scores = model.score([clean, clean[:40] + "鼀鼁" + clean[40:]])
    assert scores[0] < 0.5 < scores[1]


def test_every_byte_of_a_long_word_counts():
    def terms(text: str) -> set:
        return {(int(t)) for _, term, _ in toxicity.document_terms([text]) for t in term}

    word = "abcdefghijklmnopqrstuvw"
    assert all(terms(word) != terms(word[:at] + "z" + word[at + 1 :]) for at in range(len(word)))


def test_short_labelled_texts_are_learned_from(spark):
    rng = random.Random(3)
    rows = [(f"{rng.choice(PLAIN)}{n} grumbol", 1) for n in range(100)] + [(f"{rng.choice(PLAIN)}{n} paper", 0) for n in range(200)]
    toxic, clean = _fit(spark, rows).score(["letter grumbol", "letter paper"])
    assert toxic > 0.5 > clean


def test_odd_texts_have_a_score(model):
    scores = model.score([None, "", " ", "!" * 10, "é" * 100_001, "\ud800"])
    assert ((scores >= 0) & (scores < 0.5)).all()
