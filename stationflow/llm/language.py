"""Language identification with a bit-sliced Bloom filter of character n-grams.

The filter's slots hold one bit per language. Looking up an n-gram in its few slots
and combining them with a bitwise AND gives all languages whose profile contains
it. A text's n-grams are counted for each language, the hits that the filter gives
by chance are subtracted, and the language with the most left is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import slices

UNKNOWN = "und"
# Documents to learn from per language; all others only get a prediction.
SAMPLE_DOCS = 20_000
# An n-gram belongs to a language's profile from this share of its n-grams on, which
# bounds a profile to 100,000 of them.
MIN_SHARE = 1e-5
# Texts with fewer n-grams are too short to say that they are in no known language.
MIN_GRAMS = 50
SLOT_BITS = 20
_PIECE = 1 << 20
_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
# Byte by byte: A-Z in lower case, a-z and all non-ASCII kept, others spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """N-grams of four bytes of some megabytes of text at a time, as numbers.

    Gives them with the index of each one's text; those with two spaces are left out.
    """
    start = 0
    while start < len(texts):
        parts, size, end = [], 0, start
        while end < len(texts) and (size < _PIECE or end == start):
            parts.append((texts[end] or "").encode("utf-8", "replace"))
            size += len(parts[-1])
            end += 1
        data = np.frombuffer((b"  " + b"  ".join(parts) + b"  ").translate(_PLAIN), np.uint8)
        owner = np.repeat(np.arange(start, end), [len(part) + 2 for part in parts])[: len(data) - 3]
        gram = data[:-3].astype(np.uint32)
        for step in (1, 2, 3):
            gram |= data[step : len(data) - 3 + step].astype(np.uint32) << np.uint32(8 * step)
        space = data == 32
        use = ~((space[:-3] & space[1:-2]) | (space[1:-2] & space[2:-1]) | (space[2:-1] & space[3:]))[: len(owner)]
        yield gram[: len(owner)][use], owner[use], np.arange(start, end)
        start = end


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    mixed = grams ^ (grams >> np.uint32(15))
    return [(mixed * np.uint32(factor)) >> np.uint32(32 - SLOT_BITS) for factor in _FACTORS]


class LanguageFilter:
    """Profiles of any number of languages in one filter, 64 languages per table of slots."""

    def __init__(self, languages: list[str], profiles: dict[str, np.ndarray]):
        self.languages = languages
        self.tables = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
        for at, language in enumerate(languages):
            for slots in _slots(profiles[language]):
                self.tables[at // 64][slots] |= np.uint64(1 << at % 64)
        filled = [((self.tables[at // 64] >> np.uint64(at % 64)) & np.uint64(1)).mean() for at in range(len(languages))]
        self.by_chance = np.array(filled) ** len(_FACTORS)

    def _hits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's n-grams found in each language's profile, and all its n-grams."""
        hits, total = np.zeros((len(self.languages), len(texts))), np.zeros(len(texts))
        for grams, owner, _ in _pieces(texts):
            total += np.bincount(owner, minlength=len(texts))
            slots = _slots(grams)
            for number, table in enumerate(self.tables):
                within = table[slots[0]] & table[slots[1]] & table[slots[2]]
                for at in range(64 * number, min(64 * number + 64, len(self.languages))):
                    has = (within >> np.uint64(at % 64)) & np.uint64(1)
                    hits[at] += np.bincount(owner[has > 0], minlength=len(texts))
        return hits, total

    def foreign(self, texts: list[str | None]) -> np.ndarray:
        """Which texts are long enough to judge and have no more hits of any language than chance gives."""
        hits, total = self._hits(texts)
        expected = total * self.by_chance[:, None]
        return (total >= MIN_GRAMS) & (hits <= expected + 3 * np.sqrt(expected) + 1).all(0)

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language and its share of all languages' corrected hits."""
        hits, total = self._hits(texts)
        chance = self.by_chance[:, None]
        true = np.clip((hits - total * chance) / np.maximum(1 - chance, 1e-9), 0, None)
        best = true.argmax(0)
        return best, true[best, np.arange(len(texts))] / np.maximum(true.sum(0), 1e-9)


def fit_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, min_share: float = MIN_SHARE) -> LanguageFilter | None:
    """Learn the profiles from ``docs(text, lang)``; null if no row has both.

    At most about ``sample_docs`` documents per language are read, chosen by a hash
    of their text. An n-gram joins a profile if it is at least as common in that
    language as on average over all languages.
    """
    docs = docs.where("text is not null and lang is not null").select("lang", "text")
    counts = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts, key=lambda lang: (-counts[lang], lang))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample_docs / counts[lang]))))
    number = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            names = np.array([languages.index(lang) for lang in batch.column("lang").to_pylist()])
            for grams, owner, _ in _pieces(batch.column("text").to_pylist()):
                both, found = np.unique(names[owner].astype(np.int64) << 32 | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(both), pa.array(found)], ["gram", "found"])

    grams = docs.where(number < share[F.col("lang")]).mapInArrow(count_grams, "gram long, found long")
    grams = grams.groupBy("gram").agg(F.sum("found").alias("found")).select(F.shiftright("gram", 32).alias("lang"), F.col("gram").bitwiseAND(0xFFFFFFFF).alias("gram"), "found")
    totals = grams.groupBy("lang").agg(F.sum("found").alias("total"))
    shares = grams.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("found") / F.col("total")).alias("share"))
    rows = shares.where(F.col("share") >= min_share).toPandas()
    average = rows.groupby("gram")["share"].transform("sum") / len(languages)
    rows = rows[rows["share"] >= average]
    return LanguageFilter(languages, {lang: rows.loc[rows["lang"] == at, "gram"].to_numpy(np.uint32) for at, lang in enumerate(languages)})


def predict_language(text: str | Column, known: LanguageFilter | None) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of a text; ``und`` with 0 if it is null or has no letter."""
    if known is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [known.predict(part.to_pylist()) for part in slices(texts)]
            best, score = (np.concatenate(column) for column in zip(*found))
            names = pa.array([known.languages[at] for at in best], pa.string())
            yield pa.StructArray.from_arrays([names, pa.array(score, pa.float64())], ["lang_pred", "score"])

    found, lettered = predict(shared), F.coalesce(shared.rlike(r"\p{L}"), F.lit(False))
    return F.struct(
        F.when(lettered, found["lang_pred"]).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(lettered, found["score"]).otherwise(0.0).alias("score"),
    )


def in_known_language(text: str | Column, known: LanguageFilter | None) -> Column:
    """Whether a text has a letter and, if it is long enough to judge, n-grams of a known language."""
    if known is None:
        return F.lit(False)
    shared = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("boolean")
    def foreign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([known.foreign(part.to_pylist()) for part in slices(texts)]))

    return F.coalesce(shared.rlike(r"\p{L}"), F.lit(False)) & ~foreign(shared)
