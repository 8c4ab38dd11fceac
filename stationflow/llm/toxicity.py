"""Toxicity scores from weak supervision.

Many weak voters look at each document of a bounded labelled sample: lexicons of
words and word beginnings that mark toxic documents, and surface patterns such as
shouting. A generative model estimates from their agreement how often each voter
fires on toxic and on other documents, and how much voters repeat each other. The
probabilities it gives are the labels that a linear classifier over the lexicons'
terms learns from, and that classifier scores every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import slices
from stationflow.llm.storage import saved

SAMPLE_DOCS = 40_000
# Terms need this many toxic documents, this share of all toxic documents, and this
# share of toxic ones among all of theirs.
MIN_DOCS = 5
MIN_COVER = 0.01
MIN_PURITY = 0.8
LEXICONS = 64
# How far the label model believes a given label against the votes.
LABEL_TRUST = 0.9
# Voters of one class that correlate less than this count as independent.
MIN_CORRELATION = 0.2
# Surface patterns, each a voter of its own.
PATTERNS = (
    r"[A-Z]{3,}\W+[A-Z]{3,}\W+[A-Z]{3,}",  # shouting
    r"[!?]{2,}",
    r"\b[a-z]+[*@$#]+[a-z]+\b",  # masked letters
    r"(?i)\b(you|your|du|tu|vous|eres)\b",
)
_PREFIXES = (4, 5, 6, 7, 8)
_PIECE = 1 << 20
# Byte by byte: A-Z in lower case, a-z and all non-ASCII kept, others spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


# First byte in UTF-8 of characters that part words, with the second bytes for which that
# holds: symbols up to U+00BF, U+2000 to U+2BFF, CJK punctuation, and its wide forms.
_PARTING = {0xC2: (0x80, 0xBF), 0xE2: (0x80, 0xAF), 0xE3: (0x80, 0x80), 0xEF: (0xBC, 0xBC)}
_MAY_PART = np.isin(np.arange(256), list(_PARTING))
_WIDE = 0xE0


def _part_words(data: np.ndarray) -> None:
    """Put spaces for non-ASCII punctuation and spaces."""
    at = np.flatnonzero(_MAY_PART[data])
    for first, (low, high) in _PARTING.items():
        found = at[(data[at] == first) & (data[at + 1] >= low) & (data[at + 1] <= high)]
        if first == 0xEF:  # among the wide forms are digits and letters
            found = found[np.isin(data[found + 2], [*range(0x81, 0x90), *range(0x9A, 0xA1)])]
        for step in range(2 + (first >= _WIDE)):
            data[found + step] = 32


def _inner_parts(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, start and length of the parts inside words that are too long for one.

    Parts have 8 bytes, begin every 4 bytes and end with the word. In scripts with three
    bytes a character, which often have no spaces between words, they are two characters
    and begin at each.
    """
    words = np.flatnonzero((length > 8) | ((length > 6) & (data[first] >= _WIDE)))
    counts = length[words] - 6
    word = np.repeat(words, counts)
    step = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
    at = first[word] + step
    size = np.where(data[at] >= _WIDE, 6, 8)
    last = step + size == length[word]
    fits = (step + size <= length[word]) & ((data[at] >= _WIDE) | ((size == 8) & (last | (step % 4 == 0))))
    return word[fits], at[fits], size[fits]


def _word_heads(texts: list[str | None], inner: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text index, first 8 bytes and length of each word, for some megabytes of text at a time.

    With ``inner``, the parts inside long words follow as words of their own.
    """
    start = 0
    while start < len(texts):
        parts, size, end = [], 0, start
        while end < len(texts) and (size < _PIECE or end == start):
            parts.append((texts[end] or "").encode("utf-8", "replace").translate(_PLAIN))
            size += len(parts[-1])
            end += 1
        data = np.frombuffer(bytearray(b" ".join(parts) + b" " * 9), np.uint8)
        _part_words(data)
        edges = np.flatnonzero(np.diff(np.r_[False, data != 32, False]))
        first, length = edges[::2], edges[1::2] - edges[::2]
        owner = np.repeat(np.arange(start, end), [len(part) + 1 for part in parts])[first]
        if inner:
            word, at, size = _inner_parts(data, first, length)
            owner, first, length = np.r_[owner, owner[word]], np.r_[first, at], np.r_[length, size]
        head = np.ascontiguousarray(data[first[:, None] + np.arange(8)]).view("<u8").ravel()
        yield owner, _head(head, np.minimum(length, 8)), length
        start = end


def text_signatures(texts: list[str | None]) -> np.ndarray:
    """The least hash of any three consecutive words, which near copies mostly share.

    A text of fewer words has the hash of the whole text.
    """
    least = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
    for owner, head, _ in _word_heads(texts):
        mixed = (head ^ (head >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        three = mixed[:-2] + (mixed[1:-1] >> np.uint64(7)) * np.uint64(0xC2B2AE3D27D4EB4F) + (mixed[2:] >> np.uint64(13)) * np.uint64(0x165667B19E3779F9)
        three = (three ^ (three >> np.uint64(32))) * np.uint64(0x27D4EB2F165667C5)
        within = owner[:-2] == owner[2:]
        np.minimum.at(least, owner[:-2][within], three[within])
    for at in np.flatnonzero(least == np.iinfo(np.uint64).max):
        least[at] = xxhash.xxh3_64_intdigest((texts[at] or "").encode("utf-8", "replace"))
    return least.view(np.int64)


def document_terms(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct ``(text index, term, stem)`` of some megabytes of text at a time.

    Terms are the first 4 to 8 bytes of each word and of each part inside a long word,
    and whole words of up to 8; a stem is the first 4 bytes.
    """
    for owner, head, length in _word_heads(texts, inner=True):
        stem = _head(head, np.minimum(length, 4))
        texts_, terms, stems = [], [], []
        for size in _PREFIXES:
            some = length >= size
            texts_.append(owner[some])
            terms.append(_head(head[some], np.full(some.sum(), size)) * np.uint64(2 * size + 1))
            stems.append(stem[some])
        whole = length < 8
        texts_.append(owner[whole])
        terms.append(_head(head[whole], length[whole]) * np.uint64(3))
        stems.append(stem[whole])
        owner, term, stem = np.concatenate(texts_), np.concatenate(terms), np.concatenate(stems)
        order = np.lexsort((term, owner))
        owner, term, stem = owner[order], term[order], stem[order]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (term[1:] != term[:-1])][: len(owner)]
        yield owner[new], term[new], stem[new]


def _head(words: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The first bytes of little-endian words of eight."""
    return words & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - length.astype(np.uint64) * np.uint64(8)))


def _find(terms: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which terms are in the sorted ``known``, and where."""
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    return known[at] == terms, at


def vote_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each document is toxic, from its row of voters' votes.

    Expectation maximisation, in which the known labels outweigh what the votes say. Voters that fire together on clean documents count less when they fire,
    and voters that miss toxic documents together count less when they are silent.
    """
    p = labels.astype(float)
    for _ in range(rounds):
        belief = LABEL_TRUST * labels + (1 - LABEL_TRUST) * p
        weight = np.stack([1 - belief, belief])
        mass = weight.sum(1) + 2
        rate = (weight @ votes + [[0.05], [0.5]]) / mass[:, None]
        repeated = []
        for of, at in zip(weight, rate):
            rest = (votes - at) * np.sqrt(of)[:, None]
            spread = np.sqrt((rest**2).sum(0)) + 1e-9
            alike = rest.T @ rest / np.outer(spread, spread)
            alike[alike < MIN_CORRELATION] = 0
            repeated.append(1 + alike.sum(1) - alike.diagonal())
        fires = np.log(rate[1] / rate[0]) / repeated[0]
        silent = np.log((1 - rate[1]) / (1 - rate[0])) / repeated[1]
        odds = votes @ fires + (1 - votes) @ silent + np.log(mass[1] / mass[0])
        after = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(after - p).max() < 1e-4:
            return after
        p = after
    return p


def fit_linear(doc: np.ndarray, term: np.ndarray, target: np.ndarray, terms: int, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on presence of terms, by gradient steps."""
    weight, bias, pace, slide = np.zeros(terms), -2.0, np.zeros(terms + 1), np.zeros(terms + 1)
    frequency = np.maximum(np.bincount(term, minlength=terms), 1)
    for step in range(1, rounds + 1):
        odds = bias + np.bincount(doc, weight[term], minlength=len(target))
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        slope = np.r_[np.bincount(term, error[doc], minlength=terms) / frequency + 1e-3 * weight, error.mean()]
        slide = 0.9 * slide + 0.1 * slope
        pace = 0.99 * pace + 0.01 * slope**2
        move = 0.1 * (slide / (1 - 0.9**step)) / (np.sqrt(pace / (1 - 0.99**step)) + 1e-6)
        weight, bias = weight - move[:-1], bias - move[-1]
    return weight, bias


class ToxicityModel:
    """A linear classifier over the presence of terms."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, bias: float):
        self.terms, self.weights, self.bias = terms, weights, bias

    def score(self, texts: list[str | None]) -> np.ndarray:
        odds = np.full(len(texts), self.bias)
        for owner, term, _ in document_terms(texts) if len(self.terms) else ():
            known, at = _find(term, self.terms)
            odds += np.bincount(owner[known], self.weights[at[known]], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _labelled_sample(docs: DataFrame, labels: DataFrame, sample_docs: int) -> DataFrame:
    """``(text, toxic)`` of at most about ``sample_docs`` labelled documents.

    Near copies mostly count once; otherwise any rare word of a toxic text that is
    copied often would look like a mark of toxicity.
    """
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    labelled = max(labels.count(), 1)
    number = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    some = labels.where(number < F.lit(sample_docs / labelled))  # a bounded number of rows, so it can be sent to all tasks
    sample = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")

    @F.arrow_udf("long")
    def signature(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([text_signatures(part.to_pylist()) for part in slices(texts)]))

    sample = sample.select("text", F.col("toxic").cast("int").alias("toxic"), signature("text").alias("signature"))
    return saved(sample.groupBy("toxic", "signature").agg(F.min("text").alias("text")), "toxicity-sample")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn from the rows of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` covers.

    Without toxic examples every text gets the same low score.
    """
    sample = _labelled_sample(docs, labels, sample_docs)

    def toxic_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            for _, term, stem in document_terms(batch.column("text").to_pylist()):
                found, first, count = np.unique(term, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(stem[first].view(np.int64)), pa.array(count)], ["term", "stem", "found"])

    common = sample.where("toxic = 1").mapInArrow(toxic_terms, "term long, stem long, found long").groupBy("term").agg(F.first("stem").alias("stem"), F.sum("found").alias("toxic"))
    # So few terms are in a hundredth of all toxic texts that the driver can take them all:
    # at most a hundred times as many as an average one has.
    common = common.where(F.col("toxic") >= max(MIN_DOCS, MIN_COVER * sample.where("toxic = 1").count())).toPandas()
    terms = common["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    terms, stems, toxic = terms[order], common["stem"].to_numpy(np.int64).view(np.uint64)[order], common["toxic"].to_numpy()[order]
    if not len(terms):
        return ToxicityModel(terms, np.empty(0), -3.0)

    def other_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for batch in (part for batch in batches for part in slices(batch)):
            for _, term, _ in document_terms(batch.column("text").to_pylist()):
                known, at = _find(term, terms)
                counts += np.bincount(at[known], minlength=len(terms))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["at", "found"])

    clean = np.zeros(len(terms))
    for at, found in sample.where("toxic = 0").mapInArrow(other_documents, "at long, found long").groupBy("at").agg(F.sum("found")).collect():
        clean[at] = found
    pure = toxic >= MIN_PURITY * (toxic + clean)
    terms, stems = terms[pure], stems[pure]
    if not len(terms):
        return ToxicityModel(terms, np.empty(0), -3.0)
    lexicon = ((stems * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(LEXICONS)
    patterns = [re.compile(pattern) for pattern in PATTERNS]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            texts = batch.column("text").to_pylist()
            found: list[np.ndarray] = []
            for owner, term, _ in document_terms(texts):
                known, at = _find(term, terms)
                cuts = np.searchsorted(owner[known], np.arange(owner[0], owner[-1] + 2)) if len(owner) else []
                found += [(owner[0] + i, at[known][a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            seen = dict(found)
            signs = [sum(1 << i for i, p in enumerate(patterns) if p.search(text or "")) for text in texts]
            rows = [seen.get(i, np.empty(0, np.int64)) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(signs, pa.int32()), pa.array(rows, pa.list_(pa.int64()))], ["toxic", "signs", "terms"])

    seen = sample.mapInArrow(look, "toxic int, signs int, terms array<long>").toPandas()
    sizes = seen["terms"].map(len).to_numpy()
    doc, term = np.repeat(np.arange(len(seen)), sizes), np.concatenate([*seen["terms"], np.empty(0, np.int64)]).astype(np.int64)
    votes = np.zeros((len(seen), LEXICONS + len(PATTERNS)))
    votes[doc, lexicon[term].astype(np.int64)] = 1
    for i in range(len(PATTERNS)):
        votes[:, LEXICONS + i] = (seen["signs"].to_numpy() >> i) & 1
    target = vote_posteriors(votes, seen["toxic"].to_numpy())
    return ToxicityModel(terms, *fit_linear(doc, term, target, len(terms)))


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([model.score(part.to_pylist()) for part in slices(texts)]), pa.float64())

    return score(text)
