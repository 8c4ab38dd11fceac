"""Document fingerprints by I-Match with randomised lexicons.

Only terms within a band of inverse document frequency describe a document: very
common ones say nothing, very rare ones are often misspelt. Each part of a
fingerprint is a hash of the document's distinct terms, sorted, in one random subset of
that lexicon. A change of the text leaves the parts equal whose subset it doesn't touch.
The subsets overlap, and those of each level are half as large as those before, so that
texts of any length have a level whose parts tell of a term or two each. A last part
hashes all words, so that only texts of the same words have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import saved, small

MIN_SHARE = 0.0005
MAX_SHARE = 0.1
LEVELS = 11
PER_LEVEL = 16
# A term's level is the number of ones that its draw starts with: subsets of level 1 hold a
# quarter of the lexicon, those of level 2 an eighth, and so on; level 0 is in none.
_LEVEL_OF = np.array([min(12 - (4095 - draw).bit_length(), LEVELS) for draw in range(4096)], np.uint8)
# One odd number for each subset of a level.
_DRAWS = np.random.default_rng(8).integers(0, 1 << 63, PER_LEVEL, np.uint64) * np.uint64(2) + np.uint64(1)
_PARTS = LEVELS * PER_LEVEL
# Terms counted, and terms and texts fingerprinted, at a time.
_COUNTED_TERMS = 1_000_000
_CHUNK_TERMS, _CHUNK_TEXTS = 30_000, 300
# Byte by byte: A-Z in lower case, 0-9, a-z and all non-ASCII kept, others spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def text_terms(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct words."""
    words = set((text or "").encode("utf-8", "replace").translate(_PLAIN).split())
    return np.sort(np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64))


def frequency_band(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> np.ndarray:
    """Sorted hashes of the words that between ``min_share`` and ``max_share`` of all distinct texts hold.

    Frequencies cover every document, but all copies of a text together count as one:
    else the words of a text with many copies would seem common and leave the band. At
    most ``1 / min_share`` times the words of an average text can qualify, however large
    the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, shares, size = [], [], 0
        for batch in batches:
            for text, copies in zip(batch.column(0), batch.column(1).to_pylist()):
                found.append(text_terms(text.as_py()))
                shares.append(1 / (copies or 1))
                size += len(found[-1])
                if size > _COUNTED_TERMS:
                    yield _counts(found, shares)
                    found, shares, size = [], [], 0
        if found:
            yield _counts(found, shares)

    texts = docs.select("text", F.xxhash64("text").alias("digest"))
    repeated = saved(texts.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated-texts")
    total = docs.count() - (repeated.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    texts = texts.join(small(repeated, 1_000_000), "digest", "left").select("text", "copies")
    # the shares of a text's copies add up to one but for rounding
    counts = texts.mapInArrow(count, "term long, texts double").groupBy("term").agg(F.round(F.sum("texts")).alias("texts"))
    band = saved(counts.where(F.col("texts").between(min_share * total, max_share * total)).select("term"), "frequency-band").toPandas()
    return np.sort(band["term"].to_numpy(np.int64).view(np.uint64))


def _counts(found: list[np.ndarray], shares: list[float]) -> pa.RecordBatch:
    terms, at = np.unique(np.concatenate(found), return_inverse=True)
    texts = np.bincount(at, np.repeat(shares, [len(t) for t in found]), len(terms))
    return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(texts)], ["term", "texts"])


def _subsets(terms: np.ndarray) -> np.ndarray:
    """For each term and draw the number of the subset that holds the term, ``_PARTS`` if none does."""
    drawn = (terms ^ (terms >> np.uint64(29)))[:, None] * _DRAWS
    drawn = (drawn ^ (drawn >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    level = _LEVEL_OF[drawn >> np.uint64(52)].astype(np.int16)
    return np.where(level > 0, (level - 1) * PER_LEVEL + np.arange(PER_LEVEL), _PARTS).astype(np.uint8)


def _fingerprints(found: list[np.ndarray], lexicon: pd.Index, subsets: np.ndarray) -> list[str]:
    """Fingerprints of texts by their sorted terms; all their parts are sorted together."""
    if lexicon.empty:
        lexicon = pd.Index(np.unique(np.concatenate(found)))
        subsets = _subsets(lexicon.to_numpy())
    terms, text = np.concatenate(found), np.repeat(np.arange(len(found), dtype=np.uint16), [len(t) for t in found])
    at = lexicon.get_indexer(terms)
    known = at >= 0
    part = subsets[at[known]]
    held = part < _PARTS
    part = (text[known, None] * np.uint16(_PARTS) + part)[held]
    data = terms[known][np.flatnonzero(held)[np.argsort(part, kind="stable")] // PER_LEVEL].tobytes()
    sizes = np.bincount(part, minlength=len(found) * _PARTS)
    filled = np.flatnonzero(sizes)
    ends = np.cumsum(8 * sizes[filled]).tolist()
    digests = b"".join(map(xxhash.xxh3_64_digest, map(data.__getitem__, map(slice, [0, *ends], ends))))
    parts = np.zeros(len(found) * _PARTS, ">u2")
    parts[filled] = np.frombuffer(digests, ">u2")[3::4] | 1
    return [(row.tobytes() + xxhash.xxh3_64_digest(t.tobytes())).hex() for row, t in zip(parts.reshape(-1, _PARTS), found)]


def fingerprint_texts(texts: Iterable[str | None], lexicon: pd.Index, subsets: np.ndarray) -> Iterator[str]:
    """``fingerprint_text`` of many texts, by a lexicon and the subsets of its terms."""
    found, size = [], 0
    for text in texts:
        found.append(text_terms(text))
        size += len(found[-1])
        if size > _CHUNK_TERMS or len(found) == _CHUNK_TEXTS:
            yield from _fingerprints(found, lexicon, subsets)
            found, size = [], 0
    if found:
        yield from _fingerprints(found, lexicon, subsets)


def fingerprint_text(text: str | None, lexicon: np.ndarray) -> str:
    """Four hexadecimal digits for each subset, zeros where the text has no term of it, and 16 for all words.

    An empty lexicon stands for that of all words.
    """
    return next(fingerprint_texts([text], pd.Index(lexicon), _subsets(lexicon)))


def fingerprint(text: str | Column, lexicon: np.ndarray) -> Column:
    """``fingerprint_text`` of a text column; null counts as empty."""
    terms, subsets = pd.Index(lexicon), _subsets(lexicon)

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprint_texts((text.as_py() for text in texts), terms, subsets), pa.string())

    return fingerprints(text)


def likeness(left: str | Column, right: str | Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1.

    The share of equal parts among those that either has, on the levels where some
    part is empty: there they stand for a few terms each.
    It is 1 for equal fingerprints alone.
    """

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        whole = [np.frombuffer(bytes.fromhex("".join(c.to_pylist())), ">u2").reshape(len(c), -1) for c in (a, b)]
        x, y = (parts[:, :_PARTS].reshape(-1, LEVELS, PER_LEVEL) for parts in whole)
        either = (x | y) > 0
        sparse = either.sum(2) < PER_LEVEL
        sparse[:, -1] = True
        told = either & sparse[:, :, None]
        share = ((x == y) & told).sum((1, 2)) / np.maximum(told.sum((1, 2)), 1)
        return pa.array(np.where((whole[0] == whole[1]).all(1), 1.0, share))

    return compare(left, right)
