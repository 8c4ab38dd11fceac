"""Finding test questions and answers inside documents with one Aho-Corasick automaton.

Texts are compared word by word, without case, punctuation or spacing. Every run of
ten consecutive words of an item is a pattern; an item with fewer words is one
pattern. The automaton goes over each text once, and what it finds is mapped back
to character positions in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.storage import saved

WINDOW = 10
# Patterns of this many bytes of items take some 200 MB in a worker; further items
# get an automaton of their own.
BLOCK_BYTES = 500_000
# Items sent to the workers at once; more of them are searched in further passes.
PASS_BYTES = 64_000_000
# Byte by byte: A-Z in lower case, word characters (0-9, a-z, all non-ASCII) kept, others spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_FOUND = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: int, end: int>>>"


def item_automaton(items: list[tuple[str, str]], window: int = WINDOW) -> ahocorasick.Automaton | None:
    """The automaton of the items' word windows; each gives its word count and item ids."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = text.encode("utf-8", "replace").translate(_PLAIN).split()
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            part = words[start : start + window]
            owners.setdefault((b" %s " % b" ".join(part)).decode("latin-1"), (len(part), set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, owner in owners.items():
        automaton.add_word(pattern, owner)
    automaton.make_automaton()
    return automaton if owners else None


def _word_places(text: bytes, plain: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First character of each word in the original text, and the one after its last."""
    word = np.frombuffer(plain, np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.r_[False, word, False]))
    chars = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
    return chars[edges[::2]], chars[edges[1::2]]


def _scan(text: str | None, automaton: ahocorasick.Automaton | None, before: dict | None) -> dict:
    data = (text or "").encode("utf-8", "replace")
    plain = data.translate(_PLAIN)
    words = plain.split()
    joined = (b" %s " % b" ".join(words)).decode("latin-1")
    found = list(automaton.iter(joined)) if automaton and words else []
    before = before or {"items": [], "spans": []}
    if not found:
        return {"n_words": len(words), "n_hit": before.get("n_hit", 0), "items": before["items"], "spans": before["spans"]}
    starts, ends = _word_places(data, plain)
    hit = np.zeros(len(words) + 1, np.int32)
    for span in before["spans"]:
        hit[np.searchsorted(starts, span["start"])] += 1
        hit[np.searchsorted(ends, span["end"]) + 1] -= 1
    spaces = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(spaces, [end for end, _ in found])
    np.add.at(hit, last - [size for _, (size, _) in found], 1)
    np.add.at(hit, last, -1)
    hit = np.cumsum(hit[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    return {
        "n_words": len(words),
        "n_hit": int(hit.sum()),
        "items": sorted(set(before["items"]).union(*(ids for _, (_, ids) in found))),
        "spans": [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(edges[::2], edges[1::2])],
    }


def _scanner(items: list[tuple[str, str]], window: int, block_bytes: int):
    blocks: list[list[tuple[str, str]]] = [[]]
    room = block_bytes
    for item in items:
        if room < len(item[1]) and blocks[-1]:
            blocks.append([])
            room = block_bytes
        blocks[-1].append(item)
        room -= len(item[1])

    @F.arrow_udf(_FOUND)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = item_automaton(blocks[0], window)
        for texts, before in batches:
            found = [_scan(text.as_py(), automaton, old) for text, old in zip(texts, before.to_pylist())]
            for block in blocks[1:]:  # one automaton at a time in memory
                automaton = None
                automaton = item_automaton(block, window)
                found = [_scan(text.as_py(), automaton, old) for text, old in zip(texts, found)]
            if len(blocks) > 1:
                automaton = item_automaton(blocks[0], window)
            yield pa.array(found, before.type)

    return scan


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Add ``found`` to ``docs``: word counts, the ids of the items found, and where.

    ``items`` has ``item_id`` and ``text``. A word counts as hit if it lies in any
    occurrence of any pattern; ``spans`` are the hit stretches as character
    positions of ``text``, the end exclusive. Ids are returned as sorted strings, a
    null id as an empty one; rows sharing an id are one item. Null texts have no
    words, and an item without words is never found.
    """
    usable = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(size // pass_bytes) + 1
    found: Column = F.lit(None).cast(_FOUND)
    for number in range(passes):
        mine = usable.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        listed = sorted(tuple(row) for row in mine.collect())
        docs = docs.withColumn("found", _scanner(listed, window, block_bytes)(F.col("text"), found))
        if number < passes - 1:
            docs = saved(docs, "benchmark-pass")
        found = F.col("found")
    return docs
