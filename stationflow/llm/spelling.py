"""Spelling variants: words of a corpus that differ in one letter, grouped under the usual form.

The frequent words form a trie, kept as a table of edges. Words walk through it level by
level, as states (word, letters read, node): each level joins the open states with the
edges of that depth. A state has strayed from its word by one inserted or replaced
letter and must follow it exactly from then on; where both word and path end, they are
neighbours. A state goes on only if the node has an edge for its next letter.

Near the root every letter has an edge, so straying there would flood the frontier. Each
word is therefore also in the trie backwards, and strays only in the second half of its
walk: an edit in the first half is found by the walk from the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import slices
from stationflow.llm.storage import saved, small

# Latin letters up to U+00FF, A-Z in lower case, as single bytes; anything else parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
_PIECE = 1 << 20
_HELD_WORDS = 200_000
# Longer words are compared by the digests of their two parts instead of letter by letter.
LONG = 24
_BROADCAST_EDGES = 100_000
_END = "."

Respell = Callable[[int, str], str]


def _pieces(text: str) -> Iterator[str]:
    """A text in parts of about a million characters, cut between words."""
    letters, at = text.encode("latin-1", "replace").translate(_LETTERS).decode("latin-1"), 0
    while at < len(letters):
        end = letters.find(" ", at + _PIECE)
        end = len(letters) if end < 0 else end
        yield letters[at:end]
        at = end


def count_words(docs: DataFrame, respell: Respell | None = None) -> DataFrame:
    """How often each word occurs in the texts of ``docs(doc_id, text)``, as ``word, n``.

    A word is an unbroken run of Latin letters up to U+00FF; only A-Z are made lower
    case. ``respell`` may give the spelling under which a document's word counts, for
    example to fold accents. Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def found() -> pa.RecordBatch:
            columns = [pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())]
            total.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for part in slices(batch, 50):
                for doc_id, text in zip(*(column.to_pylist() for column in part.columns)):
                    for piece in _pieces(text or ""):
                        words = piece.split()
                        if respell is None:
                            total.update(words)
                            continue
                        for word, n in Counter(words).items():
                            total[respell(doc_id, word)] += n
                if len(total) > _HELD_WORDS:
                    yield found()
        yield found()

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letter(word: str, at: int | str) -> Column:
    """The letter after the first ``at``; empty at the word's end."""
    return F.expr(f"substring({word}, {at} + 1, 1)")


def _edges(words: DataFrame) -> DataFrame:
    """The trie of ``words(word)``: each node with its depth and the letters that may follow, an end included."""
    steps = words.select("word", F.explode(F.expr("sequence(1, length(word))")).alias("depth"))
    follow = _letter("word", "depth")
    nodes = steps.select("depth", F.expr("left(word, depth)").alias("node"), F.when(follow == "", _END).otherwise(follow).alias("follow"))
    return nodes.groupBy("depth", "node").agg(F.array_join(F.collect_set("follow"), "").alias("follow")).sortWithinPartitions("depth")


def _goes_on(at: int | str) -> Column:
    """Whether the node reached lets a word go on after its first ``at`` letters, or end there."""
    following = _letter("word", at)
    return F.contains("follow", F.when(following == "", _END).otherwise(following))


def _walk(words: DataFrame) -> Iterator[DataFrame]:
    """Pairs ``(word, other)`` one edit apart, by the level of the trie where they end.

    ``words`` begin with a mark of their direction, which no edit touches.
    """
    edges = saved(_edges(words), "trie")
    sizes = {row["depth"]: row["count"] for row in edges.groupBy("depth").count().collect()}
    states = None
    for depth in range(1, max(sizes, default=0) + 1):
        nodes = edges.where(F.col("depth") == depth + 1).drop("depth")
        if sizes.get(depth + 1, 0) <= _BROADCAST_EDGES:
            nodes = F.broadcast(nodes)
        here = words.where(F.expr(f"length(word) between {depth} and {2 * depth}"))
        taken, wanted = F.expr("right(node, 1)"), _letter("word", depth)
        strayed = here.join(nodes, F.expr(f"left(word, {depth}) = left(node, {depth})")).where(taken != wanted)
        # Of two words that differ in one letter, the one with the smaller letter finds the other.
        replaced = strayed.where((wanted != "") & (taken > wanted) & _goes_on(depth + 1)).select("word", F.lit(depth + 1).alias("at"), "node")
        inserted = strayed.where(_goes_on(depth)).select("word", F.lit(depth).alias("at"), "node")
        after = replaced.union(inserted)
        if states is not None:
            moved = states.where("at < length(word)").select("word", (F.col("at") + 1).alias("at"), F.concat("node", _letter("word", "at")).alias("node"))
            after = after.union(moved.join(nodes, "node").where(_goes_on("at")).select("word", "at", "node"))
        states = saved(after, "frontier")
        yield states.where("at = length(word)").select("word", F.col("node").alias("other"))


def _halves(word: str) -> list[tuple[bytes, bool]]:
    """Digests of what stands before and after each letter (True) and each gap between letters (False)."""
    before, after = [xxhash.xxh128_digest(b"")], [xxhash.xxh128_digest(b"")]
    for letters, digests in ((word, before), (word[::-1], after)):
        state = xxhash.xxh128()
        for letter in letters:
            state.update(letter.encode("latin-1"))
            digests.append(state.digest())
    size = len(word)
    holes = [(before[at] + after[size - at - 1], True) for at in range(size)]
    return holes + [(before[at] + after[size - at], False) for at in range(size + 1)]


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs of long words one edit apart. Words with equal halves differ in one letter, so there are few."""

    halves = F.udf(_halves, "array<struct<halves: binary, hole: boolean>>")
    parts = words.select("word", F.xxhash64("word").alias("id"), F.explode(halves("word")).alias("part"))
    a, b = (saved(parts.select("id", "part.*"), "long-words").alias(name) for name in "ab")
    alike = F.expr("a.halves = b.halves and b.hole and (a.id < b.id or not a.hole)")
    pairs = a.join(b, alike).select(F.col("a.id").alias("id"), F.col("b.id").alias("other_id")).distinct()
    named = words.select(F.xxhash64("word").alias("id"), "word")
    return pairs.join(named, "id").join(named.select(F.col("id").alias("other_id"), F.col("word").alias("other")), "other_id").select("word", "other")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word, near`` of ``words(word)``, both ways round, that differ by one
    inserted, deleted or replaced letter."""
    short = words.where(F.length("word") <= LONG)
    both = short.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("word"))
    found = _long_pairs(words.where(F.length("word") >= LONG))
    for pairs in _walk(saved(both, "trie-words")):
        plain = [F.when(F.col(c).startswith(">"), F.expr(f"substring({c}, 2)")).otherwise(F.reverse(F.expr(f"substring({c}, 2)"))) for c in ("word", "other")]
        found = found.union(pairs.select(*plain))
    # An edit in the middle, or within a run of one letter, is found from both ends.
    return found.union(found.select("other", "word")).toDF("word", "near").distinct()


def _roots(links: DataFrame) -> DataFrame:
    """``word, root`` from ``links(word, form)``: the end of each chain of forms, in rounds that double the steps taken."""
    roots = saved(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = small(roots.select(F.col("word").alias("root"), F.col("root").alias("next")))
        after = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if after.where("moved").isEmpty():
            return after.drop("moved")
        roots = after.drop("moved")


def spelling_variants(counts: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of each word of ``counts(word, n)`` with enough letters and occurrences.

    ``form`` is the most frequent of the words one edit away (ties: the first in code point
    order) if it is at least ``ratio`` times as frequent as the word, else null; ``form_n``
    is its count and ``n_near`` the number of words one edit away. ``root`` follows forms
    to the last one and is the word itself if it has none. An empty table gives no rows.
    """
    words = saved(counts.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n"), "words")
    pairs = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    usual = -F.col("best.col1") >= ratio * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.col1")).alias("form_n"),
    )
    formed = saved(formed, "forms")
    named = formed.join(small(_roots(formed.where("form is not null").select("word", "form"))), "word", "left")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
