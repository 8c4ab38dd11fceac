"""Token counts that follow edits without encoding whole texts again.

A text is split into leaves of some hundred characters at places where the tokenizer
always starts a new word piece. A segment tree over the leaves keeps characters and
tokens of every subtree. An edit encodes only the leaves it touches, widened until
they again begin and end at such places, and updates the sums above them. What has
grown to more than a few leaves is split again.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF_CHARS = 256
# How the byte-level vocabularies split text before encoding it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TREE = "struct<chars: array<int>, tokens: array<int>>"
_EDITED = "struct<n_tokens: long, edited_tokens: long, encoded_chars: long, tree: struct<chars: array<int>, tokens: array<int>>>"


def load_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """A byte-level encoding from the contents of a rank file."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def splits_at(text: str, at: int) -> bool:
    """Whether a word piece starts at ``at`` whatever stands further away: one space between words."""
    return at <= 0 or at >= len(text) or (text[at] == " " and not text[at - 1].isspace() and at + 1 < len(text) and not text[at + 1].isspace())


def split_leaves(text: str) -> list[str]:
    """The text in leaves of at least ``LEAF_CHARS`` characters."""
    leaves, start = [], 0
    while start < len(text):
        end = start + LEAF_CHARS
        while not splits_at(text, end):
            after = text.find(" ", end + 1)
            end = after if after >= 0 else len(text)
        leaves.append(text[start:end])
        start = end
    return leaves


class CountTree:
    """Sums of characters and tokens; node ``i`` has the children ``2 i`` and ``2 i + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, leaves: list[str], encode: Callable[[list[str]], list[int]]) -> CountTree:
        tree = cls([], [])
        tree._build(list(map(len, leaves)), encode(leaves))
        return tree

    def _build(self, chars: list[int], tokens: list[int]) -> None:
        size = 1 << max(len(chars) - 1, 0).bit_length()
        spare = [0] * (size - len(chars))
        self.chars, self.tokens = [0] * size + chars + spare, [0] * size + tokens + spare
        for node in range(size - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def leaf_at(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start, size = 1, 0, len(self.chars) // 2
        at = min(at, max(self.chars[1] - 1, 0))
        while node < size:
            node *= 2
            if at - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def set(self, node: int, chars: int, tokens: int) -> None:
        self.chars[node], self.tokens[node] = chars, tokens
        while node > 1:
            node //= 2
            self._add_up(node)

    def edit(self, text: str, start: int, removed: int, inserted: str, encode: Callable[[list[str]], list[int]]) -> tuple[str, int]:
        """Replace ``removed`` characters from ``start`` on; return the new text and the characters encoded."""
        start = min(max(start, 0), len(text))
        removed = min(max(removed, 0), len(text) - start)
        after = text[:start] + inserted + text[start + removed :]
        first, low = self.leaf_at(max(start - 1, 0))
        last, last_low = self.leaf_at(start + removed)
        high, grown = last_low + self.chars[last], len(after) - len(text)
        while not splits_at(after, low):
            first, low = self.leaf_at(low - 1)
        while not splits_at(after, high + grown):
            last, last_low = self.leaf_at(high)
            high = last_low + self.chars[last]
        part = after[low : high + grown]
        pieces = [part] if len(part) <= 4 * LEAF_CHARS else split_leaves(part)
        chars, tokens = list(map(len, pieces)), encode(pieces) if part else [0]
        if len(pieces) > last - first + 1:
            # more leaves than there is room for; no other leaf is encoded again
            leaves = [node for node in range(len(self.chars) // 2, len(self.chars)) if self.chars[node]]
            left, right = ([node for node in leaves if node < first], [node for node in leaves if node > last])
            self._build(*([sums[n] for n in left] + new + [sums[n] for n in right] for sums, new in ((self.chars, chars), (self.tokens, tokens))))
            return after, len(part)
        for node in range(first, last + 1):
            new = (chars[node - first], tokens[node - first]) if node - first < len(pieces) else (0, 0)
            if new != (self.chars[node], self.tokens[node]):
                self.set(node, *new)
        return after, len(part)


def _encoder(vocabulary: bytes) -> Callable[[list[str]], list[int]]:
    encoding = load_encoding(vocabulary)
    return lambda texts: [len(encoding.encode_ordinary(text)) for text in texts]


def add_token_trees(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``tree``, the counts of ``text`` by leaf and subtree. Null counts as empty."""

    @F.arrow_udf(_TREE)
    def trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _encoder(vocabulary)
        for texts in batches:
            found = [CountTree.of(split_leaves(text.as_py() or ""), encode) for text in texts]
            columns = [pa.array([getattr(tree, name) for tree in found], pa.list_(pa.int32())) for name in ("chars", "tokens")]
            yield pa.StructArray.from_arrays(columns, ["chars", "tokens"])

    return docs.withColumn("tree", trees("text"))


def count_edited_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Apply ``edits`` to documents with their trees; add ``counted``.

    ``edits`` is an array of ``(start, removed, inserted)``, each in characters of the
    text that the ones before it left; null means none. ``counted`` has the tokens
    before and after, how many characters had to be encoded, and the new tree.
    """

    @F.arrow_udf(_EDITED)
    def count(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        encode = _encoder(vocabulary)
        for texts, trees, edits in batches:
            rows = []
            for text, tree, changes in zip(texts, trees, edits):
                text, tree, encoded = text.as_py() or "", CountTree(**tree.as_py()), 0
                before = tree.tokens[1]
                for change in changes.as_py() or ():
                    text, size = tree.edit(text, change["start"], change["removed"], change["inserted"] or "", encode)
                    encoded += size
                rows.append({"n_tokens": before, "edited_tokens": tree.tokens[1], "encoded_chars": encoded, "tree": {"chars": tree.chars, "tokens": tree.tokens}})
            inner = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
            yield pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("edited_tokens", pa.int64()), ("encoded_chars", pa.int64()), ("tree", inner)]))

    return docs.withColumn("counted", count("text", "tree", "edits"))
