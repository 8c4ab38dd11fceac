"""Removing passages that occur more than once anywhere in a corpus.

A passage repeats if the ``LENGTH`` bytes from some position on also start at
another position. Sorting all positions by their text, as a suffix array does, is
out of reach for large corpora. Instead, hashes are compared at a sample of positions
that equal passages are sure to share: of every ``LENGTH`` bytes, the place where the
hash of the next ``CORE`` bytes is least. All passages with the same such place, the
anchor, are kept together as one row, with names (hashes) of growing text around it:

1. Rows are grouped by the text at the anchor. Those alone in their group are unique.
2. Rows whose whole text equals another's are repeated with all their passages.
3. The rest goes on where about half a passage beside the anchor is shared, too.
   Their passages, few by now, are named and compared one by one.

Each round needs one shuffle of short rows; texts are shuffled for the third and to
cut out what was found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.batches import slices
from stationflow.llm.storage import saved

LENGTH = 200
CORE = 32
_PIECE = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)
_RUN = "text_hash long, text_bytes long, start long, stop long, anchor long, core long, whole long, right int, left int, known boolean"


def _core_order(data: bytes) -> np.ndarray:
    """A hash of the ``CORE`` bytes from each position on; its last bits hold the position."""
    eight = np.empty(len(data) - 7, "<u8")
    for shift in range(8):
        count = (len(eight) - shift + 7) // 8
        eight[shift::8] = np.frombuffer(data, "<u8", count=count, offset=shift)
    size = len(data) - CORE + 1
    mixed = eight[:size] * np.uint64(_FACTORS[0])
    for step, factor in enumerate(_FACTORS[1:], 1):
        mixed += eight[8 * step : 8 * step + size] * np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(_FACTORS[1])
    return (mixed & ~_PLACE) | np.arange(size, dtype=np.uint64)


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_runs(texts: list[bytes]) -> Iterator[tuple[int, int, int, int, bytes, int]]:
    """Runs of passage starts that share an anchor.

    Gives the text's index, the first start, the one after the last, the anchor, and
    the bytes of a piece of the text with where the piece begins in the text.
    """
    parts = [
        (index, at, text[at : at + _PIECE + LENGTH - 1])
        for index, text in enumerate(texts)
        for at in range(0, max(len(text) - LENGTH + 1, 0), _PIECE)
    ]
    first = 0
    while first < len(parts):
        last, size = first, 0
        while last < len(parts) and (size < _PIECE or last == first):
            size += len(parts[last][2])
            last += 1
        data = b"".join(part for _, _, part in parts[first:last])
        ends = np.cumsum([len(part) for _, _, part in parts[first:last]])
        anchor = (_least_within(_core_order(data), LENGTH - CORE + 1) & _PLACE).astype(np.int64)
        new = np.r_[True, anchor[1:] != anchor[:-1]]
        new[np.r_[0, ends[:-1]]] = True  # a text's first passage
        beyond = ends - LENGTH + 1  # no passage of a text starts here or later
        new[beyond[beyond < len(new)]] = True
        starts = np.flatnonzero(new)
        stops = np.r_[starts[1:], len(new)]
        owner = np.searchsorted(ends, starts, side="right")
        real = starts < beyond[owner]
        offsets = np.r_[0, ends[:-1]]
        for start, stop, at, own in zip(starts[real].tolist(), stops[real].tolist(), anchor[starts[real]].tolist(), owner[real].tolist()):
            index, base, part = parts[first + own]
            offset = int(offsets[own])
            yield index, base + start - offset, base + stop - offset, base + at - offset, part, base
        first = last


def _name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run, with the names of the text at and around its anchor."""
    name, half = xxhash.xxh3_64_intdigest, (LENGTH - CORE) // 2
    for batch in (part for batch in batches for part in slices(batch)):
        keys, sizes = batch.column("text_hash").to_pylist(), batch.column("text_bytes").to_pylist()
        texts = [text or b"" for text in batch.column("text").to_pylist()]
        rows = []
        for index, start, stop, anchor, part, base in anchored_runs(texts):
            a = anchor - base
            rows.append((
                index, start, stop, anchor, name(part[a : a + CORE]), name(part[start - base : stop - base + LENGTH - 1]),
                name(part[a : a + CORE + half]) >> 33 if stop > anchor - half else -1,
                name(part[a - half : a + CORE]) >> 33 if start < anchor - half else -1,
            ))
            if len(rows) == 50_000:
                yield _run_batch(rows, keys, sizes)
                rows = []
        if rows:
            yield _run_batch(rows, keys, sizes)


def _run_batch(rows: list[tuple], keys: list[int], sizes: list[int]) -> pa.RecordBatch:
    """Rows as a batch in which no two can meet in a later group for the same text.

    Of rows with equal text only the first keeps its core; all are known to repeat.
    So a text that repeats one line a thousand times doesn't crowd that line's group.
    """
    index, start, stop, anchor, core, whole, right, left = zip(*rows)
    longs = [np.array([keys[i] for i in index]), np.array([sizes[i] for i in index]), *map(np.array, (start, stop, anchor))]
    core, whole = np.array(core, np.uint64), np.array(whole, np.uint64)
    _, first, group, copies = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    known = copies[group] > 1
    later = known & (first[group] != np.arange(len(whole)))
    own = longs[0].view(np.uint64) + longs[2].view(np.uint64) * np.uint64(_FACTORS[0])
    core = np.where(later, own, core)
    columns = [pa.array(c) for c in [*longs, core.view(np.int64), whole.view(np.int64)]]
    columns += [pa.array(c, pa.int32()) for c in (right, left)] + [pa.array(known)]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _RUN.split(", ")])


def _compared_runs(texts: DataFrame) -> DataFrame:
    """Runs that are repeated whole, or of which some passages may be.

    Rows of one core are in one partition; they are one for each passage-sized
    stretch of text, so even text that every document shares is a small part of all.
    """
    runs = texts.mapInArrow(_name_runs, _RUN).repartition("core")
    by_text = Window.partitionBy("core").orderBy("whole")
    before, after = F.lag("whole").over(by_text), F.lead("whole").over(by_text)
    same = lambda other: F.coalesce(other == F.col("whole"), F.lit(False))
    runs = runs.withColumn("repeated", F.col("known") | same(before) | same(after)).withColumn("first", ~same(before))
    for side in ("right", "left"):
        shared = Window.partitionBy("core", side)
        differ = F.min("whole").over(shared) != F.max("whole").over(shared)
        # one row stands for all with the same text
        runs = runs.withColumn(f"open_{side}", F.col("first") & (F.col(side) >= 0) & differ)
    runs = runs.where("repeated or open_right or open_left")
    return runs.select("text_hash", "text_bytes", "start", "stop", "anchor", "repeated", "open_right", "open_left")


def _name_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The names of all passages in short stretches of text."""
    for batch in (part for batch in batches for part in slices(batch) if len(part)):
        stretches = batch.column("stretch").to_pylist()
        counts = np.array([len(stretch) - LENGTH + 1 for stretch in stretches])
        names = b"".join(xxhash.xxh3_128_digest(s[i : i + LENGTH]) for s, n in zip(stretches, counts.tolist()) for i in range(n))
        both = np.frombuffer(names, "<i8").reshape(-1, 2)
        steps = np.arange(len(both)) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = [np.repeat(batch.column(c).to_numpy(), counts) for c in ("text_hash", "text_bytes", "start")]
        columns = [keys[0], keys[1], keys[2] + steps, both[:, 0], both[:, 1]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text_hash", "text_bytes", "start", "name", "more"])


def _repeated_passages(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Starts of the repeated passages within runs that differ as a whole."""
    half = (LENGTH - CORE) // 2
    middle = F.col("anchor") - half
    start = F.when(F.col("open_left"), F.col("start")).otherwise(F.greatest("start", middle))
    stop = F.when(F.col("open_right"), F.col("stop")).otherwise(F.least("stop", middle))
    key = ["text_hash", "text_bytes"]
    runs = runs.where("open_right or open_left").select(*key, start.alias("start"), stop.alias("stop"))
    stretch = F.substring("text", F.col("start").cast("int") + 1, (F.col("stop") - F.col("start")).cast("int") + LENGTH - 1)
    named = (
        texts.dropDuplicates(key)
        .join(runs, key)
        .select(*key, "start", stretch.alias("stretch"))
        .mapInArrow(_name_passages, "text_hash long, text_bytes long, start long, name long, more long")
    )
    copies = F.count("*").over(Window.partitionBy("name", "more"))
    return named.withColumn("copies", copies).where("copies > 1").select(*key, "start", (F.col("start") + 1).alias("stop"))


def _cut(texts: pa.Array, spans: pa.Array, as_text: bool) -> pa.Array:
    """Cut the passages that start in the given spans out of each text."""
    starts, stops = (spans.values.field(name).to_numpy() for name in ("start", "stop"))
    offsets = spans.offsets.to_numpy()
    kept, removed, stretches = [], [], []
    for text, low, high in zip(texts, offsets, offsets[1:]):
        text = text.as_py() or b""
        order = np.argsort(starts[low:high])
        start, end = starts[low:high][order], np.maximum.accumulate(stops[low:high][order] + LENGTH - 1)
        apart = np.flatnonzero(start[1:] > end[:-1])
        # what lies between the removed stretches, before the first and after the last
        left = np.r_[0, end[apart], end[-1:]].tolist()
        right = np.r_[start[:1], start[apart + 1], len(text)].tolist()
        rest = b"".join(text[i:j] for i, j in zip(left, right))
        kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
        removed.append(len(text) - len(rest))
        stretches.append(len(right) - 1)
    columns = [pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, pa.int64()), pa.array(stretches, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["kept", "n_removed", "n_spans"])


def cut_repeated_passages(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Add ``cut`` to ``docs``: ``kept``, what is left of ``text``, and ``n_removed`` bytes in ``n_spans`` stretches.

    ``kept`` has the bytes in UTF-8 or, with ``as_text``, a text without characters of
    which only a part is left.

    Every byte of a passage that also starts elsewhere, in the same or another
    document, is removed wherever it occurs, so exact copies vanish entirely if they
    are long enough. Null and short texts lose nothing. Other columns stay; names
    that begin with an underscore are reserved.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = {"text_hash": F.xxhash64(data), "text_bytes": F.octet_length(data).cast("long")}
    texts = docs.select(*(column.alias(name) for name, column in key.items()), data.alias("text"))
    runs = saved(_compared_runs(texts), "passage-runs")
    passages = saved(_repeated_passages(texts, runs), "passages")
    spans = runs.where("repeated").select("text_hash", "text_bytes", "start", "stop").union(passages)
    spans = spans.groupBy(F.col("text_hash").alias("_span_hash"), F.col("text_bytes").alias("_span_bytes")).agg(F.collect_set(F.struct("start", "stop")).alias("_spans"))
    same = (key["text_hash"] == F.col("_span_hash")) & (key["text_bytes"] == F.col("_span_bytes"))
    none = F.array().cast("array<struct<start: long, stop: long>>")

    @F.arrow_udf(f"struct<kept: {'string' if as_text else 'binary'}, n_removed: long, n_spans: long>")
    def cut(whole: pa.Array, found: pa.Array) -> pa.Array:
        return _cut(whole, found, as_text)

    joined = docs.join(spans, same, "left").withColumn("cut", cut(data, F.coalesce("_spans", none)))
    return joined.drop("_span_hash", "_span_bytes", "_spans")
