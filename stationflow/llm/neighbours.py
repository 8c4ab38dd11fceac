"""Nearest vectors by inner product: block products of int8 codes, then exact scores.

Vectors are packed into blocks of some thousand rows. Each block of queries meets each
block of candidates as one matrix product of 8-bit codes, which gives every inner
product within a known error. Only pairs that can still be among a query's nearest are
then computed from the original vectors in double precision. Each task keeps one heap
per query over all the blocks it sees, so the bar rises from block to block; the heaps
of all tasks are merged at the end.

Queries are a part of the table, so the work grows with both; Spark copies the query
blocks to all tasks only if they are small enough, and pairs the blocks of both sides
task by task otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationflow.llm.storage import saved

QUERY_ROWS = 2048
CANDIDATE_ROWS = 8192
# Sums of this many products of two codes are exact in single precision.
_EXACT_TERMS = (1 << 24) // 127**2
_BLOCK = "size int, ids binary, vectors binary"
_QUERIES_AT_ONCE = 256
# A task lets go of its heaps when it has met this many blocks of queries.
_OPEN_BLOCKS = 32


def _usable(vectors: pa.ListArray) -> np.ndarray:
    """Which vectors are neither null nor zero and hold finite numbers only."""
    fine = np.zeros(len(vectors), bool)
    for at, vector in enumerate(vectors):
        if vector.is_valid and not vector.values.null_count:
            values = vector.values.to_numpy()
            fine[at] = np.isfinite(values).all() and values.any()
    return fine


def vector_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack ``vectors(id, vector)`` into blocks of at most ``rows`` vectors of one length.

    Vectors that are null or zero, or hold a null, infinite or NaN component, are left
    out, as are those without an id.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, values = zip(*waiting.pop(size))
            columns = [[size], [np.array(ids, "<i8").tobytes()], [np.stack(values).tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["size", "ids", "vectors"])

        for batch in batches:
            ids, found = batch.columns
            for at in np.flatnonzero(_usable(found) & ids.is_valid().to_numpy(zero_copy_only=False)):
                values = found[at].values.to_numpy().astype("<f8")
                held = waiting.setdefault(len(values), [])
                held.append((ids[at].as_py(), values))
                if len(held) == rows:
                    yield block(len(values))
        for size in list(waiting):
            yield block(size)

    return vectors.mapInArrow(pack, _BLOCK)


class _Codes:
    """Vectors as int8 codes with a scale each, and a bound on what the codes leave out."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.scale = np.abs(vectors).max(1) / 127
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        self.norm = np.linalg.norm(vectors, axis=1)
        self.error = np.linalg.norm(vectors - self.codes * self.scale[:, None], axis=1)

    def products(self, other: _Codes) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of all pairs by their codes, and how far each may be off."""
        total = np.zeros((len(self.codes), len(other.codes)), np.float32 if self.codes.shape[1] <= _EXACT_TERMS else float)
        for at in range(0, self.codes.shape[1], _EXACT_TERMS):
            part = slice(at, at + _EXACT_TERMS)
            total += self.codes[:, part].astype(np.float32) @ other.codes[:, part].astype(np.float32).T
        near = total * self.scale[:, None] * other.scale
        # |ab - a'b'| <= |a - a'| |b| + |a'| |b - b'|, with some room for rounding
        slack = self.error[:, None] * other.norm + (self.norm + self.error)[:, None] * other.error
        return near, slack + 1e-9 * self.norm[:, None] * other.norm


def _search(heaps: list[list], query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
    """Update each query's heap with its ``k`` nearest among the candidates of one block."""
    others, last = _Codes(vectors), max(len(ids) - k - 1, 0)
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        rows = slice(start, start + _QUERIES_AT_ONCE)
        near, slack = _Codes(queries[rows]).products(others)
        bar = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps[rows]])
        if last:  # one of the k + 1 surest candidates may be the query itself
            bar = np.maximum(bar, np.partition(near - slack, last, axis=1)[:, last])
        for row, (query, heap, chance) in enumerate(zip(queries[rows], heaps[rows], near + slack)):
            left = np.flatnonzero((chance >= bar[row]) & (ids != query_ids[start + row]))
            scores = np.einsum("ij,j->i", vectors[left], query)
            best = np.lexsort((ids[left], -scores))[:k]
            for item in zip(scores[best].tolist(), (-ids[left[best]]).tolist()):
                if len(heap) < k:
                    heappush(heap, item)
                elif item > heap[0]:
                    heapreplace(heap, item)
                else:
                    break


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors(id, vector)`` with the largest inner product for each of ``queries(id, vector)``.

    Returns ``query_id, rank, vec_id, score``, ranks from 1, ties by the smaller id. A
    query isn't its own neighbour: rows with its id are passed over. Every other vector
    of its length is a candidate, and all are returned if there are fewer than ``k``. A
    query in several rows is asked once, with the least of its vectors; a candidate in
    several rows is found as often. Vectors that ``vector_blocks`` leaves out take no
    part; an empty table gives no rows.
    """
    candidates = saved(vector_blocks(vectors, CANDIDATE_ROWS), "vector-blocks")
    asked = saved(vector_blocks(queries.groupBy("id").agg(F.min("vector").alias("vector")), QUERY_ROWS), "query-blocks")
    asked = asked.select(F.xxhash64("ids", "vectors").alias("block"), "size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    # Lengths are compared in the tasks: as a join key, one length would hold all blocks.
    tiles = candidates.withColumnRenamed("size", "length").crossJoin(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, tuple[np.ndarray, list[list]]] = {}

        def found() -> pa.RecordBatch:
            rows = [(q, -v, s) for ids, lists in heaps.values() for q, heap in zip(ids.tolist(), lists) for s, v in heap]
            heaps.clear()
            columns = list(zip(*rows)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["size"] != row["length"]:
                    continue
                ids, query_ids = (np.frombuffer(row[name], "<i8") for name in ("ids", "query_ids"))
                if row["block"] not in heaps:
                    if len(heaps) == _OPEN_BLOCKS:
                        yield found()
                    heaps[row["block"]] = query_ids, [[] for _ in query_ids]
                matrices = (np.frombuffer(row[name], "<f8").reshape(-1, row["size"]) for name in ("queries", "vectors"))
                _search(heaps[row["block"]][1], query_ids, next(matrices), ids, next(matrices), k)
        yield found()

    ranked = tiles.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
