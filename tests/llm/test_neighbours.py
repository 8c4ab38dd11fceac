"""Nearest vectors against a direct computation. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stationflow.llm import neighbours

SCHEMA = "id long, vector array<double>"


def _expected(rows, asked, k):
    usable = [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    found = []
    for query, vector in dict(sorted((i, v) for i, v in usable if i in asked)[::-1]).items():
        scores = [(-sum(a * b for a, b in zip(vector, v)), i) for i, v in usable if i != query and len(v) == len(vector)]
        found += [(query, rank, i, round(-s, 6)) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Whole numbers, so that scores are exact, with copies, ties, repeated ids and unusable vectors."""
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 10, (300, 12)).astype(float).tolist()
    copies = [vectors[0]] * 80 + [[2 * x for x in vectors[1]]] * 3
    odd = [None, [], [0.0] * 12, [1.0, None] * 6, [math.nan] * 12, [math.inf] * 12, [1.0, 2.0], [3.0, 4.0], [1e-300] * 12, [1e6] * 12]
    return [*enumerate(vectors + copies + odd), (7, vectors[8]), (7, vectors[7]), (None, vectors[3])]


@pytest.mark.parametrize("blocks", [(2048, 8192), (3, 25)])
def test_nearest_vectors_match_brute_force(spark, rows, blocks, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_ROWS", blocks[0])
    monkeypatch.setattr(neighbours, "CANDIDATE_ROWS", blocks[1])
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = neighbours.nearest_vectors(table, table.where("id % 10 in (0, 7, 9)"), k=6).collect()
    got = sorted((r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in found)
    expected = _expected(rows, {i for i, _ in rows if i is not None and i % 10 in (0, 7, 9)}, 6)
    assert got == expected


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, None)], SCHEMA)
    assert [tuple(r) for r in neighbours.nearest_vectors(table, table.where("id = 1")).collect()] == [(1, 1, 2, 2.0)]
    assert neighbours.nearest_vectors(table.limit(0), table).collect() == []
