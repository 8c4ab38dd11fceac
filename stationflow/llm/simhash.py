"""Near-duplicate documents by SimHash, with pigeonring filtering of candidates.

A fingerprint of 64 bits is read as a ring of eight bytes. If two fingerprints
differ in at most three bits, then from some byte on the differences summed over
1, 2, ... 8 consecutive bytes stay within that share of three (0, 0, 1, 1, 1, 2, 2,
3). So the first two bytes of such a chain are equal, and at most one of the next
three differs. Fingerprints are therefore grouped by four equal bytes in each of
the 24 ways this allows; within a group only pairs whose chain keeps to its budget
go on to the full comparison. Equal fingerprints are merged before any of this, and
a group gives a spanning set of links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.components import connected_components, spanning_stars
from stationflow.llm.storage import saved

SEED = 42
RING = 8
# Lower-cases A-Z and turns ASCII white space into spaces, byte by byte.
_PLAIN = bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_PIECE = 1 << 16
_MAX_PENDING = 1 << 20


def shingle_fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    A bit is set if it is set in over half of the shingles' hashes, repeats
    counted. A text of fewer words is one shingle; one without words gives 0.
    """
    words = [w for w in (text or "").encode("utf-8", "replace").translate(_PLAIN).split(b" ") if w]
    count = max(len(words) - shingle + 1, 1) if words else 0
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _PIECE):
        part = words[start : min(start + _PIECE, count) + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def simhash(text: str | Column, shingle: int = 3) -> Column:
    """``shingle_fingerprint`` of a text column."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return fingerprints(text)


def _chain_masks() -> list[tuple[int, int]]:
    """(first byte of the chain, mask of the four bytes that must be equal) for each way."""
    return [
        (start, sum(0xFF << 8 * ((start + step) % RING) for step in range(5) if step != differing))
        for start in range(RING)
        for differing in (2, 3, 4)
    ]


def _linked(a: np.ndarray, b: np.ndarray, way: np.ndarray, distance: int) -> np.ndarray:
    """Whether the chain from each pair's start keeps to its budget all round the ring."""
    differing = a ^ b
    start = np.array([start for start, _ in _chain_masks()], np.uint64)[way]
    fine, total = np.ones(len(a), bool), np.zeros(len(a), np.int64)
    for step in range(RING):
        at = (start + np.uint64(step)) % np.uint64(RING) * np.uint64(8)
        total += np.bitwise_count((differing >> at) & np.uint64(0xFF))
        fine &= total * RING <= distance * (step + 1)
    return fine


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns way, key, value of sorted batches, cut only between (way, key) groups."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part = [column.to_numpy() for column in batch.columns]
        rest = part if rest is None else [np.concatenate(both) for both in zip(rest, part)]
        earlier = np.flatnonzero((rest[0] != rest[0][-1]) | (rest[1] != rest[1][-1]))
        if len(earlier):
            end = earlier[-1] + 1
            yield [column[:end] for column in rest]
            rest = [column[end:] for column in rest]
    if rest is not None:
        yield rest


def _group_links(way: np.ndarray, key: np.ndarray, value: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``distance`` bits inside each group."""
    group = np.cumsum(np.r_[True, (way[1:] != way[:-1]) | (key[1:] != key[:-1])])
    bits = value.view(np.uint64)
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    at, lag, pending = np.arange(len(group)), 0, 0
    while len(at):
        lag += 1
        at = at[at + lag < len(group)]
        at = at[group[at] == group[at + lag]]
        near = at[_linked(bits[at], bits[at + lag], way[at], distance)]
        a.append(value[near])
        b.append(value[near + lag])
        pending += len(near)
        if pending > _MAX_PENDING:
            left, right = spanning_stars(np.concatenate(a), np.concatenate(b))
            a, b, pending = [left], [right], 0
    return spanning_stars(np.concatenate(a), np.concatenate(b))


def fingerprint_links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``distance`` bits."""
    if not 0 <= distance <= 3:
        raise ValueError("the chains of this filter hold for distances of 0 to 3 bits")
    masks = [F.struct(F.lit(way).alias("way"), F.lit(mask - (mask >> 63 << 64)).alias("mask")) for way, (_, mask) in enumerate(_chain_masks())]
    keyed = (
        fingerprints.select("fingerprint", F.explode(F.array(*masks)).alias("m"))
        .select("m.way", F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("key"), "fingerprint")
        .repartition("way", "key")
        .sortWithinPartitions("way", "key")
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for way, key, value in _whole_groups(batches):
            a, b = _group_links(way, key, value, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return keyed.mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, distance: int = 3) -> DataFrame:
    """The component of each document of ``docs(doc_id, fingerprint)``, other columns kept.

    Documents are linked if their fingerprints differ in at most ``distance`` bits.
    Adds ``component_id``, the smallest ``doc_id`` that links reach (null only if
    nothing in the component has an id), and ``component``, a fingerprint that
    names the component. Repeated rows stay, in one component.
    """
    groups = saved(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(fingerprint_links(groups.select("fingerprint"), distance))
    rooted = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component")
    )
    rooted = saved(rooted, "fingerprint-roots")
    firsts = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = saved(rooted.drop("first_id").join(firsts, "component"), "fingerprint-components")
    return docs.join(members, "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate component: the one with the smallest id.

    Rows without an id go last; of rows equal in id and text one stays.
    """
    text_key = F.xxhash64("text")
    light = saved(docs.select("doc_id", text_key.alias("text_key"), simhash("text", shingle).alias("fingerprint")), "simhash")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = near_duplicates(light, distance).groupBy("component").agg(F.min(order).alias("kept")).select("kept.*")
    kept = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (text_key == F.col("_kept_key"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
