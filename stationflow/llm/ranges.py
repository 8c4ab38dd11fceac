"""Dealing rows to tasks by ranges of an integer key, the same way on every run."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CELL_BITS = 12


def range_bounds(rows: DataFrame, key: str, size: str, parts: int) -> list[int]:
    """Where the second and later of at most ``parts`` key ranges of similar total ``size`` begin.

    Sizes are summed on a grid of keys; only cells that alone exceed a part are
    divided further. The driver sees a few thousand sums, and as nothing is
    sampled, the same rows always give the same bounds.
    """
    low, high, total = rows.agg(F.min(key), F.max(key), F.sum(size)).first()
    if low is None or not total:
        return []
    goal, cells, crowded = total / parts, [], None
    bits = max((high - low).bit_length() - _CELL_BITS, 0)
    while True:
        within = rows if crowded is None else rows.where(F.shiftright(key, above).isin(crowded))
        cell = F.shiftright(F.col(key).cast("long"), bits)
        sums = within.where(F.col(key).isNotNull()).groupBy(cell.alias("cell")).agg(F.sum(size)).collect()
        cells += [(at << bits, words) for at, words in sums if words <= goal or not bits]
        crowded = [at for at, words in sums if words > goal and bits]
        if not crowded:
            break
        above, bits = bits, max(bits - _CELL_BITS, 0)
    bounds, filled = [], 0
    for at, words in sorted(cells):
        if filled and filled + words > goal:
            bounds.append(at)
            filled = 0
        filled += words
    return bounds


def range_number(key: str | Column, bounds: list[int]) -> Column:
    """The number of the range that a key lies in; a null key counts to the first."""
    starts = np.array(bounds, np.int64)

    @F.arrow_udf("int")
    def numbers(keys: pa.Array) -> pa.Array:
        at = np.searchsorted(starts, keys.fill_null(np.iinfo(np.int64).min).to_numpy(), side="right")
        return pa.array(at.astype(np.int32))

    return numbers(key)
