"""Going through Arrow batches a few rows at a time, so that workers stay small."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

ROWS = 500
BATCH_BYTES = 4 << 20
_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
Rows = TypeVar("Rows", pa.RecordBatch, pa.Array)


def slices(rows: Rows, size: int = ROWS) -> Iterator[Rows]:
    """Consecutive parts of at most ``size`` rows; one empty part if there are none."""
    for at in range(0, max(len(rows), 1), size):
        yield rows.slice(at, size)


def limit_batches(spark: SparkSession) -> None:
    """Have this session pass texts to Python workers in batches of some megabytes.

    Spark's own limit is 64 MB, which both sides hold several times over for every
    task. A longer text is still passed whole, in a batch of its own.
    """
    spark.conf.set(_LIMIT, str(BATCH_BYTES))
