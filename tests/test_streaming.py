"""Streaming scenarios: parity with batch, resume, archive and replay,
isolation of queries on one source, fan-out retries and bounded runs."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F
from stationflow.schema import WIRE_RECORD
from stationflow.streaming.fanout import deliver
from tests.fixtures import GOLDEN_INPUT

ONCE = {"availableNow": True}


def _records(spark, payloads, first_offset=0):
    """Made-up topic records carrying the given payloads."""
    rows = [
        (None, None if p is None else p.encode(), "raw", 0, first_offset + i, None, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, WIRE_RECORD).withColumn("timestamp", F.current_timestamp())


def _land(spark, folder, payloads, name, first_offset=0):
    _records(spark, payloads, first_offset).coalesce(1).write.parquet(f"{folder}/{name}")


def _released(batch) -> bool:
    return not batch.storageLevel.useMemory and not batch.storageLevel.useDisk


def test_fan_out_releases_cache_when_a_writer_fails(spark):
    batch = _records(spark, GOLDEN_INPUT).select(F.col("value").cast("string").alias("value"))

    def broken(df, batch_id):
        raise RuntimeError("sink down")

    with pytest.raises(RuntimeError, match="sink down"):
        deliver(batch, 1, [broken])
    assert _released(batch)
