"""Alarms for stations that fall silent, from a stream of their messages."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stationflow.operators.normalize import parse_envelope, payload_text

SILENT_AFTER_HOURS = 24
_STATION = StructType([StructField("stationId", IntegerType())])


def _spells(signs: DataFrame, micros: int) -> DataFrame:
    """Times ``since, until`` without a gap of more than ``micros`` in each batch of ``signs(stationId, at)``.

    A busy station then sends few rows to the task that keeps its state.
    """

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.asarray(batch.column(0).is_valid())
            station, at = np.asarray(batch.column(0).fill_null(0)), np.asarray(batch.column(1))
            order = np.lexsort((at, station, known))
            known, station, at = known[order], station[order], at[order]
            parted = (np.diff(known) != 0) | (np.diff(station) != 0) | (np.diff(at) > micros)
            first, last = np.flatnonzero(np.r_[True, parted][: len(at)]), np.flatnonzero(np.r_[parted, True][: len(at)])
            yield pa.RecordBatch.from_arrays([pa.array(station[first], mask=~known[first]), pa.array(at[first]), pa.array(at[last])], ["stationId", "since", "until"])

    return signs.mapInArrow(unite, "stationId int, since long, until long")


def silences(records: DataFrame, hours: int = SILENT_AFTER_HOURS, lateness: str = "0 seconds") -> DataFrame:
    """A stream of alarms: a row ``stationId, silent_since, back_at`` when a station has sent
    nothing for more than ``hours``, with a null ``back_at``, and one when it returns.

    ``records`` is a stream of topic records in order of ``timestamp``; where some may come
    late, ``lateness`` says by how much, and alarms wait that much longer. Time is what the
    newest record of any station says, to the millisecond. A record without a station id
    moves time on but is from no station. State is one row per station.
    """
    micros = hours * 3_600_000_000
    parsed = parse_envelope(payload_text(records.select("timestamp", "value")), _STATION)
    spells = _spells(parsed.select("envelope.stationId", F.unix_micros("timestamp").alias("at")), micros)
    timed = spells.withColumn("time", F.timestamp_micros("until")).withWatermark("time", lateness)

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: Any) -> Iterator[pd.DataFrame]:
        (last,) = state.get if state.exists else (None,)
        found: list[tuple] = []
        if state.hasTimedOut:
            found.append((key[0], last, None))
            state.update((last,))
        else:
            alive = sorted(spell for frame in frames for spell in zip(frame["since"].tolist(), frame["until"].tolist()))
            if key[0] is None or pd.isna(key[0]):
                return
            for since, until in alive:
                if last is not None and since - last > micros:
                    found.append((key[0], last, since))
                last = until if last is None else max(last, until)
            state.update((last,))
            state.setTimeoutTimestamp((last + micros) // 1000)
        yield pd.DataFrame({name: pd.array(values, "Int64") for name, values in zip(("stationId", "since", "back"), zip(*found))} if found else {"stationId": [], "since": [], "back": []})

    alarms = timed.groupBy("stationId").applyInPandasWithState(
        watch, "stationId int, since long, back long", "last long", "append", "EventTimeTimeout"
    )
    return alarms.select("stationId", F.timestamp_micros("since").alias("silent_since"), F.timestamp_micros("back").alias("back_at"))


def silences_so_far(alarms: DataFrame) -> DataFrame:
    """One row per silence from all alarms raised and cleared; ``back_at`` is null while it lasts."""
    return alarms.groupBy("stationId", "silent_since").agg(F.max("back_at").alias("back_at"))
