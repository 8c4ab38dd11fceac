"""Readings and payloads arranged by time of measurement."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from stationflow.functions.json import parse_object
from stationflow.functions.timestamps import parse_instant, utc_day
from stationflow.operators.normalize import normalize_readings, payload_text
from stationflow.operators.quality import verify_readings
from stationflow.operators.rows import keep_rows
from stationflow.schema import CHANNELS

# All that the day of a payload depends on.
_SAMPLE_TIMES = StructType(
    [StructField("data", ArrayType(StructType([StructField("datetime", StringType())])))]
)


def latest_cells(records: DataFrame, names: Iterable[str] = CHANNELS) -> DataFrame:
    """The observation table's rows with, for each channel, a struct of the value and the
    ``timestamp`` of the record that it comes from.

    All channels are gathered in one aggregate that combines map-side; its groups hold
    one reading per channel, however often a station repeats itself.
    """
    names = list(names)
    readings = verify_readings(normalize_readings(payload_text(records.select("timestamp", "value"))), names)
    placed = readings.select(
        "stationId",
        parse_instant(F.col("datetime")).alias("datetime"),
        "channel",
        F.struct("timestamp", "value").alias("reading"),
    )
    latest = placed.groupBy("stationId", "datetime").agg(
        *[F.max(F.when(F.col("channel") == name, F.col("reading"))).alias(name) for name in names]
    )
    return keep_rows(latest, lambda row: row["stationId"].isNotNull() & row["datetime"].isNotNull())


def observation_table(records: DataFrame, names: Iterable[str] = CHANNELS) -> DataFrame:
    """One row per station and measuring time, with one column per channel name.

    Of several verified readings for one place in the table, the one from the record
    with the latest ``timestamp`` counts, then the greatest value (NaN above all), so
    redeliveries change nothing and corrections win. Readings without a station id or
    a strictly parsed time are left out.
    """
    names = list(names)
    return latest_cells(records, names).select("stationId", "datetime", *[F.col(name)["value"].alias(name) for name in names])


def payload_days(payloads: DataFrame) -> DataFrame:
    """Payload texts with the UTC ``day`` of the sample that verification uses.

    The day is null for a payload without a first sample or without a strictly parsed
    time in it. Every payload is kept as it is.
    """
    data = parse_object("value", _SAMPLE_TIMES)["data"]
    first = F.try_element_at(data, F.lit(1))["datetime"]
    return payloads.select(utc_day(parse_instant(first)).alias("day"), "value")
