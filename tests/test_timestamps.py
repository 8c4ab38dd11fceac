"""Strict parsing of sample times."""

from __future__ import annotations

import calendar
from datetime import datetime

import pytest

from stationflow.functions.timestamps import parse_instant

CASES = [
    ("2024-01-01T12:00:00+02:00", datetime(2024, 1, 1, 10, 0, 0)),
    ("2024-01-01 12:00:00Z", datetime(2024, 1, 1, 12, 0, 0)),
    ("2024-01-01T12:00:00", datetime(2024, 1, 1, 12, 0, 0)),
    ("2024-01-01T12:00:00.5-03:00", datetime(2024, 1, 1, 15, 0, 0, 500000)),
    ("2024-03-31T01:30:00.123456+03:00", datetime(2024, 3, 30, 22, 30, 0, 123456)),
    ("2024-02-30T12:00:00Z", None),
    ("2024-01-01T24:00:00Z", None),
    ("2024-01-01T12:00:00 +02:00", None),
    ("2024-01-01T12:00:00+0200", None),
    ("2024-01-01", None),
    ("12:00:00", None),
    ("1711929600", None),
    ("garbage", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_parse_instant(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(parse_instant("t").alias("ts")).first().ts == expected


def test_parse_instant_ignores_session_zone_for_text_without_offset(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jerusalem")
        df = spark.createDataFrame([("2024-01-01T12:00:00",)], "t STRING")
        epoch = df.select(parse_instant("t").cast("long").alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert epoch == calendar.timegm((2024, 1, 1, 12, 0, 0))
