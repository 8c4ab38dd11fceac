"""Input that a lenient parser would accept. All payloads are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationflow.functions.timestamps import parse_instant
from stationflow.operators import audit
from stationflow.operators.normalize import envelope_readings, normalize_readings, parse_envelope
from stationflow.plans import tables
from stationflow.session import new_folder
from stationflow.sources.files import read_json_documents, read_json_lines

GOOD = '{"stationId": 7, "data": [{"datetime": "2024-03-01T00:00:00Z", "channels": [{"name": "WS", "value": %s, "status": 1, "valid": true}]}]}'


def _readings(spark, payload):
    return normalize_readings(spark.createDataFrame([(payload,)], "value string")).collect()


ONE = GOOD % 1
NOT_ONE_OBJECT = [
    ONE + " garbage", ONE * 2, ONE.replace('"', "'"), f"[{ONE}]", ONE + ',"x":1', ONE + "}} garbage", '{"a":1},"m":' + ONE,
    f"{ONE},{ONE}", ONE + '],"end":true}', "null", "",
]


@pytest.mark.parametrize("payload", NOT_ONE_OBJECT)
def test_only_one_json_object_is_a_message(spark, payload):
    assert len(_readings(spark, GOOD % 1)) == 1
    assert _readings(spark, payload) == []
    parsed = audit.is_json_object(F.lit(payload))
    assert spark.range(1).select(parsed).first()[0] is False


def test_files_hold_one_json_value_per_line_or_document(spark):
    texts = [ONE, f" [{ONE},{ONE}]", f"[{ONE}],{ONE}", f"{ONE}],[{ONE}", "[]", "ping", *NOT_ONE_OBJECT]
    folder = new_folder(spark, "texts")
    expected = 1 + 2 + 1  # the array of one among the payloads counts here
    spark.createDataFrame([(text,) for text in texts], "value string").coalesce(1).write.text(f"{folder}/lines")
    assert len(envelope_readings(read_json_lines(spark, f"{folder}/lines")).collect()) == expected
    for n, text in enumerate(texts):
        spark.createDataFrame([(text.replace(",", ",\n"),)], "value string").coalesce(1).write.text(f"{folder}/document={n}")
    assert len(envelope_readings(read_json_documents(spark, f"{folder}/document=*")).collect()) == expected


@pytest.mark.parametrize("value", ['"Infinity"', '"-INF"', '"-Infinity"'])
def test_infinite_values_are_null(spark, value):
    assert _readings(spark, GOOD % value)[0]["value"] is None
    payload = spark.createDataFrame([(GOOD % value,)], "value string")
    assert parse_envelope(payload).first().envelope.data[0].channels[0].value is None


def test_a_time_with_a_line_break_is_null(spark):
    for text in ("2024-01-01T12:00:00Z\n", "2024-01-01T12:00:00\n"):
        assert spark.range(1).select(parse_instant(F.lit(text))).first()[0] is None
