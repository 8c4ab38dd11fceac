"""Each transform step on small made-up rows, odd rows included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stationflow.functions import rules
from stationflow.functions.json import encode_json as encode_column
from stationflow.functions.json import is_json_object
from stationflow.operators import normalize as norm
from stationflow.operators.quality import count_verified, verify_readings
from stationflow.schema import ENVELOPE, READING
from tests.conftest import assert_same_rows
from tests.fixtures import EDGE_BASE, GOLDEN_INPUT

# Made-up readings for the tests, odd rows included (nulls, case, NaN, -9999).
READING_ROWS = [
    (1, "t", "TD", 20.5, 1, True),
    (1, "t", "TD", None, 1, True),
    (1, "t", "TD", 1.0, None, True),
    (1, "t", "TD", 1.0, 1, None),
    (1, "t", "td", 1.0, 1, True),
    (1, "t", None, 1.0, 1, True),
    (None, None, "RH", float("nan"), 1, True),
    (2, "t", "RH", -9999.0, 2, True),
    (2, "t", "RH", 3.0, 1, False),
]


@pytest.fixture
def readings(spark):
    return spark.createDataFrame(READING_ROWS, READING)


def test_decode_payload_keeps_text_and_nulls(spark):
    raw = spark.createDataFrame(
        [(b"k", b' {"a": 1}\n', "topic", 0, 1), (None, None, "topic", 0, 2)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT",
    )
    out = norm.decode_payload(raw)
    assert out.columns == ["value"]
    assert sorted(out.collect(), key=lambda r: r.value or "") == [(None,), (' {"a": 1}\n',)]


def test_parse_expand_first_sample_fields(spark):
    payloads = spark.createDataFrame([(p,) for p in GOLDEN_INPUT] + [("ping",), (None,)], "value STRING")
    parsed = norm.parse_envelope(payloads)
    assert parsed.schema["envelope"].dataType == ENVELOPE
    expanded = norm.expand_envelope(parsed)
    assert expanded.columns == ["value", "stationId", "data"]
    sampled = norm.sample_fields(norm.first_sample(expanded.drop("value")))
    rows = {r.stationId: r for r in sampled.collect() if r.stationId is not None}
    assert rows[2].datetime == "2024-01-01T12:00:00+02:00"
    assert [c.value for c in rows[2].channels] == [0.0]
    assert sampled.where(F.col("stationId").isNull()).where(F.col("channels").isNotNull()).count() == 0


def test_explode_channels_keeps_null_elements_and_skips_empty(spark):
    schema = "stationId INT, datetime STRING, channels ARRAY<STRUCT<name: STRING, value: DOUBLE>>"
    df = spark.createDataFrame(
        [(1, "a", [("TD", 1.0), None]), (2, "b", []), (3, "c", None), (4, "d", [("RH", 2.0)])], schema
    )
    out = norm.explode_channels(df)
    assert out.columns == ["stationId", "datetime", "entry"]
    assert sorted((r.stationId, r.entry is None) for r in out.collect()) == [(1, False), (1, True), (4, False)]


def test_channel_fields(spark):
    schema = "stationId INT, datetime STRING, entry STRUCT<name: STRING, value: DOUBLE, status: INT, valid: BOOLEAN>"
    df = spark.createDataFrame([(1, "a", ("TD", 1.0, 1, True)), (1, "a", None)], schema)
    out = norm.channel_fields(df)
    assert out.columns == ["stationId", "datetime", "channel", "value", "status", "valid"]
    assert sorted(out.collect(), key=lambda r: r.channel or "") == [
        (1, "a", None, None, None, None),
        (1, "a", "TD", 1.0, 1, True),
    ]


def test_rules_are_false_not_null(readings):
    flags = readings.select(
        rules.flagged_valid().alias("v"), rules.status_ok().alias("s"), rules.known_channel().alias("k")
    ).collect()
    assert all(x is not None for row in flags for x in row)
    assert [r.k for r in flags] == [True, True, True, True, False, False, True, True, True]


def test_verify_readings_drop(readings):
    out = verify_readings(readings).collect()
    assert len(out) == 2
    assert any(math.isnan(r.value) for r in out)


def test_verify_readings_custom_rule(readings):
    assert verify_readings(readings, names=["RH"], status=2).count() == 1


def test_verify_readings_error_fails_whatever_the_name(spark):
    rows = [(1, "t", "Battery", None, 7, False)]
    with pytest.raises(Exception, match="lacks value, status or valid"):
        verify_readings(spark.createDataFrame(rows, READING), on_null="error").collect()


def test_verify_readings_error_passes_complete_rows(readings):
    complete = readings.where("value IS NOT NULL AND status IS NOT NULL AND valid IS NOT NULL")
    assert verify_readings(complete, on_null="error").count() == 2


def test_verify_readings_rejects_unknown_mode(readings):
    with pytest.raises(ValueError):
        verify_readings(readings, on_null="ignore")


def test_typed_readings(spark, readings):
    out = norm.typed_readings(readings.withColumn("datetime", F.lit("2024-01-01T12:00:00+02:00")))
    assert out.count() == 6
    assert str(out.schema["datetime"].dataType) == "TimestampType()"
    with pytest.raises(Exception):
        norm.typed_readings(readings, on_null="error").collect()


def test_drop_quality_flags(readings):
    assert norm.drop_quality_flags(readings).columns == ["stationId", "datetime", "channel", "value"]


def test_count_verified_empty_is_zero(spark):
    empty = spark.createDataFrame([], "stationId INT, datetime STRING, channel STRING, value DOUBLE")
    assert count_verified(empty).collect() == [(0,)]


def test_encode_json_leaves_out_nulls_in_column_order(spark):
    df = spark.createDataFrame([(None, "t", "TD", 1.0), (3, None, "RH", float("nan"))], "stationId INT, datetime STRING, channel STRING, value DOUBLE")
    texts = sorted(r.value for r in norm.encode_json(df).collect())
    assert texts == ['{"datetime":"t","channel":"TD","value":1.0}', '{"stationId":3,"channel":"RH","value":"NaN"}']
    assert df.select(encode_column("channel").alias("j")).first().j == '{"channel":"TD"}'


def test_is_json_object(spark):
    df = spark.createDataFrame([("{}",), ('{"a":[1]}',), ("[{}]",), ("null",), ('{"a":',), ("ping",), (None,)], "t STRING")
    assert [r.o for r in df.select(is_json_object("t").alias("o")).collect()] == [True, True, False, False, False, False, False]


def test_normalize_readings_end_to_end(spark):
    payloads = spark.createDataFrame([(EDGE_BASE.replace('"channels":[', '"channels":[null,'),)], "value STRING")
    rows = norm.normalize_readings(payloads.select("value")).collect()
    assert_same_rows(rows, [(1, "2024-01-01T12:00:00+02:00", None, None, None, None),
                            (1, "2024-01-01T12:00:00+02:00", "TD", 20.5, 1, True)], "normalize")


def test_latest_readings_orders_by_instant_then_value(spark):
    from stationflow.operators.audit import latest_readings

    # Made-up verified readings.
    rows = [
        (1, "2024-01-01T12:00:00+02:00", "TD", 1.0),
        (1, "2024-01-01T11:00:00Z", "TD", 2.0),
        (1, "2024-01-01T11:00:00Z", "TD", 3.0),
        (1, "junk", "TD", 9.0),
        (1, "junk", "RH", 9.0),
        (None, "2024-01-01T00:00:00Z", "TD", 5.0),
    ]
    df = spark.createDataFrame(rows, "stationId INT, datetime STRING, channel STRING, value DOUBLE")
    got = sorted((r.stationId or 0, r.channel, r.value) for r in latest_readings(df).collect())
    assert got == [(0, "TD", 5.0), (1, "TD", 3.0)]


def test_station_reporting_gaps(spark):
    from stationflow.operators.audit import station_reporting_gaps

    # Builds made-up station messages from sample times.
    def msg(station, *times):
        samples = ",".join('{"datetime":%s,"channels":[]}' % ("null" if t is None else f'"{t}"') for t in times)
        return f'{{"stationId":{station},"data":[{samples}]}}'

    payloads = [
        msg(1, "2024-01-01T00:10:00Z"),
        msg(1, "2024-01-01T03:59:59+00:00", "2024-01-01T01:30:00Z"),
        msg(1, "2024-01-01T06:00:00+02:00"),
        msg(1, "junk", None),
        msg(2, "2024-01-01T00:00:00Z"),
        msg("null", "2024-01-01T09:00:00Z"),
        "ping",
    ]
    records = spark.createDataFrame([(p,) for p in payloads], "value STRING")
    got = sorted((r.stationId, r.gap_start.hour, r.gap_end.hour, r.silent_hours) for r in station_reporting_gaps(records).collect())
    assert got == [(1, 2, 3, 1)]


def test_verified_hourly_stats_leaves_sentinels_and_nan_out_of_statistics(spark):
    from stationflow.operators.audit import verified_hourly_stats

    # Made-up verified readings.
    rows = [
        (1, "2024-01-01T10:05:00Z", "TD", 20.0),
        (1, "2024-01-01T12:55:00+02:00", "TD", 22.0),
        (1, "2024-01-01T10:30:00Z", "TD", -9999.0),
        (1, "2024-01-01T10:40:00Z", "TD", float("nan")),
        (1, "2024-01-01T11:00:00Z", "TD", -9999.0),
        (1, "junk", "TD", 5.0),
    ]
    df = spark.createDataFrame(rows, "stationId INT, datetime STRING, channel STRING, value DOUBLE")
    got = sorted((r.hour.hour, r.n_readings, r.n_measured, r.min_value, r.max_value, r.mean_value) for r in verified_hourly_stats(df).collect())
    assert got == [(10, 4, 2, 20.0, 22.0, 21.0), (11, 1, 0, None, None, None)]


def test_station_inventory_counts_each_record_once(spark):
    from stationflow.operators.audit import station_inventory

    # Made-up station messages: one with three verified readings over two names,
    # one with none, one unparseable.
    payloads = [
        '{"stationId":1,"data":[{"channels":['
        '{"name":"TD","value":1,"status":1,"valid":true},'
        '{"name":"TD","value":2,"status":1,"valid":true},'
        '{"name":"RH","value":3,"status":1,"valid":true}]}]}',
        '{"stationId":1,"data":[{"channels":[{"name":"TD","value":1,"status":2,"valid":true}]}]}',
        "ping",
    ]
    records = spark.createDataFrame(
        [(p, f"2024-01-0{i + 1} 00:00:00") for i, p in enumerate(payloads)], "value STRING, ts STRING"
    ).selectExpr("value", "CAST(ts AS TIMESTAMP) AS timestamp")
    rows = {r.stationId: r for r in station_inventory(records).collect()}
    assert (rows[1].n_messages, rows[1].n_verified, rows[1].channels) == (2, 3, ["RH", "TD"])
    assert rows[1].first_timestamp.day == 1 and rows[1].last_timestamp.day == 2
    assert (rows[None].n_messages, rows[None].n_verified, rows[None].channels) == (1, 0, [])


def test_stale_channels(spark):
    from stationflow.operators.audit import stale_channels

    def msg(station, *names):
        chans = ",".join('{"name":"%s","value":1,"status":1,"valid":true}' % n for n in names)
        return f'{{"stationId":{station},"data":[{{"channels":[{chans}]}}]}}'

    # Made-up station messages with producer times.
    rows = [
        (msg(1, "TD", "RH"), "2024-01-01 00:00:00"),
        (msg(1, "TD"), "2024-01-02 12:00:00"),
        (msg(1), "2024-01-03 00:00:00"),
        (msg(2, "WS"), "2024-01-01 00:00:00"),
        (msg("null", "TD"), "2024-01-01 00:00:00"),
    ]
    records = spark.createDataFrame(rows, "value STRING, ts STRING").selectExpr("value", "CAST(ts AS TIMESTAMP) AS timestamp")
    got = sorted((r.stationId, r.channel, r.last_verified.day) for r in stale_channels(records).collect())
    assert got == [(1, "RH", 1)]
