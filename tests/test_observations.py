"""Daily counts and the observation table over messages made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from stationflow.operators.audit import station_daily_summary, verification_funnel
from stationflow.operators.observations import observation_table, payload_days
from stationflow.session import new_folder
from stationflow.sinks.observations import merge_observations, read_observations

NOON = dt.datetime(2024, 5, 1, 12)


def _message(value, time="2024-05-01T10:00:00Z", station=7):
    channel = {"name": "TD", "value": value, "status": 1, "valid": True}
    return json.dumps({"stationId": station, "data": [{"datetime": time, "channels": [channel]}]})


def _records(spark, *messages):
    rows = [(NOON + dt.timedelta(minutes=at), text and text.encode()) for at, text in enumerate(messages)]
    return spark.createDataFrame(rows, "timestamp timestamp, value binary")


def test_infinite_values_count_as_missing_in_every_report(spark):
    records = _records(spark, _message("Infinity"), _message(1.5), None)
    days = {row.stationId: row for row in station_daily_summary(records).collect()}
    assert (days[7].messages, days[7].candidates, days[7].verified, days[7].no_value) == (2, 2, 1, 1)
    assert (days[None].messages, days[None].candidates) == (1, 0)
    assert verification_funnel(records).first().verified == 1


def test_the_latest_record_corrects_earlier_ones(spark):
    same_instant = "2024-05-01 12:00:00+02:00"
    records = _records(spark, _message(9.0), _message(2.0, same_instant), _message(3.0, "yesterday"), _message(4.0, station=None))
    rows = observation_table(records).collect()
    assert [(row.stationId, row.TD, row.WS) for row in rows] == [(7, 2.0, None)]


def test_every_payload_keeps_its_text_and_gets_the_day_of_its_first_sample(spark):
    texts = [_message(1.0, "2024-05-01T23:30:00-02:00"), _message(1.0, "soon"), "{broken", None]
    found = payload_days(spark.createDataFrame([(text,) for text in texts], "value string")).collect()
    assert [row.value for row in found] == texts
    assert [row.day for row in found] == [dt.date(2024, 5, 2), None, None, None]


def test_merged_messages_give_the_same_table_in_any_order(spark):
    late, early = _records(spark, _message(1.0), _message(2.0), _message(5.0, "2024-05-02T10:00:00Z")), _records(spark, _message(9.0))
    folder = new_folder(spark, "kept_observations")
    assert [tuple(row) for row in merge_observations(late.where("value is not null"), folder).select("channel", "old_value", "new_value").orderBy("new_value").collect()] == [("TD", None, 2.0), ("TD", None, 5.0)]
    # sent before what is stored, so it changes nothing
    assert merge_observations(early, folder).count() == 0
    corrected = late.where("timestamp > '2024-05-01 12:00:30'").withColumn("timestamp", F.expr("timestamp + interval 1 day")).withColumn("value", F.expr("cast(replace(cast(value as string), '2.0', '\"NaN\"') as binary)"))
    assert [(row.old_value, str(row.new_value)) for row in merge_observations(corrected, folder).collect()] == [(2.0, "nan")]
    assert merge_observations(corrected, folder).count() == 0
    every = late.union(early).union(corrected)
    assert sorted(map(str, read_observations(spark, folder).collect())) == sorted(map(str, observation_table(every).collect()))


def test_a_merge_that_failed_is_ignored_and_done_again(spark):
    folder = new_folder(spark, "kept_observations")
    merge_observations(_records(spark, _message(1.0)), folder)
    # the files of a merge that never finished
    stored = spark.read.parquet(f"{folder}/merge=1").withColumn("TD", F.lit(7.0))
    stored.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("day").parquet(f"{folder}/merge=2")
    assert [row.TD for row in read_observations(spark, folder).collect()] == [1.0]
    changes = merge_observations(_records(spark, None, _message(3.0)), folder)
    assert [(row.old_value, row.new_value) for row in changes.collect()] == [(1.0, 3.0)]
    assert [row.TD for row in read_observations(spark, folder).collect()] == [3.0]


def test_a_merge_rewrites_only_the_days_it_touches(spark):
    folder = new_folder(spark, "kept_observations")
    merge_observations(_records(spark, _message(1.0), _message(1.0, "2024-05-02T10:00:00Z")), folder)
    merge_observations(_records(spark, _message(2.0, "2024-05-02T11:00:00Z")), folder)
    days = spark.read.parquet(folder).where("merge = 2").select("day").distinct().collect()
    assert [row.day for row in days] == [dt.date(2024, 5, 2)]
    assert merge_observations(_records(spark, None), folder).count() == 0
    assert read_observations(spark, folder).count() == 3
