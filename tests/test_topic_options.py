"""Kafka options and record shape. No broker is available here, so only what a
job hands to the connector is checked; publishing itself is not exercised."""

from __future__ import annotations

from stationflow.operators.normalize import encode_json
from stationflow.sources.topic import kafka_source_options


def test_source_subscribes_to_one_topic_from_latest_by_default():
    options = kafka_source_options("broker:9092", "raw")
    assert options == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "raw"}
