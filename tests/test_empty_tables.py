"""Every query over empty tables returns no rows (or zero counts) instead of failing."""

from __future__ import annotations

import pytest

from stationflow.plans import tables
from stationflow.schema import ENVELOPE, WIRE_RECORD
from stationflow.session import new_folder

NAMES = [
    "decode_payload", "parse_envelope", "normalize_readings", "verify_readings", "reverify_topic",
    "rejected_readings", "malformed_messages", "ignored_samples", "channel_name_audit",
    "verified_by_station", "duplicate_payloads", "late_messages", "latest_readings",
    "station_reporting_gaps", "stale_channels", "station_inventory", "channel_value_ranges",
    "verify_envelopes", "publish_verified_batch", "verify_stream", "archive_stream",
    "fan_out_batches", "verify_and_quarantine",
]


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = new_folder(spark, "empty-tables")
    spark.createDataFrame([], WIRE_RECORD).write.parquet(f"{folder}/wire_records.parquet")
    spark.createDataFrame([], ENVELOPE).write.parquet(f"{folder}/envelopes.parquet")
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_query_over_empty_tables_has_no_rows(spark, empty_dir, name):
    assert getattr(tables, name)(spark, empty_dir).collect() == []


def test_counts_over_empty_tables_are_zero(spark, empty_dir):
    assert tables.count_verified(spark, empty_dir).collect() == [(0,)]
    assert tuple(tables.verification_funnel(spark, empty_dir).first()) == (0,) * 8
