"""Each table query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from stationflow.plans import reference_sql as ref
from stationflow.plans import tables
from tests.conftest import assert_same_rows, duckdb_rows

CASES = {
    "decode_payload": ref.DECODED_PAYLOADS_SQL,
    "normalize_readings": ref.NORMALIZED_READINGS_SQL,
    "typed_readings": ref.TYPED_READINGS_SQL,
    "flagged_valid": ref.FLAGGED_VALID_SQL,
    "status_ok": ref.STATUS_OK_SQL,
    "known_channel": ref.KNOWN_CHANNEL_SQL,
    "verify_readings": ref.VERIFIED_READINGS_SQL,
    "verified_typed_readings": ref.VERIFIED_TYPED_READINGS_SQL,
    "count_verified": ref.VERIFIED_COUNT_SQL,
    "verified_by_station": ref.VERIFIED_BY_STATION_SQL,
    "channel_name_audit": ref.CHANNEL_NAME_AUDIT_SQL,
    "rejected_readings": ref.REJECTED_READINGS_SQL,
    "verification_funnel": ref.VERIFICATION_FUNNEL_SQL,
    "malformed_messages": ref.MALFORMED_MESSAGES_SQL,
    "ignored_samples": ref.IGNORED_SAMPLES_SQL,
    "late_messages": ref.LATE_MESSAGES_SQL,
    "duplicate_payloads": ref.DUPLICATE_PAYLOADS_SQL,
    "latest_readings": ref.LATEST_READINGS_SQL,
    "station_reporting_gaps": ref.STATION_REPORTING_GAPS_SQL,
    "sentinel_readings": ref.SENTINEL_READINGS_SQL,
    "redelivered_readings": ref.REDELIVERED_READINGS_SQL,
    "verified_hourly_stats": ref.VERIFIED_HOURLY_STATS_SQL,
    "clock_skewed_messages": ref.CLOCK_SKEWED_MESSAGES_SQL,
    "station_inventory": ref.STATION_INVENTORY_SQL,
    "stale_channels": ref.STALE_CHANNELS_SQL,
    "channel_status_codes": ref.CHANNEL_STATUS_CODES_SQL,
    "station_daily_summary": ref.STATION_DAILY_SUMMARY_SQL,
    "observation_table": ref.OBSERVATION_TABLE_SQL,
    "daily_weather": ref.DAILY_WEATHER_SQL,
    "recover_later_samples": ref.RECOVERED_SAMPLES_SQL,
    "frozen_sensors": ref.FROZEN_SENSORS_SQL,
    "rain_onsets": ref.RAIN_ONSETS_SQL,
    "hourly_series": ref.HOURLY_SERIES_SQL,
    "reading_history": ref.READING_HISTORY_SQL,
    "schema_drift": ref.SCHEMA_DRIFT_SQL,
    "archive_by_day": ref.ARCHIVE_BY_DAY_SQL,
    "drop_quality_flags": ref.VERIFIED_READINGS_SQL,
    "verify_envelopes": ref.ENVELOPE_VERIFIED_SQL,
    "reverify_topic": ref.VERIFIED_READINGS_SQL,
    "publish_verified_batch": ref.ENVELOPE_VERIFIED_SQL,
    "verify_stream": ref.VERIFIED_READINGS_SQL,
    "archive_stream": ref.DECODED_PAYLOADS_SQL,
    "archive_and_verify": ref.VERIFIED_READINGS_SQL,
    "fan_out_batches": ref.DECODED_PAYLOADS_SQL,
    "verify_and_quarantine": ref.VERIFIED_READINGS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, small_dir, name):
    actual = getattr(tables, name)(spark, small_dir).collect()
    expected = duckdb_rows(CASES[name], small_dir)
    assert_same_rows(actual, expected, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    actual = getattr(tables, name)(spark, odd_dir).collect()
    expected = duckdb_rows(CASES[name], odd_dir)
    assert_same_rows(actual, expected, name)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_channel_value_ranges_against_exact_quantiles(spark, request, which):
    import bisect
    import math

    folder = request.getfixturevalue(which)
    values: dict[str, list[float]] = {}
    for _, _, channel, value in duckdb_rows(ref.VERIFIED_READINGS_SQL, folder):
        if not math.isnan(value) and value != -9999.0:
            values.setdefault(channel, []).append(value)
    got = {r.channel: r for r in tables.channel_value_ranges(spark, folder).collect()}
    assert set(got) == set(values)
    for channel, vs in values.items():
        vs.sort()
        row, n = got[channel], len(vs)
        assert (row.n_measured, row.min_value, row.max_value) == (n, vs[0], vs[-1])
        for p, x in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            lo, hi = bisect.bisect_left(vs, x), bisect.bisect_right(vs, x)
            assert lo < hi, (channel, p, x)
            target = p * n
            assert min(abs(i + 1 - target) for i in range(lo, hi)) <= n / 10_000 + 1, (channel, p, x)
