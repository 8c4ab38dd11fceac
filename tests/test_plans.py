"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import re

from stationflow.plans import tables


def _explained(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode="extended")
    return text.getvalue()


def _plan(df) -> str:
    """The physical plan, as ``explain`` prints it."""
    return _explained(df).split("== Physical Plan ==")[1]


def _optimized(df) -> str:
    """The optimized logical plan, as ``explain`` prints it."""
    return _explained(df).split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


def test_verify_parses_each_message_once_without_shuffle_or_python(spark, small_dir):
    df = tables.verify_readings(spark, small_dir)
    optimized = _optimized(df)
    assert optimized.count("from_json(") == 1
    plan = _plan(df)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Only the optional spread of a small single-split input may shuffle.
    assert plan.count("Exchange") <= 1
    assert "RoundRobinPartitioning" in plan or "Exchange" not in plan


def test_verify_reads_only_the_payload_column(spark, small_dir):
    df = tables.verify_readings(spark, small_dir)
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    assert "ReadSchema: struct<value:binary>" in text.getvalue()


def test_verify_filter_is_one_hash_set_lookup(spark, small_dir):
    assert "INSET" in _plan(tables.verify_readings(spark, small_dir))


def test_quality_reports_parse_once(spark, small_dir):
    for name in ("verification_funnel", "late_messages", "clock_skewed_messages", "ignored_samples", "channel_name_audit", "verified_by_station", "typed_readings", "first_sample", "latest_readings", "station_reporting_gaps", "redelivered_readings", "verified_hourly_stats", "channel_value_ranges", "station_inventory", "stale_channels", "channel_status_codes"):
        assert _optimized(getattr(tables, name)(spark, small_dir)).count("from_json(") == 1, name


def test_grouped_reports_aggregate_map_side_first(spark, small_dir):
    for name in ("verified_by_station", "channel_name_audit", "duplicate_payloads", "verification_funnel", "latest_readings", "verified_hourly_stats"):
        plan = _plan(getattr(tables, name)(spark, small_dir))
        assert "partial_" in plan, name


def test_envelope_verify_has_no_exchange(spark, small_dir):
    plan = _plan(tables.verify_envelopes(spark, small_dir))
    assert "Exchange" not in plan
    assert "from_json" not in plan


def test_malformed_report_parses_once(spark, small_dir):
    from stationflow.operators import audit

    records = tables.wire_records(spark, small_dir).select("partition", "offset", "timestamp", "key", "value")
    assert _optimized(audit.malformed_messages(records)).count("from_json(") == 1


def test_reporting_gaps_window_runs_on_distinct_hours(spark, small_dir):
    plan = _plan(tables.station_reporting_gaps(spark, small_dir))
    # The distinct (station, hour) aggregate combines map-side before any
    # shuffle keyed by station alone, so the window sees bounded groups.
    assert plan.index("Window") < plan.index("hashpartitioning(stationId") < plan.rindex("HashAggregate")


def test_redelivered_readings_parse_only_repeated_payloads(spark, small_dir):
    plan = _plan(tables.redelivered_readings(spark, small_dir))
    assert plan.index("from_json") < plan.index("HashAggregate")


def test_hourly_stats_hash_aggregate(spark, small_dir):
    plan = _plan(tables.verified_hourly_stats(spark, small_dir))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_envelope_verification_reads_only_the_fields_it_tests(spark, small_dir):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        tables.verify_envelopes(spark, small_dir).explain("formatted")
    schema = text.getvalue().split("ReadSchema: ")[1].splitlines()[0]
    assert "name:string" in schema and "value:double" in schema
    assert "description" not in schema and "alias" not in schema and "id:int" not in schema


def test_stale_channels_window_runs_on_aggregated_rows(spark, small_dir):
    plan = _plan(tables.stale_channels(spark, small_dir))
    assert plan.index("Window") < plan.index("hashpartitioning(stationId") < plan.rindex("HashAggregate")


PARSING_QUERIES = (
    "parse_envelope", "first_sample", "normalize_readings", "typed_readings", "verify_readings",
    "verified_typed_readings", "count_verified", "verification_funnel", "ignored_samples",
    "channel_name_audit", "verified_by_station", "late_messages", "clock_skewed_messages",
    "latest_readings", "station_reporting_gaps", "sentinel_readings", "verified_hourly_stats",
    "channel_value_ranges", "station_inventory", "stale_channels", "channel_status_codes",
)


def test_parsing_queries_read_the_topic_without_dealing_it_anew(spark, small_dir):
    for name in PARSING_QUERIES:
        assert "RoundRobinPartitioning" not in _plan(getattr(tables, name)(spark, small_dir)), name


def test_verify_path_is_one_stage_for_small_and_large_inputs(spark, small_dir):
    from stationflow.plans import jobs
    from stationflow.session import new_folder
    from stationflow.sources.topic import read_topic_table

    folder = new_folder(spark, "many-files") + "/wire_records.parquet"
    spark.read.parquet(f"{small_dir}/wire_records.parquet").repartition(20).write.parquet(folder)
    verified = jobs.verified_payloads(read_topic_table(spark, folder))
    plan = _plan(verified)
    assert "Exchange" not in plan
    assert "Exchange" not in _plan(tables.verify_readings(spark, small_dir))
    assert _optimized(verified).count("from_json(") == 1
    assert verified.count() == tables.verify_readings(spark, small_dir).count()


def test_longest_runs_shuffle_only_what_differs_between_values(spark, small_dir):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        tables.frozen_sensors(spark, small_dir).explain("formatted")
    by_period = re.findall(r"Exchange\nInput \[(\d+)\]: .*\nArguments: hashpartitioning\(stationId#\d+, channel#\d+, \w+#", text.getvalue())
    assert by_period == ["5"]  # station, channel, time, value and period
    plan = _plan(tables.frozen_sensors(spark, small_dir))
    # Each shuffle is sorted once; only combining before the first one takes another sort.
    assert plan.count("Sort [") == plan.count("Exchange") + 1 == 4
