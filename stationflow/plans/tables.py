"""Queries over the retained tables, one function per query.

Every function takes a session and the folder holding the tables
(``wire_records``, ``envelopes``, ... as ``<name>.parquet``) and returns a
DataFrame. Jobs that write (quarantines, backfills, streams, published topics)
do their write into a fresh folder under the session's shared checkpoint folder
and return what they wrote, read back; the read-back also cuts the lineage, so
the returned DataFrame does not recompute the job.

The raw topic is read from its retained copy, the ``wire_records`` table, either
as a batch or replayed as a stream. Published messages go to a folder of
messages instead of a broker, in the shape a topic consumer would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.functions import rules
from stationflow.functions.timestamps import parse_instant, utc_day
from stationflow.operators import audit, drift, observations, series
from stationflow.operators import normalize as norm
from stationflow.operators.history import merge_histories
from stationflow.operators.quality import count_verified as count_rows
from stationflow.operators.quality import verified_envelope_readings
from stationflow.operators.quality import verify_readings as verify_rule
from stationflow.plans import jobs
from stationflow.schema import ENVELOPE, PAYLOAD, VERIFIED, VERIFY_ENVELOPE
from stationflow.session import new_folder
from stationflow.sinks.files import write_by_day
from stationflow.sinks.topic import FolderTopic
from stationflow.sources.files import parse_texts, read_archive
from stationflow.sources.topic import read_topic_table, stream_topic_table
from stationflow.streaming.control import DEFAULT_RUN_SECONDS, run_bounded

# Replays of the retained topic process everything available, then stop.
ONCE = {"availableNow": True}
# A micro-batch takes at most this many files, so its size doesn't grow with the table.
FILES_PER_BATCH = 64


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir`` (a file or a folder named ``<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained raw topic as a batch of topic records."""
    return read_topic_table(spark, table_path(tables_dir, "wire_records"))


def wire_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained raw topic replayed as a stream of topic records."""
    return stream_topic_table(spark, table_path(tables_dir, "wire_records"), FILES_PER_BATCH)


def envelopes(spark: SparkSession, tables_dir: str, schema: StructType = ENVELOPE) -> DataFrame:
    """Envelopes stored already parsed, as nested columns.

    Verification passes its narrower schema, so the Parquet reader fetches only
    the name, value, status and valid columns of each channel and skips ids,
    aliases and free-text descriptions; Catalyst does not prune nested fields
    below an array of structs that is indexed and exploded.
    """
    return spark.read.schema(schema).parquet(table_path(tables_dir, "envelopes"))


def _verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.verified_payloads(wire_records(spark, tables_dir))


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.normalize_readings(norm.decode_payload(wire_records(spark, tables_dir)))


# --- parsing and flattening -------------------------------------------------


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's payload as UTF-8 text; all other record fields dropped."""
    return norm.decode_payload(wire_records(spark, tables_dir))


def parse_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's payload parsed with the fixed schema: partition, offset, stationId, data."""
    records = wire_records(spark, tables_dir).select("partition", "offset", "value")
    parsed = norm.expand_envelope(norm.parse_envelope(records, ENVELOPE).drop("value"))
    return parsed.select("partition", "offset", "stationId", "data")


def first_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's first sample by position: its datetime text and full channel list."""
    records = wire_records(spark, tables_dir).select("partition", "offset", "value")
    lifted = norm.first_sample_channels(records, ENVELOPE)
    return lifted.select("partition", "offset", "stationId", "datetime", "channels")


def normalize_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat readings of every record's first sample, flags kept, no rule applied."""
    return _readings(spark, tables_dir).select(*norm.READING_COLUMNS)


def typed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat readings with a real timestamp; readings missing value, status or valid dropped."""
    return norm.typed_readings(_readings(spark, tables_dir)).select(*norm.READING_COLUMNS)


# --- verification ------------------------------------------------------------


def verify_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified readings of the whole retained topic, without writing them."""
    return _verified(spark, tables_dir)


def verified_typed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified readings with datetime as a timestamp, for time-based analysis."""
    verified = _verified(spark, tables_dir)
    return verified.select(
        "stationId", parse_instant(F.col("datetime")).alias("datetime"), "channel", "value"
    )


def count_verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of verified readings in the retained topic."""
    return count_rows(_verified(spark, tables_dir))


def reverify_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: verify every retained record and write the rows as JSON lines to a new folder."""
    out = new_folder(spark, "reverify_topic")
    jobs.reverify_topic(wire_records(spark, tables_dir), out)
    return spark.read.schema(VERIFIED).json(out)


def verify_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified readings from envelopes stored as nested columns, no JSON parsing."""
    return verified_envelope_readings(envelopes(spark, tables_dir, VERIFY_ENVELOPE))


def verify_readings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified readings of stored envelopes, with strict completeness.

    Any candidate reading (a null channel element included) lacking value, status
    or valid fails the whole job, whatever the reading's name or flags: this call
    then raises, and no rows are written or returned.
    """
    out = new_folder(spark, "verify_readings_strict")
    jobs.verify_envelopes_strict(envelopes(spark, tables_dir, VERIFY_ENVELOPE), out)
    return spark.read.schema(VERIFIED).json(out)


def publish_verified_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish verified readings of stored envelopes in one batch write; read them back."""
    topic = FolderTopic(new_folder(spark, "publish_verified_batch"))
    jobs.publish_verified(envelopes(spark, tables_dir, VERIFY_ENVELOPE), topic)
    return jobs.read_verified_messages(spark, topic)


# --- quality reports -----------------------------------------------------------


def rejected_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-sample readings failing verification, one flag per failed test,
    written to a quarantine folder and read back."""
    folder = new_folder(spark, "rejected_readings")
    jobs.quarantine_rejected(wire_records(spark, tables_dir), folder)
    return spark.read.parquet(folder)


def malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records yielding no reading, with the reason; the raw records go to quarantine."""
    folder = new_folder(spark, "malformed_messages")
    jobs.quarantine_malformed(wire_records(spark, tables_dir), folder)
    return spark.read.parquet(folder).select("partition", "offset", "reason")


def verification_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts: messages, parsed, later samples, candidates, each test, verified."""
    return audit.verification_funnel(wire_records(spark, tables_dir))


def ignored_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples after the first in each record, which verification ignores."""
    return audit.ignored_samples(wire_records(spark, tables_dir))


def channel_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel name in first samples: candidates, allowed or not, verified."""
    return audit.channel_name_audit(_readings(spark, tables_dir))


def verified_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: verified readings and distinct channels among them."""
    return audit.verified_by_station(_verified(spark, tables_dir))


def clock_skewed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records produced before their newest sample (station clocks running behind)."""
    return audit.clock_skewed_messages(wire_records(spark, tables_dir))


def channel_value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, count, extremes and sketch quantiles of real verified values."""
    return audit.channel_value_ranges(_verified(spark, tables_dir))


def station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: messages, first and last producer time, verified readings, channels."""
    return audit.station_inventory(wire_records(spark, tables_dir))


def stale_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, channels with verified readings but none in its last day of messages."""
    return audit.stale_channels(wire_records(spark, tables_dir))


def channel_status_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel name, how often each status code and valid flag occurs among candidates."""
    return audit.channel_status_codes(_readings(spark, tables_dir))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and channel, the verified reading with the latest sample time."""
    return audit.latest_readings(_verified(spark, tables_dir))


def station_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, stretches of whole hours without any sample."""
    return audit.station_reporting_gaps(wire_records(spark, tables_dir))


def sentinel_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and channel, verified readings carrying -9999 or NaN."""
    return audit.sentinel_readings(_verified(spark, tables_dir))


def redelivered_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified readings that repeat because their payload was delivered again."""
    return audit.redelivered_readings(wire_records(spark, tables_dir))


def verified_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, channel and UTC hour: verified readings and value statistics."""
    return audit.verified_hourly_stats(_verified(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once, with copies and first and last record time.

    Nothing is parsed, so the aggregate's own shuffle gives all the parallelism.
    """
    return audit.duplicate_payloads(wire_records(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records produced more than an hour after their newest sample."""
    return audit.late_messages(wire_records(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON key in the payloads, how often it occurs and how often its value is lost."""
    return drift.schema_drift(wire_records(spark, tables_dir))


def station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day: messages, candidates, verified readings and failed tests."""
    return audit.station_daily_summary(wire_records(spark, tables_dir))


# --- tables by time of measurement ------------------------------------------------


def observation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station and measuring time, one column per channel; written by day."""
    out = new_folder(spark, "observation_table")
    table = observations.observation_table(wire_records(spark, tables_dir))
    write_by_day(table.withColumn("day", utc_day("datetime")), out)
    return spark.read.schema(table.schema).parquet(out).drop("day")


def frozen_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and channel, the longest run of equal values: sensors stuck on one value
    still send good flags."""
    return series.longest_runs(series.observed_values(wire_records(spark, tables_dir)))


def rain_onsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When rain sets in at each station, with the last temperature and humidity before it."""
    return series.rain_onsets(wire_records(spark, tables_dir))


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-weighted hourly means per station and channel, so that stations can be compared."""
    return series.hourly_series(series.observed_values(wire_records(spark, tables_dir)))


def daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather per station: temperatures, rain, humidity and the strongest gust."""
    return series.daily_weather(wire_records(spark, tables_dir))


def recover_later_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified readings that only later samples hold, written to a folder apart from
    verified output and read back."""
    out = new_folder(spark, "recovered_samples")
    recovered = series.recovered_values(wire_records(spark, tables_dir))
    recovered.write.parquet(out)
    return spark.read.schema(recovered.schema).parquet(out)


def reading_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified readings of every raw source without repeats, with the sources that hold
    each; written to a new folder and read back."""

    def texts(table: str, column: str) -> DataFrame:
        lines = spark.read.parquet(table_path(tables_dir, table)).select(F.col(column).alias("value"))
        return verified_envelope_readings(parse_texts(lines, VERIFY_ENVELOPE))

    archived = spark.read.parquet(table_path(tables_dir, "archive_lines")).select(F.from_json("line", PAYLOAD)["value"].alias("value"))
    history = merge_histories({
        "topic": _verified(spark, tables_dir),
        "archive": jobs.verified_payloads(archived),
        "landed": texts("landed_lines", "line"),
        "dumps": texts("station_dumps", "body"),
        "envelopes": verify_envelopes(spark, tables_dir),
    })
    out = new_folder(spark, "reading_history")
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def archive_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw archive stored anew by day of measurement, for replays of single days."""
    out = new_folder(spark, "archive_by_day")
    lines = spark.read.parquet(table_path(tables_dir, "archive_lines"))
    payloads = lines.select(F.from_json("line", PAYLOAD)["value"].alias("value"))
    write_by_day(observations.payload_days(payloads), out)
    return spark.read.schema("value string, day date").parquet(out).select("day", "value")


# --- streams -------------------------------------------------------------------


def verify_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the raw topic through the verify stream; return the published messages' fields."""
    return _published_by_stream(spark, tables_dir, None)


def _published_by_stream(spark: SparkSession, tables_dir: str, seconds: float | None) -> DataFrame:
    root = new_folder(spark, "verify_stream")
    topic = FolderTopic(f"{root}/topic")
    query = jobs.verify_stream(wire_stream(spark, tables_dir), topic, f"{root}/checkpoint", ONCE)
    run_bounded(query, seconds=seconds)
    return jobs.read_verified_messages(spark, topic)


def verify_and_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stream that verifies and quarantines with a single parse per message;
    returns the published readings (quarantines are written beside them)."""
    root = new_folder(spark, "verify_and_quarantine")
    topic = FolderTopic(f"{root}/topic")
    query = jobs.verify_and_quarantine_stream(
        wire_stream(spark, tables_dir), topic, f"{root}/rejected", f"{root}/malformed", f"{root}/checkpoint", ONCE
    )
    run_bounded(query, seconds=None)
    return jobs.read_verified_messages(spark, topic)


def run_bounded_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verify stream, stopped after at most 60 seconds.

    The caller owns the session here, so it is left open; the standalone entry
    point (``python -m stationflow run-bounded-verify``) also ends its session.
    """
    return _published_by_stream(spark, tables_dir, DEFAULT_RUN_SECONDS)


def archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the raw topic through the archive stream; return the archive read back."""
    root = new_folder(spark, "archive_stream")
    query = jobs.archive_stream(
        wire_stream(spark, tables_dir), f"{root}/archive", f"{root}/checkpoint", ONCE
    )
    run_bounded(query, seconds=None)
    return read_archive(spark, f"{root}/archive")


def archive_and_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and verify streams side by side on one source, each with its own
    checkpoint; returns the verify stream's published readings."""
    root = new_folder(spark, "archive_and_verify")
    topic = FolderTopic(f"{root}/topic")
    archive = jobs.archive_stream(
        wire_stream(spark, tables_dir), f"{root}/archive", f"{root}/archive-checkpoint", ONCE
    )
    verify = jobs.verify_stream(
        wire_stream(spark, tables_dir), topic, f"{root}/verify-checkpoint", ONCE
    )
    run_bounded(archive, verify, seconds=None)
    return jobs.read_verified_messages(spark, topic)


def fan_out_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stream whose batches go to a Parquet copy and a topic; returns the Parquet copy."""
    root = new_folder(spark, "fan_out_batches")
    query = jobs.fan_out_payloads(
        wire_stream(spark, tables_dir),
        f"{root}/parquet",
        FolderTopic(f"{root}/topic"),
        f"{root}/checkpoint",
        ONCE,
    )
    run_bounded(query, seconds=None)
    return spark.read.parquet(f"{root}/parquet").select("value")


# --- single steps of the transform, over the whole retained topic ---------------


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return norm.parse_envelope(norm.decode_payload(wire_records(spark, tables_dir)), ENVELOPE)


def expand_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload's envelope fields as columns: stationId, data."""
    return norm.expand_envelope(_parsed(spark, tables_dir).drop("value"))


def sample_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """stationId, and the first sample's datetime text and channel list."""
    return norm.first_sample_channels(norm.decode_payload(wire_records(spark, tables_dir)), ENVELOPE)


def explode_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per channel element of each first sample: stationId, datetime, entry."""
    return norm.explode_channels(sample_fields(spark, tables_dir))


def channel_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel element's name (as channel), value, status and valid flag."""
    return norm.channel_fields(explode_channels(spark, tables_dir))


def flagged_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose station flagged them valid."""
    return _readings(spark, tables_dir).where(rules.flagged_valid())


def status_ok(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the good status code."""
    return _readings(spark, tables_dir).where(rules.status_ok())


def known_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose channel name is on the allow-list."""
    return _readings(spark, tables_dir).where(rules.known_channel())


def drop_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified readings without their flags (same rows as ``verify_readings``)."""
    return norm.drop_quality_flags(verify_rule(_readings(spark, tables_dir)))


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified readings encoded as one JSON message each, in ``value``."""
    return norm.encode_json(_verified(spark, tables_dir))
