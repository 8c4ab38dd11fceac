"""End-to-end verification jobs.

Each job takes its sources and sinks as arguments and composes the operators;
the caller owns the session. Batch and streaming jobs share one transform
(``verified_readings``), so a backfill over the retained topic gives exactly
what the stream published for the same records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators.audit import malformed_messages, malformed_reason, rejected_readings
from stationflow.operators.normalize import (
    channel_fields,
    decode_payload,
    drop_quality_flags,
    encode_json,
    expand_envelope,
    explode_channels,
    first_sample,
    normalize_readings,
    parse_envelope,
    payload_text,
    sample_fields,
)
from stationflow.operators.quality import verified_envelope_readings, verified_readings, verify_readings
from stationflow.schema import VERIFIED, VERIFY_ENVELOPE
from stationflow.sinks.files import write_json, write_json_stream, write_rows
from stationflow.sinks.observations import merge_observations
from stationflow.sinks.topic import FolderTopic, KafkaTopic, publish_batch, publish_stream, read_published
from stationflow.sources.files import read_archive, read_json_documents, read_json_lines, stream_json_lines
from stationflow.streaming.fanout import fan_out, parquet_batch_writer, topic_batch_writer
from stationflow.streaming.silence import silences

RECORD_COLUMNS = ["partition", "offset", "timestamp", "key", "value"]


def verified_payloads(records: DataFrame) -> DataFrame:
    """Raw topic records to verified readings."""
    return verified_readings(decode_payload(records))


def verify_stream(
    source: DataFrame,
    sink: KafkaTopic | FolderTopic,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Raw messages in, verified readings out, one keyless JSON message per reading.

    ``source`` is a stream of topic records (only ``value`` is read).
    ``checkpoint`` must belong to this query alone; a restart on it continues
    from the recorded offsets without losing messages. A message folder receives
    each reading once; Kafka receives it at least once (a batch retried after a
    failure may be published again).
    """
    return publish_stream(encode_json(verified_payloads(source)), sink, checkpoint, trigger)


def publish_once(
    source: DataFrame,
    sink: KafkaTopic | FolderTopic,
    checkpoint: str,
    trigger: dict | None = None,
    within: str = "1 hour",
) -> StreamingQuery:
    """Like ``verify_stream``, but a payload that is delivered again counts once.

    Payloads are told apart by a digest of their bytes. The stream remembers each for at
    least ``within`` of event time after its first delivery and then forgets it, so what
    is remembered stays bounded; the checkpoint keeps it across restarts. ``source`` must
    come in order of ``timestamp``, give or take ``within``: later records are dropped.
    """
    digests = source.select("timestamp", "value", F.unhex(F.sha2("value", 256)).alias("digest")).where("value is not null")
    first = digests.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(["digest"])
    return verify_stream(first, sink, checkpoint, trigger)


def watch_silences(source: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append alarms for silent stations, and their end, to a folder as Parquet.

    The file sink's commit log and the checkpoint keep an alarm from being lost or
    repeated across restarts.
    """
    writer = silences(source).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(folder)


def keep_observations(source: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch into the observation table in ``folder``.

    The checkpoint keeps messages from being read again; a batch retried after a failure
    changes nothing that it changed before.
    """

    def merge(batch: DataFrame, _: int) -> None:
        merge_observations(batch, folder)

    writer = source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def archive_stream(
    source: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Store every payload unparsed, as ``{"value": payload}`` JSON lines.

    Nothing is checked, dropped or deduplicated: the archive is the replayable
    record of what arrived, malformed text included.
    """
    return write_json_stream(decode_payload(source), path, checkpoint, trigger)


def fan_out_payloads(
    source: DataFrame,
    parquet_folder: str,
    topic: KafkaTopic | FolderTopic,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Copy each micro-batch's payloads to Parquet and publish them to a topic."""
    writers = [parquet_batch_writer(parquet_folder), topic_batch_writer(topic)]
    return fan_out(decode_payload(source), writers, checkpoint, trigger)


def verify_landing_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Verify each new JSON-lines file dropped in ``landing`` and append the rows
    to ``out``. The checkpoint remembers processed files, so each file is
    verified once across restarts."""
    envelopes = stream_json_lines(spark, landing, VERIFY_ENVELOPE, max_files_per_trigger)
    return write_json_stream(verified_envelope_readings(envelopes), out, checkpoint, trigger)


def verify_files(spark: SparkSession, path: str, out: str, compression: str | None = None) -> int:
    """Verify landed JSON-lines envelope files and write the readings as JSON lines.

    ``path`` is a folder or glob; ``out`` must not exist yet. Returns the number
    of readings written. Files are parsed with only the fields verification reads.
    """
    verified = verified_envelope_readings(read_json_lines(spark, path, VERIFY_ENVELOPE))
    return write_json(verified, out, compression=compression)


def verify_documents(spark: SparkSession, path: str) -> DataFrame:
    """Verified readings from pretty-printed JSON documents, one document per file."""
    return verified_envelope_readings(read_json_documents(spark, path, VERIFY_ENVELOPE))


def verify_envelopes_strict(envelopes: DataFrame, out: str) -> int:
    """Verify parsed envelopes strictly and write the rows.

    A candidate reading lacking value, status or valid fails the job; the
    write is then aborted and no rows are committed to ``out``.
    """
    return write_json(verified_envelope_readings(envelopes, on_null="error"), out)


def replay_archive(spark: SparkSession, path: str) -> DataFrame:
    """Re-run verification over the raw archive, as if the messages arrived again."""
    return verified_readings(read_archive(spark, path))


def reverify_topic(records: DataFrame, out: str, compression: str | None = None) -> int:
    """Backfill: verify every retained record and write the readings to a new folder."""
    return write_json(verified_payloads(records), out, compression=compression)


def publish_verified(envelopes: DataFrame, target: KafkaTopic | FolderTopic) -> None:
    """Verify parsed envelopes and publish the readings in one bounded write."""
    publish_batch(encode_json(verified_envelope_readings(envelopes)), target)


def read_verified_messages(spark: SparkSession, target: KafkaTopic | FolderTopic) -> DataFrame:
    """Published verified-reading messages, decoded back into their four fields."""
    parsed = read_published(spark, target).select(F.from_json("value", VERIFIED).alias("r"))
    return parsed.select("r.*")


def quarantine_streams(
    source: DataFrame,
    rejected_folder: str,
    malformed_folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Quarantine continuously, beside the verify stream: failing readings with
    their flags, and raw records that yield no reading with the reason. Both are
    stateless per record; each query keeps its own checkpoint under ``checkpoint``."""
    rejected = rejected_readings(normalize_readings(payload_text(source.select("value"))))
    malformed = malformed_messages(source.select("partition", "offset", "timestamp", "key", "value"))
    queries = []
    for name, frame, folder in (("rejected", rejected, rejected_folder), ("malformed", malformed, malformed_folder)):
        writer = frame.writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", f"{checkpoint}/{name}"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        queries.append(writer.start(folder))
    return queries[0], queries[1]


def verify_and_quarantine_stream(
    source: DataFrame,
    sink: KafkaTopic | FolderTopic,
    rejected_folder: str,
    malformed_folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Verify, and quarantine what fails, with one JSON parse per message.

    Running the verify stream and the quarantine streams side by side parses
    every message once per query. Here each micro-batch is parsed once, cached,
    and handed to three writers: verified readings to ``sink``, failing readings
    and unusable records to their quarantine folders (Parquet, replaced per batch
    id, so a retried batch does not duplicate them; Kafka receives retried
    readings again). The malformed reason is decided before caching, and only
    malformed records keep their raw payload and key in the cache.
    """
    parsed = expand_envelope(parse_envelope(payload_text(source.select(*RECORD_COLUMNS)), VERIFY_ENVELOPE))
    reason = malformed_reason()
    tagged = parsed.select(
        "partition",
        "offset",
        "timestamp",
        F.when(reason.isNotNull(), F.col("key")).alias("key"),
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
        "stationId",
        "data",
        reason.alias("reason"),
    )

    def readings(batch: DataFrame) -> DataFrame:
        lifted = sample_fields(first_sample(batch.select("stationId", "data")))
        return channel_fields(explode_channels(lifted))

    publish = topic_batch_writer(sink)

    def write_verified(batch: DataFrame, batch_id: int) -> None:
        publish(encode_json(drop_quality_flags(verify_readings(readings(batch)))), batch_id)

    def write_rejected(batch: DataFrame, batch_id: int) -> None:
        rejected_readings(readings(batch)).write.mode("overwrite").parquet(f"{rejected_folder}/batch_id={batch_id}")

    def write_malformed(batch: DataFrame, batch_id: int) -> None:
        listed = batch.where(F.col("reason").isNotNull()).select(*RECORD_COLUMNS, "reason")
        listed.write.mode("overwrite").parquet(f"{malformed_folder}/batch_id={batch_id}")

    return fan_out(tagged, [write_verified, write_rejected, write_malformed], checkpoint, trigger)


def quarantine_rejected(records: DataFrame, folder: str) -> int:
    """Write the first-sample readings that fail verification, with their flags,
    as Parquet to a quarantine folder apart from verified output."""
    rejected = rejected_readings(normalize_readings(payload_text(records.select("value"))))
    return write_rows(rejected, folder, "parquet")


def quarantine_malformed(records: DataFrame, folder: str) -> int:
    """Write raw records that yield no reading, raw payload and reason included,
    as Parquet to a quarantine folder."""
    listed = malformed_messages(records.select("partition", "offset", "timestamp", "key", "value"))
    return write_rows(listed, folder, "parquet")
