"""Standalone entry points for the verification jobs.

Each subcommand builds its own session, runs one job with the sources, sinks
and checkpoint given as arguments, and ends the session when done::

    python -m stationflow verify-stream --servers HOST:9092 --source-topic RAW \\
        --sink-topic VERIFIED --checkpoint PATH [--seconds 60]
    python -m stationflow archive-stream --servers HOST:9092 --source-topic RAW \\
        --path ARCHIVE --checkpoint PATH [--seconds 60]
    python -m stationflow verify-and-quarantine --servers HOST:9092 --source-topic RAW \\
        --sink-topic VERIFIED --rejected REJ --malformed BAD --checkpoint PATH
    python -m stationflow quarantine-stream --servers HOST:9092 --source-topic RAW \\
        --rejected REJ --malformed BAD --checkpoint PATH [--seconds 60]
    python -m stationflow verify-files --input 'LANDING/*.jsonl' --output OUT
    python -m stationflow verify-landing --landing DIR --output OUT --checkpoint PATH
    python -m stationflow verify-documents --input DUMPS --output OUT
    python -m stationflow replay-archive --archive ARCHIVE --output OUT
    python -m stationflow reverify-topic --servers HOST:9092 --source-topic RAW --output OUT

Instead of a broker, ``--source-table`` replays a Parquet copy of the raw topic
and ``--sink-folder`` stores published messages as JSON lines.
"""

from __future__ import annotations

import argparse
import sys

from stationflow.plans import jobs
from stationflow.session import build_session
from stationflow.sinks.files import write_json
from stationflow.sinks.topic import FolderTopic, KafkaTopic
from stationflow.sources.topic import read_topic, read_topic_batch, read_topic_table, stream_topic_table
from stationflow.streaming.control import DEFAULT_RUN_SECONDS, run_bounded


def _source_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--source-topic", help="topic carrying raw station messages")
    parser.add_argument("--source-table", help="Parquet copy of the raw topic, replayed instead of Kafka")
    parser.add_argument("--min-partitions", help="split topic partitions over at least this many tasks")
    parser.add_argument("--max-offsets-per-trigger", help="cap on records per micro-batch")


def _stream_source(spark, args):
    if args.source_table:
        return stream_topic_table(spark, args.source_table)
    if not (args.servers and args.source_topic):
        raise SystemExit("give --servers and --source-topic, or --source-table")
    extra = {}
    if getattr(args, "min_partitions", None):
        extra["minPartitions"] = args.min_partitions
    if getattr(args, "max_offsets_per_trigger", None):
        extra["maxOffsetsPerTrigger"] = args.max_offsets_per_trigger
    return read_topic(spark, args.servers, args.source_topic, **extra)


def _batch_source(spark, args):
    if args.source_table:
        return read_topic_table(spark, args.source_table)
    if not (args.servers and args.source_topic):
        raise SystemExit("give --servers and --source-topic, or --source-table")
    extra = {"minPartitions": args.min_partitions} if getattr(args, "min_partitions", None) else {}
    return read_topic_batch(spark, args.servers, args.source_topic, **extra)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job in its own session, and end it."""
    parser = argparse.ArgumentParser(prog="python -m stationflow", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE",
        help="Spark setting, repeatable; overrides the recommended settings",
    )
    sub = parser.add_subparsers(dest="command", required=True)

    verify = sub.add_parser("verify-stream", help="raw messages to verified readings on a topic")
    _source_args(verify)
    verify.add_argument("--sink-topic")
    verify.add_argument("--sink-folder")
    verify.add_argument("--checkpoint", required=True)
    verify.add_argument("--seconds", type=float, default=DEFAULT_RUN_SECONDS)

    bounded = sub.add_parser("run-bounded-verify", help="verify stream for at most --seconds, then end")
    _source_args(bounded)
    bounded.add_argument("--sink-topic")
    bounded.add_argument("--sink-folder")
    bounded.add_argument("--checkpoint", required=True)
    bounded.add_argument("--seconds", type=float, default=DEFAULT_RUN_SECONDS)

    once = sub.add_parser("publish-once", help="verify stream that publishes a payload delivered again only once")
    _source_args(once)
    once.add_argument("--sink-topic")
    once.add_argument("--sink-folder")
    once.add_argument("--checkpoint", required=True)
    once.add_argument("--within", default="1 hour", help="how long after a payload its repeats are recognised")
    once.add_argument("--seconds", type=float, default=DEFAULT_RUN_SECONDS)

    silence = sub.add_parser("watch-silences", help="alarms for stations that fall silent, and their end")
    _source_args(silence)
    silence.add_argument("--alarms", required=True, help="folder the alarms are appended to")
    silence.add_argument("--checkpoint", required=True)
    silence.add_argument("--seconds", type=float, default=DEFAULT_RUN_SECONDS)

    observations = sub.add_parser("keep-observations", help="merge new messages into the observation table")
    _source_args(observations)
    observations.add_argument("--table", required=True, help="folder of the table, used by no other job")
    observations.add_argument("--checkpoint", required=True)
    observations.add_argument("--seconds", type=float, default=DEFAULT_RUN_SECONDS)

    archive = sub.add_parser("archive-stream", help="store every raw payload as JSON lines")
    _source_args(archive)
    archive.add_argument("--path", required=True)
    archive.add_argument("--checkpoint", required=True)
    archive.add_argument("--seconds", type=float, default=DEFAULT_RUN_SECONDS)

    quarantine = sub.add_parser("quarantine-stream", help="rejected readings and malformed messages, continuously")
    _source_args(quarantine)
    quarantine.add_argument("--rejected", required=True, help="folder for failing readings")
    quarantine.add_argument("--malformed", required=True, help="folder for messages yielding no reading")
    quarantine.add_argument("--checkpoint", required=True)
    quarantine.add_argument("--seconds", type=float, default=DEFAULT_RUN_SECONDS)

    combined = sub.add_parser(
        "verify-and-quarantine", help="verify stream plus quarantines, one parse per message"
    )
    _source_args(combined)
    combined.add_argument("--sink-topic")
    combined.add_argument("--sink-folder")
    combined.add_argument("--rejected", required=True)
    combined.add_argument("--malformed", required=True)
    combined.add_argument("--checkpoint", required=True)
    combined.add_argument("--seconds", type=float, default=DEFAULT_RUN_SECONDS)

    files = sub.add_parser("verify-files", help="landed JSON-lines files to verified JSON lines")
    files.add_argument("--input", required=True, help="folder or glob of landed files")
    files.add_argument("--output", required=True, help="new folder; the job fails if it exists")
    files.add_argument("--compression", help="codec for the JSON output, e.g. gzip or zstd")

    landing = sub.add_parser("verify-landing", help="verify each new JSON-lines file in a landing folder")
    landing.add_argument("--landing", required=True, help="folder new files are dropped in")
    landing.add_argument("--output", required=True, help="folder the readings are appended to")
    landing.add_argument("--checkpoint", required=True)
    landing.add_argument("--max-files-per-trigger", type=int)
    landing.add_argument("--seconds", type=float, default=DEFAULT_RUN_SECONDS)

    documents = sub.add_parser("verify-documents", help="pretty-printed dump documents to verified JSON lines")
    documents.add_argument("--input", required=True, help="folder or glob of document files")
    documents.add_argument("--output", required=True)

    replay = sub.add_parser("replay-archive", help="verify the raw archive again, into verified JSON lines")
    replay.add_argument("--archive", required=True, help="archive folder written by archive-stream")
    replay.add_argument("--output", required=True)

    backfill = sub.add_parser("reverify-topic", help="verify everything the topic retains, as a batch")
    _source_args(backfill)
    backfill.add_argument("--output", required=True)
    backfill.add_argument("--compression", help="codec for the JSON output, e.g. gzip or zstd")

    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"stationflow-{args.command}", master=args.master, conf=conf)

    if args.command in ("verify-stream", "run-bounded-verify", "publish-once", "verify-and-quarantine"):
        if args.sink_folder:
            sink = FolderTopic(args.sink_folder)
        elif args.servers and args.sink_topic:
            sink = KafkaTopic(args.servers, args.sink_topic)
        else:
            raise SystemExit("give --sink-topic (with --servers) or --sink-folder")
        if args.command == "verify-and-quarantine":
            query = jobs.verify_and_quarantine_stream(
                _stream_source(spark, args), sink, args.rejected, args.malformed, args.checkpoint
            )
        elif args.command == "publish-once":
            query = jobs.publish_once(_stream_source(spark, args), sink, args.checkpoint, within=args.within)
        else:
            query = jobs.verify_stream(_stream_source(spark, args), sink, args.checkpoint)
        run_bounded(query, seconds=args.seconds, session=spark)
    elif args.command == "watch-silences":
        query = jobs.watch_silences(_stream_source(spark, args), args.alarms, args.checkpoint)
        run_bounded(query, seconds=args.seconds, session=spark)
    elif args.command == "keep-observations":
        query = jobs.keep_observations(_stream_source(spark, args), args.table, args.checkpoint)
        run_bounded(query, seconds=args.seconds, session=spark)
    elif args.command == "archive-stream":
        query = jobs.archive_stream(_stream_source(spark, args), args.path, args.checkpoint)
        run_bounded(query, seconds=args.seconds, session=spark)
    elif args.command == "quarantine-stream":
        queries = jobs.quarantine_streams(
            _stream_source(spark, args), args.rejected, args.malformed, args.checkpoint
        )
        run_bounded(*queries, seconds=args.seconds, session=spark)
    elif args.command == "verify-landing":
        query = jobs.verify_landing_stream(
            spark, args.landing, args.output, args.checkpoint,
            max_files_per_trigger=args.max_files_per_trigger,
        )
        run_bounded(query, seconds=args.seconds, session=spark)
    elif args.command in ("verify-documents", "replay-archive"):
        if args.command == "verify-documents":
            verified = jobs.verify_documents(spark, args.input)
        else:
            verified = jobs.replay_archive(spark, args.archive)
        print(f"verified readings written: {write_json(verified, args.output)}")
        spark.stop()
    elif args.command == "verify-files":
        written = jobs.verify_files(spark, args.input, args.output, args.compression)
        print(f"verified readings written: {written}")
        spark.stop()
    elif args.command == "reverify-topic":
        written = jobs.reverify_topic(_batch_source(spark, args), args.output, args.compression)
        print(f"verified readings written: {written}")
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
