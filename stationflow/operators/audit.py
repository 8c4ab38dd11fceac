"""Data-quality reports over the raw topic.

Verification silently drops a lot: unparseable messages, later samples, readings
that fail a test. These reports make each of those losses visible. They take raw
records (``partition``, ``offset``, ``timestamp`` and the payload ``value``) and
use the same parse and first-sample rules as verification, so their numbers add
up to what the verify jobs produce.

Scale notes: per-record reports (``late_messages``, ``ignored_samples``,
``malformed_messages``) are single map stages. Grouped reports aggregate with a
map-side partial aggregate first, so a station or a payload that holds a large
share of all records never lands in one task as raw rows. The funnel counts
per-message array sizes with higher-order functions instead of exploding.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.json import is_json_object
from stationflow.functions.rules import (
    flagged_valid,
    known_channel,
    measured,
    passes_verification,
    status_ok,
)
from stationflow.functions.timestamps import parse_instant, utc_day
from stationflow.operators.normalize import (
    expand_envelope,
    normalize_readings,
    parse_envelope,
    payload_text,
)
from stationflow.operators.rows import keep_rows
from stationflow.schema import CHANNELS, SENTINEL_VALUE, STATUS_OK, VERIFY_ENVELOPE

def _count(arr: Column) -> Column:
    """Number of elements, 0 for a null array, under ANSI and legacy settings alike."""
    return F.coalesce(F.array_size(arr), F.lit(0))


def _parsed_object(payload: Column, station: Column, data: Column) -> Column:
    """The payload is one JSON object.

    A non-null parsed field proves it; only when every field is null (``{}``,
    an object of unknown keys, or unparseable text) is the text checked again.
    """
    return (
        F.when(payload.isNull(), F.lit(False))
        .when(station.isNotNull() | data.isNotNull(), F.lit(True))
        .otherwise(is_json_object(payload))
    )


def rejected_readings(
    readings: DataFrame, names: Iterable[str] = CHANNELS, status: int = STATUS_OK
) -> DataFrame:
    """Readings that fail verification, with one flag per failed test.

    Flags: ``not_valid`` (valid is not true), ``bad_status`` (status is not
    ``status``), ``unknown_channel`` (name null or not allowed) and ``no_value``.
    """
    names = list(names)
    flagged = readings.select(
        *readings.columns,
        (~flagged_valid()).alias("not_valid"),
        (~status_ok(status)).alias("bad_status"),
        (~known_channel(names)).alias("unknown_channel"),
        (~measured()).alias("no_value"),
    )
    return flagged.where(
        F.col("not_valid") | F.col("bad_status") | F.col("unknown_channel") | F.col("no_value")
    )


def malformed_messages(records: DataFrame) -> DataFrame:
    """Records that yield no candidate reading at all, with the first reason.

    Reasons, in order: ``null_payload``; ``unparseable`` (not one JSON object);
    ``no_sample`` (``data`` missing, null or empty, or its first element null);
    ``no_channels`` (that sample's channels missing, null or empty). Records with
    at least one candidate, even a failing one, are not listed. All input columns
    are kept, so the raw payload can be written to a quarantine folder.
    """
    parsed = expand_envelope(parse_envelope(payload_text(records), VERIFY_ENVELOPE))
    return malformed_parsed(parsed, records.columns)


def malformed_reason() -> Column:
    """Why a parsed record yields no candidate reading, or null when it yields one.

    Reads the payload text ``value`` and the parsed ``stationId`` and ``data``.
    """
    sample = F.try_element_at(F.col("data"), F.lit(1))
    return (
        F.when(F.col("value").isNull(), F.lit("null_payload"))
        .when(
            ~_parsed_object(F.col("value"), F.col("stationId"), F.col("data")),
            F.lit("unparseable"),
        )
        .when(sample.isNull(), F.lit("no_sample"))
        .when(_count(sample["channels"]) == 0, F.lit("no_channels"))
    )


def malformed_parsed(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """``malformed_messages`` over records already parsed into ``stationId`` and
    ``data`` beside their payload text ``value``; keeps ``columns``."""
    listed = parsed.select(*[F.col(f"`{c}`") for c in columns], malformed_reason().alias("reason"))
    return keep_rows(listed, lambda row: row["reason"].isNotNull())


def verification_funnel(
    records: DataFrame, names: Iterable[str] = CHANNELS, status: int = STATUS_OK
) -> DataFrame:
    """One row counting what survives each stage and each test.

    ``messages`` (all records), ``parsed`` (one JSON object), ``later_samples``
    (parsed records whose data holds two or more samples), ``candidates``
    (elements of first samples' channels, null elements included),
    ``pass_valid``, ``pass_status``, ``pass_channel`` (each test alone over the
    candidates) and ``verified`` (all tests and a value).
    """
    names = list(names)
    parsed = expand_envelope(parse_envelope(payload_text(records.select("value")), VERIFY_ENVELOPE))
    channels = F.try_element_at(F.col("data"), F.lit(1))["channels"]

    def passing(test) -> Column:
        return _count(F.filter(channels, test))

    per_message = parsed.select(
        _parsed_object(F.col("value"), F.col("stationId"), F.col("data")).alias("parsed"),
        (_count(F.col("data")) >= 2).alias("later"),
        _count(channels).alias("candidates"),
        passing(lambda c: flagged_valid(c["valid"])).alias("pass_valid"),
        passing(lambda c: status_ok(status, c["status"])).alias("pass_status"),
        passing(lambda c: known_channel(names, c["name"])).alias("pass_channel"),
        passing(
            lambda c: passes_verification(names, status, c["name"], c["value"], c["status"], c["valid"])
        ).alias("verified"),
    )
    return per_message.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("parsed")).alias("parsed"),
        F.count_if(F.col("parsed") & F.col("later")).alias("later_samples"),
        *[
            F.sum(c).cast("bigint").alias(c)
            for c in ("candidates", "pass_valid", "pass_status", "pass_channel", "verified")
        ],
    ).select(
        "messages",
        "parsed",
        "later_samples",
        *[
            F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
            for c in ("candidates", "pass_valid", "pass_status", "pass_channel", "verified")
        ],
    )


def station_daily_summary(
    records: DataFrame, names: Iterable[str] = CHANNELS, status: int = STATUS_OK
) -> DataFrame:
    """Per station and UTC day of the record: what came in and what failed.

    ``messages`` counts all records, ``candidates`` the elements of their first
    samples' channels, ``verified`` those that pass every test; the other columns
    count the candidates that fail each test alone. Records without a station id,
    unusable ones included, are one group. Counts are made within each message, so
    one aggregate of numbers follows one parse.
    """
    names = list(names)
    parsed = expand_envelope(
        parse_envelope(payload_text(records.select("timestamp", "value")), VERIFY_ENVELOPE)
    )
    channels = F.try_element_at(F.col("data"), F.lit(1))["channels"]
    tests = {
        "verified": lambda c: passes_verification(names, status, c["name"], c["value"], c["status"], c["valid"]),
        "not_valid": lambda c: ~flagged_valid(c["valid"]),
        "bad_status": lambda c: ~status_ok(status, c["status"]),
        "unknown_channel": lambda c: ~known_channel(names, c["name"]),
        "no_value": lambda c: ~measured(c["value"]),
    }
    per_message = parsed.select(
        "stationId",
        utc_day("timestamp").alias("day"),
        _count(channels).alias("candidates"),
        *[_count(F.filter(channels, test)).alias(name) for name, test in tests.items()],
    )
    return per_message.groupBy("stationId", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.sum(name).cast("bigint").alias(name) for name in ("candidates", *tests)],
    )


def ignored_samples(records: DataFrame) -> DataFrame:
    """One row per sample at position 2 or later (1-based) of every record.

    Columns: the record's ``partition`` and ``offset``, the sample's
    ``position``, its ``datetime`` text and ``n_channels`` (elements of its
    channels, null elements counted; null when channels or the sample is null).
    """
    parsed = expand_envelope(
        parse_envelope(payload_text(records.select("partition", "offset", "value")), VERIFY_ENVELOPE)
    )
    exploded = parsed.select(
        "partition", "offset", F.posexplode_outer(F.col("data")).alias("pos", "sample")
    )
    return exploded.where(F.col("pos") >= 1).select(
        "partition",
        "offset",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("sample.datetime").alias("datetime"),
        F.array_size(F.col("sample.channels")).cast("int").alias("n_channels"),
    )


def channel_name_audit(
    readings: DataFrame, names: Iterable[str] = CHANNELS, status: int = STATUS_OK
) -> DataFrame:
    """Per channel name seen in first samples: how often, whether allowed, how often verified.

    Names are exact text; null names and null elements form one group with a
    null ``channel``.
    """
    names = list(names)
    counted = readings.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count_if(passes_verification(names, status)).alias("n_verified"),
    )
    return counted.select(
        "channel",
        known_channel(names).alias("allowed"),
        "n_candidates",
        "n_verified",
    )


def verified_by_station(verified: DataFrame) -> DataFrame:
    """Per station: verified readings and the distinct channels they cover.

    A null station id is one group. The distinct count is planned by Spark as
    two aggregation levels, each with a map-side partial aggregate, so a busy
    station costs one partial row per task rather than its raw readings.
    """
    return verified.groupBy("stationId").agg(
        F.count(F.lit(1)).alias("n_verified"),
        F.countDistinct("channel").alias("n_channels"),
    )


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payloads carried by two or more records, compared byte for byte.

    Null payloads are left out. Grouping is on the raw bytes, so white space,
    key order and case all count and nothing is parsed.
    """
    grouped = (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("n_copies") >= 2)
    )
    return grouped.select(
        F.col("value").cast("string").alias("value"),
        "n_copies",
        "first_timestamp",
        "last_timestamp",
    )


def _record_lateness(records: DataFrame) -> DataFrame:
    """Per record: its newest strictly parsed sample instant and how many seconds
    its producer time lies after it (negative when before)."""
    parsed = expand_envelope(
        parse_envelope(
            payload_text(records.select("partition", "offset", "timestamp", "value")),
            VERIFY_ENVELOPE,
        )
    )
    newest = F.array_max(F.transform(F.col("data"), lambda s: parse_instant(s["datetime"])))
    with_newest = parsed.select(
        "partition", "offset", "stationId", newest.alias("newest_sample"), "timestamp"
    )
    lateness = (
        F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("newest_sample"))
    ).cast("double") / F.lit(1_000_000.0)
    return with_newest.select(
        "partition",
        "offset",
        "stationId",
        "newest_sample",
        "timestamp",
        lateness.alias("lateness_seconds"),
    )


def late_messages(records: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Records whose producer time is more than ``threshold_seconds`` after their newest sample.

    Every sample's ``datetime`` is parsed strictly (see ``parse_instant``); the
    newest parsed instant is compared with the record's ``timestamp``. Records
    without any parseable sample time are skipped.
    """
    # Records without any parseable sample time have a null lateness and fail
    # the test. See ``keep_rows`` for why this is not a plain filter.
    return keep_rows(
        _record_lateness(records), lambda row: row["lateness_seconds"] > F.lit(threshold_seconds)
    )


def clock_skewed_messages(records: DataFrame) -> DataFrame:
    """Records whose producer time lies before their newest sample: a station
    clock running behind, or samples stamped in the future.

    ``skew_seconds`` is how far before (positive). Records without any
    parseable sample time are skipped.
    """
    skewed = keep_rows(_record_lateness(records), lambda row: row["lateness_seconds"] < F.lit(0.0))
    return skewed.select(
        "partition",
        "offset",
        "stationId",
        "newest_sample",
        "timestamp",
        (-F.col("lateness_seconds")).alias("skew_seconds"),
    )


def first_sample_readings(records: DataFrame) -> DataFrame:
    """Flat readings of raw records (helper for audits that group readings)."""
    return normalize_readings(payload_text(records.select("value")))


def latest_readings(verified: DataFrame) -> DataFrame:
    """The latest verified reading per station and channel: current conditions.

    Readings are ordered by their sample instant (strictly parsed, see
    ``parse_instant``); readings without one are not candidates. Ties on the
    instant go to the greater value, then the greater datetime text, so the
    choice does not depend on the order rows arrive in. ``max_by`` aggregates
    map-side first, so a busy station costs one partial row per task and channel.
    Because the buffer holds text, Spark runs it as a sort-based aggregate;
    that is still cheaper than a join back or a per-key window.
    """
    keyed = verified.select(
        "stationId",
        "channel",
        F.struct(
            parse_instant(F.col("datetime")).alias("sampled_at"),
            F.col("value"),
            F.col("datetime"),
        ).alias("reading"),
    )
    latest = keyed.groupBy("stationId", "channel").agg(
        F.max_by(F.col("reading"), F.col("reading")).alias("latest")
    )
    return latest.where(F.col("latest.sampled_at").isNotNull()).select(
        "stationId",
        "channel",
        F.col("latest.sampled_at").alias("sampled_at"),
        F.col("latest.datetime").alias("datetime"),
        F.col("latest.value").alias("value"),
    )


def station_reporting_gaps(records: DataFrame, min_hours: int = 1) -> DataFrame:
    """Stretches of whole hours in which a station sent no sample at all.

    Every sample of every record counts (its ``datetime`` strictly parsed);
    the hours a station covered are its distinct UTC hours between its first and
    last sample. A gap is a run of at least ``min_hours`` uncovered hours:
    ``gap_start`` is the first silent hour, ``gap_end`` the next covered hour,
    ``silent_hours`` their distance in hours. Records without a station id are
    left out, since they cannot be told apart.

    Scale: records are first reduced to distinct (station, hour) pairs by an
    aggregate that combines map-side, so the window that follows sees at most
    one row per hour of a station's history, however many messages a busy
    station sends.
    """
    parsed = expand_envelope(parse_envelope(payload_text(records.select("value")), VERIFY_ENVELOPE))
    # Whole UTC hours, from epoch seconds so the session time zone cannot shift them.
    hours = F.array_distinct(
        F.transform(
            F.col("data"),
            lambda s: F.timestamp_seconds(F.floor(F.unix_seconds(parse_instant(s["datetime"])) / 3600) * 3600),
        )
    )
    # The station test sits inside the generator's input: a filter on stationId
    # would be pushed below the explode and repeat the parse.
    exploded = parsed.select(
        "stationId",
        F.explode_outer(F.when(F.col("stationId").isNotNull(), hours)).alias("hour"),
    )
    covered = exploded.where(F.col("hour").isNotNull()).distinct()
    previous = F.lag("hour").over(Window.partitionBy("stationId").orderBy("hour"))
    stepped = covered.select("stationId", previous.alias("previous"), F.col("hour").alias("gap_end"))
    silent = (F.unix_seconds(F.col("gap_end")) - F.unix_seconds(F.col("previous"))) / F.lit(3600) - F.lit(1)
    return stepped.select(
        "stationId",
        (F.col("previous") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        "gap_end",
        silent.cast("bigint").alias("silent_hours"),
    ).where(F.col("silent_hours") >= F.lit(min_hours))


def sentinel_readings(verified: DataFrame, sentinel: float = SENTINEL_VALUE) -> DataFrame:
    """Per station and channel: verified readings, and how many carry the
    no-measurement ``sentinel`` (-9999) or NaN as their value.

    Verification keeps such values on purpose (they are measurements as sent);
    this report shows where they are. Only groups with at least one are listed.
    """
    counted = verified.groupBy("stationId", "channel").agg(
        F.count(F.lit(1)).alias("n_verified"),
        F.count_if(F.col("value") == F.lit(sentinel)).alias("n_sentinel"),
        F.count_if(F.isnan("value")).alias("n_nan"),
    )
    return counted.where((F.col("n_sentinel") > 0) | (F.col("n_nan") > 0))


def redelivered_readings(records: DataFrame) -> DataFrame:
    """Verified readings of payloads delivered more than once, with ``n_copies``.

    One row per verified reading of each repeated payload (not per copy): a
    consumer that keeps repeats receives each of these ``n_copies`` times. The
    payloads are grouped first (byte for byte, map-side combined, as in
    ``duplicate_payloads``) and only the repeated ones are parsed.
    """
    from stationflow.operators.quality import verify_readings

    repeated = duplicate_payloads(records).select("n_copies", "value")
    readings = verify_readings(normalize_readings(repeated))
    return readings.select("stationId", "datetime", "channel", "value", "n_copies")


def verified_hourly_stats(verified: DataFrame, sentinel: float = SENTINEL_VALUE) -> DataFrame:
    """Per station, channel and UTC hour of the sample: verified readings and
    statistics of their real measurements.

    ``n_readings`` counts the verified readings; ``n_measured`` those whose
    value is neither NaN nor the no-measurement ``sentinel``; ``min_value``,
    ``max_value`` and ``mean_value`` are over the measured values (null when
    there are none). Readings without a strictly parsed sample time are left
    out. All buffers are fixed-width, so the aggregate hashes and combines
    map-side; the dropped no-time group is removed after it, where a plain
    filter would be pushed below the parse.
    """
    instant = parse_instant(F.col("datetime"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)
    real = ~F.isnan("value") & (F.col("value") != F.lit(sentinel))
    measured_value = F.when(real, F.col("value"))
    grouped = verified.groupBy("stationId", "channel", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(real).alias("n_measured"),
        F.min(measured_value).alias("min_value"),
        F.max(measured_value).alias("max_value"),
        F.avg(measured_value).alias("mean_value"),
    )
    return keep_rows(grouped, lambda row: row["hour"].isNotNull())


def channel_value_ranges(
    verified: DataFrame, sentinel: float = SENTINEL_VALUE, accuracy: int = 10_000
) -> DataFrame:
    """Per channel name, over all stations: the spread of real verified values.

    Real values exclude NaN and the ``sentinel``. ``n_measured``, ``min_value``
    and ``max_value`` are exact; ``p01``, ``p50`` and ``p99`` come from Spark's
    quantile sketch (``percentile_approx``): each is a value of the data whose
    rank is within ``n_measured / accuracy`` of the exact one. The sketch has a
    fixed size per channel and merges map-side, so a channel read by every
    station costs one partial sketch per task.
    """
    real = verified.where(~F.isnan("value") & (F.col("value") != F.lit(sentinel)))
    quantiles = F.percentile_approx("value", [0.01, 0.5, 0.99], accuracy)
    ranged = real.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_measured"),
        F.min("value").alias("min_value"),
        quantiles.alias("q"),
        F.max("value").alias("max_value"),
    )
    return ranged.select(
        "channel",
        "n_measured",
        "min_value",
        F.col("q")[0].alias("p01"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p99"),
        "max_value",
    )


def station_inventory(
    records: DataFrame, names: Iterable[str] = CHANNELS, status: int = STATUS_OK
) -> DataFrame:
    """A directory of stations: per station id (null is one group), its messages,
    first and last producer time, verified readings and the sorted channel names
    it has verified readings for.

    One parse and one aggregation: each record's distinct verified names (at
    most the allow-list) are exploded, and the record's own counts are taken from
    its first exploded row only. The per-station name set is therefore bounded
    by the allow-list, and every aggregate combines map-side.
    """
    names = list(names)
    parsed = expand_envelope(
        parse_envelope(payload_text(records.select("timestamp", "value")), VERIFY_ENVELOPE)
    )
    channels = F.try_element_at(F.col("data"), F.lit(1))["channels"]
    passing = F.filter(
        channels,
        lambda c: passes_verification(names, status, c["name"], c["value"], c["status"], c["valid"]),
    )
    per_record = parsed.select(
        "stationId",
        "timestamp",
        _count(passing).alias("n_verified"),
        F.array_distinct(F.transform(passing, lambda c: c["name"])).alias("names"),
    )
    exploded = per_record.select(
        "stationId",
        "timestamp",
        "n_verified",
        F.posexplode_outer("names").alias("pos", "channel"),
    )
    first_row = F.coalesce(F.col("pos"), F.lit(0)) == 0
    return exploded.groupBy("stationId").agg(
        F.count_if(first_row).alias("n_messages"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.sum(F.when(first_row, F.col("n_verified"))).cast("bigint").alias("n_verified"),
        F.array_sort(F.collect_set("channel")).alias("channels"),
    )


def stale_channels(
    records: DataFrame,
    hours: int = 24,
    names: Iterable[str] = CHANNELS,
    status: int = STATUS_OK,
) -> DataFrame:
    """Channels a station has verified readings for, but none within the last
    ``hours`` before its latest message: sensors that went quiet or started failing.

    Times are producer times of records. ``last_verified`` is the latest record
    with a verified reading of the channel; ``station_last_message`` the
    station's latest record of any kind. Records without a station id are left
    out. One parse and one aggregate by (station, channel); the window that
    finds each station's latest message sees at most one row per allowed name
    plus one, so a busy station never lands in one task as raw rows.
    """
    names = list(names)
    parsed = expand_envelope(
        parse_envelope(payload_text(records.select("timestamp", "value")), VERIFY_ENVELOPE)
    )
    channels = F.try_element_at(F.col("data"), F.lit(1))["channels"]
    passing = F.filter(
        channels,
        lambda c: passes_verification(names, status, c["name"], c["value"], c["status"], c["valid"]),
    )
    # A null entry stands for the record itself, so every record counts towards
    # its station's latest message. Records without a station id only reach the
    # null channel of the null station, which the final test drops.
    entries = F.when(
        F.col("stationId").isNotNull(),
        F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(F.transform(passing, lambda c: c["name"]))),
    )
    exploded = parsed.select("stationId", "timestamp", F.explode_outer(entries).alias("channel"))
    latest = exploded.groupBy("stationId", "channel").agg(F.max("timestamp").alias("last_seen"))
    station_last = F.max("last_seen").over(Window.partitionBy("stationId"))
    with_station = latest.select("stationId", "channel", "last_seen", station_last.alias("station_last_message"))
    stale = (F.unix_micros("station_last_message") - F.unix_micros("last_seen")) > F.lit(hours * 3_600_000_000)
    return with_station.where(F.col("channel").isNotNull() & stale).select(
        "stationId",
        "channel",
        F.col("last_seen").alias("last_verified"),
        "station_last_message",
    )


def channel_status_codes(readings: DataFrame) -> DataFrame:
    """Per channel name among first-sample candidates: how often each status code
    and valid flag combination occurs, to see which sensors report trouble.

    Names, codes and flags are taken as sent (null is a value of its own). The
    aggregate combines map-side, so a busy channel costs one partial row per
    task and combination.
    """
    return readings.groupBy("channel", "status", "valid").agg(
        F.count(F.lit(1)).alias("n_candidates")
    )
