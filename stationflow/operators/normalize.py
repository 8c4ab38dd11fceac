"""From raw payload bytes to flat, long-format readings.

The steps mirror the shape of a message: decode the bytes, parse the envelope,
keep its first sample, explode its channels, and lift each channel's fields to
columns. Each step keeps the columns it does not consume (for example a record's
``partition`` and ``offset``), so audits can carry the message's identity along.

Only the first sample of a message is used, by position: later samples are
ignored even when they are newer. That is how stations are expected to send
("latest reading first"), and the audit ``ignored_samples`` reports what it drops.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.functions.json import encode_json as encode_columns
from stationflow.functions.json import parse_object
from stationflow.functions.rules import finite_values
from stationflow.functions.timestamps import parse_instant
from stationflow.schema import ENVELOPE, VERIFY_ENVELOPE

READING_COLUMNS = ("stationId", "datetime", "channel", "value", "status", "valid")


def _replace(df: DataFrame, consumed: str, *new: Column) -> DataFrame:
    """Every column but ``consumed``, in their order, followed by ``new``."""
    keep = [F.col(f"`{c}`") for c in df.columns if c != consumed]
    return df.select(*keep, *new)


def decode_payload(df: DataFrame, payload: str = "value") -> DataFrame:
    """Keep only the payload, read as UTF-8 text. A null payload stays null."""
    return df.select(F.col(payload).cast("string").alias("value"))


def payload_text(df: DataFrame, payload: str = "value") -> DataFrame:
    """Like ``decode_payload`` but keeps the record's other columns."""
    return df.withColumn(payload, F.col(payload).cast("string"))


def parse_envelope(
    df: DataFrame, schema: StructType = ENVELOPE, payload: str = "value"
) -> DataFrame:
    """Parse the payload text with the fixed envelope schema into ``envelope``.

    Only one JSON object counts as a message; anything else (a top-level array,
    ``null``, truncated or non-JSON text) gives null fields. Keys match exactly and
    unknown keys are ignored. A wrongly typed field alone becomes null (a quoted
    number other than ``"NaN"``, ``1.0`` for an integer, an id beyond 32 bits, a
    quoted boolean); the rest of the message is kept. A non-string ``datetime``
    is kept as its JSON text. An infinite value, which only text like ``"Infinity"``
    gives, becomes null; with the narrower schema of verification ``channel_fields``
    does that, for the one sample that is used.
    """
    parsed = df.withColumn("envelope", parse_object(payload, schema))
    if schema != ENVELOPE:
        return parsed
    return parsed.withColumn("envelope", F.col("envelope").withField("data", finite_values(F.col("envelope.data"))))


def expand_envelope(df: DataFrame) -> DataFrame:
    """Lift the envelope's ``stationId`` and ``data`` to top-level columns."""
    return _replace(
        df,
        "envelope",
        F.col("envelope.stationId").alias("stationId"),
        F.col("envelope.data").alias("data"),
    )


def first_sample(df: DataFrame) -> DataFrame:
    """Replace ``data`` by its first element, by position, as ``sample``.

    Null when ``data`` is null or empty; ``try_element_at`` keeps this true under
    ANSI mode, where plain indexing of an empty array raises.
    """
    return _replace(df, "data", F.try_element_at(F.col("data"), F.lit(1)).alias("sample"))


def sample_fields(df: DataFrame) -> DataFrame:
    """Lift the sample's ``datetime`` text and ``channels`` list to columns."""
    return _replace(
        df,
        "sample",
        F.col("sample.datetime").alias("datetime"),
        F.col("sample.channels").alias("channels"),
    )


def explode_channels(df: DataFrame) -> DataFrame:
    """One row per element of ``channels`` as ``entry``, null elements included.

    A null or empty list gives no row. This is built as an outer explode plus a
    filter on the element's position rather than a plain explode: a plain explode
    makes Catalyst infer a ``size(channels) > 0`` filter and push it below the
    projection, which copies the JSON parse into the filter and parses every
    message twice. The outer form keeps a single parse.

    The position test is written ``>= 0`` rather than ``IS NOT NULL`` on purpose:
    Spark's generated filter code evaluates ``IS NOT NULL`` checks late, after
    predicates that do not read the column, so a later strict guard (which
    fails the job on an incomplete reading) would see the placeholder row of a
    message without channels. An ordinary predicate is evaluated in order, first.
    """
    exploded = _replace(
        df, "channels", F.posexplode_outer(F.col("channels")).alias("_pos", "entry")
    )
    return exploded.where(F.col("_pos") >= F.lit(0)).drop("_pos")


def channel_fields(df: DataFrame) -> DataFrame:
    """Lift the channel's name (as ``channel``), value, status and valid flag.

    An infinite value, which only text like ``"Infinity"`` gives, becomes null.
    """
    value = F.col("entry.value")
    return _replace(
        df,
        "entry",
        F.col("entry.name").alias("channel"),
        F.when(~value.isin(math.inf, -math.inf), value).alias("value"),
        F.col("entry.status").alias("status"),
        F.col("entry.valid").alias("valid"),
    )


def first_sample_channels(
    df: DataFrame, schema: StructType = VERIFY_ENVELOPE, payload: str = "value"
) -> DataFrame:
    """Payload text to ``stationId``, ``datetime`` and ``channels`` of the first sample."""
    return sample_fields(first_sample(expand_envelope(parse_envelope(df, schema, payload).drop(payload))))


def normalize_readings(
    df: DataFrame, schema: StructType = VERIFY_ENVELOPE, payload: str = "value"
) -> DataFrame:
    """Payloads to flat readings, one row per channel of the first sample.

    Flags are kept and no rule is applied. Columns other than the payload are
    carried in front of the reading's six columns.
    """
    return channel_fields(explode_channels(first_sample_channels(df, schema, payload)))


def envelope_readings(df: DataFrame) -> DataFrame:
    """Flat readings from envelopes already stored as nested columns (no parsing)."""
    return channel_fields(explode_channels(sample_fields(first_sample(df))))


def typed_readings(df: DataFrame, on_null: str = "drop") -> DataFrame:
    """Give readings their declared types.

    ``datetime`` becomes a TIMESTAMP (null unless it is a strict ISO 8601
    instant, see ``parse_instant``). A reading whose ``value``, ``status`` or
    ``valid`` is null is dropped (``on_null="drop"``) or fails the job
    (``on_null="error"``). All other readings are kept, whatever their flags.
    """
    complete = F.col("value").isNotNull() & F.col("status").isNotNull() & F.col("valid").isNotNull()
    if on_null == "drop":
        kept = df.where(complete)
    elif on_null == "error":
        kept = df.where(
            F.when(complete, F.lit(True)).otherwise(
                F.raise_error(F.lit("reading lacks value, status or valid"))
            )
        )
    else:
        raise ValueError(f"on_null must be 'drop' or 'error', not {on_null!r}")
    return kept.withColumn("datetime", parse_instant(F.col("datetime")))


def drop_quality_flags(df: DataFrame) -> DataFrame:
    """Remove the ``valid`` and ``status`` flags once a reading has passed."""
    return df.drop("valid", "status")


def encode_json(df: DataFrame) -> DataFrame:
    """One JSON object per row in ``value``: keys in column order, nulls left out."""
    return df.select(encode_columns().alias("value"))


__all__ = [
    "READING_COLUMNS",
    "channel_fields",
    "decode_payload",
    "drop_quality_flags",
    "encode_json",
    "envelope_readings",
    "expand_envelope",
    "explode_channels",
    "first_sample",
    "first_sample_channels",
    "normalize_readings",
    "parse_envelope",
    "payload_text",
    "sample_fields",
    "typed_readings",
]
