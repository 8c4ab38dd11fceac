"""File sources: landed JSON lines, pretty-printed dump documents and the raw archive.

All of them parse with a fixed schema (the envelope's by default, or the narrower
one verification passes, which yields the same values for its fields); nothing
is inferred. Envelope files are read as text, and a text counts only as a whole: one
JSON object is one envelope, an array gives one per element, and anything else, such as
an object followed by other text, gives none. Document files are read whole, one task
per file, so they cannot be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.functions.json import parse_objects
from stationflow.functions.rules import finite_values
from stationflow.schema import ENVELOPE, PAYLOAD

_PERMISSIVE = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def parse_texts(texts: DataFrame, schema: StructType = ENVELOPE) -> DataFrame:
    """The envelopes of ``texts(value)``, each text one object or an array of them.

    The outer explode with a filter on the position keeps a single parse; a plain one
    lets Catalyst copy the parse into a filter on the array's size.
    """
    found = texts.select(F.posexplode_outer(parse_objects("value", schema)).alias("_pos", "envelope"))
    envelopes = found.where(F.col("_pos") >= 0).select("envelope.*")
    return envelopes.withColumn("data", finite_values(F.col("data"))) if schema == ENVELOPE else envelopes


def read_json_lines(spark: SparkSession, path: str, schema: StructType = ENVELOPE) -> DataFrame:
    """The envelopes on the lines of the files matched by ``path`` (a folder or a glob)."""
    return parse_texts(spark.read.text(path), schema)


def stream_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType = ENVELOPE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Watch a landing folder and read each new JSON-lines file once, as a stream."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return parse_texts(reader.text(path).select("value"), schema)


def read_json_documents(spark: SparkSession, path: str, schema: StructType = ENVELOPE) -> DataFrame:
    """The envelopes of the files matched by ``path``, each file one JSON document."""
    return parse_texts(spark.read.text(path, wholetext=True), schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The raw archive as payload text in ``value``.

    Archive lines are ``{"value": "<payload>"}`` objects; they are read as text
    and parsed as envelopes afterwards, never read as envelopes directly (that
    would give empty rows). ``{}`` (a null payload) gives a null ``value``.
    """
    return spark.read.schema(PAYLOAD).options(**_PERMISSIVE).json(path)
