"""What the fixed envelope schema loses of the messages that stations really send."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.json import parse_any_object
from stationflow.operators.normalize import payload_text
from stationflow.schema import CHANNEL, ENVELOPE, SAMPLE

LEVELS = {"envelope": ENVELOPE, "sample": SAMPLE, "channel": CHANNEL}


def _keeps(kind: T.DataType, value: Column) -> Column:
    """Whether parsing with a field of this type keeps a JSON value that isn't null."""
    form = F.schema_of_variant(value)
    if isinstance(kind, T.IntegerType):
        return (form == "BIGINT") & F.try_variant_get(value, "$", "bigint").between(-(2**31), 2**31 - 1)
    if isinstance(kind, T.DoubleType):
        return form.isin("BIGINT", "DOUBLE") | form.startswith("DECIMAL") | ((form == "STRING") & (value.cast("string") == "NaN"))
    if isinstance(kind, T.BooleanType):
        return form == "BOOLEAN"
    if isinstance(kind, T.ArrayType):
        return F.try_variant_get(value, "$", "array<variant>").isNotNull()
    return F.lit(True)


def _judged(level: str, schema: T.StructType) -> Column:
    """What became of one key and value; null if there is none."""
    key, value, kept = F.col("_key"), F.col("_value"), F.lit(False)
    for field in schema:
        kept = F.when(key == field.name, _keeps(field.dataType, value)).otherwise(kept)
    none = F.is_variant_null(value)
    fate = F.struct(
        F.lit(level).alias("level"), key.alias("field"), key.isin(schema.names).alias("known"),
        none.alias("none"), (~none & ~F.coalesce(kept, F.lit(False))).alias("lost"),
    )
    return F.when(key.isNotNull(), fate)


def _opened(rows: DataFrame, column: str, done: list[str]) -> DataFrame:
    """One row per member of a JSON object or list, as ``_key`` (null in lists) and ``_value``.

    Rows without any stay. What is ``done`` stays on the first row only, so it counts once.
    """
    members = rows.sparkSession.tvf.variant_explode_outer(F.col(column).outer()).toDF("_at", "_key", "_value")
    first = F.coalesce("_at", F.lit(0)) == 0
    return rows.lateralJoin(members).select(*[F.when(first, F.col(name)).alias(name) for name in done], "_key", "_value")


def schema_drift(records: DataFrame) -> DataFrame:
    """Per level of the envelope and JSON key found there, how often its value is lost.

    The levels are the envelope itself, the samples in its ``data`` and the channels in
    their ``channels``. ``known`` tells whether the schema has the key, ``n_present`` how
    many objects do, ``n_null`` in how many it is null, and ``n_lost`` in how many the
    schema drops another value, because it lacks the key or has another type for it.

    Payloads count only as one JSON object, in which no object has a key twice. Each is
    parsed once, with Spark's type for JSON of any shape.
    """
    rows = payload_text(records.select("value")).select(parse_any_object("value").alias("_object"))
    done: list[str] = []
    for level, schema in LEVELS.items():
        rows = _opened(rows, "_object", done)
        inner = [field.name for field in schema if isinstance(field.dataType, T.ArrayType)]
        rows = rows.select(*done, _judged(level, schema).alias(level), F.when(F.col("_key").isin(*inner), F.col("_value")).alias("_list"))
        done.append(level)
        if inner:
            rows = _opened(rows, "_list", done).select(*done, F.when(F.col("_key").isNull(), F.col("_value")).alias("_object"))
    members = rows.select(F.explode(F.array_compact(F.array(*done))).alias("m")).select("m.*")
    return members.groupBy("level", "field", "known").agg(
        F.count("*").alias("n_present"), F.count_if("none").alias("n_null"), F.count_if("lost").alias("n_lost")
    )
