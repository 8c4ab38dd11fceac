"""Verification of flat readings and the count of verified readings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.rules import passes_verification
from stationflow.operators.normalize import (
    drop_quality_flags,
    envelope_readings,
    normalize_readings,
)
from stationflow.schema import CHANNELS, STATUS_OK


def verify_readings(
    df: DataFrame,
    names: Iterable[str] = CHANNELS,
    status: int = STATUS_OK,
    on_null: str = "drop",
) -> DataFrame:
    """Keep the readings that are flagged valid, have a good status, an allowed
    name and a value.

    With ``on_null="drop"`` a reading missing ``value``, ``status`` or ``valid``
    simply fails the rule. With ``on_null="error"`` any such reading fails the
    whole job instead, whatever its name or flags. The guard and the rule sit in
    one ``CASE`` expression so the optimizer cannot evaluate the rule first and
    skip the guard.
    """
    rule = passes_verification(names, status)
    if on_null == "drop":
        return df.where(rule)
    if on_null == "error":
        incomplete = F.col("value").isNull() | F.col("status").isNull() | F.col("valid").isNull()
        return df.where(
            F.when(
                incomplete,
                F.raise_error(F.lit("verification failed: a reading lacks value, status or valid")),
            ).otherwise(rule)
        )
    raise ValueError(f"on_null must be 'drop' or 'error', not {on_null!r}")


def verified_readings(
    payloads: DataFrame,
    names: Iterable[str] = CHANNELS,
    status: int = STATUS_OK,
    payload: str = "value",
) -> DataFrame:
    """Raw payloads to verified readings ``(stationId, datetime, channel, value)``.

    The whole transform is one stage of projections, a generator and a filter:
    no shuffle, one JSON parse per message, and it runs unchanged on a stream.
    """
    readings = normalize_readings(payloads.select(payload), payload=payload)
    return drop_quality_flags(verify_readings(readings, names, status))


def verified_envelope_readings(
    envelopes: DataFrame,
    names: Iterable[str] = CHANNELS,
    status: int = STATUS_OK,
    on_null: str = "drop",
) -> DataFrame:
    """Envelopes stored as nested columns to verified readings, without parsing."""
    readings = envelope_readings(envelopes.select("stationId", "data"))
    return drop_quality_flags(verify_readings(readings, names, status, on_null))


def count_verified(verified: DataFrame) -> DataFrame:
    """One row, ``n_verified``: the number of verified readings (0 when none)."""
    return verified.agg(F.count(F.lit(1)).alias("n_verified"))
