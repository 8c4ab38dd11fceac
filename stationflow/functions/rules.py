"""The quality tests a reading must pass to be verified.

Each test is a boolean column over a reading's fields (``channel`` or a
channel's ``name``, ``value``, ``status``, ``valid``), given as column names or
as columns (for example fields of a channel struct inside a higher-order
function). A null input makes a test false, never null, so the tests can be
counted, negated into rejection flags and combined without surprises.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.schema import CHANNELS, STATUS_OK


def _column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flagged_valid(col: str | Column = "valid") -> Column:
    """The station flagged the measurement as valid (null counts as not valid)."""
    return F.coalesce(_column(col), F.lit(False))


def status_ok(status: int = STATUS_OK, col: str | Column = "status") -> Column:
    """The measurement's status code equals ``status`` (1, "good", by default)."""
    return F.coalesce(_column(col) == F.lit(status), F.lit(False))


def known_channel(names: Iterable[str] = CHANNELS, col: str | Column = "channel") -> Column:
    """The channel name is on the allow-list, matched exactly (case and spaces count).

    Catalyst turns the literal list into a hash-set lookup (``INSET``).
    """
    return F.coalesce(_column(col).isin(*list(names)), F.lit(False))


def measured(col: str | Column = "value") -> Column:
    """The reading carries a value. NaN and sentinel values such as -9999 count;
    infinite ones, which only text like ``"Infinity"`` gives, don't."""
    return _column(col).isNotNull() & ~_column(col).isin(math.inf, -math.inf)


def finite_values(data: Column) -> Column:
    """The samples of an envelope with infinite channel values made null."""

    def channel(entry: Column) -> Column:
        value = entry["value"]
        return entry.withField("value", F.when(~value.isin(math.inf, -math.inf), value))

    return F.transform(data, lambda sample: sample.withField("channels", F.transform(sample["channels"], channel)))


def passes_verification(
    names: Iterable[str] = CHANNELS,
    status: int = STATUS_OK,
    channel: str | Column = "channel",
    value: str | Column = "value",
    status_col: str | Column = "status",
    valid: str | Column = "valid",
) -> Column:
    """All tests at once: valid flag, good status, allowed name and a value."""
    return (
        flagged_valid(valid)
        & status_ok(status, status_col)
        & known_channel(names, channel)
        & measured(value)
    )
