"""Strict parsing of the sample ``datetime`` text into an instant.

Stations write ISO 8601 local times with an offset, but messages also carry UTC
``Z`` times, times without an offset, epoch numbers and junk. Spark's own cast is
lenient (it accepts a bare year, a time without a date, ``+0200`` and more), so a
pattern first admits exactly: ``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS``, an
optional fraction, then ``Z``, ``+HH:MM``, ``-HH:MM`` or nothing. Text without an
offset is read as UTC, whatever the session time zone. Anything else is null, as
is a well-shaped but impossible time such as 30 February.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of a sample time, and the offset suffix alone.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def utc_day(instant: Column | str) -> Column:
    """The UTC date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def parse_instant(text: Column | str) -> Column:
    """Turn datetime text into a TIMESTAMP, or null when it is not a strict ISO instant."""
    col = F.col(text) if isinstance(text, str) else text
    with_offset = F.when(col.rlike(OFFSET_PATTERN), col).otherwise(F.concat(col, F.lit("Z")))
    return F.when(col.rlike(INSTANT_PATTERN), with_offset.try_cast("timestamp"))
