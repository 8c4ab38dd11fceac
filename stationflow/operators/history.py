"""Verified readings of several sources as one history without repeats."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_histories(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct reading of all ``sources``, with a column ``in_<name>`` for each.

    Readings are equal if station, datetime text, channel and value are; nulls are equal,
    so are NaNs, and 0.0 equals -0.0. One aggregate over all sources combines repeats
    before the shuffle, so a reading that is repeated without end costs one row per task.
    """
    key = ["stationId", "datetime", "channel", "value"]
    marked = [df.select(*key, F.lit(name).alias("source")) for name, df in sources.items()]
    holds = [F.bool_or(F.col("source") == name).alias(f"in_{name}") for name in sources]
    return reduce(DataFrame.unionByName, marked).groupBy(*key).agg(*holds)
