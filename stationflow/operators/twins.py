"""Stations that send one series under two ids, as after a logger is registered anew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two series as alike as 0.7 agree in a band of 3 least hashes with probability 0.34, and
# in at least one of 12 bands with 0.99.
BANDS = 12
BAND_HASHES = 3


def twin_stations(values: DataFrame, likeness: float = 0.7) -> DataFrame:
    """Pairs of stations that share at least ``likeness`` of their ``values``.

    Likeness is the number of values (station aside: datetime, channel, value) that both
    have, over the number that at least one has. ``values(stationId, datetime, channel,
    value)`` holds each once; NaN equals NaN and 0.0 equals -0.0. It is read three times,
    so pass a stored table.

    Which pairs to compare comes from banded MinHash: a signature per station, combined
    before the shuffle, of which a band must agree. Those pairs are then counted exactly,
    so no wrong pair appears, and about one right pair in a hundred may be missing.
    """
    content = ["datetime", "channel", "value"]
    hashed = values.select("stationId", F.xxhash64(*content).alias("content"))
    least = [F.min(F.xxhash64("content", F.lit(n))) for n in range(BANDS * BAND_HASHES)]
    bands = F.array(*[F.xxhash64(F.lit(n), *least[n * BAND_HASHES : (n + 1) * BAND_HASHES]) for n in range(BANDS)])
    signatures = hashed.groupBy("stationId").agg(F.count("*").alias("n"), bands.alias("bands"))
    keyed = signatures.select("stationId", "n", F.explode("bands").alias("band"))
    a, b = (keyed.select(F.col("stationId").alias(f"station_{side}"), F.col("n").alias(f"n_{side}"), "band") for side in "ab")
    near_in_size = F.least("n_a", "n_b") >= likeness * F.greatest("n_a", "n_b")
    pairs = a.join(b, "band").where((F.col("station_a") < F.col("station_b")) & near_in_size).drop("band").distinct()
    of_a = pairs.join(values.withColumnRenamed("stationId", "station_a"), "station_a")
    shared = of_a.join(values.withColumnRenamed("stationId", "station_b"), ["station_b", *content])
    counted = shared.groupBy("station_a", "station_b", "n_a", "n_b").agg(F.count("*").alias("both"))
    share = F.col("both") / (F.col("n_a") + F.col("n_b") - F.col("both"))
    return counted.select("station_a", "station_b", share.alias("likeness")).where(F.col("likeness") >= likeness)
