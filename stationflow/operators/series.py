"""Questions about each station's values in order of time.

A busy station may hold a third of all values, so none of these gathers a whole station
in one group. Values are handled a UTC day at a time (runs of equal values some weeks at a
time), and what one day needs of the days before it is carried over in a summary with one
row per day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationflow.functions.timestamps import parse_instant, utc_day
from stationflow.operators.normalize import (
    channel_fields,
    expand_envelope,
    explode_channels,
    normalize_readings,
    parse_envelope,
    payload_text,
    sample_fields,
)
from stationflow.operators.observations import observation_table
from stationflow.operators.quality import verify_readings
from stationflow.operators.rows import keep_rows
from stationflow.schema import CHANNELS, SENTINEL_VALUE, VERIFY_ENVELOPE

# Directions and clock times: numbers without a plain mean.
CIRCULAR_CHANNELS = ("WD", "WDmax", "Time")
HOUR_MICROS = 3_600_000_000
# Runs of equal values are found within so many days: a sensor's values of that time are few
# enough for one group, and few runs are left to join.
RUN_DAYS = 28


def observed_values(records: DataFrame, names: Iterable[str] = CHANNELS) -> DataFrame:
    """The non-null places of ``observation_table`` as rows: stationId, datetime, channel, value."""
    readings = verify_readings(normalize_readings(payload_text(records.select("timestamp", "value"))), names)
    placed = readings.select(
        "stationId", parse_instant(F.col("datetime")).alias("datetime"), "channel", F.struct("timestamp", "value").alias("reading")
    )
    latest = placed.groupBy("stationId", "datetime", "channel").agg(F.max("reading")["value"].alias("value"))
    return keep_rows(latest, lambda row: row["stationId"].isNotNull() & row["datetime"].isNotNull())


def recovered_values(records: DataFrame, names: Iterable[str] = CHANNELS) -> DataFrame:
    """Verified values that only the later samples of messages hold: stationId, datetime, channel, value.

    Verification uses the first sample of each message. A later one may be the only
    source of a value, for example when a station catches up after an outage. Of several,
    that of the latest record counts, then the greatest. First and later samples are
    compared in one aggregate, so each message is parsed once.
    """
    parsed = expand_envelope(parse_envelope(payload_text(records.select("timestamp", "value")), VERIFY_ENVELOPE).drop("value"))
    samples = parsed.select("timestamp", "stationId", F.posexplode_outer("data").alias("place", "sample")).where("place >= 0")
    readings = verify_readings(channel_fields(explode_channels(sample_fields(samples))), names)
    placed = readings.select(
        "stationId", parse_instant(F.col("datetime")).alias("datetime"), "channel", "place", F.struct("timestamp", "value").alias("reading")
    )
    found = placed.groupBy("stationId", "datetime", "channel").agg(
        F.min("place").alias("place"), F.max("reading")["value"].alias("value")
    )
    kept = keep_rows(found, lambda row: (row["place"] > 0) & row["stationId"].isNotNull() & row["datetime"].isNotNull())
    return kept.drop("place")


def daily_weather(records: DataFrame) -> DataFrame:
    """Per station and UTC day with any reading: temperatures, rain, humidity and the strongest gust.

    Each column is null if the day has no measurement for it; of equal gusts the earliest counts.
    """
    table = observation_table(records)
    rows = table.select("stationId", "datetime", utc_day("datetime").alias("day"), *[
        real_measurement(name).alias(name) for name in ("TDmin", "TDmax", "Rain", "RH", "WSmax", "WDmax")
    ])
    gust = F.struct(F.col("WSmax").alias("speed"), F.col("datetime").alias("at"), F.col("WDmax").alias("direction"))
    strength = F.when(F.col("WSmax").isNotNull(), F.struct("WSmax", -F.unix_micros("datetime")))
    days = rows.groupBy("stationId", "day").agg(
        F.min("TDmin").alias("min_temperature"), F.max("TDmax").alias("max_temperature"), F.sum("Rain").alias("rain"),
        F.avg("RH").alias("mean_humidity"), F.max_by(gust, strength).alias("gust"),
    )
    return days.select(
        "stationId", "day", "min_temperature", "max_temperature", "rain", "mean_humidity",
        F.col("gust.speed").alias("max_gust"), F.col("gust.at").alias("gust_at"), F.col("gust.direction").alias("gust_direction"),
    )


def real_measurement(value: Column | str) -> Column:
    """The value, or null where a station sends NaN or -9999 for want of a measurement."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(~F.isnan(value) & (value != SENTINEL_VALUE), value)


def _joined_runs(runs: DataFrame, *keys: str, last: str = "last_datetime") -> DataFrame:
    """Unite neighbouring ``runs`` of one value, in order of time, where the later ``follows`` the earlier.

    ``last`` is the column with the time at which each of ``runs`` ends. Of the runs united,
    the first is kept; the next one kept, or else the whole group, tells how long they are.
    So one sort does for all of it.
    """
    order = Window.partitionBy(*keys).orderBy("first_datetime")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    continues = F.col("follows") & (F.col("value") == F.lag("value").over(order))
    starts = runs.select(
        *keys, "value", "first_datetime", F.coalesce(continues, F.lit(False)).alias("continues"),
        F.coalesce(F.sum("n_readings").over(earlier), F.lit(0)).alias("n_before"), F.sum("n_readings").over(whole).alias("n_all"),
        F.lag(last).over(order).alias("end_before"), F.max(last).over(whole).alias("end"),
    ).where("not continues")
    return starts.select(
        *keys, "value", (F.coalesce(F.lead("n_before").over(order), "n_all") - F.col("n_before")).alias("n_readings"),
        "first_datetime", F.coalesce(F.lead("end_before").over(order), "end").alias("last_datetime"),
    )


def longest_runs(values: DataFrame) -> DataFrame:
    """Per station and channel of ``values``, the longest unbroken run of equal values.

    Of equally long runs the earliest counts. NaN equals NaN and 0.0 equals -0.0.

    Runs are found within periods of ``RUN_DAYS``. Of each period only the first, the
    longest and the last run can matter for the whole series: a first run may continue the
    last one of the period before. Those few are joined in a second step.
    """
    series = ["stationId", "channel"]
    singles = values.select(
        *series, F.col("datetime").alias("first_datetime"), "value", F.floor(F.unix_seconds("datetime") / (RUN_DAYS * 86400)).alias("period"),
        F.lit(1).cast("long").alias("n_readings"), F.lit(True).alias("follows"),
    )
    period = Window.partitionBy(*series, "period")
    length = F.struct("n_readings", -F.unix_micros("first_datetime"))
    # A single value ends when it begins; a second column for that would be shuffled too.
    found = _joined_runs(singles, *series, "period", last="first_datetime").withColumns({
        "length": length, "longest": F.max(length).over(period),
        "start": F.min("first_datetime").over(period), "end": F.max("last_datetime").over(period),
    })
    opens = F.col("first_datetime") == F.col("start")
    kept = found.where(opens | (F.col("last_datetime") == F.col("end")) | (F.col("length") == F.col("longest")))
    runs = _joined_runs(kept.withColumn("follows", opens), *series)
    run = F.struct("value", "n_readings", "first_datetime", "last_datetime")
    return runs.groupBy(*series).agg(F.max_by(run, length).alias("run")).select(*series, "run.*")


def last_before(rows: DataFrame, *names: str) -> DataFrame:
    """Add ``<name>_before`` for each of ``names``: the last non-null one in earlier rows of the station.

    ``rows`` have one row per ``stationId`` and ``datetime``. Rows look back within their
    day, and otherwise to the last values of the days before.
    """
    dated = rows.withColumn("day", utc_day("datetime"))
    ends = dated.groupBy("stationId", "day").agg(
        *[F.max_by(name, F.when(F.col(name).isNotNull(), F.col("datetime"))).alias(name) for name in names]
    )
    earlier_days = Window.partitionBy("stationId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("stationId", "day", *[F.last(name, ignorenulls=True).over(earlier_days).alias(f"_{name}") for name in names])
    earlier = Window.partitionBy("stationId", "day").orderBy("datetime").rowsBetween(Window.unboundedPreceding, -1)
    found = dated.select("*", *[F.last(name, ignorenulls=True).over(earlier).alias(f"{name}_before") for name in names])
    joined = found.join(carried, ["stationId", "day"])
    return joined.select(*rows.columns, *[F.coalesce(f"{name}_before", f"_{name}").alias(f"{name}_before") for name in names])


def rain_onsets(records: DataFrame) -> DataFrame:
    """Each time rain sets in at a station, with the temperature and humidity last measured before it.

    Rain sets in where a value above 0 follows one that isn't, however long before. A
    station's first value is no onset: nothing tells whether it rained before.
    """

    def dated(channel: str) -> Column:
        value = real_measurement(channel)
        return F.when(value.isNotNull(), F.struct(value.alias("value"), F.col("datetime").alias("at")))

    table = observation_table(records, ("Rain", "TD", "RH"))
    rows = table.select("stationId", "datetime", real_measurement("Rain").alias("rain"), dated("TD").alias("td"), dated("RH").alias("rh"))
    onsets = last_before(rows, "rain", "td", "rh").where("rain > 0 and rain_before <= 0")
    return onsets.select(
        "stationId", F.col("datetime").alias("onset"), "rain",
        F.col("td_before.value").alias("temperature"), F.col("td_before.at").alias("temperature_at"),
        F.col("rh_before.value").alias("humidity"), F.col("rh_before.at").alias("humidity_at"),
    )


def hourly_series(values: DataFrame) -> DataFrame:
    """Time-weighted means of ``values`` per station, channel and whole UTC hour.

    A value holds until the next one of its series, but for one hour at most, and may hold
    into the next hour of the grid. ``covered_seconds`` is how long values hold within the
    hour; the rest of it has no weight. Values that are no measurement and channels without
    a plain mean are left out.

    A value can only end one of the hour before it. So each day gets the values of the
    first hour of the next day as well, and no other day is needed.
    """
    known = values.where(~F.col("channel").isin(*CIRCULAR_CHANNELS)).withColumn("value", real_measurement("value")).where("value is not null")
    at = known.select("stationId", "channel", "value", F.unix_micros("datetime").alias("start"))
    days = F.array_distinct(F.array(*[F.floor((F.col("start") - back) / (24 * HOUR_MICROS)) for back in (0, HOUR_MICROS)]))
    placed = at.select("*", F.posexplode(days).alias("copy", "day"))
    following = F.lead("start").over(Window.partitionBy("stationId", "channel", "day").orderBy("start"))
    held = placed.withColumn("end", F.least(following, F.col("start") + HOUR_MICROS)).where("copy = 0")
    cell = F.floor(F.col("start") / HOUR_MICROS)
    cells = held.select("stationId", "channel", "value", "start", "end", F.explode(F.array(cell, cell + 1)).alias("cell"))
    begin = F.greatest("start", F.col("cell") * HOUR_MICROS)
    covered = cells.withColumn("micros", F.least("end", (F.col("cell") + 1) * HOUR_MICROS) - begin).where("micros > 0")
    mean = F.sum(F.col("value") * F.col("micros")) / F.sum("micros")
    return covered.groupBy("stationId", "channel", "cell").agg(
        # Rounding must not carry a mean past the values it is made of.
        F.greatest(F.min("value"), F.least(F.max("value"), mean)).alias("mean"),
        (F.sum("micros") / 1e6).alias("covered_seconds"),
    ).select("stationId", "channel", F.timestamp_seconds(F.col("cell") * 3600).alias("hour"), "mean", "covered_seconds")
