"""The observation table kept in a folder, to which newly arrived messages are merged.

A merge writes every day that its messages touch anew, below ``merge=<number>/day=<date>``,
and leaves all others alone. A reader takes each day from the newest finished merge, so a
merge that fails midway changes nothing, and running it again completes it. Beside the
values the table keeps when each was sent: what arrives late never replaces newer values,
and earlier messages needn't be read again.

Merges into one folder must not overlap. Versions of a day that a later merge replaced stay
until someone removes them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.timestamps import utc_day
from stationflow.operators.observations import latest_cells
from stationflow.schema import CHANNELS
from stationflow.session import new_folder
from stationflow.sinks.files import write_by_day

_KEY = ("day", "stationId", "datetime")
_CHANGE = "struct<channel: string, old_value: double, new_value: double>"
_STORED = (
    "stationId int, datetime timestamp, "
    + "".join(f"`{name}` double, " for name in CHANNELS)
    + f"sent struct<{', '.join(f'`{name}`: timestamp' for name in CHANNELS)}>, changes array<{_CHANGE}>, day date"
)


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or ()]


def _merge_number(path: str) -> int:
    return int(re.search(r"/merge=(\d+)(/|$)", path)[1])


def _newest_days(spark: SparkSession, folder: str) -> dict[str, str]:
    """The path of each day in the newest finished merge that has it."""
    finished = {_merge_number(path) for path in _matching(spark, f"{folder}/merge=*/_SUCCESS")}
    paths = [path for path in _matching(spark, f"{folder}/merge=*/day=*") if _merge_number(path) in finished]
    return {path.rsplit("day=", 1)[1]: path for path in sorted(paths, key=_merge_number)}


def _read_days(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).option("basePath", folder).parquet(*paths)


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The table as of the last finished merge: ``stationId``, ``datetime`` and a column per channel."""
    stored = _read_days(spark, folder, list(_newest_days(spark, folder).values()))
    return stored.select("stationId", "datetime", *CHANNELS)


def read_changes(spark: SparkSession, folder: str, merge: int) -> DataFrame:
    """Every value that a merge added or corrected; ``old_value`` is null where there was none."""
    stored = spark.read.schema(_STORED).parquet(f"{folder}/merge={merge}")
    return stored.select("stationId", "datetime", F.inline("changes"))


def merge_observations(records: DataFrame, folder: str) -> DataFrame:
    """Merge topic records into the table in ``folder``, which needn't exist; return the changes.

    Afterwards the table is what ``observation_table`` gives for all records merged so far, in
    whatever order they came. Records merged before change nothing.
    """
    spark = records.sparkSession
    folder = folder.rstrip("/")
    arrived = latest_cells(records).withColumn("day", utc_day("datetime"))
    # written first, as the days that it touches decide what else is read
    staged = new_folder(spark, "arrived_observations")
    arrived.write.parquet(staged)
    arrived = spark.read.schema(arrived.schema).parquet(staged)
    touched = {str(row.day) for row in arrived.select("day").distinct().collect()}
    newest = _newest_days(spark, folder)
    stored = _read_days(spark, folder, [newest[day] for day in sorted(touched & newest.keys())])
    before = stored.select(*_KEY, *[
        F.when(F.col(name).isNotNull(), F.struct(F.col("sent")[name].alias("timestamp"), F.col(name).alias("value"))).alias(f"old_{name}")
        for name in CHANNELS
    ])
    both = arrived.join(before, list(_KEY), "full").select(
        *_KEY, *[f"old_{name}" for name in CHANNELS], *[F.greatest(name, f"old_{name}").alias(name) for name in CHANNELS]
    )
    cells = [
        F.struct(F.lit(name).alias("channel"), F.col(f"old_{name}")["value"].alias("old_value"), F.col(name)["value"].alias("new_value"))
        for name in CHANNELS
    ]
    merged = both.select(
        "stationId", "datetime", *[F.col(name)["value"].alias(name) for name in CHANNELS],
        F.struct(*[F.col(name)["timestamp"].alias(name) for name in CHANNELS]).alias("sent"),
        F.filter(F.array(*cells), lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"])).alias("changes"), "day",
    )
    # never the number of a merge that failed, whose files may be anywhere
    number = max(map(_merge_number, _matching(spark, f"{folder}/merge=*")), default=0) + 1
    write_by_day(merged, f"{folder}/merge={number}")
    return read_changes(spark, folder, number)
