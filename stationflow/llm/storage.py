"""Intermediate tables of multi-step jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationflow.session import new_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return it read back.

    Later steps then start from files that outlive any executor, so the shuffle
    files of the step that wrote them are freed at once rather than whenever the
    driver happens to collect garbage.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a saved table for broadcasting if it has at most ``max_rows`` rows.

    A larger one is returned unmarked and is joined by a shuffle, whose skewed
    partitions adaptive execution splits.
    """
    return df.hint("broadcast") if df.count() <= max_rows else df
