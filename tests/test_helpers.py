"""Row selection after an expensive expression, and exact-path globs for streams."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from stationflow.operators.rows import keep_rows
from stationflow.schema import ENVELOPE
from stationflow.sources.topic import _exact_glob, read_topic_table


def test_keep_rows_keeps_matching_rows_and_types(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "n INT, s STRING")
    kept = keep_rows(df, lambda row: row["s"].isNotNull() & (row["n"] > 1))
    assert kept.schema == df.schema
    assert kept.collect() == [(3, "c")]


def test_keep_rows_does_not_repeat_a_parse(spark):
    # Made-up payloads for the test.
    payloads = spark.createDataFrame([('{"stationId":1}',), ("ping",)], "value STRING")
    parsed = payloads.select(F.from_json("value", ENVELOPE).alias("e")).select("e.stationId")
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        keep_rows(parsed, lambda row: row["stationId"].isNotNull()).explain(mode="extended")
    optimized = text.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("from_json(") == 1


def test_exact_glob_matches_only_the_path():
    assert _exact_glob("/data/wire_records.parquet") == "/data/wire_records.parque[t]"
    assert _exact_glob("/data/topic/") == "/data/topi[c]"
    assert _exact_glob("/data/part-*.parquet") == "/data/part-*.parquet"


def test_topic_table_is_dealt_over_partitions_only_on_request(spark, tiny_dir):
    path = f"{tiny_dir}/wire_records.parquet"
    assert read_topic_table(spark, path, 8).rdd.getNumPartitions() == 8
    assert "Exchange" not in read_topic_table(spark, path)._jdf.queryExecution().toString()
