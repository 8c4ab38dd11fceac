"""The golden messages give the golden readings in every input form; edge cases
give the documented number of readings."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from stationflow.operators.quality import verified_envelope_readings, verified_readings
from stationflow.plans import jobs
from stationflow.session import new_folder
from stationflow.schema import VERIFIED
from tests.conftest import assert_same_rows
from tests.fixtures import EDGE_CASES, GOLDEN_INPUT, GOLDEN_OUTPUT, edge_payload


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(text)


def _local(spark, label: str) -> str:
    path = new_folder(spark, label)
    return path[len("file:"):] if path.startswith("file:") else path


def test_golden_from_payload_text(spark):
    payloads = spark.createDataFrame([(p,) for p in GOLDEN_INPUT], "value STRING")
    assert_same_rows(verified_readings(payloads).collect(), GOLDEN_OUTPUT, "text")


def test_golden_from_wire_bytes(spark):
    records = spark.createDataFrame([(p.encode(),) for p in GOLDEN_INPUT], "value BINARY")
    assert_same_rows(jobs.verified_payloads(records).collect(), GOLDEN_OUTPUT, "wire")


def test_golden_from_json_lines_files(spark):
    folder = _local(spark, "golden-lines")
    _write(folder, "a.jsonl", GOLDEN_INPUT[0] + "\n\n")
    _write(folder, "b.jsonl", "\n".join(GOLDEN_INPUT[1:]) + "\n")
    out = new_folder(spark, "golden-lines-out")
    assert jobs.verify_files(spark, f"{folder}/*.jsonl", out) == 4
    assert_same_rows(spark.read.schema(VERIFIED).json(out).collect(), GOLDEN_OUTPUT, "lines")
    with pytest.raises(Exception):
        jobs.verify_files(spark, f"{folder}/*.jsonl", out)


def test_golden_from_multiline_documents(spark):
    folder = _local(spark, "golden-docs")
    _write(folder, "one.json", json.dumps(json.loads(GOLDEN_INPUT[0]), indent=2) + "\n")
    both = [json.loads(p) for p in GOLDEN_INPUT[1:]]
    _write(folder, "many.json", json.dumps(both, indent=4) + "\n")
    _write(folder, "empty.json", "[]\n")
    _write(folder, "cut.json", json.dumps(both, indent=2)[:120])
    assert_same_rows(jobs.verify_documents(spark, folder).collect(), GOLDEN_OUTPUT, "documents")


def test_golden_from_archive_lines(spark):
    folder = _local(spark, "golden-archive")
    lines = [json.dumps({"value": p}) for p in GOLDEN_INPUT] + ["{}", json.dumps({"value": "not json"})]
    _write(folder, "part-0.json", "\n".join(lines) + "\n")
    assert_same_rows(jobs.replay_archive(spark, folder).collect(), GOLDEN_OUTPUT, "archive")


def test_golden_through_envelope_columns(spark):
    payloads = spark.createDataFrame([(p,) for p in GOLDEN_INPUT], "value STRING")
    from stationflow.schema import ENVELOPE

    envelopes = payloads.select(F.from_json("value", ENVELOPE).alias("e")).select("e.*")
    assert_same_rows(verified_envelope_readings(envelopes).collect(), GOLDEN_OUTPUT, "envelopes")


@pytest.mark.parametrize("case,find,replace,expected", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_case(spark, case, find, replace, expected):
    payloads = spark.createDataFrame([(edge_payload(find, replace),)], "value STRING")
    rows = verified_readings(payloads).collect()
    assert len(rows) == expected, (case, rows)


def test_edge_case_details(spark):
    def only(find, replace):
        payloads = spark.createDataFrame([(edge_payload(find, replace),)], "value STRING")
        (row,) = verified_readings(payloads).collect()
        return row

    assert only('"stationId":1', '"stationId":null').stationId is None
    assert only("2024-01-01T12:00:00+02:00", "garbage").datetime == "garbage"
    assert math.isnan(only("20.5", '"NaN"').value)
    assert only('"stationId":1', '"stationId":3000000000').stationId is None
    row = only('"datetime":"2024-01-01T12:00:00+02:00"', '"datetime":1711929600')
    assert row.datetime == "1711929600"


def test_top_level_array_is_not_a_message(spark):
    text = "[" + ",".join(GOLDEN_INPUT) + "]"
    payloads = spark.createDataFrame([(text,)], "value STRING")
    assert verified_readings(payloads).collect() == []




def test_strict_verification_fails_and_writes_nothing(spark):
    from stationflow.schema import ENVELOPE

    texts = GOLDEN_INPUT + ['{"stationId":9,"data":[{"datetime":"x","channels":[{"name":"Battery","value":null,"status":5,"valid":false}]}]}']
    payloads = spark.createDataFrame([(p,) for p in texts], "value STRING")
    envelopes = payloads.select(F.from_json("value", ENVELOPE).alias("e")).select("e.*")
    out = new_folder(spark, "strict-out")
    with pytest.raises(Exception, match="lacks value, status or valid"):
        jobs.verify_envelopes_strict(envelopes, out)
    try:
        committed = spark.read.schema(VERIFIED).json(out).count()
    except Exception:
        committed = 0
    assert committed == 0
    complete = envelopes.where("stationId < 9")
    assert jobs.verify_envelopes_strict(complete, new_folder(spark, "strict-ok")) == 4


def test_compressed_json_output_reads_back(spark):
    payloads = spark.createDataFrame([(p.encode(),) for p in GOLDEN_INPUT], "value BINARY")
    out = new_folder(spark, "compressed")
    assert jobs.reverify_topic(payloads, out, compression="gzip") == 4
    assert_same_rows(spark.read.schema(VERIFIED).json(out).collect(), GOLDEN_OUTPUT, "gzip")


def test_strict_verification_of_the_envelopes_table_fails(spark, small_dir):
    from stationflow.plans import tables

    with pytest.raises(Exception, match="lacks value, status or valid"):
        tables.verify_readings_strict(spark, small_dir)


def test_strict_verification_ignores_messages_without_candidates(spark):
    from stationflow.schema import ENVELOPE

    # Made-up envelopes: the golden ones plus messages that hold no candidate.
    extra = [
        '{"stationId":7,"data":[]}',
        '{"stationId":8,"data":[{"datetime":"x","channels":[]}]}',
        '{"stationId":9,"data":[{"datetime":"x"}]}',
        '{"stationId":10,"data":[null]}',
    ]
    payloads = spark.createDataFrame([(p,) for p in GOLDEN_INPUT + extra], "value STRING")
    envelopes = payloads.select(F.from_json("value", ENVELOPE).alias("e")).select("e.*")
    assert jobs.verify_envelopes_strict(envelopes.repartition(3), new_folder(spark, "strict-empty")) == 4


def test_strict_typing_ignores_messages_without_candidates(spark):
    from stationflow.operators.normalize import normalize_readings, typed_readings

    # Made-up payloads: golden messages (all complete) plus ones with no candidate.
    extra = ['{"stationId":7,"data":[]}', '{"stationId":8,"data":[{"channels":[]}]}', "ping", None]
    payloads = spark.createDataFrame([(p,) for p in GOLDEN_INPUT + extra], "value STRING")
    typed = typed_readings(normalize_readings(payloads.repartition(3)), on_null="error")
    assert typed.count() == 8
