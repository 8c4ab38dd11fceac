"""Nested outputs (parsed envelopes, first samples) against a plain-Python parse."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from stationflow.plans import tables
from tests.brute_force import parse_payload
from tests.conftest import assert_same_rows


def _records(folder):
    table = pq.read_table(os.path.join(folder, "wire_records.parquet"), columns=["partition", "offset", "value"])
    for part, off, value in zip(*(table.column(c).to_pylist() for c in ("partition", "offset", "value"))):
        yield part, off, None if value is None else value.decode("utf-8")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_parse_envelope_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = [(p, o, *parse_payload(v)) for p, o, v in _records(folder)]
    assert_same_rows(tables.parse_envelope(spark, folder).collect(), expected, "parse_envelope")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_first_sample_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = []
    for p, o, v in _records(folder):
        station, data = parse_payload(v)
        first = data[0] if data else None
        expected.append((p, o, station, first[0] if first else None, first[1] if first else None))
    assert_same_rows(tables.first_sample(spark, folder).collect(), expected, "first_sample")
