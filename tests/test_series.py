"""Runs of equal values against a plain-Python search."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from itertools import groupby

from stationflow.operators.series import longest_runs
from tests.conftest import assert_same_rows

SCHEMA = "stationId int, datetime timestamp, channel string, value double"
START = datetime(2023, 11, 20, 12, tzinfo=timezone.utc)


def _longest(rows):
    """The longest run of each station and channel; a null is a run of its own."""

    def place(row):
        return row[0] is not None, row[0] or 0, row[2]

    found = []
    for _, series in groupby(sorted(rows, key=lambda row: (*place(row), row[1])), place):
        runs = []
        for station, at, channel, value in series:
            last = runs[-1][2] if runs else None
            same = None not in (last, value) and (last == value or math.isnan(last) and math.isnan(value))
            if same:
                runs[-1][3:] = runs[-1][3] + 1, runs[-1][4], at
            else:
                runs.append([station, channel, value, 1, at, at])
        found.append(tuple(max(runs, key=lambda run: run[3])))
    return found


def test_longest_runs_match_a_plain_search(spark):
    chance = random.Random(5)
    rows = []
    for station in (None, 1, 2, 3):
        for channel, values in (("TD", (1.0, 2.0)), ("Rain", (0.0, -0.0, math.nan, None)), ("RH", (7.0,))):
            at, value = START, values[0]
            for _ in range(300):
                # From minutes to weeks apart, so that runs lie within, across and around whole periods.
                at += timedelta(minutes=chance.choice((1, 10, 600, 20_000)))
                value = chance.choice(values) if chance.random() < 0.4 else value
                rows.append((station, at, channel, value))
    actual = longest_runs(spark.createDataFrame(rows, SCHEMA).repartition(5))
    utc = [(*row[:4], *(at.astimezone(timezone.utc) for at in row[4:])) for row in actual.collect()]
    assert_same_rows(utc, _longest(rows), "longest_runs")


def test_of_equally_long_runs_the_earliest_counts(spark):
    at = [START + timedelta(days=20 * n) for n in range(5)]
    rows = [(1, day, "TD", value) for day, value in zip(at, (1.0, 2.0, 2.0, 3.0, 3.0), strict=True)]
    (run,) = longest_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (run["value"], run["n_readings"]) == (2.0, 2)


def test_no_values_have_no_runs(spark):
    assert longest_runs(spark.createDataFrame([], SCHEMA)).collect() == []
