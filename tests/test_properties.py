"""Properties of verification over generated made-up messages."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationflow.operators.normalize import normalize_readings
from stationflow.operators.quality import verified_readings, verify_readings
from stationflow.schema import CHANNELS
from tests.conftest import assert_same_rows

names = st.sampled_from(list(CHANNELS) + ["WS10mm", "Battery", "td", "TD ", None])
values = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32), st.just("NaN"), st.just("1.5"))
channels = st.one_of(
    st.none(),
    st.fixed_dictionaries(
        {"name": names, "value": values, "status": st.sampled_from([1, 2, None, 1.0, "1"]), "valid": st.sampled_from([True, False, None, "true"])}
    ),
)
samples = st.one_of(
    st.none(),
    st.fixed_dictionaries({"datetime": st.sampled_from(["2024-04-01T10:00:00+03:00", "x", None, 17]), "channels": st.one_of(st.none(), st.lists(channels, max_size=4))}),
)
envelopes = st.fixed_dictionaries(
    {"stationId": st.one_of(st.none(), st.integers(min_value=-3, max_value=5_000_000_000)), "data": st.one_of(st.none(), st.lists(samples, max_size=3))}
)
messages = st.lists(st.one_of(envelopes.map(json.dumps), st.sampled_from(["ping", "[]", "null", '{"stationId":1,"data":['])), min_size=1, max_size=12)

FAST = settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(messages, samples)
def test_appending_a_sample_changes_nothing(spark, texts, extra):
    def appended(text):
        try:
            doc = json.loads(text)
        except ValueError:
            return text
        if isinstance(doc, dict) and isinstance(doc.get("data"), list) and doc["data"]:
            doc["data"] = doc["data"] + [extra]
            return json.dumps(doc)
        return text

    before = spark.createDataFrame([(t,) for t in texts], "value STRING")
    after = spark.createDataFrame([(appended(t),) for t in texts], "value STRING")
    assert_same_rows(verified_readings(after).collect(), verified_readings(before).collect(), "append")


@FAST
@given(messages)
def test_verification_is_idempotent(spark, texts):
    payloads = spark.createDataFrame([(t,) for t in texts], "value STRING")
    once = verify_readings(normalize_readings(payloads))
    assert_same_rows(verify_readings(once).collect(), once.collect(), "idempotent")


@FAST
@given(messages, st.integers(min_value=1, max_value=7))
def test_result_does_not_depend_on_partitioning(spark, texts, parts):
    payloads = spark.createDataFrame([(t,) for t in texts], "value STRING")
    assert_same_rows(
        verified_readings(payloads.repartition(parts)).collect(),
        verified_readings(payloads.coalesce(1)).collect(),
        "partitioning",
    )


@FAST
@given(messages)
def test_verified_readings_match_plain_python(spark, texts):
    from tests.brute_force import verified_rows

    payloads = spark.createDataFrame([(t,) for t in texts], "value STRING")
    expected = [row for t in texts for row in verified_rows(t)]
    assert_same_rows(verified_readings(payloads).collect(), expected, "plain python")


def _records(spark, texts):
    rows = [(0, i, None if t is None else t.encode()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "partition INT, offset BIGINT, value BINARY").selectExpr(
        "partition", "offset", "CAST(NULL AS TIMESTAMP) AS timestamp", "CAST(NULL AS BINARY) AS key", "value"
    )


with_nulls = st.lists(st.one_of(st.none(), messages.map(lambda m: m[0])), min_size=1, max_size=12)


@FAST
@given(with_nulls)
def test_audits_match_plain_python(spark, texts):
    from stationflow.operators import audit
    from tests import brute_force as bf

    records = _records(spark, texts)
    assert tuple(audit.verification_funnel(records).first()) == bf.funnel(texts)
    malformed = [(0, i, bf.malformed_reason(t)) for i, t in enumerate(texts) if bf.malformed_reason(t)]
    got = audit.malformed_messages(records).select("partition", "offset", "reason").collect()
    assert_same_rows(got, malformed, "malformed")
    later = [(0, i, *row) for i, t in enumerate(texts) for row in bf.later_samples(t)]
    assert_same_rows(audit.ignored_samples(records).collect(), later, "ignored")


@FAST
@given(with_nulls)
def test_rejected_and_channel_audit_match_plain_python(spark, texts):
    from stationflow.operators import audit
    from stationflow.operators.normalize import normalize_readings
    from tests import brute_force as bf

    payloads = spark.createDataFrame([(t,) for t in texts], "value STRING")
    flat = normalize_readings(payloads)
    expected = [row for t in texts for row in bf.rejected(t)]
    assert_same_rows(audit.rejected_readings(flat).collect(), expected, "rejected")
    assert_same_rows(audit.channel_name_audit(flat).collect(), bf.channel_audit(texts), "channels")
