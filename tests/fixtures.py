"""Small hand-built station messages for the tests.

All messages here are made up for the tests: invented station ids, times and
measurements, shaped like real station envelopes.
"""

from __future__ import annotations

# Station 1 fails each rule once; station 2 has a later second sample that must
# be ignored; station 3 checks letter case and that repeats and implausible
# values survive.
GOLDEN_INPUT = [
    '{"stationId":1,"data":[{"datetime":"2024-01-01T12:00:00+02:00","channels":[{"id":1,"name":"TD","alias":null,"value":20.5,"status":1,"valid":true,"description":"air"},{"id":2,"name":"RH","value":60,"status":2,"valid":true},{"id":3,"name":"WS","value":3.1,"status":1,"valid":false},{"id":4,"name":"Battery","value":12.4,"status":1,"valid":true}]}]}',
    '{"stationId":2,"data":[{"datetime":"2024-01-01T12:00:00+02:00","channels":[{"name":"Rain","value":0,"status":1,"valid":true}]},{"datetime":"2024-01-01T12:10:00+02:00","channels":[{"name":"Rain","value":0.4,"status":1,"valid":true}]}]}',
    '{"stationId":3,"data":[{"datetime":"2024-01-01T12:00:00+02:00","channels":[{"name":"Ws10mm","value":-9999,"status":1,"valid":true},{"name":"Ws10mm","value":-9999,"status":1,"valid":true},{"name":"WS10mm","value":4.2,"status":1,"valid":true}]}]}',
]

GOLDEN_OUTPUT = [
    (1, "2024-01-01T12:00:00+02:00", "TD", 20.5),
    (2, "2024-01-01T12:00:00+02:00", "Rain", 0.0),
    (3, "2024-01-01T12:00:00+02:00", "Ws10mm", -9999.0),
    (3, "2024-01-01T12:00:00+02:00", "Ws10mm", -9999.0),
]

# A payload that alone gives one verified reading; each edge case replaces one
# piece of it (``*`` replaces the whole payload).
EDGE_BASE = '{"stationId":1,"data":[{"datetime":"2024-01-01T12:00:00+02:00","channels":[{"name":"TD","value":20.5,"status":1,"valid":true}]}]}'

# (case, text replaced, replacement, verified rows expected)
EDGE_CASES = [
    ("empty_data", "*", '{"stationId":1,"data":[]}', 0),
    ("missing_data", "*", '{"stationId":1}', 0),
    ("first_sample_without_channels", '"data":[', '"data":[{"channels":[]},', 0),
    ("not_json", "*", "not json", 0),
    ("truncated", "*", '{"stationId":1,"data":[', 0),
    ("null_station", '"stationId":1', '"stationId":null', 1),
    ("station_key_case", '"stationId"', '"stationid"', 1),
    ("datetime_junk", "2024-01-01T12:00:00+02:00", "garbage", 1),
    ("name_lower_case", '"TD"', '"td"', 0),
    ("name_trailing_space", '"TD"', '"TD "', 0),
    ("null_name", '"TD"', "null", 0),
    ("unknown_key", '"valid":true', '"valid":true,"extra":1', 1),
    ("value_quoted_nan", "20.5", '"NaN"', 1),
    ("null_value", "20.5", "null", 0),
    ("null_status", '"status":1', '"status":null', 0),
    ("null_valid", '"valid":true', '"valid":null', 0),
    ("null_channel_element", '"channels":[', '"channels":[null,', 1),
    ("value_quoted_number", "20.5", '"20.5"', 0),
    ("status_fraction", '"status":1', '"status":1.0', 0),
    ("station_beyond_32_bits", '"stationId":1', '"stationId":3000000000', 1),
]


def edge_payload(find: str, replace: str) -> str:
    return replace if find == "*" else EDGE_BASE.replace(find, replace, 1)
