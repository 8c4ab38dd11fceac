"""A plain-Python statement of the message parse rules, for checking nested outputs.

Rules: only one JSON object counts as a message; keys match exactly; a field of
the wrong JSON type is null on its own (a quoted number other than "NaN", a
fraction for an integer, an integer beyond 32 bits, a quoted boolean); text
fields keep a non-string value as its JSON text.
"""

from __future__ import annotations

import json

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
CHANNEL_FIELDS = ("id", "name", "alias", "value", "status", "valid", "description")


def _int(v):
    return v if type(v) is int and INT_MIN <= v <= INT_MAX else None


def _double(v):
    if type(v) in (int, float):
        return float(v)
    if v == "NaN":
        return float("nan")
    return None


def _bool(v):
    return v if type(v) is bool else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if type(v) is bool:
        return "true" if v else "false"
    if type(v) is int:
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def _channel(c):
    if not isinstance(c, dict):
        return None
    kinds = {"id": _int, "name": _text, "alias": _text, "value": _double, "status": _int, "valid": _bool, "description": _text}
    return tuple(kinds[f](c.get(f)) for f in CHANNEL_FIELDS)


def _channels(v):
    if not isinstance(v, list):
        return None
    if any(c is not None and not isinstance(c, dict) for c in v):
        return None
    return [_channel(c) for c in v]


def _sample(s):
    if not isinstance(s, dict):
        return None
    return (_text(s.get("datetime")), _channels(s.get("channels")))


def parse_payload(text):
    """(stationId, data) of one payload, as tuples and lists."""
    if text is None:
        return (None, None)
    try:
        doc = json.loads(text)
    except ValueError:
        return (None, None)
    if not isinstance(doc, dict):
        return (None, None)
    data = doc.get("data")
    samples = [_sample(s) for s in data] if isinstance(data, list) else None
    return (_int(doc.get("stationId")), samples)


ALLOWED = {
    "BP", "DiffR", "Grad", "NIP", "Rain", "RH", "STDwd", "TD", "TDmax",
    "TDmin", "TG", "Time", "WD", "WDmax", "WS", "Ws10mm", "WS1mm", "WSmax",
}


def verified_rows(text):
    """The verified readings of one payload: (stationId, datetime, channel, value)."""
    station, data = parse_payload(text)
    if not data or data[0] is None or not data[0][1]:
        return []
    datetime, channels = data[0]
    rows = []
    for c in channels:
        if c is None:
            continue
        _, name, _, value, status, valid, _ = c
        if valid is True and status == 1 and name in ALLOWED and value is not None:
            rows.append((station, datetime, name, value))
    return rows


def is_object(text):
    if text is None:
        return False
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def first_channels(text):
    """Candidates of a payload: its first sample's channel elements (or [])."""
    _, data = parse_payload(text)
    if not data or data[0] is None or data[0][1] is None:
        return []
    return data[0][1]


def funnel(texts):
    """(messages, parsed, later_samples, candidates, pass_valid, pass_status, pass_channel, verified)."""
    counts = [len(texts), 0, 0, 0, 0, 0, 0, 0]
    for t in texts:
        if is_object(t):
            counts[1] += 1
            _, data = parse_payload(t)
            if data is not None and len(data) >= 2:
                counts[2] += 1
        for c in first_channels(t):
            counts[3] += 1
            if c is None:
                continue
            _, name, _, value, status, valid, _ = c
            counts[4] += valid is True
            counts[5] += status == 1
            counts[6] += name in ALLOWED
            counts[7] += valid is True and status == 1 and name in ALLOWED and value is not None
    return tuple(counts)


def malformed_reason(text):
    if text is None:
        return "null_payload"
    if not is_object(text):
        return "unparseable"
    _, data = parse_payload(text)
    if not data or data[0] is None:
        return "no_sample"
    if not data[0][1]:
        return "no_channels"
    return None


def later_samples(text):
    """(position, datetime, n_channels) of every sample after the first."""
    _, data = parse_payload(text)
    rows = []
    for i, s in enumerate(data or []):
        if i == 0:
            continue
        if s is None:
            rows.append((i + 1, None, None))
        else:
            rows.append((i + 1, s[0], None if s[1] is None else len(s[1])))
    return rows


def readings(text):
    """Flat first-sample readings of a payload, null elements as all-null fields."""
    station, data = parse_payload(text)
    if not data or data[0] is None or not data[0][1]:
        return []
    datetime, channels = data[0]
    rows = []
    for c in channels:
        if c is None:
            rows.append((station, datetime, None, None, None, None))
        else:
            _, name, _, value, status, valid, _ = c
            rows.append((station, datetime, name, value, status, valid))
    return rows


def rejected(text):
    """Failing readings of a payload with their four flags."""
    rows = []
    for station, datetime, name, value, status, valid in readings(text):
        flags = (valid is not True, status != 1, name not in ALLOWED, value is None)
        if any(flags):
            rows.append((station, datetime, name, value, status, valid, *flags))
    return rows


def channel_audit(texts):
    """(channel, allowed, n_candidates, n_verified) over all payloads."""
    counts = {}
    for t in texts:
        for _, _, name, value, status, valid in readings(t):
            n, v = counts.get(name, (0, 0))
            ok = valid is True and status == 1 and name in ALLOWED and value is not None
            counts[name] = (n + 1, v + ok)
    return [(name, name in ALLOWED, n, v) for name, (n, v) in counts.items()]
