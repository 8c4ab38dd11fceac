"""Column expressions: quality rules, strict timestamp parsing and JSON helpers.

All of them are built from Spark's own functions, so they run inside whole-stage
code generation and can be combined and optimised like any other expression.
"""

from stationflow.functions.json import encode_json, is_json_object
from stationflow.functions.rules import (
    flagged_valid,
    known_channel,
    measured,
    passes_verification,
    status_ok,
)
from stationflow.functions.timestamps import parse_instant

__all__ = [
    "encode_json",
    "flagged_valid",
    "is_json_object",
    "known_channel",
    "measured",
    "parse_instant",
    "passes_verification",
    "status_ok",
]
