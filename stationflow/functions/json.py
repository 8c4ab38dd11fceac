"""JSON helpers that stay inside Spark's own expression engine."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructField, StructType

_LAST_KEY = f"end{uuid.uuid4().hex}"


def encode_json(*cols: str) -> Column:
    """Encode the given columns (all when none are named) as one JSON object per row.

    Keys follow column order and null fields are left out, which is the shape a
    downstream consumer of the topic reads. Use this rather than ``toJSON()``,
    which leaves the DataFrame API and does not work on a stream.
    """
    fields = [F.col(c) for c in cols] if cols else [F.col("*")]
    return F.to_json(F.struct(*fields))


def _column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def _parse_within(text: Column, schema: DataType, value: Callable[[Column], Column]) -> Column:
    """``value`` of the array that ``text`` makes as the content of a JSON list; null
    unless the text fills that list to its end.

    The parser stops at the end of the first value it finds, so the text is parsed
    inside an outer object whose last key tells whether the parser came that far. That
    key is new in each process, so no text can hold it. The parse is bound to a lambda's
    argument, since an expression that is used twice may be evaluated twice.
    """
    outer = StructType([StructField("m", ArrayType(schema)), StructField(_LAST_KEY, BooleanType())])
    wrapped = F.concat(F.lit('{"m":['), text, F.lit(f'],"{_LAST_KEY}":true}}'))
    parsed = F.from_json(wrapped, outer, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.transform(F.array(parsed), lambda p: F.when(p[_LAST_KEY], value(p["m"])))[0]


def parse_object(text: Column | str, schema: StructType) -> Column:
    """The text as one JSON object of ``schema``; null if it is anything else."""
    return _parse_within(_column(text).cast("string"), schema, lambda m: F.when(F.size(m) == 1, m[0]))


def parse_objects(text: Column | str, schema: StructType) -> Column:
    """The text as an array of objects: one for a JSON object, one per element for an
    array of them; null or empty if it is anything else."""
    plain = _column(text).cast("string")
    is_array = F.ltrim(plain, F.lit(" \t\r\n")).startswith("[")
    as_array = F.when(is_array, plain).otherwise(F.concat(F.lit("["), plain, F.lit("]")))
    return _parse_within(
        as_array, ArrayType(schema), lambda m: F.when((F.size(m) == 1) & (is_array | (F.size(m[0]) == 1)), m[0])
    )


def parse_any_object(text: Column | str) -> Column:
    """The text as a VARIANT if it is exactly one well-formed JSON object, else null."""
    col = _column(text)
    wrapped = F.try_parse_json(F.concat(F.lit('{"m":['), col, F.lit(f'],"{_LAST_KEY}":true}}')))

    def only(value: Column) -> Column:
        whole = F.try_variant_get(value, f"$.{_LAST_KEY}", "boolean") & F.try_variant_get(value, "$.m[1]", "variant").isNull()
        return F.when(whole, F.try_variant_get(value, "$.m[0]", "variant"))

    return F.transform(F.array(F.when(col.rlike(r"^\s*\{"), wrapped)), only)[0]


def is_json_object(text: Column | str) -> Column:
    """True when the text is exactly one well-formed JSON object.

    A parsed ``{}`` can look like unparseable text (both give only nulls), so audits
    ask this question, but only of the rows where it matters.
    """
    return parse_any_object(text).isNotNull()
