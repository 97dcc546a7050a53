"""Expressions for strict parsing and validation of JSON payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    map_entries,
    regexp_replace,
    when,
)

CORRUPT_RECORD_COLUMN = "_unparsed"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    # The parser's default limits would reject some well-formed messages.
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_BLANK = r"^[ \t\r\n]*+\z"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def is_blank(payload: str) -> Column:
    """Check whether a payload is null, empty or only JSON whitespace."""
    return expr(f"{payload} IS NULL OR {payload} RLIKE r'{_BLANK}'")


def parse_object(payload: str, field_names: Sequence[str]) -> Column:
    """Parse fields into a struct of strings. Its ``CORRUPT_RECORD_COLUMN`` is null only for a valid object."""
    schema = ", ".join(
        f"`{name}` string" for name in (*field_names, CORRUPT_RECORD_COLUMN)
    )
    # The parser does not flag blank input as corrupt, so substitute invalid JSON.
    text = when(is_blank(payload), "blank").otherwise(col(payload))
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_object(payload: str) -> Column:
    """Check whether a payload is one well-formed JSON object."""
    return parse_object(payload, ())[CORRUPT_RECORD_COLUMN].isNull()


def is_json_value(payload: str) -> Column:
    """Check whether a payload is exactly one JSON value of any type.

    The parser ignores content after the first value. Only a single value parses both as an
    array element and as an object member.
    """
    element = from_json(
        expr(f"'[' || {payload} || ']'"), "array<string>", _STRICT_JSON_OPTIONS
    )
    member = expr(f"""'{{"value":' || {payload} || '}}'""")
    return element.isNotNull() & members(member).isNotNull()


def members(payload: Column | str) -> Column:
    """Return an object's top-level key-value pairs, preserving order and duplicate keys."""
    return map_entries(from_json(payload, "map<string,string>", _STRICT_JSON_OPTIONS))


def mask_string_values(payload: str) -> Column:
    """Empty every string value in well-formed JSON, so messages differing only in those compare equal."""
    string_pattern = rf'("{_STRING_BODY}")(?=\s*+:)|("){_STRING_BODY}(")'
    return regexp_replace(payload, string_pattern, "$1$2$3")
