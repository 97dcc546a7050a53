"""Conversions from strings to integers, decimals and dates.

Spark's casts are more permissive than the record format (they accept tabs around a number, for
example), so the format is validated first. Invalid values convert to null.
"""

from __future__ import annotations

_MANTISSA = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"

_INTEGER = r" *[+-]?[0-9]++ *"
_DECIMAL = rf" *{_MANTISSA}(?:[eE][+-]?[0-9]++)? *"
_DATE = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"

# A decimal cast expands the exponent, so an extreme value such as 1e-999999999 fails the task.
_CASTABLE_DECIMAL = rf" *{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,5}})? *"
_ZERO_OR_UNDERFLOW_DECIMAL = rf" *(?:(?=[+-]?[0.]++[eE]){_MANTISSA}[eE][+-]?|{_MANTISSA}[eE]-0*+[1-9][0-9]{{4}})[0-9]++ *"


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'^{pattern}\z'"


def convert_sql(column: str, data_type: str) -> str:
    """Build SQL that casts a string column, yielding null for empty, malformed or out-of-range values.

    Decimals round half away from zero. Dates are parsed as month/day/year.
    """
    if data_type == "string":
        return column
    if data_type in ("int", "bigint"):
        return f"IF({_full_match_sql(column, _INTEGER)}, try_cast({column} AS {data_type}), NULL)"
    if data_type == "date":
        iso_date = f"concat(substr({column}, -4), '-', replace(substring_index({column}, '/', 2), '/', '-'))"
        return (
            f"IF({_full_match_sql(column, _DATE)}, try_cast({iso_date} AS date), NULL)"
        )
    if data_type.startswith("decimal"):
        cast_sql = f"IF({_full_match_sql(column, _CASTABLE_DECIMAL)}, try_cast({column} AS {data_type}), NULL)"
        zero_sql = f"IF({_full_match_sql(column, _ZERO_OR_UNDERFLOW_DECIMAL)}, CAST(0 AS {data_type}), NULL)"
        return f"coalesce({cast_sql}, {zero_sql})"
    raise ValueError(f"no conversion from text to {data_type}")


def failure_reason_sql(column: str, data_type: str) -> str:
    """Build SQL that classifies a failed cast: 'out_of_range' for a well-formed number, else 'malformed'."""
    if data_type == "date":
        return "'malformed'"
    pattern = _DECIMAL if data_type.startswith("decimal") else _INTEGER
    return f"IF({_full_match_sql(column, pattern)}, 'out_of_range', 'malformed')"
