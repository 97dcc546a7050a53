"""Route each typed record to its target tables and collect its validation errors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame

from starloom.functions.conversions import failure_reason_sql
from starloom.operators.offers import (
    exceeds_limit_sql,
    has_key_sql,
    is_accepted_sql,
    is_overlong_sql,
    offer_columns_sql,
)
from starloom.operators.typed import POSITION_COLUMN, is_invalid_sql, original
from starloom.plans.model import Field, Table
from starloom.plans.sales import RECORD_FIELDS

# An error row consists of the record's load position and these string columns.
FAULT_COLUMNS = (
    "field_name",
    "raw_value",
    "target_type",
    "reason",
    "table_name",
    "offer",
)


class _ValidationCheck(NamedTuple):
    """A SQL failure condition and the error values to report, in ``FAULT_COLUMNS`` order."""

    condition: str
    fault: Sequence[str]


def _invalid_value_check(field: Field) -> _ValidationCheck:
    reason = failure_reason_sql(original(field), field.data_type)
    return _ValidationCheck(
        is_invalid_sql(field),
        [f"'{field.name}'", original(field), f"'{field.data_type}'", reason],
    )


def _overlong_offer_check(table: Table) -> _ValidationCheck:
    limited_cols = [column for column in table.columns if column.max_length]
    limited_cols.sort(key=lambda column: RECORD_FIELDS.index(column.field.name))
    name_cases = " ".join(
        f"WHEN {exceeds_limit_sql(c)} THEN '{c.field.name}'" for c in limited_cols
    )
    value_cases = " ".join(
        f"WHEN {exceeds_limit_sql(c)} THEN {c.field.name}" for c in limited_cols
    )
    row_json = f"to_json(struct({', '.join(offer_columns_sql(table))}))"
    return _ValidationCheck(
        f"({has_key_sql(table)} AND {is_overlong_sql(table)})",
        [
            f"CASE {name_cases} END",
            f"CASE {value_cases} END",
            "'string'",
            "'overlong'",
            f"'{table.name}'",
            row_json,
        ],
    )


def _faults_sql(checks: Sequence[_ValidationCheck]) -> str:
    """Build SQL for a typed record's array of validation errors, or null in the common case of no errors."""
    error_exprs = []
    for condition, error_values in checks:
        columns = zip_longest(error_values, FAULT_COLUMNS, fillvalue="string(NULL)")
        error_exprs.append(
            f"IF({condition}, struct({', '.join(map(' AS '.join, columns))}), NULL)"
        )
    has_error = " OR ".join(check.condition for check in checks)
    return f"IF({has_error}, array_compact(array({', '.join(error_exprs)})), NULL)"


def invalid_values(typed_df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Return one error row per record and field that failed type conversion."""
    checks = [_invalid_value_check(field) for field in fields if not field.is_text]
    return get_routing_errors(
        typed_df.selectExpr(POSITION_COLUMN, f"{_faults_sql(checks)} AS faults")
    )


def packed_offer_sql(table: Table, names: Sequence[str] = ()) -> str:
    """Build SQL for a struct of the given columns (all by default), named after the table and null if rejected."""
    row_struct = f"struct({', '.join(offer_columns_sql(table, names))})"
    return f"IF({is_accepted_sql(table)}, {row_struct}, NULL) AS {table.name}"


def route_records(typed_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Validate typed records and route them to all target tables in a single pass.

    The result has the load position, one struct per table with the accepted row or null, and a
    ``faults`` array. These few nested columns are several times cheaper to cache than the
    wide record, and they keep the query plans built for each table and batch small.
    """
    cast_fields = dict.fromkeys(
        field for table in tables for field in table.fields if not field.is_text
    )
    checks = [
        *map(_invalid_value_check, cast_fields),
        *map(_overlong_offer_check, tables),
    ]
    return typed_df.selectExpr(
        POSITION_COLUMN,
        *map(packed_offer_sql, tables),
        f"{_faults_sql(checks)} AS faults",
    )


def get_accepted_rows(routed_df: DataFrame, table: Table) -> DataFrame:
    """Extract one table's accepted rows and their load positions from routed records."""
    return routed_df.where(f"{table.name} IS NOT NULL").selectExpr(
        f"{table.name}.*", POSITION_COLUMN
    )


def get_routing_errors(routed_df: DataFrame) -> DataFrame:
    """Return one row per validation error in the routed records.

    Errors cover invalid values and candidate rows with a complete key but an overlong string. The latter
    report the first such field in record order and include the full row as JSON so it can be repaired.
    """
    # With plain `inline`, Spark would infer a filter that evaluates `faults` two more times.
    return routed_df.selectExpr(POSITION_COLUMN, "inline_outer(faults)").where(
        "reason IS NOT NULL"
    )
