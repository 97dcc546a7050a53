"""Cast raw input to typed records, the common input format for batch and streaming loads.

In addition to its cast fields, a typed record has ``POSITION_COLUMN``, its arrival order, and
the raw string of each cast field, which is used to distinguish invalid values from missing ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.conversions import convert_sql
from starloom.operators.messages import decode, parse_messages
from starloom.plans.model import Field
from starloom.plans.sales import TYPED_FIELDS

POSITION_COLUMN = "load_position"


def with_null_position(df: DataFrame) -> DataFrame:
    """Add a null load position to existing table rows so that any incoming row takes precedence."""
    return df.selectExpr("*", f"CAST(NULL AS bigint) AS {POSITION_COLUMN}")


def original(field: Field) -> str:
    """Return the name of the column that holds a field's raw string in a typed record."""
    return field.name if field.is_text else f"_text_{field.name}"


def is_invalid_sql(field: Field) -> str:
    """Build a predicate for a field whose raw value is present but failed type conversion."""
    presence_check = "IS NOT NULL" if field.empty_is_invalid else "<> ''"
    return f"({original(field)} {presence_check} AND {field.typed_name} IS NULL)"


def cast_records(
    records_df: DataFrame, order: str, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Cast the given string fields to their target types. Empty and invalid values become null."""
    cast_exprs = [
        f"{convert_sql(f.name, f.data_type)} AS {f.typed_name}" for f in fields
    ]
    raw_exprs = [
        f"{field.name} AS {original(field)}" for field in fields if not field.is_text
    ]
    return records_df.selectExpr(
        f"{order} AS {POSITION_COLUMN}", *keep, *cast_exprs, *raw_exprs
    )


def cast_feed(
    feed_df: DataFrame, fields: Sequence[Field] = TYPED_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast a decoded feed to typed records, using ``arrival_no`` as the load position."""
    return cast_records(feed_df, "arrival_no", fields, keep)


def type_messages(
    messages: DataFrame, fields: Sequence[Field] = TYPED_FIELDS
) -> DataFrame:
    """Decode and cast only the given fields of a topic's messages, using ``msg_offset`` as the load position."""
    return cast_records(
        decode(messages, [field.name for field in fields]), "msg_offset", fields
    )


def type_partitioned(messages: DataFrame, order: Sequence[str]) -> DataFrame:
    """Decode and cast a multi-partition topic, with load positions ascending by the ``order`` SQL expressions.

    The expressions may reference message columns and the payload's string fields. Every position
    ends with ``partition_no`` and then ``partition_offset`` as tiebreakers.
    """
    order_exprs = [
        f"{expression} AS order_{index}"
        for index, expression in enumerate(order, start=1)
    ]
    position = (
        f"struct({', '.join([*order_exprs, 'partition_no', 'partition_offset'])})"
    )
    return cast_records(
        parse_messages(messages).where("is_object"), position, TYPED_FIELDS
    )


def build_typed_view(
    typed_df: DataFrame, order: str, strict: bool = False
) -> DataFrame:
    """Return the user-facing view of fully typed records: ``order`` and the 49 typed columns.

    With ``strict``, reading any column of a record with an invalid value raises an error identifying it.
    """
    cast_fields = [field for field in TYPED_FIELDS if not field.is_text]
    if strict:
        error_cases = " ".join(
            f"WHEN {is_invalid_sql(field)} THEN raise_error(concat("
            f"'invalid {field.name} at {order} ', {POSITION_COLUMN}, ': ', {original(field)}))"
            for field in cast_fields
        )
        typed_df = typed_df.where(f"CASE {error_cases} ELSE true END")
    return typed_df.drop(*map(original, cast_fields)).withColumnRenamed(
        POSITION_COLUMN, order
    )
