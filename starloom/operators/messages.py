"""Serialize and deserialize records as JSON messages. All functions support batch and streaming input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, to_json, when

from starloom.functions import json_text
from starloom.plans.sales import RECORD_FIELDS


def encode(records_df: DataFrame, order: str) -> DataFrame:
    """Serialize each record to a JSON ``payload``, using the ``order`` column as ``msg_offset``."""
    record = expr(f"struct({', '.join(RECORD_FIELDS)})")
    payload = to_json(record, {"ignoreNullFields": "false"})
    return records_df.select(col(order).alias("msg_offset"), payload.alias("payload"))


def parse_messages(
    messages_df: DataFrame, field_names: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Add the requested payload fields and an ``is_object`` flag to every message."""
    # A generator blocks pushdown of later filters, which would otherwise duplicate the JSON parsing.
    parsed_fields = inline(array(json_text.parse_object("payload", field_names)))
    return messages_df.select("*", parsed_fields).selectExpr(
        f"* EXCEPT ({json_text.CORRUPT_RECORD_COLUMN})",
        f"{json_text.CORRUPT_RECORD_COLUMN} IS NULL AS is_object",
    )


def decode(
    messages_df: DataFrame, field_names: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return ``msg_offset`` and the requested string fields of each message that is a single JSON object.

    Other messages are skipped, missing keys are null and unknown keys are ignored.
    """
    return (
        parse_messages(messages_df.select("msg_offset", "payload"), field_names)
        .where("is_object")
        .drop("payload", "is_object")
    )


def as_feed(messages_df: DataFrame) -> DataFrame:
    """Decode messages into the feed schema: ``arrival_no``, ``sent_at`` and the string fields."""
    return (
        parse_messages(messages_df)
        .where("is_object")
        .selectExpr("msg_offset AS arrival_no", "sent_at", *RECORD_FIELDS)
    )


def dead_letters(messages_df: DataFrame) -> DataFrame:
    """Return the messages that ``decode`` skips, with a ``reason``: empty, not_object or malformed."""
    reason = (
        when(json_text.is_blank("payload"), "empty")
        .when(json_text.is_json_value("payload"), "not_object")
        .otherwise("malformed")
    )
    rejected_df = messages_df.where(~json_text.is_object("payload"))
    return rejected_df.select(
        "msg_offset", "sent_at", "payload", reason.alias("reason")
    )
