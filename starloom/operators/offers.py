"""Project typed records into validated table rows.

Each record yields one candidate row (an offer) per table, validated on that table's columns only.
A row is accepted if no key column is null and no string exceeds its length limit. Deduplication
keeps the entire latest accepted row for each key, including its nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starloom.functions.rendering import key_texts_sql
from starloom.operators.rows import get_latest_per_key
from starloom.operators.typed import POSITION_COLUMN, cast_feed
from starloom.plans.model import Table, TableColumn


def has_key_sql(table: Table) -> str:
    """Build a predicate checking that all of the table's key fields are non-null. Empty strings are valid."""
    predicate = " AND ".join(
        f"{key.field.typed_name} IS NOT NULL" for key in table.key_columns
    )
    return f"({predicate})"


def exceeds_limit_sql(column: TableColumn) -> str:
    """Build a predicate for a string exceeding the column's length limit. Never evaluates to null."""
    return f"(length({column.field.typed_name}) > {column.max_length}) IS TRUE"


def is_overlong_sql(table: Table) -> str:
    """Build a predicate for any string exceeding its length limit in the table. Never evaluates to null."""
    checks = [
        exceeds_limit_sql(column) for column in table.columns if column.max_length
    ]
    return f"({' OR '.join(checks) or 'false'})"


def is_accepted_sql(table: Table) -> str:
    """Build a predicate for a typed record passing the table's key and length checks."""
    return f"({has_key_sql(table)} AND NOT {is_overlong_sql(table)})"


def offer_columns_sql(table: Table, column_names: Sequence[str] = ()) -> list[str]:
    """Build expressions that project a typed record onto the given table columns (all by default)."""
    source_columns = {column.name: column.field.typed_name for column in table.columns}
    return [
        f"{source_columns[name]} AS {name}" for name in column_names or source_columns
    ]


def accepted_offers(
    typed_df: DataFrame, table: Table, *passthrough_cols: str
) -> DataFrame:
    """Return accepted rows in the table's schema, plus their load position and ``passthrough_cols``."""
    return typed_df.where(is_accepted_sql(table)).selectExpr(
        *offer_columns_sql(table), POSITION_COLUMN, *passthrough_cols
    )


def feed_offers(feed_df: DataFrame, table: Table) -> DataFrame:
    """Cast a decoded feed and return the accepted rows for one table."""
    return accepted_offers(cast_feed(feed_df, table.fields), table)


def latest_offers_per_key(accepted_df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate a table's accepted rows, keeping the latest for each key."""
    return get_latest_per_key(accepted_df, table.keys, POSITION_COLUMN)


def offered_keys(
    typed_df: DataFrame,
    tables: Sequence[Table],
    build_predicate: Callable[[Table], str] = has_key_sql,
) -> DataFrame:
    """Extract row keys for several tables in one pass as ``table_name``, ``key_1`` and ``key_2``.

    ``build_predicate`` returns the SQL condition that selects which records to include for a table.
    """
    key_structs = []
    for table in tables:
        keys_sql = ", ".join(
            key_texts_sql([key.field.typed_name for key in table.key_columns])
        )
        key_structs.append(
            f"IF({build_predicate(table)}, struct('{table.name}' AS table_name, {keys_sql}), NULL)"
        )
    keys_df = typed_df.selectExpr(
        POSITION_COLUMN, f"inline(array({', '.join(key_structs)}))"
    )
    return keys_df.where("table_name IS NOT NULL")
