"""Corrections to a loaded star schema: repair quarantined records or roll back a bad delivery.

Both write only the changed rows, at the positions of the rows they replace. Later updates are
therefore preserved, and replaying the same messages does not undo a correction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.rendering import key_texts_sql, row_text_sql
from starloom.loading.fan_out import Quarantine
from starloom.operators.lookup import semi_join_keys
from starloom.operators.messages import decode
from starloom.operators.offers import feed_offers, latest_offers_per_key
from starloom.operators.routing import (
    route_records,
    get_routing_errors,
    get_accepted_rows,
)
from starloom.operators.rows import union_all
from starloom.operators.typed import POSITION_COLUMN, cast_records, with_null_position
from starloom.plans.model import Field, Table
from starloom.plans.sales import DIMENSIONS, FACT_SALES, STAR_TABLES, TYPED_FIELDS
from starloom.runtime import checkpoint_dataframe, run_concurrently, stage_as_parquet
from starloom.storage.keyed_table import IS_REMOVED
from starloom.storage.warehouse import ParquetWarehouse

_MAX_LENGTH_BY_FIELD = {
    column.field: column.max_length
    for table in STAR_TABLES
    for column in table.columns
    if column.max_length
}


def _repair_field_sql(field: Field) -> str:
    """Build SQL to truncate overlong text, fix a decimal's dollar sign or comma, or reformat an ISO date."""
    if field in _MAX_LENGTH_BY_FIELD:
        return f"left({field.name}, {_MAX_LENGTH_BY_FIELD[field]})"
    if field.data_type.startswith("decimal"):
        return rf"regexp_replace(regexp_replace({field.name}, r'^\$', ''), r',(?=[0-9]{{2}}\z)', '.')"
    if field.data_type == "date":
        return rf"regexp_replace({field.name}, r'^([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})\z', '$2/$3/$1')"
    return field.name


def _pack_row_struct(df: DataFrame, table: Table, alias: str) -> DataFrame:
    """Select the key columns, the attributes as a struct named ``alias``, and the position as ``<alias>_at``."""
    return df.selectExpr(
        *table.keys,
        f"struct({', '.join(table.attributes)}) AS {alias}",
        f"{POSITION_COLUMN} AS {alias}_at",
    )


def _format_changes(changes: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    row_text = f"IF({IS_REMOVED}, NULL, {row_text_sql(table.column_names)}) AS row_text"
    return changes.selectExpr(
        f"'{table.name}' AS table_name",
        *key_texts_sql(table.keys),
        row_text,
        *extra_exprs,
    )


def repair(
    messages: DataFrame, warehouse: ParquetWarehouse, quarantine: Quarantine
) -> DataFrame:
    """Repair quarantined messages and reload them at their original offsets.

    Only errors that could not be repaired remain in quarantine. Returns each inserted or updated row
    as text, with its ``change_type`` ('insert' or 'update') and the ``msg_offset`` of its source message.
    """
    errors = quarantine.read()
    quarantined = decode(
        semi_join_keys(
            messages,
            checkpoint_dataframe(
                errors.selectExpr(f"{POSITION_COLUMN} AS msg_offset").distinct()
            ),
        )
    )
    repaired = quarantined.selectExpr(
        "msg_offset",
        *(f"{_repair_field_sql(field)} AS {field.name}" for field in TYPED_FIELDS),
    )
    routed = stage_as_parquet(
        route_records(cast_records(repaired, "msg_offset", TYPED_FIELDS), STAR_TABLES),
        "repaired",
    )

    def repair_table(table: Table) -> DataFrame:
        target = warehouse.tables[table.name]
        keys = list(table.keys)
        incoming = get_accepted_rows(routed, table)
        existing = _pack_row_struct(
            target.snapshot().lookup(incoming.select(keys)), table, "old"
        )
        joined = _pack_row_struct(
            latest_offers_per_key(incoming, table), table, "new"
        ).join(existing, keys, "left")
        updates = joined.where(
            "old_at IS NULL OR old_at < new_at OR old_at = new_at AND old <> new"
        ).selectExpr(
            *keys,
            "new.*",
            f"new_at AS {POSITION_COLUMN}",
            f"false AS {IS_REMOVED}",
            "CASE WHEN old IS NULL THEN 'insert' WHEN old <> new THEN 'update' END AS change_type",
        )
        target.correct(updates := checkpoint_dataframe(updates))
        return _format_changes(
            updates.dropna(subset="change_type"),
            table,
            "change_type",
            f"{POSITION_COLUMN} AS msg_offset",
        )

    changes = [
        *run_concurrently(
            warehouse.spark, [partial(repair_table, table) for table in DIMENSIONS]
        ),
        repair_table(FACT_SALES),
    ]
    quarantine.release(
        errors.join(get_routing_errors(routed), [POSITION_COLUMN, "field_name"], "anti")
    )
    return union_all(changes)


def withdraw(
    feed: DataFrame,
    original_tables: Mapping[str, DataFrame],
    warehouse: ParquetWarehouse,
    time_ranges: Sequence[tuple[datetime, datetime]],
) -> DataFrame:
    """Roll back the records sent within ``time_ranges`` (end exclusive), as if they had never arrived.

    The warehouse must have been loaded with ``feed`` on top of ``original_tables``. Include any ranges
    rolled back earlier, or their records may be restored. Returns each deleted or updated row as text,
    with its ``change_type`` ('removed' or 'restored') and the ``arrival_no`` of its replacement record.
    """
    is_withdrawn = " OR ".join(
        f"sent_at >= TIMESTAMP_NTZ '{start}' AND sent_at < TIMESTAMP_NTZ '{end}'"
        for start, end in time_ranges
    )

    def roll_back_table(table: Table) -> DataFrame:
        target = warehouse.tables[table.name]
        keys = list(table.keys)
        withdrawn = checkpoint_dataframe(
            latest_offers_per_key(
                feed_offers(feed.where(is_withdrawn), table).select(
                    *keys, POSITION_COLUMN
                ),
                table,
            )
        )
        affected_keys = withdrawn.select(keys)
        rows_to_revert = (
            target.snapshot()
            .lookup(affected_keys)
            .join(withdrawn, [*keys, POSITION_COLUMN], "semi")
        )
        latest_remaining = latest_offers_per_key(
            semi_join_keys(
                feed_offers(feed.where(f"NOT ({is_withdrawn})"), table), affected_keys
            ),
            table,
        )
        original_rows = _pack_row_struct(
            with_null_position(
                semi_join_keys(original_tables[table.name], affected_keys)
            ),
            table,
            "first",
        )
        joined = _pack_row_struct(rows_to_revert, table, "old").join(
            original_rows, keys, "left"
        )
        joined = joined.join(
            _pack_row_struct(latest_remaining, table, "next"), keys, "left"
        )
        changes = (
            joined.selectExpr("*", "coalesce(next, first) AS new")
            .where("NOT old <=> new")
            .selectExpr(
                *keys,
                "new.*",
                f"old_at AS {POSITION_COLUMN}",
                f"new IS NULL AS {IS_REMOVED}",
                "next_at AS arrival_no",
            )
        )
        target.correct(changes := checkpoint_dataframe(changes))
        return _format_changes(
            changes,
            table,
            f"IF({IS_REMOVED}, 'removed', 'restored') AS change_type",
            "arrival_no",
        )

    # Roll back facts first, so readers never see a fact whose dimension rows are already deleted.
    return union_all(
        [
            roll_back_table(FACT_SALES),
            *run_concurrently(
                warehouse.spark, [partial(roll_back_table, t) for t in DIMENSIONS]
            ),
        ]
    )
