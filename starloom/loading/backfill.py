"""Batch backfill of the star schema, with a report of load outcomes for each table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from starloom.loading.fan_out import load_records
from starloom.operators.routing import route_records
from starloom.operators.rows import union_all
from starloom.operators.typed import POSITION_COLUMN
from starloom.plans.model import Table
from starloom.plans.sales import STAR_TABLES
from starloom.reports.star import row_counts
from starloom.runtime import stage_as_parquet
from starloom.storage.keyed_table import UpsertResult
from starloom.storage.versions import BatchLog
from starloom.storage.warehouse import ParquetWarehouse


def _count_rejected_offers(routed: DataFrame) -> DataFrame:
    """Count rejected rows per table: ``overlong`` if a value is too long, otherwise ``null_key``."""
    counts_sql = ", ".join(
        f"struct('{table.name}' AS table_name, count_if({table.name} IS NULL) AS refused, "
        f"count_if(array_contains(faults.table_name, '{table.name}')) AS overlong)"
        for table in STAR_TABLES
    )
    table_counts = routed.selectExpr(f"array({counts_sql}) AS counts").selectExpr(
        "inline(counts)"
    )
    return table_counts.selectExpr(
        "table_name", "refused - overlong AS null_key", "overlong"
    )


def _count_upsert_outcomes(table: Table, result: UpsertResult) -> DataFrame:
    """Count the deduplicated incoming rows by outcome: inserted, updated or unchanged."""
    keys = list(table.keys)
    row_sql = f"struct({', '.join(table.attributes)})"
    incoming = result.rows.selectExpr(
        *keys, f"{row_sql} AS new", f"{POSITION_COLUMN} AS new_at"
    )
    existing = result.before.lookup(incoming.select(keys)).selectExpr(
        *keys, f"{row_sql} AS old", f"{POSITION_COLUMN} AS old_at"
    )
    is_unchanged = "(new = old OR old_at > new_at) IS TRUE"
    return incoming.join(existing, keys, "left").selectExpr(
        f"'{table.name}' AS table_name",
        "count_if(old IS NULL) AS inserted",
        f"count_if(old IS NOT NULL AND NOT {is_unchanged}) AS updated",
        f"count_if({is_unchanged}) AS unchanged",
    )


def backfill(
    typed_records: DataFrame, warehouse: ParquetWarehouse, quarantine: BatchLog
) -> DataFrame:
    """Load typed records into all six tables, as the streaming load would, and return per-table metrics.

    The latest row per key counts once, as ``inserted``, ``updated`` or ``unchanged``. Rejected rows
    count as ``null_key`` or ``overlong``. ``rows_after`` is counted from the written table.
    """
    warehouse.create()
    # A whole topic is too large to cache. Staging as Parquet lets each table read only its own column.
    routed = stage_as_parquet(route_records(typed_records, STAR_TABLES), "backfill")
    upsert_results = load_records(routed, warehouse, quarantine)
    tables_before = {
        name: result.before.read() for name, result in upsert_results.items()
    }
    metrics = [
        row_counts(tables_before).withColumnRenamed("row_count", "rows_before"),
        _count_rejected_offers(routed),
        union_all(
            _count_upsert_outcomes(table, upsert_results[table.name])
            for table in STAR_TABLES
        ),
        row_counts(warehouse.read_star()).withColumnRenamed("row_count", "rows_after"),
    ]
    return reduce(lambda left, right: left.join(right, "table_name"), metrics)
