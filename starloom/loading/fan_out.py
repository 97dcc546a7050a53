"""Fan-out of one set of records to multiple tables, shared by batch and streaming loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starloom.operators.offers import latest_offers_per_key
from starloom.operators.routing import (
    FAULT_COLUMNS,
    get_routing_errors,
    get_accepted_rows,
)
from starloom.operators.typed import POSITION_COLUMN
from starloom.plans.model import Table
from starloom.plans.sales import FACT_SALES, STAR_TABLES
from starloom.runtime import run_concurrently
from starloom.storage.folder import Folder
from starloom.storage.versions import BatchLog
from starloom.storage.warehouse import Receipt, Warehouse


class Quarantine(BatchLog):
    """A log of invalid and overlong values found during loads and not yet released by a repair."""

    def __init__(self, state: Folder, position_type: str):
        position_ddl = f"{POSITION_COLUMN} {position_type}"
        super().__init__(
            state / "quarantine",
            ", ".join([position_ddl, *(f"{name} string" for name in FAULT_COLUMNS)]),
        )
        self._released = BatchLog(
            state / "repaired", f"{position_ddl}, field_name string"
        )

    def release(self, errors: DataFrame) -> None:
        self._released.append(errors.select(POSITION_COLUMN, "field_name"))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return unresolved errors, deduplicated across repeated deliveries of the same record."""
        return (
            super()
            .read(batch_id)
            .distinct()
            .join(self._released.read(), [POSITION_COLUMN, "field_name"], "anti")
        )


def open_quarantine(state: Folder, position_type: str = "bigint") -> Quarantine:
    """Open the quarantine in the given state folder."""
    return Quarantine(state, position_type)


def load_records(
    routed: DataFrame,
    warehouse: Warehouse[Receipt],
    quarantine: BatchLog | None,
    tables: Sequence[Table] = STAR_TABLES,
    batch_id: int | None = None,
) -> dict[str, Receipt]:
    """Upsert routed records into the tables and write validation errors to the quarantine.

    The records are read once per table, so cache them if they are expensive to compute. Facts are
    written after the dimensions, so readers never see a fact before its dimension rows.
    Returns the warehouse's result for each upsert, keyed by table name.
    """
    upsert_results = {}

    def upsert(table: Table) -> None:
        upsert_results[table.name] = warehouse.upsert(
            table, latest_offers_per_key(get_accepted_rows(routed, table), table)
        )

    def write_tables() -> None:
        run_concurrently(
            warehouse.spark,
            [partial(upsert, table) for table in tables if table is not FACT_SALES],
        )
        if FACT_SALES in tables:
            upsert(FACT_SALES)

    def write_errors() -> None:
        errors = get_routing_errors(routed)
        # Skip error-free micro-batches, which would otherwise create an empty folder every few seconds.
        if batch_id is None or not errors.isEmpty():
            quarantine.append(errors.distinct(), batch_id)

    run_concurrently(
        warehouse.spark,
        [write_tables] if quarantine is None else [write_tables, write_errors],
    )
    return upsert_results
