"""Simulations of production scenarios during a load: crashes, invalid values and concurrent reads."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from starloom.operators.rows import union_all
from starloom.plans.model import Table
from starloom.plans.sales import FACT_SALES
from starloom.reports.star import row_counts, sales_detail
from starloom.runtime import checkpoint_dataframe
from starloom.sources.replay import Replay
from starloom.storage.folder import Folder
from starloom.storage.keyed_table import UpsertResult
from starloom.storage.warehouse import ParquetWarehouse
from starloom.streaming.job import wait_until_processed
from starloom.streaming.star_load import StarLoad, StrictStarLoad


class _FailingWarehouse(ParquetWarehouse):
    """Upserts a batch's dimensions, then fails before writing its facts."""

    has_failed = False

    def upsert(self, table: Table, rows: DataFrame) -> UpsertResult:
        if table is FACT_SALES:
            self.has_failed = True
            raise ConnectionError(
                "rehearsed outage between the dimensions and the facts"
            )
        return super().upsert(table, rows)


def load_with_crash_recovery(
    replay: Replay, warehouse_folder: Folder, state: Folder
) -> ParquetWarehouse:
    """Load a replay, stopping cleanly after each batch and injecting a crash midway through the second.

    Every restart uses new instances, so only the progress persisted in ``state`` carries over.
    """
    for batch_number, _ in enumerate(replay.deliveries(), start=1):
        if batch_number == 2:
            failing_warehouse = _FailingWarehouse(warehouse_folder)
            try:
                StarLoad(failing_warehouse, state).catch_up(replay.stream)
            except StreamingQueryException:
                if not failing_warehouse.has_failed:
                    raise
        StarLoad(ParquetWarehouse(warehouse_folder), state).catch_up(replay.stream)
    return ParquetWarehouse(warehouse_folder)


def load_until_stopped(load: StrictStarLoad, replay: Replay) -> None:
    """Load a replay in strict mode. If an invalid value stops the load, restart it once, as a supervisor would."""
    for run in (partial(load.consume, replay), partial(load.catch_up, replay.stream)):
        load.stopped_by = None
        try:
            return run()
        except StreamingQueryException:
            if load.stopped_by is None:
                raise


def _snapshot_row_counts(
    reading_no: int, snapshot: Mapping[str, DataFrame]
) -> DataFrame:
    detail_df = sales_detail(
        snapshot["fact_sales"], snapshot["dim_customer"], snapshot["dim_product"]
    )
    counts_df = row_counts({**snapshot, "sales_detail": detail_df})
    return checkpoint_dataframe(
        counts_df.selectExpr(f"{reading_no} AS reading_no", "*")
    )


class _ConcurrentReadWarehouse(ParquetWarehouse):
    """Takes a snapshot at the worst-case point for a reader: between a batch's dimension and fact upserts."""

    opened: Mapping[str, DataFrame] | None = None

    def upsert(self, table: Table, rows: DataFrame) -> UpsertResult:
        if table is FACT_SALES and self.tables[table.name].has_positions():
            self.opened = self.read_star()
        return super().upsert(table, rows)


def read_while_loading(
    replay: Replay, warehouse_folder: Folder, state: Folder
) -> DataFrame:
    """Repeatedly count the rows of the six tables and the sales join while a load is running.

    From the second batch on, a snapshot is taken midway through each batch. It is counted while
    the load continues and must be isolated from those writes. The last snapshot is of the completed load.
    """
    warehouse = _ConcurrentReadWarehouse(warehouse_folder)
    query = StarLoad(warehouse, state).start(replay.stream)
    try:
        count_dfs, mid_batch_snapshot = [], None
        for _ in replay.deliveries():
            if mid_batch_snapshot:
                count_dfs.append(
                    _snapshot_row_counts(len(count_dfs) + 1, mid_batch_snapshot)
                )
            wait_until_processed(query)
            mid_batch_snapshot = warehouse.opened
        for snapshot in filter(None, (mid_batch_snapshot, warehouse.read_star())):
            count_dfs.append(_snapshot_row_counts(len(count_dfs) + 1, snapshot))
        return union_all(count_dfs)
    finally:
        query.stop()
