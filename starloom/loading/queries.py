"""Batch loads and exports over a data directory. They run on copies and never modify the source data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.loading import corrections, upkeep
from starloom.loading.backfill import backfill
from starloom.loading.fan_out import load_records, open_quarantine
from starloom.operators.routing import route_records
from starloom.operators.typed import cast_feed, type_messages
from starloom.plans import sales
from starloom.plans.model import Table
from starloom.runtime import cached, create_work_folder
from starloom.sources.datasets import read_messages, read_star, read_table, read_tables
from starloom.storage.warehouse import ParquetWarehouse

# Time range of the delivery to roll back (end exclusive).
BAD_DELIVERY = (datetime(2024, 1, 23), datetime(2024, 1, 24))


def _copy_stored_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> ParquetWarehouse:
    warehouse = ParquetWarehouse(create_work_folder(spark, "warehouse"))
    warehouse.restore(
        {table.name: read_table(spark, data_dir, table.name) for table in tables}
    )
    return warehouse


def _copy_and_load_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> ParquetWarehouse:
    warehouse = _copy_stored_warehouse(spark, data_dir, *tables)
    fields = list(dict.fromkeys(field for table in tables for field in table.fields))
    with cached(
        route_records(
            cast_feed(read_table(spark, data_dir, "raw_records"), fields), tables
        )
    ) as routed:
        load_records(
            routed,
            warehouse,
            open_quarantine(create_work_folder(spark, "load")),
            tables,
        )
    return warehouse


def _upsert_feed(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return _copy_and_load_warehouse(spark, data_dir, table).read(table)


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the customer dimension, keeping each customer's latest attributes."""
    return _upsert_feed(spark, data_dir, sales.DIM_CUSTOMER)


def upsert_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the seller dimension, keeping each seller's latest attributes."""
    return _upsert_feed(spark, data_dir, sales.DIM_SELLER)


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the product dimension, keeping each product's latest price and supplier."""
    return _upsert_feed(spark, data_dir, sales.DIM_PRODUCT)


def upsert_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the store dimension, which is keyed by name and city."""
    return _upsert_feed(spark, data_dir, sales.DIM_STORE)


def upsert_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the supplier dimension, which is keyed by name and city."""
    return _upsert_feed(spark, data_dir, sales.DIM_SUPPLIER)


def upsert_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the fact table, so that corrected sales replace their earlier rows."""
    return _upsert_feed(spark, data_dir, sales.FACT_SALES)


def batch_star_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored star schema from the whole topic in one run and return per-table metrics."""
    warehouse = _copy_stored_warehouse(spark, data_dir, *sales.STAR_TABLES)
    typed_records = type_messages(read_messages(spark, data_dir))
    return backfill(
        typed_records, warehouse, open_quarantine(create_work_folder(spark, "load"))
    )


def undo_bad_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, roll back one day's records, and return the removed or restored rows."""
    warehouse = _copy_and_load_warehouse(spark, data_dir, *sales.STAR_TABLES)
    feed = read_table(spark, data_dir, "raw_records")
    return corrections.withdraw(
        feed, read_star(spark, data_dir), warehouse, [BAD_DELIVERY]
    )


def infer_missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholder dimension rows for orphaned foreign keys, so that joins do not drop sales."""
    return upkeep.add_missing_members(
        _copy_stored_warehouse(spark, data_dir, *sales.STAR_TABLES)
    )


def compact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed to the latest accepted record per table and key, flagging the tables each is latest for."""
    feed = read_table(spark, data_dir, "raw_records")
    return upkeep.compact_feed(feed, create_work_folder(spark, "compacted-feed"))
