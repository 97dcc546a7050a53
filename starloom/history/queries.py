"""History jobs that run on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.history import customers, facts, products
from starloom.runtime import create_work_folder
from starloom.sources.datasets import read_table, read_tables
from starloom.storage.versions import export

WEEKLY_CUTOFFS = tuple(date(2024, 1, day) for day in (8, 15, 22, 29))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every version of each customer; the star schema keeps only the latest."""
    versions = customers.customer_versions(read_table(spark, data_dir, "raw_records"))
    return export(versions, create_work_folder(spark, "customer-history"))


def erased_customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer attributes erased by full-row upserts, with the value to restore."""
    return customers.erased_values(
        *read_tables(spark, data_dir, "raw_records", "dim_customer")
    )


def product_weekly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price, stock and supplier as of four weekly cutoffs."""
    feed, dim_product = read_tables(spark, data_dir, "raw_records", "dim_product")
    return products.snapshots(feed, dim_product, WEEKLY_CUTOFFS)


def stale_product_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose dimension row would be overwritten by an older, late-arriving sale."""
    return products.stale_overwrites(read_table(spark, data_dir, "raw_records"))


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact upserts as inserts and updates, with quantity and revenue deltas."""
    return facts.change_feed(*read_tables(spark, data_dir, "raw_records", "fact_sales"))


def supplier_attribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's revenue as recorded at the time of sale and as attributed by the star schema."""
    return facts.supplier_attribution(read_table(spark, data_dir, "raw_records"))
