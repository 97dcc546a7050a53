"""Pattern mining queries over the star schema stored in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.mining import baskets, identities
from starloom.sources.datasets import read_table, read_tables


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are frequently bought together, with their lift."""
    return baskets.find_product_pairs(read_table(spark, data_dir, "fact_sales"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of three or more products, as candidates for bundles."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, "fact_sales"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer accounts that belong to the same buyer."""
    return identities.resolve_customer_identities(
        read_table(spark, data_dir, "dim_customer")
    )


def place_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate store and supplier rows caused by spelling variants in their natural keys."""
    return identities.resolve_place_identities(
        *read_tables(spark, data_dir, "dim_store", "dim_supplier")
    )
