"""Reports over the star schema tables stored in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.reports import customers, estimates, outlets, products
from starloom.runtime import create_work_folder
from starloom.sources.datasets import read_star, read_table, read_tables
from starloom.storage.versions import export

_SALES_PRODUCT_TABLES = ("fact_sales", "dim_product")
_SALES_CUSTOMER_PRODUCT_TABLES = ("fact_sales", "dim_customer", "dim_product")


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return products.top_products_per_category(
        *read_tables(spark, data_dir, *_SALES_PRODUCT_TABLES)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue to prioritize inventory."""
    return products.product_abc_classes(
        *read_tables(spark, data_dir, *_SALES_PRODUCT_TABLES)
    )


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category, with prior-month, prior-year and year-to-date values."""
    return products.monthly_revenue_trend(
        *read_tables(spark, data_dir, *_SALES_PRODUCT_TABLES)
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's product count, average rating, stock value and sales."""
    tables = read_tables(spark, data_dir, "dim_supplier", "dim_product", "fact_sales")
    return products.supplier_scorecard(*tables)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime spend, first and last purchase dates and revenue rank."""
    return customers.customer_value(
        *read_tables(spark, data_dir, "fact_sales", "dim_customer")
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.customer_cohort_retention(
        read_table(spark, data_dir, "fact_sales")
    )


def pet_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over customer pet type, product category and year."""
    return customers.pet_category_cube(
        *read_tables(spark, data_dir, *_SALES_CUSTOMER_PRODUCT_TABLES)
    )


def store_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and distinct customers by store, city, country and overall."""
    return outlets.store_geo_rollup(
        *read_tables(spark, data_dir, "fact_sales", "dim_store")
    )


def seller_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue within each country and month."""
    return outlets.seller_monthly_ranking(
        *read_tables(spark, data_dir, "fact_sales", "dim_seller")
    )


def approx_buyers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per country and period by storing daily sketches and merging them."""
    daily_sketches = estimates.daily_buyer_sketches(
        *read_tables(spark, data_dir, "fact_sales", "dim_store")
    )
    return estimates.buyers_by_period(
        export(daily_sketches, create_work_folder(spark, "daily-buyers"))
    )


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale totals per category."""
    return estimates.sale_quantiles(
        *read_tables(spark, data_dir, *_SALES_PRODUCT_TABLES)
    )
