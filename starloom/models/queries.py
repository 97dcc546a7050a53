"""Model queries over the star schema in a data directory, each configured for evaluation on held-out data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.models import categories, customers, demand, recommendations
from starloom.sources.datasets import read_table, read_tables

SEGMENTS_AS_OF = date(2024, 1, 1)
TRAINING_CUTOFF = date(2023, 10, 1)
FORECAST_START = date(2023, 12, 4)
HELD_OUT_PRODUCTS = "product_id % 5 = 0"


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five segments by recency, frequency and monetary value (RFM)."""
    return customers.segment_customers(
        read_table(spark, data_dir, "fact_sales"), SEGMENTS_AS_OF
    )


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's likelihood of buying again within 90 days to identify churn risk."""
    fact_sales = read_table(spark, data_dir, "fact_sales")
    return customers.repeat_purchase_scores(fact_sales, TRAINING_CUTOFF)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    return recommendations.recommend(
        read_table(spark, data_dir, "fact_sales"), TRAINING_CUTOFF
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily units per category, alongside actual sales."""
    return demand.forecast(
        *read_tables(spark, data_dir, "fact_sales", "dim_product"), FORECAST_START
    )


def fill_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized products and a 20% holdout of the rest."""
    dim_product = read_table(spark, data_dir, "dim_product")
    return categories.predict_categories(dim_product, HELD_OUT_PRODUCTS)
