"""Customer reports. The walk-in account (a hot key) is pre-aggregated or handled by skew-aware joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.measures import (
    rollup_aggregates,
    label,
    to_money,
    money_sum,
    sales_aggregates,
)
from starloom.operators.ordered import with_rank
from starloom.operators.rows import skew_aware_join


def customer_value(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Compute each customer's lifetime spend, first and last purchase dates and overall revenue rank."""
    daily_sales = fact_sales.groupBy("customer_id", "sale_date").agg(
        *sales_aggregates(), expr("count(sale_total_price) AS priced")
    )
    lifetime_metrics = daily_sales.groupBy("customer_id").agg(
        *rollup_aggregates(),
        expr("sum(priced) AS priced"),
        expr("count(sale_date) AS active_days"),
        expr("min(sale_date) AS first_sale"),
        expr("max(sale_date) AS last_sale"),
    )
    customers = dim_customer.join(lifetime_metrics, "customer_id", "left").select(
        "customer_id",
        "country",
        expr("coalesce(sales, 0) AS sales"),
        to_money("revenue").alias("revenue"),
        expr("try_divide(double(revenue), priced) AS avg_sale"),
        expr("coalesce(active_days, 0) AS active_days"),
        "first_sale",
        "last_sale",
    )
    return with_rank(customers, "revenue_rank", "revenue", "customer_id")


def customer_cohort_retention(fact_sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    valid_sales = fact_sales.where("customer_id IS NOT NULL AND sale_date IS NOT NULL")
    monthly_revenue = valid_sales.groupBy(
        "customer_id", expr("trunc(sale_date, 'month') AS month_start")
    ).agg(money_sum("sale_total_price").alias("revenue"))
    # In both windows, each partition has at most one row per calendar month.
    with_cohort = monthly_revenue.selectExpr(
        "*", "min(month_start) OVER (PARTITION BY customer_id) AS cohort_month"
    )
    months_since = expr(
        "int(months_between(month_start, cohort_month)) AS months_since"
    )
    cohorts = with_cohort.groupBy("cohort_month", months_since).agg(
        expr("count(*) AS active_customers"), money_sum("revenue").alias("revenue")
    )
    cohort_size = "max(active_customers) OVER (PARTITION BY cohort_month)"
    return cohorts.selectExpr(
        "cohort_month",
        "months_since",
        "active_customers",
        f"{cohort_size} AS cohort_size",
        f"active_customers / {cohort_size} AS retention",
        "revenue",
    )


def pet_category_cube(
    fact_sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build a sales cube over pet type, category and year; a null label marks a total over that column."""
    sales = skew_aware_join(fact_sales, dim_customer, ["customer_id"], "left")
    product_sales = sales.groupBy(
        "product_id",
        label("pet_type").alias("pet_type"),
        label("string(year(sale_date))").alias("sale_year"),
    ).agg(*sales_aggregates())
    enriched = skew_aware_join(product_sales, dim_product, ["product_id"], "left")
    base_totals = enriched.groupBy(
        "pet_type", label("category").alias("category"), "sale_year"
    ).agg(*rollup_aggregates())
    # The cube expands each input row into eight, so run it on pre-aggregated totals instead of fact rows.
    return base_totals.cube("pet_type", "category", "sale_year").agg(
        *rollup_aggregates()
    )
