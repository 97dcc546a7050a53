"""Reports on products, categories and suppliers.

Sales are aggregated by product before joining the dimension, so best sellers do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.functions.measures import (
    MONEY_TYPE,
    rollup_aggregates,
    label,
    to_money,
    money_sum,
    sales_aggregates,
)
from starloom.operators.ordered import SortedRows, sum_before
from starloom.plans.sales import DIM_SUPPLIER

TOP_PRODUCTS = 10

# Class A and B cutoffs, applied to the cumulative revenue percentage of all higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def _aggregate_sales_by_product(fact_sales: DataFrame) -> DataFrame:
    return fact_sales.groupBy("product_id").agg(*sales_aggregates())


def top_products_per_category(
    fact_sales: DataFrame, dim_product: DataFrame, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category, breaking ties by lowest product ID."""
    rank_expr = "row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS place"
    ranked = (
        _aggregate_sales_by_product(fact_sales)
        .join(dim_product, "product_id")
        .selectExpr(
            "product_id",
            "category",
            rank_expr,
            "name",
            "rating",
            "sales",
            "units",
            "revenue",
        )
    )
    # Spark applies this limit in each task before the shuffle, so large categories shuffle few rows.
    return ranked.where(f"place <= {top_n}")


def product_abc_classes(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Classify products with positive revenue as A, B or C by cumulative revenue share."""
    product_sales = (
        _aggregate_sales_by_product(fact_sales)
        .where("revenue > 0")
        .join(dim_product, "product_id", "semi")
    )
    ordered = SortedRows.by(
        product_sales.selectExpr("product_id", "revenue", "-revenue AS falling"),
        "falling",
        "product_id",
    )
    total_revenue = ordered.rows.select(F.sum("revenue")).scalar()
    running_totals = ordered.scan(
        ahead=sum_before("1"), earlier=sum_before("revenue")
    ).rows
    return running_totals.withColumn("total", total_revenue).selectExpr(
        "product_id",
        "revenue",
        "ahead + 1 AS place",
        f"CAST(earlier + revenue AS {MONEY_TYPE}) AS cumulative_revenue",
        f"CASE WHEN earlier * 100 < total * {CLASS_A_PERCENT} THEN 'A' "
        f"WHEN earlier * 100 < total * {CLASS_B_PERCENT} THEN 'B' ELSE 'C' END AS abc_class",
    )


def monthly_revenue_trend(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with prior-month, prior-year and year-to-date values."""
    dated_sales = fact_sales.where("sale_date IS NOT NULL")
    month = expr("trunc(sale_date, 'month') AS month_start")
    enriched = (
        dated_sales.groupBy("product_id", month)
        .agg(*sales_aggregates())
        .join(dim_product, "product_id", "left")
    )
    monthly_sales = enriched.groupBy(
        label("category").alias("category"), "month_start"
    ).agg(*rollup_aggregates())
    # Each window partition has at most one row per calendar month.
    month_window = (
        "PARTITION BY category ORDER BY year(month_start) * 12 + month(month_start)"
    )
    ytd_window = "PARTITION BY category, year(month_start) ORDER BY month_start"
    return monthly_sales.selectExpr(
        "category",
        "month_start",
        "sales",
        "revenue",
        f"sum(revenue) OVER ({month_window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_month_revenue",
        f"sum(revenue) OVER ({month_window} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS year_ago_revenue",
        f"sum(revenue) OVER ({ytd_window}) AS year_to_date_revenue",
    )


def supplier_scorecard(
    dim_supplier: DataFrame, dim_product: DataFrame, fact_sales: DataFrame
) -> DataFrame:
    """Summarize each supplier's current products: count, average rating, stock value and sales."""
    join_keys = list(DIM_SUPPLIER.keys)
    metrics = (
        dim_product.join(_aggregate_sales_by_product(fact_sales), "product_id", "left")
        .groupBy(join_keys)
        .agg(
            expr("count(*) AS products"),
            expr("try_divide(double(sum(rating)), count(rating)) AS avg_rating"),
            money_sum("price * quantity").alias("stock_value"),
            *rollup_aggregates(),
        )
    )
    return dim_supplier.join(metrics, join_keys, "left").select(
        *join_keys,
        "supplier_country",
        expr("coalesce(products, 0) AS products"),
        "avg_rating",
        to_money("stock_value").alias("stock_value"),
        expr("coalesce(sales, 0) AS sales"),
        to_money("revenue").alias("revenue"),
    )
