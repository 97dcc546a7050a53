"""Reports on stores and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.measures import rollup_aggregates, sales_aggregates
from starloom.operators.ordered import with_rank
from starloom.operators.rows import skew_aware_join
from starloom.plans.sales import DIM_STORE

_STORE_GEO_COLUMNS = ("store_country", "store_city", "store_name")


def store_geo_rollup(fact_sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Roll up sales, revenue and distinct customers by store (depth 3), city, country and overall (depth 0)."""
    join_keys = list(DIM_STORE.keys)
    store_customer_sales = fact_sales.groupBy(*join_keys, "customer_id").agg(
        *sales_aggregates()
    )
    enriched = skew_aware_join(
        store_customer_sales, dim_store.select(*_STORE_GEO_COLUMNS), join_keys
    )
    geo_totals = enriched.rollup(*_STORE_GEO_COLUMNS).agg(
        expr(f"{len(_STORE_GEO_COLUMNS)} - bit_count(grouping_id()) AS depth"),
        *rollup_aggregates(),
        expr("count(DISTINCT customer_id) AS customers"),
    )
    return geo_totals.select(
        "depth", *_STORE_GEO_COLUMNS, "sales", "revenue", "customers"
    )


def seller_monthly_ranking(fact_sales: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Compute each seller's monthly revenue, with their rank and revenue share within their country."""
    group_keys = ["country", "month_start"]
    dated_sales = fact_sales.where("sale_date IS NOT NULL")
    by_seller_month = dated_sales.groupBy(
        "seller_id", expr("trunc(sale_date, 'month') AS month_start")
    )
    seller_sales = by_seller_month.agg(*sales_aggregates()).join(
        dim_seller, "seller_id"
    )
    seller_sales = seller_sales.select(
        "seller_id", "month_start", "country", "sales", "revenue"
    )
    ranked = with_rank(
        seller_sales, "country_rank", "revenue", "seller_id", *group_keys
    )
    country_totals = ranked.groupBy(group_keys).agg(
        expr("sum(revenue) AS market_revenue")
    )
    share_expr = "try_divide(double(revenue), double(market_revenue)) AS country_share"
    return skew_aware_join(ranked, country_totals, group_keys).selectExpr(
        *ranked.columns, share_expr
    )
