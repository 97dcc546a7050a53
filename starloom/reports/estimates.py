"""Approximate reports based on mergeable sketches, whose size does not grow with the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, percentile_approx

from starloom.functions.measures import label
from starloom.operators.rows import skew_aware_join
from starloom.plans.sales import DIM_STORE

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
GRAINS = ("month", "quarter", "year")


def daily_buyer_sketches(fact_sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Compute the ``sales`` count and a HyperLogLog sketch of ``buyers`` per store country and day."""
    valid_sales = fact_sales.where("customer_id IS NOT NULL AND sale_date IS NOT NULL")
    enriched = skew_aware_join(valid_sales, dim_store, DIM_STORE.keys, "left")
    return enriched.groupBy(
        label("store_country").alias("store_country"), "sale_date"
    ).agg(
        expr("count(*) AS sales"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
    )


def buyers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up sales and estimated distinct buyers per country by month, quarter and year."""
    periods_sql = ", ".join(
        f"struct('{grain}' AS grain, trunc(sale_date, '{grain}') AS period_start)"
        for grain in GRAINS
    )
    exploded_sketches = daily_sketches.selectExpr("*", f"inline(array({periods_sql}))")
    return exploded_sketches.groupBy("store_country", "grain", "period_start").agg(
        expr("sum(sales) AS sales"),
        expr("hll_sketch_estimate(hll_union_agg(buyers)) AS buyers"),
    )


def sale_quantiles(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale totals per category."""
    priced_sales = fact_sales.where("sale_total_price IS NOT NULL")
    enriched = skew_aware_join(priced_sales, dim_product, ["product_id"], "left")
    quantiles = enriched.groupBy(label("category").alias("category")).agg(
        expr("count(*) AS sales"),
        percentile_approx(
            "sale_total_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
        ).alias("found"),
    )
    return quantiles.selectExpr(
        "category", "sales", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
    )
