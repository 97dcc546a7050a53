"""Change data feed and supplier attribution for the fact table, derived from a decoded feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.measures import MONEY_TYPE, money_sum, whole_sum
from starloom.operators.offers import accepted_offers, feed_offers
from starloom.operators.ordered import SortedRows, previous
from starloom.operators.rows import skew_aware_join, get_latest_per_key
from starloom.operators.typed import POSITION_COLUMN, cast_feed, with_null_position
from starloom.plans.sales import DIM_PRODUCT, DIM_SUPPLIER, FACT_SALES, fields


def change_feed(feed: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Return an insert or update for each upsert that changes the table, with quantity and revenue deltas."""
    upserts = feed_offers(feed, FACT_SALES).distinct()
    existing = fact_sales.join(upserts.select("sale_id").distinct(), "sale_id", "semi")
    versions = upserts.unionByName(with_null_position(existing)).selectExpr(
        "sale_id", POSITION_COLUMN, f"struct({', '.join(FACT_SALES.attributes)}) AS new"
    )
    with_previous = (
        SortedRows.by(versions, "sale_id", POSITION_COLUMN)
        .scan("sale_id", old=previous("new"))
        .rows
    )
    return with_previous.where(
        f"{POSITION_COLUMN} IS NOT NULL AND NOT new <=> old"
    ).selectExpr(
        f"{POSITION_COLUMN} AS arrival_no",
        "sale_id",
        "IF(old IS NULL, 'insert', 'update') AS change_type",
        "coalesce(new.sale_quantity, 0L) - coalesce(old.sale_quantity, 0L) AS quantity_delta",
        "CAST(coalesce(new.sale_total_price, 0) - coalesce(old.sale_total_price, 0) "
        f"AS {MONEY_TYPE}) AS revenue_delta",
    )


def supplier_attribution(feed: DataFrame) -> DataFrame:
    """Compare each supplier's sales as originally recorded and as attributed by the star schema.

    Facts have no supplier key, so the star schema attributes a sale to its product's latest supplier.
    """
    keys = DIM_SUPPLIER.keys
    supplier_struct = f"struct({', '.join(keys)})"
    typed = cast_feed(feed, [*FACT_SALES.fields, *fields(*keys)])
    fact_upserts = accepted_offers(typed, FACT_SALES, f"{supplier_struct} AS recorded")
    facts = get_latest_per_key(
        fact_upserts.select(
            "sale_id", "product_id", "sale_total_price", "recorded", POSITION_COLUMN
        ),
        ["sale_id"],
        POSITION_COLUMN,
    )
    product_upserts = feed_offers(feed, DIM_PRODUCT)
    products = get_latest_per_key(
        product_upserts.selectExpr(
            "product_id", f"{supplier_struct} AS credited", POSITION_COLUMN
        ),
        ["product_id"],
        POSITION_COLUMN,
    )
    sales_totals = facts.groupBy("product_id", "recorded").agg(
        whole_sum("1").alias("sales"), money_sum("sale_total_price").alias("revenue")
    )
    attribution_types = ("recorded", "credited")
    attributions = skew_aware_join(
        sales_totals, products, ["product_id"], "left"
    ).unpivot(["sales", "revenue"], list(attribution_types), "kind", "supplier")
    aggregates = (
        sum_fn(f"IF(kind = '{attribution_type}', {measure}, NULL)").alias(
            f"{attribution_type}_{measure}"
        )
        for attribution_type in attribution_types
        for measure, sum_fn in (("sales", whole_sum), ("revenue", money_sum))
    )
    return (
        attributions.select("*", "supplier.*")
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
