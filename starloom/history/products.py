"""Product dimension history, rebuilt from a decoded feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.operators.offers import accepted_offers
from starloom.operators.typed import POSITION_COLUMN, cast_feed
from starloom.plans.sales import DIM_PRODUCT, fields


def snapshots(
    feed: DataFrame, dim_product: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return each product's price, stock and supplier as of each cutoff, using only records sent before it.

    All cutoffs share one shuffle. ``arrival_no`` is null where the existing row has not been overwritten.
    """
    typed = cast_feed(feed, DIM_PRODUCT.fields, keep=["sent_at"])
    versions = accepted_offers(typed, DIM_PRODUCT, "sent_at").unionByName(
        dim_product, allowMissingColumns=True
    )
    version_struct = f"struct({POSITION_COLUMN} AS arrival_no, price, quantity, supplier_name, supplier_city)"
    snapshot_structs = ", ".join(
        f"struct(DATE '{cutoff}' AS cutoff, max({version_struct}) "
        f"FILTER (WHERE sent_at IS NULL OR sent_at < TIMESTAMP_NTZ '{cutoff}') AS version)"
        for cutoff in cutoffs
    )
    products = versions.groupBy("product_id").agg(
        expr(f"array({snapshot_structs}) AS states")
    )
    product_snapshots = products.selectExpr("product_id", "inline(states)").where(
        "version IS NOT NULL"
    )
    return product_snapshots.select("cutoff", "product_id", "version.*")


def stale_overwrites(feed: DataFrame) -> DataFrame:
    """Find products whose dimension row would be overwritten by an older, late-arriving sale."""
    typed = cast_feed(feed, [*DIM_PRODUCT.fields, *fields("sale_date")])
    products = (
        accepted_offers(typed, DIM_PRODUCT, "sale_date")
        .groupBy("product_id")
        .agg(
            expr(
                f"max(struct({POSITION_COLUMN} AS arrival_no, sale_date, price)) AS winner"
            ),
            expr(
                f"max(struct(sale_date, {POSITION_COLUMN} AS arrival_no, price)) AS newest"
            ),
        )
    )
    columns = (
        f"{version}.{name} AS {version}_{name}"
        for version in ("winner", "newest")
        for name in ("arrival_no", "sale_date", "price")
    )
    return products.where("winner.sale_date < newest.sale_date").selectExpr(
        "product_id", *columns
    )
