"""Customer dimension history, rebuilt from a decoded feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.operators.offers import feed_offers
from starloom.operators.ordered import SortedRows, following, previous, sum_before
from starloom.operators.typed import POSITION_COLUMN, with_null_position
from starloom.plans.sales import DIM_CUSTOMER


def customer_versions(feed: DataFrame) -> DataFrame:
    """Return every version of each customer (SCD Type 2), with its validity range in arrival numbers."""
    attributes = f"struct({', '.join(DIM_CUSTOMER.attributes)}) AS attributes"
    upserts = (
        feed_offers(feed, DIM_CUSTOMER)
        .distinct()
        .selectExpr("customer_id", POSITION_COLUMN, attributes)
    )
    with_previous = SortedRows.by(upserts, "customer_id", POSITION_COLUMN).scan(
        "customer_id", earlier=previous("attributes")
    )
    changes = (
        with_previous.where("NOT attributes <=> earlier").select("attributes").settled()
    )
    versions = changes.scan(
        "customer_id", older=sum_before("1"), valid_to_no=following(POSITION_COLUMN)
    )
    return versions.rows.selectExpr(
        "customer_id",
        "older + 1 AS version_no",
        f"{POSITION_COLUMN} AS valid_from_no",
        "valid_to_no",
        "attributes.*",
    )


def erased_values(feed: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return attributes that are null or empty in a customer's latest version, with their last non-empty value."""
    versions = feed_offers(feed, DIM_CUSTOMER).unionByName(
        with_null_position(dim_customer)
    )
    # Inside a struct, the existing row's null position sorts first instead of being ignored by max().
    latest = versions.groupBy("customer_id").agg(
        expr(f"max({POSITION_COLUMN}) AS last_arrival_no"),
        *(
            expr(
                f"max(struct({POSITION_COLUMN} AS known_arrival_no, string({name}) AS last_known)) "
                f"FILTER (WHERE string({name}) <> '') AS {name}"
            )
            for name in DIM_CUSTOMER.attributes
        ),
    )
    unpivoted = latest.unpivot(
        ["customer_id", "last_arrival_no"],
        DIM_CUSTOMER.attributes,
        "column_name",
        "known",
    )
    erased = unpivoted.where(
        "known IS NOT NULL AND NOT known.known_arrival_no <=> last_arrival_no"
    )
    return erased.select(
        "customer_id", "column_name", "known.last_known", "known.known_arrival_no"
    )
