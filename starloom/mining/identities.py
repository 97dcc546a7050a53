"""Entity resolution for the customer, store and supplier dimensions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from starloom.operators.components import group_by_shared_tokens
from starloom.operators.rows import union_all
from starloom.plans.sales import DIM_STORE, DIM_SUPPLIER
from starloom.runtime import checkpoint_dataframe


def _normalise_text_sql(text: str) -> str:
    """Build SQL that trims surrounding spaces and lowercases ASCII letters only."""
    return f"translate(trim({text}), '{ascii_uppercase}', '{ascii_lowercase}')"


def resolve_customer_identities(dim_customer: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by a shared email, or a shared name and postal code."""
    match_rules = (("email",), ("first_name", "last_name", "postal_code"))
    match_keys_sql = ", ".join(
        f"array({', '.join(map(_normalise_text_sql, rule))})" for rule in match_rules
    )
    tokens = dim_customer.selectExpr(
        "customer_id AS node", f"explode(array({match_keys_sql})) AS token"
    )
    tokens = tokens.where("forall(token, value -> value <> '')")
    groups = group_by_shared_tokens(
        dim_customer.selectExpr("customer_id AS node"), tokens, "node"
    )
    return groups.selectExpr(
        "node AS customer_id", "group_name AS group_id", "group_size"
    )


def resolve_place_identities(
    dim_store: DataFrame, dim_supplier: DataFrame
) -> DataFrame:
    """Group stores, and separately suppliers, in the same city whose names differ only by case, spacing or typos.

    To avoid pairwise comparison, each name is split in two at every position, both with and without
    the character there. Two names share a split if and only if their edit distance is at most one.
    """
    places = union_all(
        df.selectExpr(f"'{table.name}' AS table_name", *table.keys).toDF(
            "table_name", "name", "city"
        )
        for table, df in ((DIM_STORE, dim_store), (DIM_SUPPLIER, dim_supplier))
    )
    places = checkpoint_dataframe(
        places.selectExpr("*", "monotonically_increasing_id() AS node")
    )
    normalised = places.selectExpr(
        "node",
        "table_name",
        *(
            f"regexp_replace({_normalise_text_sql(column)}, ' +', ' ') AS {column}"
            for column in ("name", "city")
        ),
    )
    splits = normalised.where("name <> ''").selectExpr(
        "*", "explode(sequence(0, 2 * length(name))) AS cut"
    )
    split_sql = (
        "left(name, int(cut DIV 2)) AS head, substr(name, int((cut + 3) DIV 2)) AS tail"
    )
    tokens = splits.selectExpr(
        "node", f"struct(table_name, city, {split_sql}) AS token"
    )
    return group_by_shared_tokens(places, tokens, "struct(name, city)").selectExpr(
        "table_name",
        "name",
        "city",
        "group_name.name AS group_name",
        "group_name.city AS group_city",
        "group_size",
    )
