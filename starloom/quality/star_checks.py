"""Post-load checks for the star schema, which does not enforce foreign keys or data consistency."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from starloom.functions.measures import MONEY_TYPE
from starloom.operators.ordered import SortedRows, previous
from starloom.operators.rows import skew_aware_join, union_all
from starloom.plans.model import Table
from starloom.plans.sales import DIMENSIONS, FACT_SALES, get_referencing_table

TOTAL_TOLERANCE_PERCENT = 20

# Sale IDs are unique, so a block of 2^12 consecutive IDs contains at most that many fact rows.
_ID_BLOCK_BITS = 12


def audit_referential_integrity(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, matched and orphaned references, missing keys and unused members per dimension."""

    def audit_dimension(dimension: Table) -> DataFrame:
        keys = list(dimension.keys)
        references = (
            star_tables[get_referencing_table(dimension).name]
            .groupBy(keys)
            .agg(expr("count(*) AS uses"))
        )
        members = star_tables[dimension.name].selectExpr(*keys, "true AS is_member")
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        return references.join(members, keys, "full").selectExpr(
            f"'{dimension.name}' AS table_name",
            f"coalesce(sum(uses) FILTER (WHERE NOT ({keys_not_null})), 0) AS null_keys",
            "coalesce(sum(uses) FILTER (WHERE is_member), 0) AS matched",
            f"coalesce(sum(uses) FILTER (WHERE {keys_not_null} AND is_member IS NULL), 0) AS orphans",
            f"count_if({keys_not_null} AND is_member IS NULL) AS missing_keys",
            "count_if(uses IS NULL) AS unused_members",
        )

    return union_all(map(audit_dimension, DIMENSIONS))


def find_sale_id_gaps(fact_sales: DataFrame) -> DataFrame:
    """Find missing ranges between the minimum and maximum sale ID, which indicate lost messages.

    Each block is first reduced to the bounds of its consecutive ID runs, so only those are sorted globally.
    """
    blocks = fact_sales.groupBy(shiftright("sale_id", _ID_BLOCK_BITS)).agg(
        expr("sort_array(collect_list(sale_id)) AS ids")
    )
    run_bounds = blocks.selectExpr(
        "filter(ids, (id, at) -> at = 0 OR ids[at - 1] + 1 < id) AS run_start",
        "filter(ids, (id, at) -> at = size(ids) - 1 OR id < ids[at + 1] - 1) AS run_end",
    )
    runs = SortedRows.by(
        run_bounds.selectExpr("inline(arrays_zip(run_start, run_end))"), "run_start"
    )
    gaps = runs.scan(last_id=previous("run_end")).rows.where("last_id + 1 < run_start")
    return gaps.selectExpr(
        "last_id + 1 AS gap_start",
        "run_start - 1 AS gap_end",
        "run_start - 1 - last_id AS missing_ids",
    )


def find_duplicate_facts(fact_sales: DataFrame) -> DataFrame:
    """Find fact rows whose non-key columns duplicate those of a row with a lower sale ID."""
    groups = fact_sales.groupBy(FACT_SALES.attributes).agg(
        expr("min(sale_id) AS original_id"), expr("count(*) AS group_size")
    )
    group_members = skew_aware_join(
        fact_sales, groups.where("group_size > 1"), FACT_SALES.attributes
    )
    duplicates = group_members.where("sale_id <> original_id")
    return duplicates.select("sale_id", "original_id", "group_size", "sale_total_price")


def find_sale_product_mismatches(
    fact_sales: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Find sales dated before release or after expiry, or with a total outside tolerance of price * quantity."""
    expected_total = "price * sale_quantity"
    exceeds_tolerance = f"abs(sale_total_price - {expected_total}) * 100 > abs({expected_total}) * {TOTAL_TOLERANCE_PERCENT}"
    flagged_sales = skew_aware_join(fact_sales, dim_product, ["product_id"]).selectExpr(
        "sale_id",
        "product_id",
        "sale_total_price",
        f"CAST({expected_total} AS {MONEY_TYPE}) AS expected_total",
        f"({exceeds_tolerance}) IS TRUE AS total_off",
        "(sale_date < release_date) IS TRUE AS before_release",
        "(sale_date > expiry_date) IS TRUE AS after_expiry",
    )
    return flagged_sales.where("total_off OR before_release OR after_expiry")
