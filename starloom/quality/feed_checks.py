"""Data quality checks to run on a decoded feed before loading it into the star schema.

A feed may contain duplicates of an ``arrival_no``. Each arrival counts once unless otherwise noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.rendering import key_texts_sql
from starloom.operators.offers import exceeds_limit_sql, has_key_sql, offered_keys
from starloom.operators.routing import invalid_values
from starloom.operators.rows import deduplicate_by_key
from starloom.operators.typed import POSITION_COLUMN, cast_feed
from starloom.plans.model import Table
from starloom.plans.sales import (
    DIMENSIONS,
    FACT_SALES,
    RECORD_FIELDS,
    STAR_TABLES,
    TYPED_FIELDS,
)
from starloom.reports.estimates import SKETCH_BITS

HOT_KEY_THRESHOLD = 0.01
# The frequent-items sketch overcounts by less than 3.5 / 4096 of the row count (under 0.1%).
_MAX_TRACKED_KEYS = 3000

_KEY_FIELDS = [key.field for table in STAR_TABLES for key in table.key_columns]


def _get_key_names(table: Table) -> list[str]:
    return [key.field.typed_name for key in table.key_columns]


def find_conversion_errors(feed: DataFrame) -> DataFrame:
    """Return the numeric and date values that would fail a strict load, with the reason for each."""
    non_string_fields = [field for field in TYPED_FIELDS if not field.is_text]
    errors = invalid_values(cast_feed(feed, non_string_fields), non_string_fields)
    return errors.selectExpr(
        f"{POSITION_COLUMN} AS arrival_no",
        "field_name",
        "raw_value",
        "target_type",
        "reason",
    ).distinct()


def _build_row_constraints() -> dict[tuple[str, str, str], str]:
    """Map each row-level constraint (table, rule, column) to a SQL predicate matching violations."""
    constraints = {}
    for table in STAR_TABLES:
        for column in table.columns:
            if column.name in table.keys:
                constraints[table.name, "null_key", column.name] = (
                    f"{column.field.typed_name} IS NULL"
                )
            if column.max_length:
                constraints[table.name, "overlong", column.name] = exceeds_limit_sql(
                    column
                )
    return constraints


def count_constraint_violations(feed: DataFrame) -> DataFrame:
    """Count violations of each non-null key, length and unique key constraint, including zero counts.

    Records are projected to their keys and one flag per constraint before deduplication.
    """
    constraints = _build_row_constraints()
    keys = (field.typed_name for field in _KEY_FIELDS)
    flagged = cast_feed(feed).selectExpr(
        POSITION_COLUMN, *keys, f"array({', '.join(constraints.values())}) AS breaks"
    )
    records = deduplicate_by_key(flagged, POSITION_COLUMN)
    key_counts = (
        offered_keys(records, STAR_TABLES)
        .groupBy("table_name", "key_1", "key_2")
        .count()
    )

    def aggregate_violations(
        df: DataFrame, count_exprs: dict[tuple[str, str, str], str]
    ) -> DataFrame:
        structs_sql = ", ".join(
            f"struct('{table}' AS table_name, '{rule}' AS rule_name, '{column}' AS column_name, "
            f"coalesce({count_expr}, 0) AS violations)"
            for (table, rule, column), count_expr in count_exprs.items()
        )
        return df.selectExpr(f"array({structs_sql}) AS lines").selectExpr(
            "inline(lines)"
        )

    violation_exprs = {
        constraint: f"sum(int(breaks[{index}]))"
        for index, constraint in enumerate(constraints)
    }
    duplicate_exprs = {
        (
            t.name,
            "repeated_key",
            "*",
        ): f"sum(count - 1) FILTER (WHERE table_name = '{t.name}')"
        for t in STAR_TABLES
    }
    return aggregate_violations(records, violation_exprs).unionByName(
        aggregate_violations(key_counts, duplicate_exprs)
    )


def profile_fields(feed: DataFrame) -> DataFrame:
    """Profile each raw field: null, empty and exact distinct counts, maximum length and mode."""
    field_values = deduplicate_by_key(feed, "arrival_no").selectExpr(
        f"posexplode(array({', '.join(RECORD_FIELDS)})) AS (field_no, value)"
    )
    value_counts = field_values.groupBy("field_no", "value").agg(
        expr("count(*) AS records")
    )
    non_empty_filter = "FILTER (WHERE value <> '')"
    profiles = value_counts.groupBy("field_no").agg(
        expr("sum(records) FILTER (WHERE value IS NULL) AS null_values"),
        expr("sum(records) FILTER (WHERE value = '') AS empty_values"),
        expr(f"count(*) {non_empty_filter} AS distinct_values"),
        expr(f"max(length(value)) {non_empty_filter} AS max_length"),
        expr(f"min_by(value, struct(-records, value)) {non_empty_filter} AS top_value"),
        expr(f"max(records) {non_empty_filter} AS top_count"),
    )
    field_names = feed.sparkSession.sql(
        f"SELECT posexplode(array{RECORD_FIELDS!r}) AS (field_no, field_name)"
    )
    named_profiles = field_names.join(profiles, "field_no", "left").drop("field_no")
    return named_profiles.fillna(
        0, ["null_values", "empty_values", "distinct_values", "top_count"]
    )


def find_sale_id_collisions(feed: DataFrame) -> DataFrame:
    """Find sale IDs shared by different sales, which would overwrite each other on load.

    Records are the same sale if customer, seller and product match; other changes are corrections.
    """
    identity_columns = ["sale_id", "customer_id", "seller_id", "product_id"]
    typed_feed = cast_feed(feed, FACT_SALES.fields).where("sale_id IS NOT NULL")
    sales = (
        typed_feed.select(*identity_columns, POSITION_COLUMN)
        .distinct()
        .groupBy(identity_columns)
        .agg(
            expr("count(*) AS deliveries"),
            expr(f"min({POSITION_COLUMN}) AS first_arrival_no"),
            expr(f"max({POSITION_COLUMN}) AS last_arrival_no"),
        )
    )
    sale_id_stats = sales.groupBy("sale_id").agg(
        expr("sum(deliveries) AS deliveries"),
        expr("count(*) AS different_sales"),
        expr("min(first_arrival_no) AS first_arrival_no"),
        expr("max(last_arrival_no) AS last_arrival_no"),
    )
    return sale_id_stats.where("different_sales > 1")


def estimate_star_counts(feed: DataFrame) -> DataFrame:
    """Estimate each table's row count in a single pass, using one HyperLogLog sketch per table."""
    estimates_sql = ", ".join(
        f"struct('{table.name}' AS table_name, hll_sketch_estimate(hll_sketch_agg("
        f"IF({has_key_sql(table)}, xxhash64({', '.join(_get_key_names(table))}), NULL), {SKETCH_BITS}"
        ")) AS estimated_keys)"
        for table in STAR_TABLES
    )
    estimates = cast_feed(feed, _KEY_FIELDS).selectExpr(
        f"array({estimates_sql}) AS tables"
    )
    return estimates.selectExpr("inline(tables)")


def find_hot_keys(feed: DataFrame) -> DataFrame:
    """Find dimension keys in roughly ``HOT_KEY_THRESHOLD`` or more of all rows, including duplicates.

    Builds one frequent-items sketch per dimension in a single pass. The cutoff is 25% below the
    threshold, a margin larger than the sketch's error bound, so no hot key is missed.
    """
    top_k = int(2 / HOT_KEY_THRESHOLD)
    sketches_sql = ", ".join(
        f"struct('{table.name}' AS table_name, approx_top_k(IF({has_key_sql(table)}, "
        f"to_json(struct({', '.join(key_texts_sql(_get_key_names(table)))})), NULL), "
        f"{top_k}, {_MAX_TRACKED_KEYS}) AS frequent)"
        for table in DIMENSIONS
    )
    typed_feed = cast_feed(feed, _KEY_FIELDS)
    frequent_items = typed_feed.selectExpr(
        "count(*) AS total", f"array({sketches_sql}) AS tables"
    )
    key_counts = frequent_items.selectExpr("total", "inline(tables)").selectExpr(
        "*", "inline(frequent)"
    )
    hot_keys = key_counts.where(
        f"item IS NOT NULL AND count >= total * {0.75 * HOT_KEY_THRESHOLD}"
    )
    key_expr = "inline(array(from_json(item, 'key_1 string, key_2 string')))"
    return hot_keys.selectExpr("table_name", key_expr, "count AS estimated_rows")
