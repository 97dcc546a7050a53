"""Read-only data quality checks over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.quality import feed_checks, star_checks
from starloom.sources.datasets import read_messages, read_star, read_table, read_tables


def conversion_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric and date values in the feed that would fail a strict load."""
    return feed_checks.find_conversion_errors(
        read_table(spark, data_dir, "raw_records")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed violations of the star schema's length, non-null key and unique key constraints."""
    return feed_checks.count_constraint_violations(
        read_table(spark, data_dir, "raw_records")
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field's missing values, cardinality, length and mode to choose keys and limits."""
    return feed_checks.profile_fields(read_table(spark, data_dir, "raw_records"))


def sale_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale IDs reused for different sales after a publisher restart."""
    return feed_checks.find_sale_id_collisions(
        read_table(spark, data_dir, "raw_records")
    )


def approx_star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many rows the feed will produce in each star schema table."""
    return feed_checks.estimate_star_counts(read_table(spark, data_dir, "raw_records"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys that account for a large share of all upserts."""
    return feed_checks.find_hot_keys(read_table(spark, data_dir, "raw_records"))


def star_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each dimension for orphaned references and unreferenced rows."""
    return star_checks.audit_referential_integrity(read_star(spark, data_dir))


def sale_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID ranges missing from the fact table, which indicate lost messages."""
    return star_checks.find_sale_id_gaps(read_table(spark, data_dir, "fact_sales"))


def duplicate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales stored under multiple IDs, e.g. after publishing a changed set of files."""
    return star_checks.find_duplicate_facts(read_table(spark, data_dir, "fact_sales"))


def sale_product_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales inconsistent with their product's price, release date or expiry date."""
    return star_checks.find_sale_product_mismatches(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )
