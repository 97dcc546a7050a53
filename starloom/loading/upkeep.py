"""Maintenance jobs: describe the schema, infer missing dimension members and compact the feed."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.functions.rendering import key_texts_sql
from starloom.operators.lookup import semi_join_keys
from starloom.operators.offers import is_accepted_sql, offered_keys
from starloom.operators.rows import union_all, deduplicate_by_key
from starloom.operators.typed import POSITION_COLUMN, cast_feed, with_null_position
from starloom.plans.model import Table
from starloom.plans.sales import (
    DIMENSIONS,
    FACT_SALES,
    STAR_TABLES,
    get_referencing_table,
)
from starloom.runtime import checkpoint_dataframe, run_concurrently
from starloom.storage.folder import Folder
from starloom.storage.versions import export
from starloom.storage.warehouse import ParquetWarehouse, Warehouse

_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, column_no int, data_type string, max_length int, "
    "is_key boolean"
)


def describe(warehouse: ParquetWarehouse) -> DataFrame:
    """Return one row per star schema column, with its stored data type, maximum length and key flag."""
    schemas = run_concurrently(
        warehouse.spark, [partial(warehouse.stored_schema, t) for t in STAR_TABLES]
    )
    columns = [
        {
            "table_name": table.name,
            "column_name": field.name,
            "column_no": ordinal,
            "data_type": field.dataType.simpleString(),
            "max_length": field.metadata.get("max_length"),
            "is_key": field.metadata["is_key"],
        }
        for table, schema in zip(STAR_TABLES, schemas)
        for ordinal, field in enumerate(schema, start=1)
    ]
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(columns), _DESCRIPTION_SCHEMA
    )


def add_missing_members(warehouse: Warehouse) -> DataFrame:
    """Insert a placeholder dimension row for each orphaned foreign key and return those keys.

    A placeholder has null attributes and no position, so the member's first real record replaces it.
    """
    star_tables = warehouse.read_star()

    def insert_placeholders(dimension: Table) -> DataFrame:
        keys = list(dimension.keys)
        references = (
            star_tables[get_referencing_table(dimension).name]
            .dropna(subset=keys)
            .groupBy(keys)
        )
        reference_counts = references.agg(expr("count(*) AS referring_rows"))
        missing_keys = checkpoint_dataframe(
            reference_counts.join(star_tables[dimension.name], keys, "anti")
        )
        placeholder_exprs = [
            (
                column.name
                if column.name in keys
                else f"CAST(NULL AS {column.data_type}) AS {column.name}"
            )
            for column in dimension.columns
        ]
        warehouse.upsert(
            dimension, with_null_position(missing_keys.selectExpr(*placeholder_exprs))
        )
        return missing_keys.selectExpr(
            f"'{dimension.name}' AS table_name", *key_texts_sql(keys), "referring_rows"
        )

    return union_all(
        run_concurrently(
            warehouse.spark, [partial(insert_placeholders, d) for d in DIMENSIONS]
        )
    )


def find_winning_records(feed: DataFrame) -> DataFrame:
    """Return the ``arrival_no`` of each record that is the latest accepted for some key, with a flag per table."""
    accepted = offered_keys(cast_feed(feed), STAR_TABLES, is_accepted_sql)
    latest_per_key = accepted.groupBy("table_name", "key_1", "key_2").agg(
        F.max(POSITION_COLUMN).alias("arrival_no")
    )
    entities = {
        t.name: "fact" if t is FACT_SALES else t.name.removeprefix("dim_")
        for t in STAR_TABLES
    }
    flags = (
        f"bool_or(table_name = '{name}') AS wins_{entity}"
        for name, entity in entities.items()
    )
    return latest_per_key.groupBy("arrival_no").agg(*map(expr, flags))


def compact_feed(feed: DataFrame, target: Folder) -> DataFrame:
    """Export the latest accepted records per table and key, deduplicated, and return their per-table flags."""
    latest_records = checkpoint_dataframe(find_winning_records(feed))
    export(
        deduplicate_by_key(
            semi_join_keys(feed, latest_records.select("arrival_no")), "arrival_no"
        ),
        target,
    )
    return latest_records
