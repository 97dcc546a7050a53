"""Test data builders and assertion helpers. All test values are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.operators import lookup
from starloom.sources.datasets import SCHEMAS
from starloom.sql_library import statement
from starloom.storage.folder import Folder

SENT_AT = datetime(2024, 1, 2, 3, 4, 5)

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def plans_for_large_data(spark: SparkSession):
    """Force large-data code paths by treating every table as large and disabling partition coalescing."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides), patch.object(lookup, "LARGE_TABLE_BYTES", 0):
        yield


def _make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema or table name. Omitted columns are null."""
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_message_rows(payloads: Iterable[Mapping | str | None]) -> list[tuple]:
    """Build topic rows with offsets starting at 1. Mappings are JSON-encoded; other payloads are unchanged."""
    return [
        (
            offset,
            SENT_AT,
            json.dumps(payload) if isinstance(payload, Mapping) else payload,
        )
        for offset, payload in enumerate(payloads, start=1)
    ]


def make_feed_rows(records: Iterable[Mapping]) -> list[dict]:
    """Build feed rows with ``arrival_no`` starting at 1, unless a record overrides it."""
    return [
        {"arrival_no": i, "sent_at": SENT_AT, **record}
        for i, record in enumerate(records, start=1)
    ]


def write_files(folder: Folder, files: Mapping[str, str]) -> None:
    for name, text in files.items():
        path = Path(folder.path, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def write_data_dir(path: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write one Parquet file per table and return the directory path. Unspecified tables are empty."""
    path.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, ())), path / f"{name}.parquet"
        )
    return str(path)


def open_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to an unordered multiset, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
        )


def assert_matches_sql(
    actual_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the named DuckDB query."""
    assert_matches_query(actual_df, statement(query_name), data_dir)


def assert_matches_query(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types)
        ), actual_df.dtypes
        assert_same_rows(actual_df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Collect the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def sum_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Sum a metric over all plan nodes named ``node_name``. The DataFrame must already have been collected."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().strip() == node_name
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())
