"""Readers for a data folder, which stores raw inputs and star schema tables as ``<name>.parquet``.

Jobs that read only the star schema can also use a Parquet warehouse as their data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.sales import RECORD_FIELDS, STAR_TABLES
from starloom.storage.folder import Folder
from starloom.storage.warehouse import ParquetWarehouse

MESSAGE_SCHEMA = "msg_offset bigint, sent_at timestamp_ntz, payload string"
FEED_SCHEMA = "arrival_no bigint, sent_at timestamp_ntz, " + ", ".join(
    f"{name} string" for name in RECORD_FIELDS
)
SCHEMAS = {
    "csv_files": "file_path string, modified_at timestamp_ntz, file_text string",
    "topic_messages": MESSAGE_SCHEMA,
    "raw_records": FEED_SCHEMA,
    **{table.name: table.schema() for table in STAR_TABLES},
}

_STAR_TABLES_BY_NAME = {table.name: table for table in STAR_TABLES}
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 512 << 10


def _location(spark: SparkSession, data_dir: str, table_name: str) -> Folder:
    return Folder(spark, data_dir) / f"{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    location = _location(spark, data_dir, table_name)
    if table_name in _STAR_TABLES_BY_NAME and not location.exists():
        return ParquetWarehouse(Folder(spark, data_dir)).read(
            _STAR_TABLES_BY_NAME[table_name]
        )
    return spark.read.schema(SCHEMAS[table_name]).parquet(location.path)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def read_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the six star schema tables, keyed by table name."""
    return {
        table.name: read_table(spark, data_dir, table.name) for table in STAR_TABLES
    }


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read retained messages, repartitioning across cores because they are expensive to parse.

    Parquet splits only at row group boundaries, so a small table would leave most cores idle. A
    table large enough to give each core a row group is returned without a shuffle.
    """
    messages_df = read_table(spark, data_dir, "topic_messages")
    size_bytes = _location(spark, data_dir, "topic_messages").size()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= num_cores * _ROW_GROUP_BYTES:
        return messages_df
    return messages_df.repartition(num_partitions, "msg_offset")
