"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.storage.folder import Folder

_MIN_TASK_BYTES = 256 << 10
_SMALL_TASK_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents. Parquet splits only between row groups, so a small table is repartitioned across cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    size_bytes = (Folder(spark, data_dir) / "documents.parquet").size()
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        documents.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * _SMALL_TASK_BYTES
        else documents
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of documents that are labelled high quality and not labelled toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
