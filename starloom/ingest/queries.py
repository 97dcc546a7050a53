"""Ingest jobs that run on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.ingest import file_reports
from starloom.ingest.publisher import NewFilePublisher, publish_folder
from starloom.operators import messages
from starloom.operators.rows import deduplicate_by_key
from starloom.operators.typed import cast_feed, build_typed_view
from starloom.plans.sales import RECORD_NUMBER_FIELD
from starloom.runtime import create_work_folder
from starloom.sources.archive import unpack, unpack_csv_files
from starloom.sources.csv_folder import CsvFolder
from starloom.sources.datasets import read_messages, read_table
from starloom.sources.topics import DEFAULT_TOPIC, FolderTopic
from starloom.storage.versions import export

# Publishing runs start on these dates; a final run publishes the remaining files.
PUBLISHING_DAYS = ("2024-01-08", "2024-01-15", "2024-01-22")


def publish_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every CSV record as a numbered JSON message, and return the decoded messages."""
    topic = FolderTopic(create_work_folder(spark, DEFAULT_TOPIC))
    publish_folder(unpack_csv_files(spark, data_dir), topic)
    return messages.decode(topic.read()).drop("msg_offset")


def publish_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new files in incremental weekly runs, continuing the record numbering across runs."""
    archive = read_table(spark, data_dir, "csv_files")
    work_folder = create_work_folder(spark, "new-files")
    topic = FolderTopic(work_folder / DEFAULT_TOPIC)
    run_index_sql = " + ".join(
        f"int(modified_at >= TIMESTAMP_NTZ '{day}')" for day in PUBLISHING_DAYS
    )
    for run_no in range(1, len(PUBLISHING_DAYS) + 2):
        folder = unpack(
            archive.where(f"{run_index_sql} = {run_no - 1}"), work_folder / "csv"
        )
        NewFilePublisher(
            work_folder / "publisher", topic, {"run": str(run_no)}
        ).publish(folder)
    output_fields = ("sale_product_id", "sale_total_price")
    return messages.parse_messages(
        topic.read(), (RECORD_NUMBER_FIELD, *output_fields)
    ).selectExpr(
        f"bigint({RECORD_NUMBER_FIELD}) AS sale_id",
        "int(headers['run']) AS run_no",
        "headers['file'] AS file_name",
        "bigint(headers['record']) AS record_no",
        *output_fields,
    )


def csv_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count of each CSV file, with the running total."""
    return file_reports.file_record_counts(CsvFolder(unpack_csv_files(spark, data_dir)))


def csv_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV file for header drift, ragged records and duplicate content."""
    return file_reports.audit_layout(CsvFolder(unpack_csv_files(spark, data_dir)))


def csv_record_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and record number of each sale id, for tracing a fact's lineage."""
    records = CsvFolder(unpack_csv_files(spark, data_dir)).records()
    return records.selectExpr(
        "number AS sale_id", "file_name", "record_no", "surplus_cells"
    )


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the decoded feed to a topic for replay, with one JSON message per arrival number."""
    encoded = messages.encode(read_table(spark, data_dir, "raw_records"), "arrival_no")
    topic = FolderTopic(create_work_folder(spark, DEFAULT_TOPIC))
    topic.append(deduplicate_by_key(encoded, "msg_offset"))
    return topic.read().selectExpr("msg_offset AS arrival_no", "payload")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the 51 string fields of every message that is a JSON object."""
    return messages.decode(read_messages(spark, data_dir))


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export messages rejected by the decoder, with the failure reason, so they can be repaired."""
    rejected = messages.dead_letters(read_table(spark, data_dir, "topic_messages"))
    return export(rejected, create_work_folder(spark, "dead-letters"))


def typed_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the feed with numeric and date fields cast, and register it as the temp view ``typed_records``."""
    records = deduplicate_by_key(
        read_table(spark, data_dir, "raw_records"), "arrival_no"
    )
    view = build_typed_view(cast_feed(records), "arrival_no", strict)
    view.createOrReplaceTempView("typed_records")
    return view
