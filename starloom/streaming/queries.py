"""Streaming jobs over a data folder.

Each query replays an entire stored table as a stream of micro-batches, runs the job as it would
run in production, and returns the job's output.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from starloom.ingest.publisher import publish_folder
from starloom.loading.corrections import repair
from starloom.operators.typed import POSITION_COLUMN, cast_feed
from starloom.plans.sales import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES
from starloom.runtime import checkpoint_dataframe, create_work_folder
from starloom.sources.archive import unpack, unpack_csv_files
from starloom.sources.csv_folder import NoMatchingFilesError
from starloom.sources.datasets import read_star, read_table, read_tables
from starloom.sources.replay import replay_feed, replay_topic
from starloom.sources.topics import DEFAULT_TOPIC, FolderTopic
from starloom.storage.warehouse import ParquetWarehouse
from starloom.streaming import drills
from starloom.streaming.chain import publish_and_load
from starloom.streaming.sessions import CustomerSessions

# The republished folder contains only the files modified on or after this date.
REPUBLISHED_SINCE = "2024-01-15"


def live_star_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts of the six tables and the sales join, taken while the load is running."""
    work_folder = create_work_folder(spark, "live-reads")
    return drills.read_while_loading(
        replay_topic(spark, data_dir), work_folder / "star", work_folder / "load"
    )


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's shopping sessions incrementally, including late-arriving records."""
    job = CustomerSessions(create_work_folder(spark, "sessions"))
    job.consume(replay_feed(spark, data_dir, job.source_fields))
    return job.read()
