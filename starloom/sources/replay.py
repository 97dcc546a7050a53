"""Replay a stored table as a stream, to backfill or test a job from retained input."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.plans.model import Field
from starloom.plans.sales import TYPED_FIELDS
from starloom.runtime import create_work_folder
from starloom.sources.datasets import read_messages, read_table

NUM_DELIVERIES = 3


class Replay:
    """Feeds staged rows to ``stream`` one delivery at a time. Each delivery is read in parallel."""

    def __init__(self, rows: DataFrame, delivery_number_sql: str):
        """Stage the rows, partitioned into deliveries by the expression ``delivery_number_sql``."""
        folder = create_work_folder(rows.sparkSession, "replay")
        self._waiting = folder / "waiting"
        self._arrived = (folder / "arrived").make()
        numbered_df = rows.withColumn("delivery", expr(delivery_number_sql))
        numbered_df.write.parquet(self._waiting.path, partitionBy="delivery")
        reader = rows.sparkSession.readStream.schema(rows.schema)
        self.stream = reader.parquet(self._arrived.path, recursiveFileLookup=True)

    def deliveries(self) -> Iterator[int]:
        """Atomically publish the next delivery to the stream on each iteration and yield its number."""
        partition_values = (
            name.partition("delivery=")[2] for name in self._waiting.names()
        )
        for number in sorted(int(value) for value in partition_values if value):
            (self._waiting / f"delivery={number}").move_to(
                self._arrived / f"delivery-{number}"
            )
            yield number


def _delivery_number_sql(rows: DataFrame, order: str) -> str:
    """Build SQL that buckets rows into ``NUM_DELIVERIES`` consecutive ranges of the ``order`` column."""
    boundaries = rows.approxQuantile(
        order, [i / NUM_DELIVERIES for i in range(1, NUM_DELIVERIES)], 0.001
    )
    return " + ".join(
        ["1", *(f"int({order} > {boundary!r}D)" for boundary in boundaries)]
    )


def replay_topic(spark: SparkSession, data_dir: str) -> Replay:
    """Replay all retained messages of a data folder in offset order."""
    delivery_number_sql = _delivery_number_sql(
        read_table(spark, data_dir, "topic_messages"), "msg_offset"
    )
    return Replay(read_messages(spark, data_dir), delivery_number_sql)


def replay_feed(
    spark: SparkSession, data_dir: str, fields: Iterable[Field] = TYPED_FIELDS
) -> Replay:
    """Replay all rows of a data folder's decoded feed in arrival order, selecting the given fields."""
    feed_df = read_table(spark, data_dir, "raw_records")
    records_df = feed_df.selectExpr(
        "arrival_no", "sent_at", *(field.name for field in fields)
    )
    return Replay(records_df, _delivery_number_sql(feed_df, "arrival_no"))
