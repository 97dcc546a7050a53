"""JSON message topics backed by Kafka or by a folder.

Both return ``ENVELOPE_SCHEMA`` rows. ``msg_offset`` is a message's position in the topic's global
order. The publisher assigns it, so ordering is preserved across parallel writes and reads. A Kafka
topic from an external producer is ordered by Kafka offset if it has one partition. With multiple
partitions it has no global order, and is read as ``PARTITIONED_SCHEMA`` rows for loads that are
configured with an explicit ordering.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.sources.datasets import MESSAGE_SCHEMA
from starloom.storage.folder import Folder

DEFAULT_TOPIC = "sales_raw"
ENVELOPE_SCHEMA = f"{MESSAGE_SCHEMA}, headers map<string,string>"
PARTITIONED_SCHEMA = "partition_no int, partition_offset bigint, stamped_at timestamp_ntz, payload string"

# Split a backlog into micro-batches that fit in cluster memory.
BATCH_BYTES_PER_CORE = 32 << 20
BATCH_MESSAGES_PER_CORE = 200_000

_POSITION_HEADER = "position"


def _get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _utc_sql(timestamp_sql: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({timestamp_sql}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def _to_envelope(messages_df: DataFrame) -> DataFrame:
    defaults = {
        "sent_at": _utc_sql("current_timestamp()"),
        "headers": "CAST(map() AS map<string,string>)",
    }
    missing_columns = {
        name: expr(sql)
        for name, sql in defaults.items()
        if name not in messages_df.columns
    }
    return messages_df.withColumns(missing_columns).select(
        "msg_offset", "sent_at", "payload", "headers"
    )


def _get_max_offset(messages_df: DataFrame) -> int:
    return messages_df.selectExpr("coalesce(max(msg_offset), 0)").first()[0]


class Topic(ABC):
    """An ordered message log that supports appends, batch reads and streaming reads."""

    @abstractmethod
    def last_offset(self) -> int:
        """Return an upper bound on the topic's offsets. Only one job at a time may allocate offsets from it."""

    @abstractmethod
    def append(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        """Append messages, raising on failure. Each needs at least ``msg_offset`` and ``payload``.

        Implementations that support idempotent writes ignore a repeated ``delivery_id``.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all retained messages."""

    @abstractmethod
    def stream(self, any_order: bool = False) -> DataFrame:
        """Return an unbounded stream of messages, starting from the earliest.

        Raises if the topic cannot guarantee batch ordering, unless ``any_order`` is set.
        """


class FolderTopic(Topic):
    """A topic stored as Parquet segments. Requires a file system with atomic folder renames.

    Each delivery is committed atomically, as files of consecutive offsets whose modification times
    increase with the offsets. Streams pick up files by modification time, so a backlog can be
    split into bounded, ordered micro-batches.
    """

    def __init__(self, folder: Folder, max_batch_bytes: int | None = None):
        self.folder = folder.make()
        self._max_batch_bytes = (
            max_batch_bytes
            or BATCH_BYTES_PER_CORE * _get_default_parallelism(folder.spark)
        )

    def last_offset(self) -> int:
        return _get_max_offset(self.read()) if self.folder.names() else 0

    def append(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        segment = self.folder / f"segment-{delivery_id or uuid.uuid4().hex}"
        if not segment.exists():
            staging = self.folder / f"_draft-{uuid.uuid4().hex}"
            _to_envelope(messages_df).repartitionByRange("msg_offset").write.parquet(
                staging.path
            )
            staging.date_in_order(
                sorted(staging.find("part-*"), key=lambda name: int(name.split("-")[1]))
            )
            staging.move_to(segment)

    def _open(self, reader) -> DataFrame:
        return reader.schema(ENVELOPE_SCHEMA).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def read(self) -> DataFrame:
        return self._open(self.folder.spark.read)

    def stream(self, any_order: bool = False) -> DataFrame:
        return self._open(
            self.folder.spark.readStream.option(
                "maxBytesPerTrigger", self._max_batch_bytes
            )
        )


def stream_partitioned_folder(folder: Folder) -> DataFrame:
    """Stream ``PARTITIONED_SCHEMA`` rows from a folder of Parquet files, such as a topic archive."""
    reader = folder.spark.readStream.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * _get_default_parallelism(folder.spark),
    )
    return reader.schema(PARTITIONED_SCHEMA).parquet(
        folder.path, recursiveFileLookup=True
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to unkeyed UTF-8 Kafka records with ``msg_offset`` in a header."""
    headers_sql = (
        f"map_concat(headers, map('{_POSITION_HEADER}', CAST(msg_offset AS string)))"
    )
    return _to_envelope(messages_df).selectExpr(
        "encode(payload, 'UTF-8') AS value",
        f"map_entries(CAST({headers_sql} AS map<string,binary>)) AS headers",
    )


def from_kafka_records(records_df: DataFrame, by_offset: bool = False) -> DataFrame:
    """Convert Kafka records to ``ENVELOPE_SCHEMA`` rows with a single global ordering.

    ``msg_offset`` comes from the position header or, with ``by_offset``, from the Kafka offset of a
    single-partition topic. The two are not comparable, so the read fails if a record cannot be
    ordered by the selected one.
    """
    if by_offset:
        position_sql = "IF(`partition` = 0, `offset`, raise_error('offsets order only a topic of one partition'))"
    else:
        position_headers_sql = (
            f"filter(headers, header -> header.key = '{_POSITION_HEADER}')"
        )
        error_sql = "raise_error('a message has no position header; read this topic by offset or give an order')"
        position_sql = f"coalesce(CAST(CAST(get({position_headers_sql}, 0).value AS string) AS bigint), {error_sql})"
    # Kafka allows duplicate header keys; keep the first occurrence of each.
    other_headers_sql = (
        "filter(headers, (header, index) -> array_position(headers.key, header.key) = index + 1 "
        f"AND header.key <> '{_POSITION_HEADER}')"
    )
    return records_df.selectExpr(
        f"{position_sql} AS msg_offset",
        f"{_utc_sql('`timestamp`')} AS sent_at",
        "CAST(value AS string) AS payload",
        f"coalesce(CAST(map_from_entries({other_headers_sql}) AS map<string,string>), map()) AS headers",
    )


def to_partitioned_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to ``PARTITIONED_SCHEMA`` rows. Keys and headers are not required."""
    return records_df.selectExpr(
        "`partition` AS partition_no",
        "`offset` AS partition_offset",
        f"{_utc_sql('`timestamp`')} AS stamped_at",
        "CAST(value AS string) AS payload",
    )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic with at-least-once delivery. Requires the ``spark-sql-kafka-0-10`` package.

    Use ``by_offset`` to read a single partition written by external producers. Publishing requires
    a ``ledger``: a shared folder that tracks allocated positions beyond the topic's retention period.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    group: str = "starloom"
    max_batch_messages: int | None = None
    by_offset: bool = False
    ledger: Folder | None = None

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "groupIdPrefix": self.group,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Read on all cores even if the topic has few partitions.
            "minPartitions": str(_get_default_parallelism(self.spark)),
        }

    def _given_out(self) -> Folder:
        if self.ledger is None:
            raise ValueError("publishing to Kafka needs a ledger folder")
        return self.ledger / self.name

    def last_offset(self) -> int:
        """Return the highest position in the ledger, or in the retained messages if the ledger is empty."""
        allocated_offsets = self._given_out().names()
        return (
            max(map(int, allocated_offsets))
            if allocated_offsets
            else _get_max_offset(self.read())
        )

    def append(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        # Reserve positions before sending, so messages from a partially failed run cannot supersede the next run's.
        if max_offset := _get_max_offset(messages_df):
            (self._given_out() / str(max_offset)).make()
        self._send(to_kafka_records(messages_df))

    def _send(self, records_df: DataFrame) -> None:
        records_df.write.format("kafka").options(**self.writer_options()).save()

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.reader_options()),
            self.by_offset,
        )

    def _records(self) -> DataFrame:
        limit = (
            self.max_batch_messages
            or BATCH_MESSAGES_PER_CORE * _get_default_parallelism(self.spark)
        )
        return self.spark.readStream.option("maxOffsetsPerTrigger", limit).load(
            format="kafka", **self.reader_options()
        )

    def stream(self, any_order: bool = False) -> DataFrame:
        if not (any_order or self.by_offset):
            raise ValueError(
                "this job needs its batches in order: use a folder topic, or one partition read by offset"
            )
        return from_kafka_records(self._records(), self.by_offset)

    def stream_partitions(self) -> DataFrame:
        """Stream all partitions from their earliest offsets as ``PARTITIONED_SCHEMA`` rows."""
        return to_partitioned_records(self._records())
