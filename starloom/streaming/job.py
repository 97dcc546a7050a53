"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.sources.replay import Replay
from starloom.storage.folder import Folder, OwnedFolder, Token

FLUSH_SECONDS = 2.0


def start_with_trigger_interval(
    seconds: float, writer: DataStreamWriter
) -> StreamingQuery:
    return writer.trigger(
        processingTime=f"{round(seconds * 1000)} milliseconds"
    ).start()


def wait_until_processed(query: StreamingQuery) -> None:
    """Block until the query has processed all data that arrived before this call."""
    # The first call can return early because of a source poll that was already in progress.
    query.processAllAvailable()
    query.processAllAvailable()


class StreamJob(ABC):
    """A streaming job that checkpoints to ``state`` and resumes from there on every start.

    After a crash Spark retries the unfinished batch with the same ID and rows, so ``write_batch``
    must be idempotent, even after a partial write.
    """

    output_mode = "append"
    # Whether batches must arrive in offset order. If so, the job validates each with ``require_order``.
    needs_order = False

    def __init__(self, state: Folder):
        self._state = state
        self._own_marks: list[OwnedFolder] = []

    @property
    def state(self) -> Folder:
        return self._state

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Transform the source stream before its micro-batches are passed to ``write_batch``."""
        return source_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    def require_order(
        self, batch_df: DataFrame, offset_column: str, batch_id: int
    ) -> None:
        """Raise if a batch is out of offset order. Each batch's max offset is stored in a marker folder name."""
        min_offset, max_offset = batch_df.agg(
            F.min(offset_column), F.max(offset_column)
        ).first()
        if min_offset is None:
            return
        markers_folder = self.state / "reached"
        end_offsets = dict(map(int, name.split("_")) for name in markers_folder.names())
        previous_offsets = [
            offset
            for marker_batch_id, offset in end_offsets.items()
            if marker_batch_id < batch_id
        ]
        if previous_offsets and min_offset <= max(previous_offsets):
            raise RuntimeError(
                f"messages are out of order: offset {min_offset} came after {max(previous_offsets)}"
            )
        if batch_id not in end_offsets:
            self._own_marks.append(
                OwnedFolder(markers_folder, f"{batch_id}_{max_offset}").make()
            )
            if len(self._own_marks) > 1:
                self._own_marks.pop(0).remove()

    def delivery_id(self, batch_id: int) -> str:
        """Return an idempotency key for a batch that is stable across retries and unique across jobs."""
        return f"{Token(self.state / 'identity').current()}-{batch_id:010d}"

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        writer = self.prepare(source_df).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", (self.state / "progress").path)
        return writer.foreachBatch(self.write_batch)

    def start(
        self, source_df: DataFrame, flush_seconds: float = FLUSH_SECONDS
    ) -> StreamingQuery:
        """Run in the background until stopped, triggering a micro-batch every ``flush_seconds``."""
        return start_with_trigger_interval(flush_seconds, self._writer(source_df))

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self._writer(source_df).trigger(availableNow=True).start().awaitTermination()

    def consume(self, replay: Replay) -> None:
        """Process an entire replay, stopping after each delivery and resuming from the checkpoint."""
        writer = self._writer(replay.stream).trigger(availableNow=True)
        for _ in replay.deliveries():
            writer.start().awaitTermination()
