"""Publishes the records of CSV files as numbered JSON messages."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, expr, lit, map_concat

from starloom.plans.sales import RECORD_NUMBER_FIELD
from starloom.sources.csv_folder import FILE_PATTERN, CsvFiles, CsvFolder, stream_lines
from starloom.sources.topics import Topic
from starloom.storage.folder import Folder
from starloom.storage.versions import BatchLog
from starloom.streaming.job import StreamJob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """File and message counts for one publish run. Its message offsets start after ``after_offset``."""

    files: int
    messages: int
    after_offset: int


def build_csv_messages(
    files: CsvFiles,
    after_offset: int,
    after_number: int = 0,
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build one message per record, with the fields in its CSV header and its number as ``global_sale_id``.

    The message headers contain the source ``file`` and ``record`` number, plus any ``tags``.
    """
    sale_id_map = (
        f"map('{RECORD_NUMBER_FIELD}', CAST({after_number} + number AS string))"
    )
    fields_without_id = (
        f"map_filter(fields, (name, cell) -> name <> '{RECORD_NUMBER_FIELD}')"
    )
    payload_fields = f"IF(map_contains_key(fields, '{RECORD_NUMBER_FIELD}'), {fields_without_id}, fields)"
    source_headers = expr("map('file', file_name, 'record', CAST(record_no AS string))")
    tag_headers = create_map(
        *(lit(text) for tag in (tags or {}).items() for text in tag)
    )
    return files.records().select(
        expr(f"{after_offset} + number AS msg_offset"),
        expr(f"to_json(map_concat({payload_fields}, {sale_id_map})) AS payload"),
        map_concat(source_headers, tag_headers).alias("headers"),
    )


def publish_folder(
    folder: Folder, topic: Topic, pattern: str = FILE_PATTERN
) -> PublishResult:
    """Publish all matching files, numbering their records from 1. Fails if no file matches.

    Republishing reuses the same sale ids at later offsets, so it overwrites the earlier facts.
    """
    files = CsvFolder(folder, pattern)
    after_offset = topic.last_offset()
    topic.append(build_csv_messages(files, after_offset))
    result = PublishResult(files.file_count, files.record_count(), after_offset)
    log.info("published %d messages from %d files", result.messages, result.files)
    return result


class NewFilePublisher(StreamJob):
    """Incrementally publishes each new file in a folder once, without reusing sale ids.

    The streaming checkpoint tracks published file names and replays an interrupted run with the
    same files. A batch log stores the last record number of each run.
    """

    def __init__(
        self, state: Folder, topic: Topic, tags: Mapping[str, str] | None = None
    ):
        super().__init__(state)
        self._topic = topic
        self._tags = tags
        self._ledger = BatchLog(state / "ledger", "last_number bigint")

    def publish(self, folder: Folder, pattern: str = FILE_PATTERN) -> None:
        """Publish any files not processed by a previous run."""
        self.catch_up(stream_lines(folder, pattern))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        after_number = (
            self._ledger.read(batch_id - 1).first().last_number if batch_id else 0
        )
        files = CsvFiles(batch)
        messages = build_csv_messages(
            files, self._topic.last_offset(), after_number, self._tags
        )
        self._topic.append(messages, self.delivery_id(batch_id))
        last_number = after_number + files.record_count()
        self._ledger.append(
            batch.sparkSession.sql(f"SELECT {last_number}L AS last_number"), batch_id
        )
