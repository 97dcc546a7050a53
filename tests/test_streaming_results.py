"""Test out-of-order batches and crash recovery for streaming jobs other than the star schema load."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from starloom.sources.datasets import read_table
from starloom.sources.replay import Replay
from starloom.sources.topics import FolderTopic
from starloom.storage import versions
from starloom.streaming.job import StreamJob
from starloom.streaming.sessions import CustomerSessions
from tests.support import assert_same_rows, make_feed_rows, make_df

CRASH_MESSAGE = "made-up crash"


def _consume_with_restarts(job_factory, replay) -> int:
    crash_count = 0
    for _ in replay.deliveries():
        while True:
            try:
                job_factory().catch_up(replay.stream)
                break
            except StreamingQueryException as error:
                assert CRASH_MESSAGE in str(error)
                crash_count += 1
    return crash_count


def _crash_after_writes(monkeypatch, folder, write_numbers) -> None:
    """Inject a failure after each write in `write_numbers` completes, counting from 1 per job table."""
    original_write = versions._write
    written_tables = []

    def write_then_crash(df, target, *partition_by):
        original_write(df, target, *partition_by)
        written_tables.append(
            table := target.path.removeprefix(folder.path).split("/")[1]
        )
        if written_tables.count(table) in write_numbers:
            raise OSError(CRASH_MESSAGE)

    monkeypatch.setattr(versions, "_write", write_then_crash)


@pytest.fixture
def crash_after_second_write(monkeypatch, folder):
    _crash_after_writes(monkeypatch, folder, {2})


def test_backlog_is_split_into_ordered_micro_batches(spark, folder, as_if_large):
    topic = FolderTopic(folder / "topic", max_batch_bytes=8_000)
    batch_offsets = []
    for start in range(0, 600, 100):
        shuffled_df = spark.range(start, start + 100).repartition(4)
        topic.append(shuffled_df.selectExpr("id AS msg_offset", "'{}' AS payload"))

    class OffsetRecordingJob(StreamJob):
        def write_batch(self, batch_df, batch_id):
            self.require_order(batch_df, "msg_offset", batch_id)
            batch_offsets.append(sorted(row.msg_offset for row in batch_df.collect()))

    OffsetRecordingJob(folder / "job").catch_up(topic.stream())
    assert sum(batch_offsets, []) == list(range(600))
    assert max(map(len, batch_offsets)) < 100
    assert len((folder / "job/reached").names()) == 1


def test_late_record_merges_two_sessions(spark, folder):
    def to_timestamp(minutes: float) -> datetime:
        return datetime(2024, 1, 1) + timedelta(minutes=minutes)

    feed = make_feed_rows(
        {"sale_customer_id": "1", "sent_at": to_timestamp(minute)}
        for minute in (0, 60, 90.01, 30, -30)
    )
    job = CustomerSessions(folder)
    job.consume(Replay(make_df(spark, "raw_records", feed), "int(arrival_no > 3)"))
    assert_same_rows(
        job.read(),
        [
            (1, to_timestamp(-30), to_timestamp(60), 4, 1),
            (1, to_timestamp(90.01), to_timestamp(90.01), 1, 3),
        ],
    )
