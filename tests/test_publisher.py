import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from starloom.ingest.publisher import NewFilePublisher, PublishResult, publish_folder
from starloom.sources.topics import FolderTopic
from tests.support import write_files


def _read_payloads(topic) -> list[dict]:
    return [
        json.loads(row.payload) for row in topic.read().orderBy("msg_offset").collect()
    ]


def test_messages_use_source_file_header_and_rerun_resets_sale_ids(folder):
    files = {
        "MOCK_DATA (1).csv": "global_sale_id,channel,id\n99,\n",
        "MOCK_DATA.csv": "id\n5\n",
        "MOCK_DATA_.csv": "",
    }
    write_files(folder / "csv", files)
    topic = FolderTopic(folder / "topic")
    assert publish_folder(folder / "csv", topic) == PublishResult(
        files=3, messages=2, after_offset=0
    )
    assert publish_folder(folder / "csv", topic) == PublishResult(
        files=3, messages=2, after_offset=2
    )
    expected_per_run = [
        {"channel": "", "id": None, "global_sale_id": "1"},
        {"id": "5", "global_sale_id": "2"},
    ]
    assert _read_payloads(topic) == expected_per_run * 2


class _LostAckTopic(FolderTopic):
    def append(self, messages, delivery_id=None):
        super().append(messages, delivery_id)
        raise ConnectionError("made-up failure after the messages were stored")


def test_new_files_are_published_exactly_once_after_crash(folder):
    csv_dir = folder / "csv"
    state_dir = folder / "state"
    topic = FolderTopic(folder / "topic")
    write_files(csv_dir, {"MOCK_DATA_m.csv": "id\nm1\nm2\n"})
    with pytest.raises(StreamingQueryException):
        NewFilePublisher(state_dir, _LostAckTopic(topic.folder)).publish(csv_dir)

    write_files(csv_dir, {"MOCK_DATA_a.csv": "id\na1\n"})
    os.utime(f"{csv_dir.path}/MOCK_DATA_a.csv", (10**9, 10**9))
    NewFilePublisher(state_dir, topic).publish(csv_dir)
    expected = [
        {"id": id_, "global_sale_id": str(sale_id)}
        for sale_id, id_ in enumerate(["m1", "m2", "a1"], start=1)
    ]
    assert _read_payloads(topic) == expected

    NewFilePublisher(state_dir, topic).publish(csv_dir)
    assert _read_payloads(topic) == expected
