import json
from datetime import datetime, timezone

import pytest

from starloom.ingest.queries import encode_records
from starloom.operators.messages import dead_letters, decode
from starloom.plans.sales import RECORD_FIELDS
from starloom.sources.datasets import read_table
from starloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from tests.support import assert_same_rows, make_df, make_message_rows

# Synthetic payloads, each mapped to its expected decoded `id`.
OBJECT_PAYLOADS = {
    "{}": None,
    ' \n{"id": ""} ': "",
    '{"id": "a", "id": "b"}': "b",
    '{"id": "a", "id": null}': None,
    '{"ID": "a", "other": {"id": "b"}}': None,
    '{"id": 12345678901234567890123}': "12345678901234567890123",
    '{"id": true, "_unparsed": "x"}': "true",
    r'{"id": " 😀\n\"\\"}': ' 😀\n"\\',
}
# Deliberately invalid payloads, grouped by dead-letter reason.
SKIPPED_PAYLOADS = {
    "empty": [None, "", " \t\r\n"],
    "not_object": [
        "[]",
        '[{"id": "1"}]',
        '"text"',
        " -1.5e3 ",
        "true",
        "null",
        '[{"a": 1, "a": 2}]',
    ],
    "malformed": [
        *(
            "ping",
            "{'id': '1'}",
            '{"id": "1"',
            '{"id": "1",}',
            '{"id": 007}',
            '{"other": NaN}',
        ),
        *(
            '{"id": "\t"}',
            "\f",
            "1, 2",
            "19 dogs",
            "null pointer",
            "1]",
            "1}",
            '1, "id": 2',
            "[1",
        ),
    ],
}
KAFKA_RECORD_SCHEMA = (
    "value binary, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)
NOON = datetime(2024, 1, 2, 12, tzinfo=timezone.utc)


@pytest.fixture
def messages(spark):
    invalid_payloads = [
        payload for payloads in SKIPPED_PAYLOADS.values() for payload in payloads
    ]
    return make_df(
        spark,
        "topic_messages",
        make_message_rows([*OBJECT_PAYLOADS, *invalid_payloads]),
    )


def test_decodes_only_json_objects(messages):
    assert_same_rows(
        decode(messages, ["id"]), enumerate(OBJECT_PAYLOADS.values(), start=1)
    )


def test_decodes_deeply_nested_json_and_long_numbers(spark):
    payloads = [
        f'{{"other": {"[" * 1200}{"]" * 1200}, "id": "deep"}}',
        f'{{"id": {"7" * 1200}}}',
    ]
    messages_df = make_df(spark, "topic_messages", make_message_rows(payloads))
    assert_same_rows(decode(messages_df, ["id"]), [(1, "deep"), (2, "7" * 1200)])
    assert dead_letters(messages_df).isEmpty()


def test_invalid_payloads_are_dead_lettered(messages):
    expected = [
        (payload, reason)
        for reason, payloads in SKIPPED_PAYLOADS.items()
        for payload in payloads
    ]
    assert_same_rows(dead_letters(messages).select("payload", "reason"), expected)


def test_encoded_records_round_trip(spark, dirty_dir):
    feed_rows = read_table(spark, dirty_dir, "raw_records").collect()
    expected = {
        row.arrival_no: {name: row[name] for name in RECORD_FIELDS} for row in feed_rows
    }
    encoded_rows = encode_records(spark, dirty_dir).collect()
    assert len(encoded_rows) == len(expected)
    assert {row.arrival_no: json.loads(row.payload) for row in encoded_rows} == expected


def test_folder_topic_append_is_idempotent_and_atomic(spark, folder):
    topic = FolderTopic(folder)
    messages_df = make_df(spark, "topic_messages", make_message_rows("abc"))
    assert topic.last_offset() == 0
    topic.append(messages_df, "first")
    topic.append(messages_df, "first")
    with pytest.raises(Exception, match="lost"):
        topic.append(
            spark.range(8).selectExpr(
                "id AS msg_offset", "IF(id < 7, '', raise_error('lost')) AS payload"
            )
        )
    assert_same_rows(topic.read().drop("headers"), messages_df)
    assert topic.last_offset() == 3


def test_message_order_is_preserved_across_kafka_partitions(spark):
    messages_df = make_df(
        spark, "msg_offset bigint, payload string", [(41, "😀"), (42, None)]
    )
    produced_df = to_kafka_records(
        messages_df.selectExpr("*", "map('file', 'a.csv') AS headers")
    )
    assert "key" not in produced_df.columns
    consumed_df = produced_df.selectExpr(
        "*", "3 AS partition", "0L AS offset", f"TIMESTAMP '{NOON}' AS timestamp"
    )
    assert sorted(map(tuple, from_kafka_records(consumed_df).collect())) == [
        (41, NOON.replace(tzinfo=None), "😀", {"file": "a.csv"}),
        (42, NOON.replace(tzinfo=None), None, {"file": "a.csv"}),
    ]


def test_external_producer_records_are_ordered_by_single_partition_offset(spark):
    duplicate_headers = [{"key": "hop", "value": b"a"}, {"key": "hop", "value": b"b"}]
    records_df = make_df(
        spark,
        KAFKA_RECORD_SCHEMA,
        [(b"{}", 0, 5, NOON, None), (b"{}", 0, 6, NOON, duplicate_headers)],
    )
    messages_df = from_kafka_records(records_df, by_offset=True)
    assert dict(messages_df.select("msg_offset", "headers").collect()) == {
        5: {},
        6: {"hop": "a"},
    }
    with pytest.raises(Exception, match="one partition"):
        from_kafka_records(
            make_df(spark, KAFKA_RECORD_SCHEMA, [(b"{}", 1, 5, NOON, None)]),
            by_offset=True,
        ).collect()


def test_message_without_position_header_is_ordered_by_offset_or_rejected(spark):
    position_headers = [{"key": "position", "value": b"1800000000000000000"}]
    records_df = make_df(
        spark,
        KAFKA_RECORD_SCHEMA,
        [(b"old", 0, 0, NOON, position_headers), (b"new", 0, 1, NOON, None)],
    )
    assert (
        max(from_kafka_records(records_df, by_offset=True).collect()).payload == "new"
    )
    with pytest.raises(Exception, match="no position header"):
        from_kafka_records(records_df).collect()


def test_publisher_resumes_from_reserved_offsets_after_failure(spark, folder):
    class UnreachableKafkaTopic(KafkaTopic):
        def read(self):
            return make_df(spark, "topic_messages", make_message_rows("ab"))

        def _send(self, records_df):
            raise ConnectionError("made-up outage")

    topic = UnreachableKafkaTopic(spark, "broker.example:9092", ledger=folder)
    assert topic.last_offset() == 2
    with pytest.raises(ConnectionError):
        topic.append(
            spark.range(3, 11).selectExpr("id AS msg_offset", "'{}' AS payload")
        )
    assert KafkaTopic(spark, "broker.example:9092", ledger=folder).last_offset() == 10


def test_ordered_kafka_stream_requires_reading_by_offset(spark):
    with pytest.raises(ValueError, match="in order"):
        KafkaTopic(spark, "broker.example:9092").stream()


def test_kafka_options_use_acks_all_and_earliest_offsets(spark):
    topic = KafkaTopic(spark, "broker.example:9092")
    assert topic.writer_options().items() >= {
        ("topic", "sales_raw"),
        ("kafka.acks", "all"),
    }
    assert topic.reader_options().items() >= {
        ("subscribe", "sales_raw"),
        ("startingOffsets", "earliest"),
    }
