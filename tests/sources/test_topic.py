from collections import defaultdict

import pytest

from railwait import schemas
from railwait.sources import topic
from railwait.sources.batches import Batch
from railwait.sources.storage import Location
from tests.support import assert_rows, at, message, collect_sorted_rows, table

OUTGOING_SCHEMA = "msg_value binary, msg_timestamp timestamp, origin string"


def outgoing(count: int):
    return table([(b"%d" % n, at(n), "test") for n in range(count)], OUTGOING_SCHEMA)


def test_offsets_are_contiguous_and_unique_per_partition(spark, tmp_path, monkeypatch):
    def fail_batch_commit(location, target):
        if target.name.startswith("batch="):
            raise OSError("made-up failure")
        original_rename(location, target)

    folder_topic = topic.FolderTopic(spark, str(tmp_path))
    original_rename = Location.rename
    with monkeypatch.context() as read_patch:
        read_patch.setattr(
            topic.FolderTopic, "read", lambda _: pytest.fail("old messages were read")
        )
        published_counts = [
            folder_topic.publish(outgoing(20).repartition(n)) for n in (1, 7)
        ]
        with monkeypatch.context() as rename_patch, pytest.raises(OSError):
            rename_patch.setattr(Location, "rename", fail_batch_commit)
            folder_topic.publish(outgoing(9))
        published_counts.append(folder_topic.publish(outgoing(20).repartition(2)))
    assert published_counts == [20, 20, 20]

    offsets_by_partition = defaultdict(list)
    for partition, offset in collect_sorted_rows(
        folder_topic.read().select(*schemas.POSITION_KEYS)
    ):
        offsets_by_partition[partition].append(offset)
    assert sorted(offsets_by_partition) == list(range(7))
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert_rows(
        folder_topic.read().select("topic", "msg_key"), [(topic.RAW_TOPIC, None)] * 60
    )


def test_publish_is_idempotent_per_batch(spark, tmp_path):
    folder_topic = topic.FolderTopic(spark, str(tmp_path))
    assert [folder_topic.publish(outgoing(3), Batch("poll")) for _ in range(2)] == [
        3,
        0,
    ]
    assert folder_topic.read().count() == 3


def test_with_status_classifies_message_values():
    # The malformed values are synthetic.
    values_by_status = {
        topic.OK: [b"{}", b"42", b'"null"', b"[null]"],
        topic.SKIPPED: [None, b"", b"null", b" null\n"],
        topic.BAD_JSON: [b" ", b'{"id":', b"nullish", b"ping"],
        topic.BAD_UTF8: [b"\xff", b'{"id": "\xc3"}'],
    }
    expected = [
        (value, status)
        for status, values in values_by_status.items()
        for value in values
    ]
    messages_df = table(
        [message(0, value) for value, _ in expected], schemas.TOPIC_MESSAGES
    )
    assert_rows(topic.with_status(messages_df).select("msg_value", "status"), expected)


def test_open_topic_selects_transport_by_uri_scheme(spark):
    kafka_topic = topic.open_topic(
        spark, "kafka://one.invalid:9092,two.invalid:9092/raw"
    )
    assert (kafka_topic.servers, kafka_topic.name) == (
        "one.invalid:9092,two.invalid:9092",
        "raw",
    )
    assert isinstance(topic.open_topic(spark, "hdfs:///lake/topic"), topic.FolderTopic)


def test_messages_map_to_and_from_kafka_records():
    headers = [{"key": "origin", "value": b"test"}]
    assert_rows(topic.to_kafka_records(outgoing(1)), [(b"0", headers)])
    records_df = table(
        [(None, b"{}", "raw", 2, 17, at(5))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    assert_rows(
        topic.from_kafka_records(records_df), [message(17, "{}", partition=2, sent=5)]
    )
