"""Tests for the topic audits. The malformed messages are synthetic."""

import json

import pytest

from railwait import schemas
from railwait.audits import topic
from tests.support import assert_rows, at, message, record, table


@pytest.mark.parametrize("partition, offset", [(0, 9), (0, 2**63 - 1), (1, 0)])
def test_preview_scans_until_enough_valid_messages_are_found(partition, offset):
    payloads = [None, "null", "{", "{}", '{"lineName": null}']
    messages = [
        message(msg_offset, payload) for msg_offset, payload in enumerate(payloads)
    ] * 2
    messages.append(message(offset, json.dumps(record()), partition))
    assert_rows(
        topic.preview(table(messages, schemas.TOPIC_MESSAGES), count=3),
        [
            (1, 0, 3, "N/A", "N/A"),
            (2, 0, 4, None, "N/A"),
            (3, partition, offset, "Red", "Quay"),
        ],
    )


def test_detects_offset_gaps_across_bitmap_words_and_blocks():
    offsets = [*range(60, 70), 69, 127, 129, 262_143, 262_144, 10**12]
    files = [
        (f"arrivals_raw_20240205T000000{i:06d}_p3_o{offset}.json", at(0), "")
        for i, offset in enumerate(offsets)
    ]
    expected_gaps = [(70, 126), (128, 128), (130, 262_142), (262_145, 10**12 - 1)]
    assert_rows(
        topic.offset_gaps(table(files, schemas.BRONZE_FILES)),
        [(3, first, last, last - first + 1) for first, last in expected_gaps],
    )
