"""The malformed responses in these tests are synthetic."""

import json
from decimal import Decimal
from functools import partial

from railwait import schemas
from railwait.jobs import ingest, queries
from railwait.sources.batches import Batch
from railwait.sources.tables import read_table
from railwait.sources.topic import FolderTopic
from tests.support import assert_rows, record, collect_sorted_rows, make_snapshot, table


def expected_messages(snapshots: list[tuple]) -> dict[tuple, dict]:
    """Compute the expected messages in plain Python, keyed by snapshot ID and batch index."""
    messages = {}
    for snapshot_id, _, fetched_at, status, body, error in snapshots:
        try:
            elements = json.loads(body or "")
        except ValueError:
            continue
        if (
            error is not None
            or status is None
            or status >= 400
            or not isinstance(elements, list)
        ):
            continue
        failures = [
            index for index, item in enumerate(elements) if not isinstance(item, dict)
        ]
        ingested_at = fetched_at.strftime("%Y-%m-%dT%H:%M:%S.%f")
        for index in set(range(failures[10] if failures[10:] else len(elements))) - set(
            failures
        ):
            metadata = {"ingested_at": ingested_at, "batch_index": index}
            messages[snapshot_id, index] = elements[index] | metadata
    return messages


def test_published_messages_contain_full_payload_and_ingest_metadata(spark, any_data):
    expected = expected_messages(
        collect_sorted_rows(read_table(spark, any_data, "feed_snapshots"))
    )
    published = collect_sorted_rows(queries.ingest_feed_to_topic(spark, any_data))

    assert sorted(row[:2] for row in published) == sorted(expected)
    for (
        snapshot_id,
        batch_index,
        ingested_at,
        arrival_id,
        n_fields,
        payload,
    ) in published:
        expected_payload = expected[snapshot_id, batch_index]
        assert json.dumps(json.loads(payload), sort_keys=True) == json.dumps(
            expected_payload, sort_keys=True
        )
        assert (ingested_at, n_fields) == (
            expected_payload["ingested_at"],
            len(expected_payload),
        )
        is_string_or_null = isinstance(expected_payload.get("id"), str | None)
        assert (
            arrival_id if is_string_or_null else json.loads(arrival_id)
        ) == expected_payload.get("id")


def test_preserves_numbers_beyond_double_range_or_precision(spark, tmp_path):
    fields = '"a":1e400,"b":[12345678901234567.5 ,{"c":-0.10E-999}],"d":"1.50, \\" 2.50]","e":1'
    metadata = {"ingested_at": "2024-02-05T00:00:00.000000"}
    body = f'[{{{fields}}}, {{"batch_index": 0.5, {fields}}}, 1e400]'
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    snapshots_df = table([make_snapshot(1, body)], schemas.FEED_SNAPSHOTS)
    ingest.ingest_snapshots(snapshots_df, topic, str(tmp_path))

    parse_lossless = partial(json.loads, parse_float=Decimal)
    published = [
        parse_lossless(row.msg_value)
        for row in topic.read().orderBy("msg_offset").collect()
    ]
    assert published == [
        parse_lossless(f"{{{fields}}}") | metadata | {"batch_index": n}
        for n in range(2)
    ]


def test_journal_records_each_run_and_its_rejects_once(spark, tmp_path):
    snapshots_df = table(
        [
            make_snapshot(1, [record(), 42, record()]),
            make_snapshot(2, {"message": "busy"}),
            make_snapshot(3, []),
            make_snapshot(4, "[{", status=503),
            make_snapshot(5, [record(), None, None, record()]),
        ],
        schemas.FEED_SNAPSHOTS,
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    journal_dir = str(tmp_path)
    for _ in range(2):
        counts = ingest.ingest_snapshots(
            snapshots_df, topic, journal_dir, Batch("poll"), max_failures=1
        )

    assert counts == ingest.IngestCounts(
        runs=5, failed_runs=4, received=7, sent=3, failed=3
    )
    assert topic.read().count() == 3
    assert_rows(
        ingest.get_run_table(spark, journal_dir).read().drop("url"),
        [
            (1, "ok", 3, 2, 1),
            (2, "not_array", None, 0, 0),
            (3, "nothing_sent", 0, 0, 0),
            (4, "request_failed", None, 0, 0),
            (5, "too_many_failures", 4, 1, 2),
        ],
    )
    assert_rows(
        ingest.get_reject_table(spark, journal_dir).read().drop("url"),
        [
            (1, 1, "not_object", "42"),
            (2, None, "not_array", '{"message": "busy"}'),
            (3, None, "nothing_sent", "[]"),
            (4, None, "request_failed", "[{"),
            (5, 1, "not_object", "null"),
            (5, 2, "not_object", "null"),
            (
                5,
                None,
                "too_many_failures",
                json.dumps([record(), None, None, record()]),
            ),
        ],
    )


def test_reject_counts_match_reported_failures(spark, any_data):
    report_rows = collect_sorted_rows(queries.ingest_run_report(spark, any_data))
    expected_counts = [(run[0], run[5] + (run[2] != "ok")) for run in report_rows]
    reject_counts_df = (
        queries.feed_rejects(spark, any_data).groupBy("snapshot_id").count()
    )
    assert_rows(reject_counts_df, [entry for entry in expected_counts if entry[1]])
