"""These tests make no network connections; HTTP responses are mocked."""

import io
import time
import urllib.request
from hashlib import sha256
from urllib.error import HTTPError

import pytest

from railwait.jobs import queries
from railwait.jobs.fetch import fetch_archive, fetch_snapshots
from railwait.sources import file_tasks
from railwait.sources.batches import Batch
from tests.support import assert_rows, table

URL = "https://feeds.invalid/red"


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    "outcome, expected",
    [
        (FakeResponse(b"[]"), {"status": 200, "bytes": b"[]"}),
        (
            HTTPError(URL, 503, "busy", {}, io.BytesIO(b"later")),
            {"status": 503, "bytes": b"later"},
        ),
        (TimeoutError("timed out"), {"error": "TimeoutError: timed out"}),
    ],
)
def test_only_transport_failures_are_reported_as_errors(monkeypatch, outcome, expected):
    def fake_urlopen(url, timeout):
        assert (url, timeout) == (URL, 10)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    result = file_tasks.fetch_url(
        10, file_tasks.WEB_SCHEMES, file_tasks.FileSystemCache(), {"url": URL}
    )
    assert result.pop("fetched_at")
    assert result == expected


def test_stored_batch_is_not_refetched(tmp_path):
    feed_path = tmp_path / "red line.json"
    missing_path = tmp_path / "missing.json"
    endpoints_df = table([[feed_path.as_uri()], [missing_path.as_uri()]], "url string")
    for body in ("[1]", "[2]"):
        feed_path.write_text(body)
        snapshots_df = fetch_snapshots(
            endpoints_df, f"{tmp_path}/store", Batch("noon"), schemes=["file"]
        )
    assert_rows(
        snapshots_df.selectExpr("url", "status", "body", "error IS NULL"),
        [
            (feed_path.as_uri(), 200, "[1]", True),
            (missing_path.as_uri(), None, None, False),
        ],
    )


def test_stores_one_result_per_endpoint(spark, odd_data):
    responses_df = queries.fetch_live_feeds(spark, odd_data)
    failures_df = responses_df.where(
        "error IS NOT NULL AND status IS NULL AND body IS NULL"
    )
    assert_rows(failures_df.select("url"), [("feed/a",), ("feed/b",), ("feed/idle",)])
    assert (
        responses_df.select("snapshot_id").distinct().count()
        == responses_df.count()
        == 3
    )


def test_live_endpoint_cannot_read_executor_local_files(tmp_path):
    (tmp_path / "private").write_text("[]")
    endpoints_df = table([[(tmp_path / "private").as_uri()]], "url string")
    (response,) = fetch_snapshots(endpoints_df, str(tmp_path / "store")).collect()
    assert response.body is None
    assert "scheme" in response.error


@pytest.mark.parametrize("header_seconds", [0, 5])
def test_timeout_applies_to_entire_request(monkeypatch, header_seconds):
    class SlowResponse(FakeResponse):
        def read1(self, _):
            time.sleep(0.01)
            return b" "

    def fake_urlopen(url, timeout):
        time.sleep(header_seconds)
        return SlowResponse()

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    start_time = time.monotonic()
    result = file_tasks.fetch_url(
        0.2, ("https",), file_tasks.FileSystemCache(), {"url": URL}
    )
    assert (
        result["error"].startswith("TimeoutError") and time.monotonic() - start_time < 3
    )


def test_oversized_response_is_reported_as_error(monkeypatch):
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda url, timeout: FakeResponse(b"[" * 11)
    )
    monkeypatch.setattr(file_tasks, "MAX_RESPONSE_BYTES", 10)
    result = file_tasks.fetch_url(
        10, ("https",), file_tasks.FileSystemCache(), {"url": URL}
    )
    assert "longer than 10 bytes" in result["error"]


def test_archive_report_has_one_row_per_response(tmp_path):
    bodies = {1: '[{}, "é"]'.encode(), 2: b"{}", 3: b""}
    for snapshot_id, body in bodies.items():
        (tmp_path / f"{snapshot_id}.json").write_bytes(body)
    urls = [
        (snapshot_id, (tmp_path / f"{snapshot_id}.json").as_uri())
        for snapshot_id in (1, 2, 3, 4)
    ]
    report_df = fetch_archive(
        table(urls, "snapshot_id bigint, url string"), f"{tmp_path}/store"
    )
    digests = {
        snapshot_id: sha256(body).hexdigest() for snapshot_id, body in bodies.items()
    }
    assert_rows(
        report_df.drop("error"),
        [
            (1, True, 10, digests[1], 2),
            (2, True, 2, digests[2], None),
            (3, True, 0, digests[3], None),
            (4, False, None, None, None),
        ],
    )
