"""Tests for the topic consumer job. The malformed messages are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from railwait import schemas
from railwait.jobs import consume
from railwait.jobs.consume import DrainCounts
from railwait.sources.topic import FolderTopic
from tests.support import assert_rows, at, remove_last_commit, message, write_rows


@pytest.fixture
def deliver(tmp_path):
    def write(*messages):
        write_rows(
            tmp_path / f"topic/{messages[0][0]}.parquet",
            messages,
            schemas.TOPIC_MESSAGES,
        )

    return write


@pytest.fixture
def drain(spark, tmp_path):
    def run(**kwargs):
        topic = FolderTopic(spark, str(tmp_path / "topic"))
        paths = (str(tmp_path / name) for name in ("bronze", "progress", "quarantine"))
        return consume.drain_topic(topic, *paths, clock=col("msg_timestamp"), **kwargs)

    return run


@pytest.fixture
def bronze(spark, tmp_path):
    return consume.get_bronze_table(spark, str(tmp_path / "bronze"))


def test_drain_succeeds_on_empty_topic(drain, bronze):
    assert drain() == DrainCounts(0, 0, 0)
    assert_rows(bronze.read(), [])


def test_drain_consumes_only_new_messages(spark, tmp_path, deliver, drain, bronze):
    deliver(message(0, " {} ", sent=1.5), message(1, "null"), message(2, b"\xff"))
    assert drain() == DrainCounts(stored=1, skipped=1, errors=1)
    assert drain() == DrainCounts(0, 0, 0)
    deliver(*[message(3, "42", partition=2, sent=86_400)] * 2)
    assert drain() == DrainCounts(2, 0, 0)

    assert_rows(
        bronze.read().select("record_name", "payload"),
        [("arrivals_raw_20240205T000001500000_p0_o0.json", " {} ")]
        + [("arrivals_raw_20240206T000000000000_p2_o3.json", "42")] * 2,
    )
    quarantine = consume.get_quarantine_table(spark, str(tmp_path / "quarantine"))
    assert_rows(quarantine.read(), [(0, 2, at(0), "bad_utf8", "FF", 1)])


def test_crash_before_checkpoint_commit_does_not_duplicate_rows(
    tmp_path, deliver, drain, bronze
):
    deliver(message(0, "{}"))
    drain()
    remove_last_commit(tmp_path / "progress")
    assert drain() == DrainCounts(0, 0, 0)
    assert bronze.read().count() == 1


def test_retry_after_partial_failure_completes_quarantine_write(
    spark, tmp_path, deliver, drain, bronze
):
    deliver(message(0, "{}"), message(1, "{"))
    quarantine_path = tmp_path / "quarantine"
    quarantine_path.touch()  # A regular file at the table path makes the write fail.
    with pytest.raises(StreamingQueryException):
        drain()

    quarantine_path.unlink()
    drain()
    assert bronze.read().count() == 1
    assert consume.get_quarantine_table(spark, str(quarantine_path)).read().count() == 1


def test_twenty_errors_are_within_error_budget(deliver, drain):
    deliver(*(message(offset, "{") for offset in range(20)))
    assert drain().errors == 20


def test_error_budget_spans_batches_and_next_drain_resumes(deliver, drain, bronze):
    deliver(*(message(offset, "{") for offset in range(11)))
    deliver(*(message(offset, "{") for offset in range(11, 21)), message(21, "1"))
    deliver(message(22, "2"))
    with pytest.raises(consume.ErrorBudgetExceeded) as exc_info:
        drain(batch_limit=1)
    assert exc_info.value.counts.errors == 21

    assert drain(batch_limit=1).errors == 0
    assert_rows(bronze.read().select("payload"), [("1",), ("2",)])
