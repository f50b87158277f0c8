"""Test streaming queries that keep running between micro-batches."""

from railwait import schemas
from railwait.sources.parquet import stream_parquet
from railwait.streaming import lines
from tests.support import assert_rows, at, make_prediction, write_rows


def test_late_poll_merges_two_sessions_in_running_stream(spark, tmp_path):
    source_path = tmp_path / "predictions"
    output_path = str(tmp_path / "output")
    source_path.mkdir()
    predictions_df = stream_parquet(spark, str(source_path), schemas.PREDICTIONS)
    query = lines.feed_sessions(
        predictions_df, output_path, str(tmp_path / "progress"), "100 milliseconds"
    )

    def process_polls(*poll_times):
        write_rows(
            tmp_path / "draft",
            [make_prediction(polled=n) for n in poll_times],
            schemas.PREDICTIONS,
        )
        (tmp_path / "draft").rename(source_path / f"{poll_times[0]}.parquet")
        query.processAllAvailable()
        return lines.read_sessions(spark, output_path).drop("line_name")

    try:
        assert_rows(
            process_polls(0, 600), [(at(0), at(0), 1, 1), (at(600), at(600), 1, 1)]
        )
        assert_rows(process_polls(300, 600), [(at(0), at(600), 3, 4)])
    finally:
        query.stop()


def test_batch_rewrites_only_affected_date_partitions(spark, tmp_path):
    for batch_id, poll_times in enumerate([(0, 86_300, 200_000), (86_500,)]):
        rows = [make_prediction(polled=poll_time) for poll_time in poll_times]
        write_rows(tmp_path / f"history/{batch_id}.parquet", rows, schemas.PREDICTIONS)
        history_df = stream_parquet(spark, f"{tmp_path}/history", schemas.PREDICTIONS)
        lines.feed_sessions(history_df, f"{tmp_path}/output", f"{tmp_path}/progress")

    latest_version_path = max(tmp_path.glob("output/sessions/data-*"))
    assert [partition.name for partition in latest_version_path.glob("part=*")] == [
        "part=2024-02-06"
    ]
    sessions_df = lines.read_sessions(spark, f"{tmp_path}/output").select(
        "started_at", "polls"
    )
    assert_rows(sessions_df, [(at(0), 1), (at(86_300), 2), (at(200_000), 1)])
