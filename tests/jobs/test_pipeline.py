import pytest

from railwait import schemas
from railwait.jobs import pipeline
from tests.support import (
    assert_rows,
    remove_last_commit,
    record,
    make_snapshot,
    write_rows,
)


def test_cycles_process_only_new_snapshots_and_recover_from_failures(
    spark, tmp_path, monkeypatch
):
    def write_snapshot(snapshot_id, *records):
        path = tmp_path / f"snapshots/{snapshot_id}.parquet"
        write_rows(
            path, [make_snapshot(snapshot_id, list(records))], schemas.FEED_SNAPSHOTS
        )

    def run_cycle():
        return pipeline.run_cycle(
            spark, str(tmp_path / "snapshots"), str(tmp_path / "lake")
        )

    def failing_stage(*_, **__):
        raise OSError("made-up failure")

    write_snapshot(1, record(60), record("90"), record(None, lineName=None))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(pipeline, "drain_topic", failing_stage)
        run_cycle()
    remove_last_commit(tmp_path / "lake/ingest/progress")
    assert run_cycle().consume.stored == 3

    write_snapshot(2, record(180, stationName="Mill"))
    result = run_cycle()
    assert (result.ingest.sent, result.consume.stored, result.transform.rows) == (
        1,
        1,
        2,
    )
    assert_rows(
        result.report, [("Red", 3, 2, 2, 2.0, 1.0), (None, 1, 0, 0, None, None)]
    )


def test_feed_outage_fails_cycle_and_next_cycle_catches_up(spark, tmp_path):
    def run_cycle(*snapshots):
        write_rows(
            tmp_path / f"snapshots/{snapshots[0][0]}.parquet",
            snapshots,
            schemas.FEED_SNAPSHOTS,
        )
        pipeline.run_cycle(spark, f"{tmp_path}/snapshots", f"{tmp_path}/lake")

    run_cycle(make_snapshot(1, [record()]), make_snapshot(2, []))
    with pytest.raises(pipeline.AllResponsesFailed):
        run_cycle(
            make_snapshot(3, [record()], status=503),
            make_snapshot(4, [record(), *range(11)]),
        )
    run_cycle(make_snapshot(5, [record("due")]))
    assert_rows(
        pipeline.get_cycle_log_table(spark, f"{tmp_path}/lake").read().drop("ended_at"),
        [
            (1, "ok", 2, 1, 1, 1, 1),
            (2, "failed", 2, 2, 2, 1, 1),
            (3, "ok", 1, 0, 3, 3, 2),
        ],
    )
