"""Test that streaming jobs produce correct results regardless of batching, restarts and crashes.

The edge-case tables arrive out of order in three parts. The job is restarted for each part, and
the last restart replays a batch that it has already written.
"""

import json
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from railwait.catalog import load_query_sql
from railwait.commands.streams import stream
from railwait.jobs import dashboard
from railwait.sources.tables import table_path
from railwait.streaming import delivery, lines, trains, views
from tests.support import (
    assert_matches_sql,
    database,
    remove_last_commit,
    collect_sorted_rows,
)

PARTS = 3
INPUTS = {
    "topic": "topic_messages",
    "bronze": "bronze_files",
    "predictions": "predictions",
}


def read_parquet(spark, path):
    return spark.read.parquet(path)


@pytest.fixture
def feed(spark, tmp_path, odd_data):
    """Return a function that runs a job once per input part, yielding its output path each time."""

    def run_job(job):
        output_path = str(tmp_path / "output")
        checkpoint_path = tmp_path / "progress"
        inputs = {name: str(tmp_path / name) for name in INPUTS}
        inputs |= {"stations": table_path(odd_data, "stations"), "layout": "archive"}
        for part in range(PARTS):
            for name, source in INPUTS.items():
                rows = pq.read_table(table_path(odd_data, source))
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(rows[part::PARTS], tmp_path / name / f"{part}.parquet")
            if part == PARTS - 1:
                remove_last_commit(checkpoint_path)
            stream(spark, job, output_path, str(checkpoint_path), once=True, **inputs)
            yield output_path

    return run_job


def test_live_views_match_full_refresh(spark, odd_data, feed):
    *_, output_path = feed("views")
    sql = load_query_sql()
    scoreboard_df = read_parquet(spark, f"{output_path}/scoreboard")
    assert_matches_sql(scoreboard_df, sql["stream_live_views"], odd_data)
    assert_matches_sql(
        dashboard.read_panel_values(spark, output_path),
        sql["dashboard_refresh"],
        odd_data,
    )


def test_band_count_state_contains_only_stations_with_coordinates(
    spark, tmp_path, feed
):
    *_, output_path = feed("bands")
    state_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{tmp_path}/progress/summaries"
    )
    assert state_df.join(
        read_parquet(spark, output_path), "station", "left_anti"
    ).isEmpty()


def test_rows_are_windowed_or_routed_to_late_records(spark, odd_data, feed):
    *_, output_path = feed("windows")
    windows_df = lines.read_windows(spark, output_path)
    assert_matches_sql(windows_df, load_query_sql()["stream_windowed_waits"], odd_data)
    late_predicate = (
        "seconds IS NOT NULL AND consumed_at > ingested_at + INTERVAL 600 SECONDS"
    )
    late_df = lines.late_records_table(spark, output_path).read()
    assert_matches_sql(late_df, f"FROM predictions WHERE {late_predicate}", odd_data)


def test_alerts_are_emitted_once_and_never_updated(spark, odd_data, feed):
    first, second, last = (
        collect_sorted_rows(trains.alert_table(spark, path).read())
        for path in feed("alerts")
    )
    candidates = database(odd_data).sql(
        "SELECT line_name, station, arrival_id, ingested_at, seconds FROM predictions "
        "WHERE line_name || station || arrival_id IS NOT NULL AND seconds < 120"
    )
    candidates = set(candidates.fetchall())
    assert set(first) < set(second) < set(last) <= candidates
    assert sorted(alert[:3] for alert in last) == sorted(
        {row[:3] for row in candidates}
    )


def test_timestamped_messages_are_deduplicated_by_value(spark, odd_data, feed):
    *_, output_path = feed("unique")
    input_rows = set()
    messages_sql = "SELECT msg_value, msg_partition, msg_offset FROM topic_messages"
    for value, *position in database(odd_data).sql(messages_sql).fetchall():
        try:
            ingested_at = json.loads(value.decode())["ingested_at"]
        except (AttributeError, KeyError, TypeError, ValueError):
            continue
        if isinstance(ingested_at, str):
            input_rows.add(
                (sha256(value).hexdigest(), value.decode(), ingested_at, *position)
            )

    deduplicated_rows = collect_sorted_rows(
        delivery.unique_messages_table(spark, output_path).read()
    )
    assert set(deduplicated_rows) < input_rows
    assert sorted(row[0] for row in deduplicated_rows) == sorted(
        {row[0] for row in input_rows}
    )
