"""Test that a longer history is sorted by more tasks, not larger ones, with unchanged results."""

import pytest

from railwait import schemas
from railwait.operators.partitioning import SMALL_ROW_COUNT, shuffle_partition_count
from railwait.plans import network, routes
from tests.railway import line_predictions
from tests.support import (
    assert_rows,
    make_prediction,
    collect_sorted_rows,
    stage_widths,
    table,
)

STOPS = [f"Stop {number}" for number in range(12)]


@pytest.mark.parametrize(
    "analysis",
    [
        network.segments,
        network.travel_times_from_hub,
        routes.stop_order,
        routes.train_positions,
    ],
)
def test_task_count_scales_with_history_size(spark, monkeypatch, analysis):
    stations_df = table(
        [(stop, 0.0, float(n)) for n, stop in enumerate(STOPS)], schemas.STATIONS
    )
    rows = line_predictions("Red", STOPS, range(0, 600, 120))
    num_tasks = 5 * shuffle_partition_count(spark) + 1
    predictions_df = table(rows * num_tasks, schemas.PREDICTIONS)
    expected = collect_sorted_rows(analysis(predictions_df, stations_df))

    monkeypatch.setattr(network, "PREDICTIONS_PER_TASK", len(rows))
    with stage_widths(spark) as task_counts:
        assert_rows(analysis(predictions_df, stations_df), expected)
    assert expected and num_tasks in task_counts


def make_train_predictions(
    stops: list[str], run_seconds: int, polled: int
) -> list[dict]:
    vehicle_fields = {"vehicle_id": "1", "direction": "outbound"}
    return [
        make_prediction(
            "a", "Red", stop, stop_index * run_seconds, polled, **vehicle_fields
        )
        for stop_index, stop in enumerate(stops)
    ]


@pytest.mark.parametrize(
    "analysis",
    [
        network.segments,
        network.travel_times_from_hub,
        routes.stop_order,
    ],
)
def test_task_count_scales_with_distinct_run_times(spark, monkeypatch, analysis):
    stations_df = table(
        [(stop, 0.0, float(n)) for n, stop in enumerate(STOPS)], schemas.STATIONS
    )
    num_tasks = 5 * shuffle_partition_count(spark) + 1
    rows = [
        row
        for poll in range(num_tasks)
        for row in make_train_predictions(STOPS, 100 + poll, 120 * poll)
    ]
    predictions_df = table(rows, schemas.PREDICTIONS)
    expected = collect_sorted_rows(analysis(predictions_df, stations_df))

    monkeypatch.setattr(network, "DURATIONS_PER_TASK", len(STOPS) - 1)
    with stage_widths(spark) as task_counts:
        assert_rows(analysis(predictions_df, stations_df), expected)
    assert expected and num_tasks in task_counts


def test_skewed_segment_has_exact_median_and_share():
    run_times = range(1_000_000, 1_000_001 + 2 * SMALL_ROW_COUNT)
    rows = [
        row
        for run in run_times
        for row in make_train_predictions(["Quay", "Park"], run, polled=run)
    ]
    rows += [
        row
        for run in (60, 70, 95)
        for row in make_train_predictions(["Quay", "Mill"], run, polled=run)
    ]
    total_runs = len(run_times) + 3
    assert_rows(
        network.segments(table(rows, schemas.PREDICTIONS), None),
        [
            (
                "Red",
                "Quay",
                "Park",
                len(run_times),
                len(run_times) / total_runs,
                run_times[SMALL_ROW_COUNT],
            ),
            ("Red", "Quay", "Mill", 3, 3 / total_runs, 70),
        ],
    )
