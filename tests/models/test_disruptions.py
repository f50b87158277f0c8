from itertools import product

import pytest
from pyspark.sql.functions import count, percentile

from railwait import schemas
from railwait.models import queries
from railwait.models.disruptions import SEVERITY_THRESHOLDS, find_disruptions
from tests.railway import line_predictions
from tests.support import assert_rows, at, make_prediction, collect_sorted_rows, table

STOPS = [f"Stop {number}" for number in range(8)]

# Six hours around midnight, so that a disruption spans two days.
POLLS = range(75_600, 97_200, 120)
HELD_FROM, HELD_UNTIL = 85_800, 87_000


def held_clock(polled: int) -> int:
    return polled - min(max(polled - HELD_FROM, 0), HELD_UNTIL - HELD_FROM)


def test_stall_produces_one_severe_period_on_affected_line_only():
    rows = line_predictions("Steady", STOPS, POLLS)
    rows += line_predictions("Sparse", STOPS, POLLS, headway=600)
    rows += line_predictions("Held", STOPS, POLLS, clock=held_clock)
    disruptions_df = find_disruptions(table(rows, schemas.PREDICTIONS))
    assert_rows(
        disruptions_df.select(
            "line_name", "started_at", "ended_at", "severity", "signal"
        ),
        [("Held", at(HELD_FROM), at(HELD_UNTIL + 600), "severe", "stalls")],
    )


@pytest.mark.parametrize("lines", [["Red"], ["Red", "Blue", "Green", "Gold"]])
@pytest.mark.parametrize(
    "shown", [lambda wait: wait + 2400, lambda _: None], ids=["long", "none"]
)
def test_one_hour_suspension_is_severe(lines, shown):
    start, end = at(82_800), at(86_400)
    rows = [row for line in lines for row in line_predictions(line, STOPS, POLLS)]
    for row in rows:
        if row["line_name"] == "Red" and start <= row["ingested_at"] < end:
            row["seconds"] = shown(row["seconds"])
    (period,) = find_disruptions(table(rows, schemas.PREDICTIONS)).toArrow().to_pylist()
    assert (period["line_name"], period["severity"]) == ("Red", "severe")
    assert period["started_at"] == start and end <= period["ended_at"] <= at(87_000)


def test_detects_line_closures_in_sample_data(regional_predictions):
    polls_df = (
        regional_predictions.where("seconds > 0")
        .groupBy("line_name", "ingested_at")
        .agg(
            ((percentile("seconds", 0.1) > 1800) & (count("line_name") > 5)).alias(
                "is_closed"
            )
        )
    )
    closed_df = polls_df.where("is_closed")
    periods_df = closed_df.join(find_disruptions(regional_predictions), "line_name")
    detected_df = periods_df.where(
        "started_at <= ingested_at AND ingested_at < ended_at"
    )
    assert detected_df.count() > 0.95 * closed_df.count() > 0


def test_line_with_one_observation_uses_network_baseline():
    rows = [
        row for line in ("Red", "Blue") for row in line_predictions(line, STOPS, POLLS)
    ]
    rows += [make_prediction(line_name="New", seconds=7_000, polled=POLLS[0])]
    disruptions_df = find_disruptions(table(rows, schemas.PREDICTIONS))
    assert_rows(
        disruptions_df.select("line_name", "signal", "basis"),
        [("New", "waits", "network")],
    )


@pytest.mark.parametrize("lines, days", [(["Red"], 5), (["Red", "Blue", "Green"], 1)])
def test_reduced_service_is_normal_at_night_but_a_disruption_by_day(lines, days):
    rows = []
    for line, day, hour in product(lines, range(days), (2, 8, 11, 14, 17)):
        is_reduced = hour == 2 or (line, day, hour) == ("Red", 0, 11)
        start = day * 86_400 + hour * 3600
        polls = range(start, start + 1800, 120)
        window_rows = line_predictions(
            line, STOPS, polls, headway=900 if is_reduced else 300
        )
        rows += [
            row | {"arrival_id": f"{start} {row['arrival_id']}"} for row in window_rows
        ]
    (period,) = collect_sorted_rows(find_disruptions(table(rows, schemas.PREDICTIONS)))
    assert period[:3] == ("Red", at(11 * 3600), at(11.5 * 3600))


def test_periods_are_anomalous_and_neither_overlapping_nor_adjacent(
    spark, any_data, empty_data
):
    periods = sorted(queries.disruption_detection(spark, any_data).collect())
    assert bool(periods) == (any_data != empty_data)
    for period in periods:
        assert (
            period.score >= SEVERITY_THRESHOLDS[period.severity]
            and period.observed > period.normal
        )
    for earlier, later in zip(periods, periods[1:]):
        assert (
            earlier.line_name != later.line_name or earlier.ended_at < later.started_at
        )
