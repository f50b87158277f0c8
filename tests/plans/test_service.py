"""Test service metrics against hand-calculated results for small timetables."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from railwait import schemas
from railwait.plans import service
from railwait.sources.tables import read_table
from tests.support import assert_rows, at, make_prediction, table


def make_poll_rows(*poll_times: int) -> list[dict]:
    """Build placeholder rows that record only when the line was polled."""
    return [
        make_prediction(None, station=None, seconds=None, polled=time)
        for time in poll_times
    ]


def make_arrival(
    time: int, station: str = "Quay", vehicle: str = "1", way: str = "inbound"
) -> dict:
    vehicle_fields = {"vehicle_id": vehicle, "direction": way}
    return make_prediction(
        f"{vehicle} {time}", "Red", station, 30, time - 30, **vehicle_fields
    )


@pytest.mark.parametrize(
    "pause, expected",
    [
        (range(0), (2, (300**2 + 2700**2) / 6000, 750.0, 480.0)),
        (range(1000, 1400), (1, 150.0, 150.0, 0.0)),
    ],
    ids=["steady polling", "paused polling"],
)
def test_excess_waits_include_45_minute_headway_unless_polling_paused(pause, expected):
    rows = make_poll_rows(*(time for time in range(0, 3200, 120) if time not in pause))
    rows += [make_arrival(100), make_arrival(400), make_arrival(3100)]
    result_df = service.excess_waits(table(rows, schemas.PREDICTIONS))
    assert_rows(result_df, [(date(2024, 2, 5), "Red", *expected)])


def test_trips_split_on_long_gap_or_direction_change():
    rows = [
        make_arrival(3000, "Quay"),
        make_arrival(3600, "Mill"),
        make_arrival(3700, "Heath"),
    ]
    rows += [make_arrival(4301, "Pier"), make_arrival(3800, "Mill", way="outbound")]
    rows.append(make_arrival(3100, vehicle="2"))
    assert_rows(
        service.trips(table(rows, schemas.PREDICTIONS)).drop("line_name"),
        [
            ("1", "inbound", at(3000), at(3700), "Quay", "Heath", 3),
            ("1", "inbound", at(4301), at(4301), "Pier", "Pier", 1),
            ("1", "outbound", at(3800), at(3800), "Mill", "Mill", 1),
            ("2", "inbound", at(3100), at(3100), "Quay", "Quay", 1),
        ],
    )


def test_vanished_trains_excludes_trains_with_any_later_record():
    # Field overrides for each train in the second poll. The corruption is synthetic.
    second_poll = {
        "still there": {},
        "no wait": {"seconds": None},
        "no station": {"station": None},
        "misspelt": {"station": "Qauy"},
        "no id": {"arrival_id": None},
        "no line": {"line_name": None},
    }
    rows = [
        make_prediction(name, seconds=600, vehicle_id=name)
        for name in [*second_poll, "cancelled"]
    ]
    rows += [
        make_prediction(name, seconds=480, polled=120, vehicle_id=name) | overrides
        for name, overrides in second_poll.items()
    ]
    rows += [make_prediction("also cancelled", station="Unlisted Halt", seconds=121)]
    rows += [
        make_prediction("arrived", seconds=119),
        make_prediction("due at the poll", seconds=120),
    ]
    rows += [make_prediction("cancelled", "Blue", polled=120), *make_poll_rows(421)]
    assert_rows(
        service.vanished_trains(table(rows, schemas.PREDICTIONS)),
        [
            ("Red", "Quay", "cancelled", at(0), 600, at(120)),
            ("Red", "Unlisted Halt", "also cancelled", at(0), 121, at(120)),
        ],
    )


def test_vanished_trains_are_absent_from_missed_poll(spark, sample_data):
    predictions_df = read_table(spark, sample_data, "predictions")
    polls_df = predictions_df.withColumn("missed_at", col("ingested_at"))
    vanished_df = service.vanished_trains(predictions_df)
    assert vanished_df.join(
        polls_df, ["line_name", "arrival_id", "missed_at"]
    ).isEmpty()
