import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest

from railwait import schemas
from railwait.plans import queries
from railwait.plans.routes import stop_order, stray_names, infer_tracks, train_positions
from railwait.sources.tables import read_table
from tests.railway import RUN_SECONDS, line_predictions
from tests.support import (
    assert_rows,
    physical_plan,
    make_prediction,
    collect_sorted_rows,
    sample_dir,
    table,
)

# More stops than a single poll covers for one train, in non-alphabetical order.
STOPS = [f"Stop {number}" for number in random.Random(1).sample(range(100), 20)]


@pytest.fixture
def stations():
    return table(
        [(stop, 0.0, float(index)) for index, stop in enumerate(STOPS)],
        schemas.STATIONS,
    )


def test_stop_order_tolerates_missing_predictions_and_outliers(stations):
    rng = random.Random(2)
    routes = {"outbound": STOPS, "inbound": STOPS[::-1]}
    rows = [
        row | ({"seconds": rng.randrange(9000)} if rng.random() < 0.02 else {})
        for direction, stops in routes.items()
        for row in line_predictions("Red", stops, range(0, 1800, 120), direction)
        if rng.random() > 0.15
    ]
    result_df = stop_order(table(rows, schemas.PREDICTIONS), stations)
    assert_rows(
        result_df.select("direction", "stop_number", "station", "seconds_from_start"),
        [
            (direction, index + 1, stop, index * RUN_SECONDS)
            for direction, stops in routes.items()
            for index, stop in enumerate(stops)
        ],
    )


def test_stop_order_breaks_cycle_once_and_separates_disconnected_branch(stations):
    cycle, branch = STOPS[:16], STOPS[16:]
    rows = line_predictions("Red", cycle * 2, range(0, 600, 120))
    rows += line_predictions("Red", branch, range(90_000, 90_600, 120))
    result_df = stop_order(table(rows, schemas.PREDICTIONS), stations)

    stops = sorted(
        collect_sorted_rows(result_df.select("branch", "stop_number", "station"))
    )
    assert [
        stop for branch_start, _, stop in stops if branch_start == branch[0]
    ] == branch
    cycle_order = [stop for branch_start, _, stop in stops if branch_start != branch[0]]
    start_index = cycle.index(cycle_order[0])
    assert cycle_order == cycle[start_index:] + cycle[:start_index]


def test_stop_order_interpolates_unlisted_stops_and_excludes_misspellings(stations):
    unlisted = [STOPS[0], STOPS[5], STOPS[6]]
    rows = line_predictions("Red", STOPS, range(0, 600, 120))
    rows += [row | {"station": row["station"].lower()} for row in rows[::25]]
    listed_df = stations.where(~stations["station"].isin(unlisted))
    result_df = stop_order(table(rows, schemas.PREDICTIONS), listed_df)

    positions = [
        (stop, float(index), stop in unlisted) for index, stop in enumerate(STOPS)
    ]
    expected = [(STOPS[0], None, False), *positions[1:]]
    assert_rows(result_df.select("station", "lon", "is_interpolated"), expected)
    misspelled_df = stray_names(table(rows, schemas.PREDICTIONS), listed_df).select(
        "station"
    )
    assert_rows(misspelled_df, zip({row["station"] for row in rows} - set(STOPS)))


def test_long_line_retains_unlisted_stops(stations):
    stops = [f"Halt {number}" for number in range(150)]
    predictions_df = table(
        line_predictions("Red", stops, range(0, 600, 120)), schemas.PREDICTIONS
    )
    assert_rows(
        stop_order(predictions_df, stations).select("stop_number", "station"),
        enumerate(stops, 1),
    )


def make_route_predictions(*routes: list[str]) -> list[dict]:
    """Build predictions for a multi-route line, prefixing each vehicle ID with its route index."""
    return [
        row | {"vehicle_id": f"{index} {row['vehicle_id']}"}
        for index, stops in enumerate(routes)
        for row in line_predictions(
            "Red", stops, range(0, 960, 120), headway=300 + 150 * index
        )
    ]


def test_fork_starts_new_branch(stations):
    trunk = STOPS[:2]
    main = STOPS[2:4]
    side = STOPS[4:6]
    result_df = stop_order(
        table(make_route_predictions(trunk + main, trunk + side), schemas.PREDICTIONS),
        stations,
    )
    assert_rows(
        result_df.select(
            "branch", "stop_number", "previous_station", "station", "next_station"
        ),
        [
            (trunk[0], 1, None, *trunk),
            (trunk[0], 2, *trunk, main[0]),
            (trunk[0], 3, trunk[1], *main),
            (trunk[0], 4, *main, None),
            (side[0], 1, trunk[1], *side),
            (side[0], 2, *side, None),
        ],
    )


ROUTE_TOPOLOGIES = {
    "fork": [STOPS[:6], STOPS[:3] + STOPS[6:9]],
    "merge": [STOPS[:6], STOPS[6:9] + STOPS[3:6]],
    "fork and merge": [STOPS[:7], STOPS[:2] + STOPS[7:10] + STOPS[5:7]],
    "ring with a tail": [STOPS[16:] + STOPS[:16] * 2],
}


@pytest.mark.parametrize("routes", ROUTE_TOPOLOGIES.values(), ids=ROUTE_TOPOLOGIES)
def test_stop_order_and_train_positions_match_route_topology(stations, routes):
    predictions_df = table(make_route_predictions(*routes), schemas.PREDICTIONS)
    stops = stop_order(predictions_df, stations).collect()
    edges = {
        (stop.previous_station, stop.station) for stop in stops if stop.previous_station
    }
    edges |= {(stop.station, stop.next_station) for stop in stops if stop.next_station}
    assert edges == {edge for route in routes for edge in pairwise(route)}
    assert {stop.run_seconds for stop in stops} <= {RUN_SECONDS, None}

    moving_trains = (
        train_positions(predictions_df, stations)
        .where("previous_station IS NOT NULL")
        .collect()
    )
    assert len(moving_trains) > 2
    for train in moving_trains:
        train_route = routes[int(train.vehicle_id[0])]
        assert (train.previous_station, train.next_station) in pairwise(train_route)


def test_inbound_stop_order_is_reverse_of_outbound(spark, sample_data):
    routes = defaultdict(list)
    for stop in sorted(queries.line_stop_order(spark, sample_data).collect()):
        routes[stop.line_name, stop.direction].append(stop.station)
    assert routes
    for line, _ in list(routes):
        assert routes[line, "inbound"] == routes[line, "outbound"][::-1]


def test_branching_lines_have_same_tracks_in_both_directions(
    spark, regional_predictions
):
    stations_df = read_table(spark, sample_dir("sf0.1"), "stations")
    tracks = defaultdict(set)
    for line, direction, *endpoints, _, _ in infer_tracks(
        regional_predictions, stations_df
    ).collect():
        tracks[direction].add(
            (line, *(endpoints if direction == "inbound" else endpoints[::-1]))
        )
    assert len(tracks["inbound"]) > 100 and tracks["inbound"] == tracks["outbound"]


def test_train_positions_are_interpolated_between_stops(stations):
    def make_latest_row(vehicle_id, stop_index, seconds):
        vehicle_fields = {"vehicle_id": vehicle_id, "direction": "outbound"}
        return make_prediction(
            vehicle_id, "Red", STOPS[stop_index], seconds, polled=5000, **vehicle_fields
        )

    rows = line_predictions("Red", STOPS, range(0, 600, 120))
    rows += [
        make_latest_row("moving", 3, 30),
        make_latest_row("moving", 4, 180),
        make_latest_row("moving", 2, -120),
    ]
    rows += [make_latest_row("held", 7, 400), make_latest_row("starting", 0, 60)]
    result_df = train_positions(table(rows, schemas.PREDICTIONS), stations)
    assert_rows(
        result_df.select(
            "vehicle_id", "previous_station", "next_station", "progress", "lon"
        ),
        [
            ("moving", STOPS[2], STOPS[3], 0.8, 2.8),
            ("held", STOPS[6], STOPS[7], 0.0, 6.0),
            ("starting", None, STOPS[0], None, 0.0),
        ],
    )


def test_train_positions_shuffle_size_does_not_grow_with_history(stations):
    def get_positions_and_shuffle_size(past_polls):
        rows = line_predictions("Red", STOPS, [*past_polls, *range(0, 600, 120)])
        result_df = train_positions(table(rows, schemas.PREDICTIONS), stations)
        positions = collect_sorted_rows(result_df)
        exchange_row_counts = re.findall(
            r"rowCount=([\d.E+]+)", physical_plan(result_df)
        )
        return positions, max(map(float, exchange_row_counts))

    positions, max_exchange_rows = get_positions_and_shuffle_size([])
    positions_with_history, max_exchange_rows_with_history = (
        get_positions_and_shuffle_size(range(-360_000, 0, 6_000))
    )
    assert positions and positions_with_history == positions
    assert max_exchange_rows_with_history <= max_exchange_rows


@pytest.mark.parametrize(
    "query, item",
    [(queries.line_stop_order, "station"), (queries.train_positions, "vehicle_id")],
)
def test_stations_and_vehicles_are_unique_per_route(spark, any_data, query, item):
    keys = collect_sorted_rows(
        query(spark, any_data).select("line_name", "direction", item)
    )
    assert len(keys) == len(set(keys))
