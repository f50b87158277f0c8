"""Infer each line's route per direction, for mapping routes and train positions.

A route may fork, merge or form a loop. Its *tracks* are the most frequent incoming and outgoing
segments of each stop, and its *branches* are sequences of tracks with no forks.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railwait.operators import graph_tasks
from railwait.operators.lookup import join_lookup
from railwait.operators.ordering import top_rows_per_key
from railwait.operators.projection import filter_not_null
from railwait.plans.board import get_latest_polls
from railwait.plans.maps import filter_with_coordinates
from railwait.plans.network import segments
from railwait.sources.scratch import materialize

ROUTE_KEYS = ["line_name", "direction"]

# Trains stop at both ends of a track, so a valid stop is observed about as often as a neighbour,
# and a valid track about as often as one of its endpoints. Noise falls well below this ratio.
MIN_VALID_SHARE = 0.2
MIN_STOP_OBSERVATIONS = 3

_STOP_KEYS = [*ROUTE_KEYS, "station"]
_SEGMENT_ENDS = ("from", "to")
_LAYOUT_SCHEMA = (
    "line_name string, direction string, node string, branch string, number int, offset bigint, "
    "parent string, length bigint, next string"
)


def _classify_stop_names(segment_stats: DataFrame, stations: DataFrame) -> DataFrame:
    """Count ``sightings`` per route and station name; ``is_stop`` is false for likely typos."""
    endpoints = (
        struct(
            col(f"{end}_station").alias("station"),
            col(f"{other_end}_station").alias("neighbour"),
            lit(end).alias("side"),
        )
        for end, other_end in (_SEGMENT_ENDS, _SEGMENT_ENDS[::-1])
    )
    endpoint_counts = (
        segment_stats.select("*", inline(array(*endpoints)))
        .groupBy(*_STOP_KEYS, "side")
        .agg(
            F.sum("observations").alias("sightings"),
            F.max(struct("observations", "neighbour"))["neighbour"].alias("neighbour"),
        )
    )
    max_count = F.max("sightings").over(Window.partitionBy(*_STOP_KEYS))
    name_counts = materialize(endpoint_counts.withColumn("sightings", max_count))
    neighbour_counts = (
        name_counts.select(*_STOP_KEYS, "sightings")
        .distinct()
        .toDF(*ROUTE_KEYS, "neighbour", "beside")
    )
    with_neighbours = join_lookup(
        name_counts, neighbour_counts, [*ROUTE_KEYS, "neighbour"]
    )
    min_observations = greatest(
        MIN_VALID_SHARE * F.min("beside"), lit(MIN_STOP_OBSERVATIONS)
    )
    is_common = (col("sightings") >= min_observations) & (col("station") != "")
    return (
        with_neighbours.groupBy(*_STOP_KEYS, "sightings")
        .agg(is_common.alias("is_common"))
        .join(
            stations.select("station", lit(True).alias("is_listed")), "station", "left"
        )
        .select(
            *_STOP_KEYS,
            "sightings",
            coalesce("is_listed", "is_common").alias("is_stop"),
        )
    )


def stray_names(predictions: DataFrame, stations: DataFrame) -> DataFrame:
    """Return unknown station names excluded from routes as much rarer than their neighbours."""
    classified_names = _classify_stop_names(
        segments(predictions, None, ROUTE_KEYS), stations
    )
    return classified_names.where("NOT is_stop").drop("is_stop")


def infer_tracks(predictions: DataFrame, stations: DataFrame) -> DataFrame:
    """Select at most two tracks per stop: its most frequent incoming and outgoing segments."""
    segment_stats = materialize(segments(predictions, None, ROUTE_KEYS))
    stops = materialize(
        _classify_stop_names(segment_stats, stations).where("is_stop").drop("is_stop")
    )
    for end in _SEGMENT_ENDS:
        endpoint_stops = stops.toDF(*ROUTE_KEYS, f"{end}_station", f"{end}_sightings")
        segment_stats = join_lookup(
            segment_stats, endpoint_stops, [*ROUTE_KEYS, f"{end}_station"]
        )
    min_observations = MIN_VALID_SHARE * least("from_sightings", "to_sightings")
    order = [desc("observations"), "median_seconds", "from_station", "to_station"]
    ranks = (
        row_number().over(
            Window.partitionBy(*ROUTE_KEYS, f"{end}_station").orderBy(*order)
        )
        for end in _SEGMENT_ENDS
    )
    ranked = segment_stats.where(col("observations") >= min_observations).withColumn(
        "rank", least(*ranks)
    )
    columns = [
        *ROUTE_KEYS,
        "from_station",
        "to_station",
        "median_seconds",
        "observations",
    ]
    return materialize(ranked.where("rank = 1").select(columns))


def stop_order(predictions: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the stop sequence per line, direction and branch, with run times and coordinates.

    A branch is named after its first stop, whose ``previous_station`` is the fork point. The last
    stop's ``next_station`` is where the branch merges or closes a loop.
    """
    return _build_route_layouts(infer_tracks(predictions, stations), stations)


def _build_route_layouts(route_tracks: DataFrame, stations: DataFrame) -> DataFrame:
    """Build each route's layout in a single task; its track count does not grow with history."""
    edges = route_tracks.toDF(*ROUTE_KEYS, "source", "target", "length", "weight")
    schema = StructType.fromDDL(_LAYOUT_SCHEMA)
    build_layout = partial(graph_tasks.lay_out, to_arrow_schema(schema))
    layout = edges.groupBy(*ROUTE_KEYS).applyInArrow(
        lambda key, table: build_layout(key, table), schema
    )
    stops = layout.select(
        *ROUTE_KEYS,
        "branch",
        col("number").alias("stop_number"),
        col("node").alias("station"),
        col("parent").alias("previous_station"),
        col("next").alias("next_station"),
        col("length").alias("run_seconds"),
        col("offset").alias("seconds_from_start"),
    )
    return _with_coordinates(stops, stations)


def _with_coordinates(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Add station coordinates, interpolating missing values by run time within each branch."""
    elapsed = col("seconds_from_start")
    known_point = when(isnotnull("lat"), struct("lat", "lon", elapsed.alias("time")))
    prev_point, next_point = (
        last(known_point, ignorenulls=True).over(
            Window.partitionBy(*ROUTE_KEYS, "branch").orderBy(order)
        )
        for order in (asc("stop_number"), desc("stop_number"))
    )
    progress = try_divide(
        elapsed - prev_point["time"], next_point["time"] - prev_point["time"]
    )
    return stops.join(filter_with_coordinates(stations), "station", "left").select(
        *stops.columns,
        coalesce(
            "lat", _interpolate(prev_point["lat"], next_point["lat"], progress)
        ).alias("lat"),
        coalesce(
            "lon", _interpolate(prev_point["lon"], next_point["lon"], progress)
        ).alias("lon"),
        (isnull("lat") & progress.isNotNull()).alias("is_interpolated"),
    )


def train_positions(predictions: DataFrame, stations: DataFrame) -> DataFrame:
    """Interpolate each train's position between its previous and next stop in the latest polls.

    Where tracks merge, use the track whose origin has the train's most recent prediction.
    ``progress`` is the elapsed fraction of the median run time. If the previous stop is unknown,
    ``progress`` is null and the train is placed at its next stop.
    """
    route_tracks = infer_tracks(predictions, stations)
    stop_coords = materialize(
        _build_route_layouts(route_tracks, stations).select(*_STOP_KEYS, "lat", "lon")
    )
    origin_keys = [*ROUTE_KEYS, "previous_station"]
    origin_coords = stop_coords.select(*_STOP_KEYS, struct("lat", "lon")).toDF(
        *origin_keys, "behind"
    )
    legs = route_tracks.toDF(*origin_keys, "station", "run_seconds", "observations")
    legs = materialize(
        stop_coords.join(legs.join(origin_coords, origin_keys), _STOP_KEYS, "left")
    )

    vehicle_keys = [*ROUTE_KEYS, "vehicle_id"]
    upcoming = filter_not_null(get_latest_polls(predictions), "vehicle_id").where(
        col("seconds") >= 0
    )
    upcoming = upcoming.groupBy(*vehicle_keys, "station", "as_of").agg(
        F.min("seconds").alias("seconds")
    )
    candidates = materialize(join_lookup(upcoming, legs, _STOP_KEYS))
    trains = top_rows_per_key(
        _with_last_announcement(candidates, predictions),
        keys=vehicle_keys,
        order=[
            "seconds",
            "station",
            desc("announced_at"),
            desc("observations"),
            origin_keys[-1],
        ],
        count=1,
    )
    remaining_fraction = try_divide("seconds", "run_seconds")
    progress = when(remaining_fraction > 1, 0.0).otherwise(1 - remaining_fraction)

    def interpolate_coordinate(axis: str) -> Column:
        start, end = col("behind")[axis], col(axis)
        return coalesce(_interpolate(start, end, progress), end, start).alias(axis)

    return trains.select(
        *vehicle_keys,
        "as_of",
        "previous_station",
        col("station").alias("next_station"),
        "seconds",
        progress.alias("progress"),
        interpolate_coordinate("lat"),
        interpolate_coordinate("lon"),
    )


def _with_last_announcement(candidates: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add the time of each train's latest prediction at ``previous_station``, of any age.

    The history is filtered by a join before aggregation, so tasks do not buffer inactive trains.
    """
    join_keys = [*ROUTE_KEYS, "vehicle_id", "previous_station"]
    history = predictions.select(*ROUTE_KEYS, "vehicle_id", "station", "ingested_at")
    history = history.withColumnRenamed("station", "previous_station")
    matched_history = join_lookup(
        history, candidates.select(join_keys).distinct(), join_keys
    )
    last_announcements = matched_history.groupBy(join_keys).agg(
        F.max("ingested_at").alias("announced_at")
    )
    return candidates.join(last_announcements, join_keys, "left")


def _interpolate(start: Column, end: Column, progress: Column) -> Column:
    return start + (end - start) * progress
