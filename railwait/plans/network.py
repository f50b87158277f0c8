"""Infer the rail network topology from arrival predictions.

Within a poll, sorting a vehicle's predictions by wait time gives its upcoming station sequence.
Each pair of consecutive stations is one observation of a *segment*.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, lead, lit, try_subtract

from railwait.operators.graph import connected_components, shortest_paths
from railwait.operators.lookup import join_lookup
from railwait.operators.partitioning import split_hot_keys
from railwait.operators.projection import filter_not_null
from railwait.operators.quantiles import exact_percentiles
from railwait.sources.scratch import materialize

# Segments with less than 1/N of their origin station's outgoing observations are treated as noise
# caused by a missing prediction or a reused vehicle id.
RARE_SEGMENT_RATIO = 10

# A task buffers each prediction twice (aggregation and sort), about 500 bytes per row in total.
PREDICTIONS_PER_TASK = 250_000

# Each duration row has two station names and is buffered three times to compute the median.
DURATIONS_PER_TASK = 100_000


def segments(
    predictions: DataFrame,
    stations: DataFrame | None,
    route: Sequence[str] = ("line_name",),
) -> DataFrame:
    """Return each route's observed segments between known stations, with median run times.

    If ``stations`` is None, station names are not filtered. ``share`` is the segment's fraction of
    the route's observations with the same origin station.
    """
    return _median_segment_durations(
        _count_segment_durations(predictions, stations, route), route
    )


def _count_segment_durations(
    predictions: DataFrame, stations: DataFrame | None, route: Sequence[str]
) -> DataFrame:
    """Count observations per segment and duration; ``rows`` counts predictions at the origin."""
    vehicle_poll_keys = ["ingested_at", "vehicle_id", *route]
    columns = [*vehicle_poll_keys, "station", "seconds"]
    valid_predictions = filter_not_null(predictions, *columns).select(*columns)
    if stations is not None:
        valid_predictions = join_lookup(
            valid_predictions, stations.select("station"), ["station"]
        )

    def pair_consecutive_stops(df: DataFrame) -> DataFrame:
        stops = df.groupBy(*vehicle_poll_keys, "station").agg(
            F.min("seconds").alias("seconds"), count("*").alias("rows")
        )
        # Partitions of this window and the ``share`` window have at most one row per station.
        stop_window = Window.partitionBy(*vehicle_poll_keys).orderBy(
            "seconds", "station"
        )
        return stops.select(
            *route,
            col("station").alias("from_station"),
            lead("station").over(stop_window).alias("to_station"),
            try_subtract(lead("seconds").over(stop_window), "seconds").alias(
                "duration"
            ),
            "rows",
        )

    observations = split_hot_keys(
        valid_predictions,
        vehicle_poll_keys,
        ordinary=pair_consecutive_stops,
        hot=pair_consecutive_stops,
        rows_per_task=PREDICTIONS_PER_TASK,
    )
    durations = observations.groupBy(*route, "from_station", "to_station", "duration")
    return materialize(
        durations.agg(count("*").alias("count"), F.sum("rows").alias("rows"))
    )


def _median_segment_durations(durations: DataFrame, route: Sequence[str]) -> DataFrame:
    segment_keys = [*route, "from_station", "to_station"]
    valid_durations = filter_not_null(durations, "duration")

    def compute_medians(df: DataFrame) -> DataFrame:
        return exact_percentiles(
            df, segment_keys, "duration", {"median_seconds": 50}, weight="count"
        )

    medians = split_hot_keys(
        valid_durations,
        segment_keys,
        ordinary=compute_medians,
        hot=compute_medians,
        rows_per_task=DURATIONS_PER_TASK,
    )
    outgoing_total = F.sum("total").over(Window.partitionBy(*route, "from_station"))
    return medians.select(
        *segment_keys,
        col("total").alias("observations"),
        (col("total") / outgoing_total).alias("share"),
        "median_seconds",
    )


def components(predictions: DataFrame, stations: DataFrame) -> DataFrame:
    """Group known stations into connected components, allowing transfers between lines.

    Lines are also graph nodes, so each line needs one edge per station instead of one per pair.
    """
    line_stations = (
        filter_not_null(predictions, "line_name")
        .select("line_name", "station")
        .distinct()
    )
    line_stations = materialize(line_stations.join(stations, "station", "left_semi"))
    station_node = concat(lit("station:"), "station")
    edges = line_stations.select(
        concat(lit("line:"), "line_name").alias("source"), station_node.alias("target")
    )
    members = materialize(
        line_stations.groupBy("station")
        .agg(count("*").alias("lines"))
        .join(connected_components(edges), station_node == col("node"))
        .select("station", "lines", col("component").alias("group"))
    )
    component_stats = members.groupBy("group").agg(
        F.min("station").alias("component"), count("*").alias("component_stations")
    )
    return join_lookup(members, component_stats, ["group"]).drop("group")


def travel_times_from_hub(predictions: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute shortest travel times from the busiest station, with no transfer penalty."""
    durations = _count_segment_durations(predictions, stations, ["line_name"])
    segment_stats = _median_segment_durations(durations, ["line_name"])
    edges = segment_stats.where(col("share") >= 1 / RARE_SEGMENT_RATIO).select(
        "line_name",
        col("from_station").alias("source"),
        col("to_station").alias("target"),
        col("median_seconds").alias("cost"),
    )
    counts = durations.groupBy(col("from_station").alias("node")).agg(
        F.sum("rows").alias("rows")
    )
    hub = materialize(counts.orderBy(desc("rows"), "node").limit(1).select("node"))
    return shortest_paths(edges, hub, locality="line_name").select(
        col("node").alias("station"),
        hub.scalar().alias("hub"),
        col("cost").alias("travel_seconds"),
        "hops",
    )
