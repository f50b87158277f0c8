"""Datasets for the maps. Station lookups use the exact station name as the join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit

from railwait.functions.display import format_count_label, format_wait_label
from railwait.functions.waits import (
    band_color,
    band_legend,
    marker_size,
    minutes,
    total_seconds,
)
from railwait.operators.lookup import join_lookup
from railwait.operators.proximity import with_area
from railwait.operators.sampling import sample_per_key
from railwait.plans.waits import station_waits
from railwait.sources.scratch import materialize


def has_coordinates() -> Column:
    lat, lon = col("lat"), col("lon")
    return lat.isNotNull() & lon.isNotNull() & ~lat.isNaN() & ~lon.isNaN()


def filter_with_coordinates(stations: DataFrame) -> DataFrame:
    """Return the stations whose coordinates are neither NULL nor NaN."""
    return stations.where(has_coordinates())


def enriched_arrivals(gold: DataFrame, stations: DataFrame) -> DataFrame:
    """Enrich every gold row with its wait in minutes and station coordinates, where available."""
    with_minutes = gold.withColumn("minutes", minutes(col("seconds")))
    return join_lookup(with_minutes, stations, ["station"], "left")


def map_points(
    gold: DataFrame, stations: DataFrame, color: str | None = None
) -> DataFrame:
    """Build a map marker for each row with coordinates, optionally filtered by band ``color``."""
    seconds = col("seconds")
    markers = join_lookup(gold, filter_with_coordinates(stations), ["station"]).select(
        "station",
        "seconds",
        "lat",
        "lon",
        marker_size(seconds).alias("size"),
        band_color(seconds).alias("color"),
        band_legend(seconds).alias("band"),
        format_wait_label(col("station"), minutes(seconds)).alias("label"),
    )
    return markers if color is None else markers.where(col("color") == color)


def station_activity(gold: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute heatmap weights, aggregating to one row per station before the join."""
    label = format_count_label(col("station"), col("arrivals"))
    station_stats = station_waits(gold).join(
        filter_with_coordinates(stations), "station"
    )
    return station_stats.select(
        "station", "lat", "lon", "arrivals", label.alias("label")
    )


def heat_grid(
    gold: DataFrame, stations: DataFrame, zoom_levels: Sequence[int] = (16, 64, 256)
) -> DataFrame:
    """Aggregate predictions per grid cell at each zoom level, given in cells per degree."""
    valid_stations = stations.where(
        col("lat").between(-90, 90) & col("lon").between(-180, 180)
    )
    zoom = col("cells_per_degree")
    return (
        gold.groupBy("station")
        .agg(count("*").alias("rows"), total_seconds(col("seconds")).alias("total"))
        .join(valid_stations, "station")
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(
            zoom,
            floor(col("lat") * zoom).cast("int").alias("cell_y"),
            floor(col("lon") * zoom).cast("int").alias("cell_x"),
        )
        .agg(
            F.sum("rows").alias("arrivals"),
            count("*").alias("stations"),
            minutes(F.sum("total") / F.sum("rows")).alias("avg_minutes"),
        )
    )


def sampled_points(
    gold: DataFrame, stations: DataFrame, samples_per_band: int = 50, seed: int = 0
) -> DataFrame:
    """Return a sample for plotting, stratified by station and band colour.

    ``weight`` is the number of predictions that each sampled marker represents.
    """
    banded = gold.select(
        "station", band_color(col("seconds")).alias("color"), "arrival_id", "seconds"
    )
    sampled = sample_per_key(banded, ["station", "color"], samples_per_band, seed)
    return sampled.join(filter_with_coordinates(stations), "station").select(
        "station", "color", "lat", "lon", "weight", "arrival_id", "seconds"
    )


def hotspots(
    gold: DataFrame, stations: DataFrame, walk_meters: float = 1000
) -> DataFrame:
    """Cluster active stations into connected components, linking those within ``walk_meters``.

    Each cluster is named after the station whose name sorts first.
    """
    infinity = float("inf")
    valid_stations = stations.where(
        (F.abs("lat") < infinity) & (F.abs("lon") < infinity)
    )
    active_stations = (
        station_waits(gold).drop("avg_seconds").join(valid_stations, "station")
    )
    clustered = materialize(
        with_area(active_stations, walk_meters).select("station", "arrivals", "area")
    )
    cluster_stats = clustered.groupBy("area").agg(
        F.min("station").alias("hotspot"),
        count("*").alias("hotspot_stations"),
        F.sum("arrivals").alias("hotspot_arrivals"),
    )
    return join_lookup(clustered, cluster_stats, ["area"]).drop("area")
