"""Query entry points that run each analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from railwait.plans import (
    arrivals,
    board,
    distributions,
    estimates,
    history,
    maps,
    network,
    routes,
    service,
    waits,
)
from railwait.sources.gold import to_gold
from railwait.sources.tables import read_table


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_gold(_read_predictions(spark, data_dir))


def _read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def wait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as numeric values and formatted strings."""
    return waits.summary(_read_gold(spark, data_dir))


def wait_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait-time distribution in 30 equal-width bins."""
    return waits.histogram(_read_gold(spark, data_dir))


def minute_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait-time distribution in one-minute bins."""
    return waits.fixed_width_histogram(_read_gold(spark, data_dir))


def station_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction count and mean wait per station."""
    return waits.station_waits(_read_gold(spark, data_dir))


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the most predictions."""
    return waits.busiest_stations(_read_gold(spark, data_dir))


def next_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten shortest waits with their station and line."""
    return waits.next_arrivals(_read_gold(spark, data_dir)).drop("seconds")


def shortest_avg_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the lowest mean wait."""
    return waits.shortest_mean_waits(_read_gold(spark, data_dir)).drop("avg_seconds")


def enriched_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each gold row with its wait in minutes and station coordinates."""
    return maps.enriched_arrivals(
        _read_gold(spark, data_dir), _read_stations(spark, data_dir)
    )


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, size, proximity band and label of each geolocated prediction."""
    return maps.map_points(_read_gold(spark, data_dir), _read_stations(spark, data_dir))


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per geolocated station for use as heatmap weights."""
    return maps.station_activity(
        _read_gold(spark, data_dir), _read_stations(spark, data_dir)
    )


def activity_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geolocated predictions per grid cell at three zoom levels."""
    return maps.heat_grid(_read_gold(spark, data_dir), _read_stations(spark, data_dir))


def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of 50 markers per station and colour."""
    return maps.sampled_points(
        _read_gold(spark, data_dir), _read_stations(spark, data_dir)
    )


def station_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active stations by walking distance."""
    return maps.hotspots(_read_gold(spark, data_dir), _read_stations(spark, data_dir))


def line_wait_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's wait distribution in one-minute bins, with cumulative shares."""
    return distributions.line_wait_distribution(_read_gold(spark, data_dir))


def station_wait_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction count, mean wait and exact wait percentiles per station."""
    return distributions.station_wait_stats(_read_gold(spark, data_dir))


def wait_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up waits and proximity band counts at network, line and line-station level."""
    return distributions.wait_rollup(_read_gold(spark, data_dir))


def hourly_wait_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait for the next train by line, hour and day type."""
    return distributions.hourly_wait_profile(_read_predictions(spark, data_dir))


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs as of the end of each two-minute cycle."""
    return history.kpi_history(_read_predictions(spark, data_dir))


def daily_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten busiest stations with their previous rank."""
    return history.daily_busiest_stations(_read_predictions(spark, data_dir))


def wait_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each poll's mean wait against the line's trailing one-hour baseline."""
    return history.wait_anomalies(_read_predictions(spark, data_dir))


def poll_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predictions added, retained and removed between consecutive polls."""
    return history.poll_changes(_read_predictions(spark, data_dir))


def current_arrival_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next three trains per station and line from the latest poll."""
    return board.arrival_board(_read_predictions(spark, data_dir))


def train_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each train's position between stations as of the latest poll."""
    return routes.train_positions(
        _read_predictions(spark, data_dir), _read_stations(spark, data_dir)
    )


def inferred_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one estimated arrival per train and station."""
    return arrivals.inferred_arrivals(_read_predictions(spark, data_dir))


def station_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways between consecutive trains per line, station and direction."""
    return arrivals.headways(_read_predictions(spark, data_dir))


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error by line and forecast horizon."""
    return arrivals.error_by_horizon(_read_predictions(spark, data_dir))


def stalled_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a train's predicted wait stopped decreasing."""
    return arrivals.stalls(_read_predictions(spark, data_dir))


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait times for transfers between lines at each interchange."""
    return arrivals.transfer_waits(_read_predictions(spark, data_dir))


def excess_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the excess passenger wait caused by uneven headways, per line and day."""
    return service.excess_waits(_read_predictions(spark, data_dir))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips with their first station, last station and stop count."""
    return service.trips(_read_predictions(spark, data_dir))


def vanished_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trains that dropped out of the feed before their predicted arrival."""
    return service.vanished_trains(_read_predictions(spark, data_dir))


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's station-to-station segments with their median run times."""
    return network.segments(
        _read_predictions(spark, data_dir), _read_stations(spark, data_dir)
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into connected components, allowing transfers between lines."""
    return network.components(
        _read_predictions(spark, data_dir), _read_stations(spark, data_dir)
    )


def travel_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest station to each reachable station."""
    return network.travel_times_from_hub(
        _read_predictions(spark, data_dir), _read_stations(spark, data_dir)
    )


def line_stop_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stops in travel order per line, direction and branch, for drawing routes."""
    return routes.stop_order(
        _read_predictions(spark, data_dir), _read_stations(spark, data_dir)
    )


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail wait quantiles per line and for the whole network."""
    return estimates.wait_quantiles(_read_gold(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct arrival id and station counts per day and trailing week."""
    return estimates.distinct_counts(_read_predictions(spark, data_dir))


def approx_busy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations that account for approximately 1% or more of all predictions."""
    return estimates.busy_stations(_read_gold(spark, data_dir))
