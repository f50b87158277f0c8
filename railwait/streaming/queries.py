"""Run each streaming job over all available data in a data directory's tables.

Each job writes to a new directory in the cluster's shared scratch space, and the result is read
back from there.
"""

from pyspark.sql import DataFrame, SparkSession

from railwait.sources.gold import read_gold
from railwait.sources.parquet import read_parquet_or_empty
from railwait.sources.scratch import create_scratch_folder
from railwait.sources.tables import read_table, stream_table
from railwait.streaming import delivery, gold, lines, trains, views


def _create_output_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = create_scratch_folder(spark, "stream")
    return f"{scratch_dir}/output", f"{scratch_dir}/progress"


def stream_refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table by appending the rows of each raw file as it lands."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    gold.refresh_gold(
        stream_table(spark, data_dir, "bronze_files"), output, checkpoint, every=None
    )
    return read_gold(spark, output)


def stream_live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live scoreboard for the network and its stations."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    predictions = stream_table(spark, data_dir, "predictions")
    stations = read_table(spark, data_dir, "stations")
    views.live_views(predictions, stations, output, checkpoint, every=None)
    return read_parquet_or_empty(spark, f"{output}/scoreboard", views.SCOREBOARD_SCHEMA)


def stream_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one live map marker per prediction whose station has coordinates."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    predictions = stream_table(spark, data_dir, "predictions")
    stations = read_table(spark, data_dir, "stations")
    views.live_map(predictions, stations, output, checkpoint, every=None)
    return views.marker_table(spark, output).read()


def stream_map_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts per geolocated station and proximity band, directly from the topic."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    messages = stream_table(spark, data_dir, "topic_messages")
    views.map_bands(
        messages, read_table(spark, data_dir, "stations"), output, checkpoint
    )
    return read_parquet_or_empty(spark, output, views.MAP_BANDS_SCHEMA)


def stream_windowed_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait statistics per line over a sliding ten-minute window."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    lines.windowed_waits(
        stream_table(spark, data_dir, "predictions"), output, checkpoint
    )
    return lines.read_windows(spark, output)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's sessions of continuous reporting."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    lines.feed_sessions(
        stream_table(spark, data_dir, "predictions"), output, checkpoint
    )
    return lines.read_sessions(spark, output)


def stream_next_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest next-train prediction for each line and station."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    trains.next_train_board(
        stream_table(spark, data_dir, "predictions"), output, checkpoint
    )
    return trains.read_board(spark, output)


def stream_due_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per train and station, raised once the train is under two minutes away."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    trains.due_alerts(stream_table(spark, data_dir, "predictions"), output, checkpoint)
    return trains.alert_table(spark, output).read()


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamped predictions, deduplicated across redeliveries and producer retries."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    delivery.deduplicate(
        stream_table(spark, data_dir, "topic_messages"), output, checkpoint
    )
    return delivery.unique_messages_table(spark, output).read()


def stream_landing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each message was stored within ten minutes."""
    output, checkpoint = _create_output_and_checkpoint_paths(spark)
    messages = stream_table(spark, data_dir, "topic_messages")
    files = stream_table(spark, data_dir, "bronze_files")
    delivery.landing_check(messages, files, output, checkpoint)
    return delivery.read_landings(spark, output)
