"""Command for starting the streaming jobs."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from railwait.commands.inputs import read_inputs
from railwait.functions.file_names import RAW_PREFIX
from railwait.jobs.history import extend_history
from railwait.schemas import PREDICTIONS
from railwait.sources.bronze import stream_bronze
from railwait.sources.parquet import stream_parquet
from railwait.sources.stations import read_stations
from railwait.sources.topic import open_topic
from railwait.streaming import delivery, lines, summaries, trains, views
from railwait.streaming.gold import refresh_gold
from railwait.streaming.runner import CYCLE_TRIGGER_INTERVAL, LIVE_TRIGGER_INTERVAL

# Job name -> (start function, required inputs, default trigger interval).
STREAMS = {
    "gold": (refresh_gold, ["bronze"], CYCLE_TRIGGER_INTERVAL),
    "history": (extend_history, ["bronze"], CYCLE_TRIGGER_INTERVAL),
    "latest": (summaries.latest_predictions, ["predictions"], CYCLE_TRIGGER_INTERVAL),
    "daily": (summaries.daily_stats, ["predictions"], CYCLE_TRIGGER_INTERVAL),
    "views": (views.live_views, ["predictions", "stations"], LIVE_TRIGGER_INTERVAL),
    "map": (views.live_map, ["predictions", "stations"], LIVE_TRIGGER_INTERVAL),
    "bands": (views.map_bands, ["topic", "stations"], LIVE_TRIGGER_INTERVAL),
    "board": (trains.next_train_board, ["predictions"], LIVE_TRIGGER_INTERVAL),
    "alerts": (trains.due_alerts, ["predictions"], LIVE_TRIGGER_INTERVAL),
    "windows": (lines.windowed_waits, ["predictions"], CYCLE_TRIGGER_INTERVAL),
    "sessions": (lines.feed_sessions, ["predictions"], CYCLE_TRIGGER_INTERVAL),
    "unique": (delivery.deduplicate, ["topic"], LIVE_TRIGGER_INTERVAL),
    "landings": (delivery.landing_check, ["topic", "bronze"], CYCLE_TRIGGER_INTERVAL),
}


def stream(
    spark: SparkSession,
    job: str,
    output: str,
    progress: str,
    *,
    topic: str | None = None,
    bronze: str | None = None,
    predictions: str | None = None,
    stations: str | None = None,
    layout: str | None = None,
    prefix: str = RAW_PREFIX,
    batch_limit: int | None = None,
    every: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Start a streaming job that updates its output table from its required inputs."""
    start_query, required_inputs, default_interval = STREAMS[job]
    batch_options = {"files_per_batch": batch_limit}
    inputs = {
        "topic": (topic, lambda *args: open_topic(*args).stream(batch_limit)),
        "bronze": (
            bronze,
            partial(stream_bronze, layout=layout, prefix=prefix, **batch_options),
        ),
        "predictions": (
            predictions,
            partial(stream_parquet, schema=PREDICTIONS, **batch_options),
        ),
        "stations": (stations, read_stations),
    }
    trigger_interval = None if once else every or default_interval
    return start_query(
        *read_inputs(spark, job, required_inputs, inputs),
        output,
        progress,
        trigger_interval,
    )
