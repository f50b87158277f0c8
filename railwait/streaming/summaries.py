"""Streaming updates for the tables in :mod:`railwait.jobs.incremental`."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railwait.jobs import incremental
from railwait.streaming.runner import run_batches


def latest_predictions(
    predictions: DataFrame, output: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest prediction for each train's approach to a station."""
    table = incremental.get_latest_table(predictions.sparkSession, output)
    return run_batches(
        incremental.latest_changes(predictions), table.apply, progress, every
    )


def daily_stats(
    predictions: DataFrame, output: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate each prediction exactly once into the daily totals for its poll date."""
    table = incremental.get_daily_table(predictions.sparkSession, output)
    return run_batches(
        incremental.daily_changes(predictions), table.apply, progress, every
    )
