"""The current state of the network, based only on each line's latest poll."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from railwait.operators.lookup import join_lookup
from railwait.operators.ordering import top_rows_per_key
from railwait.operators.projection import filter_not_null
from railwait.schemas import APPROACH_KEYS
from railwait.sources.scratch import materialize


def get_latest_polls(predictions: DataFrame) -> DataFrame:
    """Return the rows from each line's latest poll, with the poll timestamp in ``as_of``."""
    valid_rows = filter_not_null(predictions, "line_name").withColumnRenamed(
        "ingested_at", "as_of"
    )
    latest_times = materialize(
        valid_rows.groupBy("line_name").agg(F.max("as_of").alias("as_of"))
    )
    # The lower bound lets the second scan prune files that contain only older data.
    cutoff_micros = latest_times.agg(F.min(unix_micros("as_of"))).first()[0] or 0
    recent_rows = valid_rows.where(col("as_of") >= timestamp_micros(lit(cutoff_micros)))
    return join_lookup(recent_rows, latest_times, ["line_name", "as_of"])


def arrival_board(predictions: DataFrame, max_trains: int = 3) -> DataFrame:
    """Return the next trains per line and station, deduplicated across platforms."""
    latest = filter_not_null(get_latest_polls(predictions), *APPROACH_KEYS, "seconds")
    deduplicated = latest.groupBy(*APPROACH_KEYS, "as_of").agg(
        F.min("seconds").alias("seconds")
    )
    board = top_rows_per_key(
        deduplicated, ["line_name", "station"], ["seconds", "arrival_id"], max_trains
    )
    return board.select(
        "line_name", "station", "position", "arrival_id", "seconds", "as_of"
    )
