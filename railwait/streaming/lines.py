"""Sliding-window wait statistics and feed sessionization per line."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lit,
    make_interval,
    session_window,
)
from pyspark.sql.streaming import StreamingQuery

from railwait import schemas
from railwait.functions.clock import (
    CYCLE_SECONDS,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    add_seconds,
    seconds_between,
    utc_date,
)
from railwait.functions.waits import minutes, total_seconds
from railwait.operators.projection import filter_not_null
from railwait.session import cached, run_concurrently
from railwait.sources.batches import AppendTable, Batch
from railwait.sources.gold import filter_valid_waits
from railwait.sources.merged import MergedTable
from railwait.streaming.runner import run_batches

WINDOW = 10 * MINUTE
ALLOWED_LATENESS = 10 * MINUTE
SESSION_GAP = 5 * MINUTE

WINDOWS_SCHEMA = (
    "window_start timestamp, line_name string, arrivals bigint, total_seconds double, "
    "min_seconds bigint"
)
POLLS_SCHEMA = "line_name string, ingested_at timestamp"
SESSIONS_SCHEMA = "line_name string, started_at timestamp, ended_at timestamp, polls bigint, records bigint"


def _window_table(spark: SparkSession, output: str) -> MergedTable:
    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "line_name").agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("total_seconds").alias("total_seconds"),
            F.min("min_seconds").alias("min_seconds"),
        )

    return MergedTable(
        spark, f"{output}/windows", WINDOWS_SCHEMA, merge, utc_date("window_start")
    )


def read_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of :func:`windowed_waits`, including open windows."""
    return (
        _window_table(spark, output)
        .read()
        .select(
            "window_start",
            "line_name",
            "arrivals",
            minutes(col("total_seconds") / col("arrivals")).alias("avg_wait_min"),
            minutes(col("min_seconds")).alias("next_train_min"),
        )
    )


def late_records_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/late", schemas.PREDICTIONS)


def windowed_waits(
    predictions: DataFrame, output: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate waits per line over a sliding window and route late records to a separate table.

    Lateness is each record's delay from ingestion to consumption, so it does not depend on earlier
    records. Rows are pre-aggregated per slide interval, and only those aggregates are exploded
    into the overlapping windows.
    """
    spark = predictions.sparkSession
    window_table = _window_table(spark, output)
    late_table = late_records_table(spark, output)
    is_late = seconds_between("ingested_at", "consumed_at") > ALLOWED_LATENESS
    window_starts = array(
        *(add_seconds("slide", -offset) for offset in range(0, WINDOW, CYCLE_SECONDS))
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        updates_df = (
            batch_df.where(~is_late)
            .groupBy(
                period_start("ingested_at", CYCLE_SECONDS).alias("slide"), "line_name"
            )
            .agg(
                count("*").alias("arrivals"),
                total_seconds(col("seconds")).alias("total_seconds"),
                F.min("seconds").alias("min_seconds"),
            )
            .withColumn("window_start", explode(window_starts))
            .drop("slide")
        )
        append_late_records = partial(late_table.append, batch_df.where(is_late), batch)
        run_concurrently(
            spark, [partial(window_table.apply, updates_df, batch), append_late_records]
        )

    return run_batches(filter_valid_waits(predictions), process_batch, progress, every)


def _merge_sessions(sessions_df: DataFrame, *group_cols: Column) -> DataFrame:
    """Merge each line's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    window_seconds = (
        seconds_between("started_at", "ended_at").cast("decimal(18,6)") + SESSION_GAP
    )
    window = session_window("started_at", make_interval(secs=window_seconds))
    merged_df = sessions_df.groupBy("line_name", *group_cols, window).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("polls").alias("polls"),
        F.sum("records").alias("records"),
    )
    return merged_df.select("line_name", "started_at", "ended_at", "polls", "records")


def _session_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the session table, partitioned by UTC date.

    Sessions are split at midnight, so a batch rewrites only the dates it has polls for.
    Merging by hour first spreads a busy line's polls across tasks to avoid skew.
    """

    def merge(sessions_df: DataFrame) -> DataFrame:
        hour = period_index("started_at", HOUR).alias("hour")
        return _merge_sessions(
            _merge_sessions(sessions_df, hour), utc_date("started_at").alias("day")
        )

    return MergedTable(
        spark, f"{output}/sessions", SESSIONS_SCHEMA, merge, utc_date("started_at")
    )


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of :func:`feed_sessions`, including each line's open session."""
    return _merge_sessions(_session_table(spark, output).read())


def feed_sessions(
    predictions: DataFrame, output: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize each line's polls. A late poll may merge two existing sessions."""
    spark = predictions.sparkSession
    poll_keys = ["line_name", "ingested_at"]
    session_table = _session_table(spark, output)
    seen_table = MergedTable(
        spark,
        f"{output}/polls",
        POLLS_SCHEMA,
        lambda df: df.distinct(),
        utc_date("ingested_at"),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            batch_df.groupBy(*poll_keys).agg(count("*").alias("records"))
        ) as polls_df:
            seen_df = seen_table.read_near(polls_df).withColumn("is_known", lit(True))
            updates_df = polls_df.join(seen_df, poll_keys, "left").select(
                "line_name",
                col("ingested_at").alias("started_at"),
                col("ingested_at").alias("ended_at"),
                isnull("is_known").cast("bigint").alias("polls"),
                "records",
            )
            # Write sessions first: a replay must still see this batch's polls as new.
            session_table.apply(updates_df, batch)
            seen_table.apply(polls_df.select(*poll_keys), batch)

    poll_records_df = filter_not_null(predictions, "line_name").select(*poll_keys)
    return run_batches(poll_records_df, process_batch, progress, every)
