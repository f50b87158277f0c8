"""Incrementally update summary tables from the prediction history, including late-arriving rows."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from railwait.functions.clock import utc_date
from railwait.functions.waits import minutes, latest_wait
from railwait.operators.projection import filter_not_null
from railwait.schemas import APPROACH_KEYS, APPROACH_SORT_KEYS, PREDICTIONS
from railwait.sources.batches import Batch
from railwait.sources.gold import filter_valid_waits
from railwait.sources.merged import MergedTable
from railwait.sources.parquet import stream_parquet
from railwait.streaming.runner import run_batches

log = logging.getLogger(__name__)

LATEST_SCHEMA = (
    "line_name string, station string, arrival_id string, ingested_at timestamp, seconds bigint, "
    "first_seen_at timestamp"
)
DAILY_TOTALS_SCHEMA = (
    "service_date date, line_name string, station string, arrivals bigint, total_seconds double, "
    "min_seconds bigint, late_arrivals bigint"
)

_DAILY_KEY = ["service_date", "line_name", "station"]
_SPANS_PER_LOAD = 2**64


def get_latest_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table holding the latest prediction for each approach.

    The merge is idempotent and order-independent, so any batch may be applied at any time. An
    approach has no date to partition by, so the table is split into chunks and a batch rewrites
    only a few of them.
    """

    def merge(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*APPROACH_SORT_KEYS).agg(
            F.max("ingested_at").alias("ingested_at"),
            latest_wait("ingested_at").alias("seconds"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
        return latest_df.select(
            *APPROACH_KEYS, "ingested_at", "seconds", "first_seen_at"
        )

    return MergedTable(spark, path, LATEST_SCHEMA, merge, in_pieces=True)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest prediction for each approach (see :func:`get_latest_table`)."""
    return get_latest_table(spark, path).read()


def latest_changes(predictions: DataFrame) -> DataFrame:
    """Convert predictions to upsert rows for the table from :func:`get_latest_table`."""
    return filter_not_null(predictions, *APPROACH_KEYS, "seconds").select(
        *APPROACH_KEYS,
        "ingested_at",
        "seconds",
        col("ingested_at").alias("first_seen_at"),
    )


def get_daily_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table of wait totals per day, line and station.

    A batch rewrites only the date partitions it has rows for.
    """

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*_DAILY_KEY).agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("total_seconds").alias("total_seconds"),
            F.min("min_seconds").alias("min_seconds"),
            F.sum("late_arrivals").alias("late_arrivals"),
        )

    return MergedTable(spark, path, DAILY_TOTALS_SCHEMA, merge, col("service_date"))


def daily_changes(predictions: DataFrame) -> DataFrame:
    """Convert predictions to rows to merge into the table from :func:`get_daily_table`."""
    return filter_valid_waits(predictions).select(
        utc_date("ingested_at").alias("service_date"),
        "line_name",
        "station",
        lit(1).alias("arrivals"),
        col("seconds").cast("double").alias("total_seconds"),
        col("seconds").alias("min_seconds"),
        (utc_date("consumed_at") > utc_date("ingested_at"))
        .cast("int")
        .alias("late_arrivals"),
    )


def read_daily_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily table, converting the sums stored for merging into average waits."""
    totals = get_daily_table(spark, path).read()
    avg_minutes = minutes(col("total_seconds") / col("arrivals")).alias("avg_minutes")
    return totals.select(
        *_DAILY_KEY, "arrivals", avg_minutes, "min_seconds", "late_arrivals"
    )


def load_new_history(
    table: MergedTable,
    history: DataFrame,
    checkpoint: str,
    to_changes: Callable[[DataFrame], DataFrame],
    num_batches: int = 2,
) -> None:
    """Merge new files from the history stream into ``table``, in equal consume-time ranges.

    The checkpoint tracks files, so each row is counted once however late it arrives. A range's
    batch number encodes its micro-batch and its upper bound in microseconds, and the table commits
    that number together with the data. An interrupted load therefore resumes at the right row,
    even with a different ``num_batches``.
    """
    consumed_at = col("consumed_at")

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        base_id = batch.number * _SPANS_PER_LOAD + _SPANS_PER_LOAD // 2

        def get_pending_rows() -> DataFrame:
            last_committed_id = table.last_batch(batch.writer)
            if (
                last_committed_id is None
                or last_committed_id // _SPANS_PER_LOAD < batch.number
            ):
                return batch_df
            return batch_df.where(
                consumed_at > timestamp_micros(lit(last_committed_id - base_id))
            )

        micros = unix_micros(consumed_at)
        min_micros, max_micros = (
            get_pending_rows().agg(F.min(micros), F.max(micros)).first()
        )
        if min_micros is None:
            return
        for range_number in range(1, num_batches + 1):
            upper_bound = (
                min_micros + (max_micros - min_micros) * range_number // num_batches
            )
            range_df = get_pending_rows().where(
                consumed_at <= timestamp_micros(lit(upper_bound))
            )
            table.apply(
                to_changes(range_df), Batch(batch.writer, base_id + upper_bound)
            )
            log.info("loaded batch %d of %d", range_number, num_batches)

    run_batches(
        history.select(*APPROACH_KEYS, "seconds", "ingested_at", "consumed_at"),
        load_batch,
        checkpoint,
    )


def update_latest(
    spark: SparkSession, history_path: str, path: str, num_batches: int = 2
) -> None:
    """Upsert new history rows into the latest-prediction table at ``path``."""
    stream = stream_parquet(spark, history_path, PREDICTIONS)
    load_new_history(
        get_latest_table(spark, path),
        stream,
        f"{path}/_progress",
        latest_changes,
        num_batches,
    )


def update_daily(
    spark: SparkSession, history_path: str, path: str, num_batches: int = 2
) -> None:
    """Merge new history rows into the daily table at ``path``."""
    stream = stream_parquet(spark, history_path, PREDICTIONS)
    load_new_history(
        get_daily_table(spark, path),
        stream,
        f"{path}/_progress",
        daily_changes,
        num_batches,
    )
