"""Countdowns per train and station, reconstructed from successive predictions.

An *approach* is one train nearing one station. It has one *reading* per poll: the minimum wait
predicted for it in that poll.

A normal approach has about a dozen readings, so one shuffle and sort is enough. An id repeated
indefinitely by a faulty feed can have billions, so these hot keys use a more expensive code path
that distributes their rows across partitions.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lag, last, max_by, min_by

from railwait.functions.clock import seconds_between
from railwait.operators.partitioning import split_hot_keys
from railwait.operators.projection import filter_not_null
from railwait.operators.timeline import join_spans, with_previous
from railwait.schemas import APPROACH_KEYS, APPROACH_SORT_KEYS

_LAG_COLUMNS = {"previous_at": "ingested_at", "previous_seconds": "seconds"}


def steps(predictions: DataFrame, within: int) -> DataFrame:
    """Return readings taken at most ``within`` seconds after their approach's previous reading.

    The previous reading's timestamp and wait are added as ``previous_at`` and ``previous_seconds``.
    """

    def process_ordinary_keys(df: DataFrame) -> DataFrame:
        lag_columns = {
            name: lag(source).over(_approach_window())
            for name, source in _LAG_COLUMNS.items()
        }
        return _deduplicate_by_window(df).withColumns(lag_columns)

    def process_hot_keys(df: DataFrame) -> DataFrame:
        return with_previous(
            _deduplicate_by_grouping(df),
            APPROACH_KEYS,
            "ingested_at",
            within,
            _LAG_COLUMNS,
        )

    lagged = split_hot_keys(
        _select_raw_readings(predictions),
        APPROACH_KEYS,
        process_ordinary_keys,
        process_hot_keys,
    )
    return lagged.where(seconds_between("previous_at", "ingested_at") <= within)


def readings(predictions: DataFrame) -> DataFrame:
    """Return every reading with its approach's poll count and first and last readings.

    Adds ``polls``, ``first_seen_at``, ``first_seconds``, ``last_seen_at`` and ``last_seconds``.
    """

    def process_ordinary_keys(df: DataFrame) -> DataFrame:
        full_window = _approach_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        aggregates = {
            "polls": count("*"),
            "first_seen_at": first("ingested_at"),
            "first_seconds": first("seconds"),
            "last_seen_at": last("ingested_at"),
            "last_seconds": last("seconds"),
        }
        return _deduplicate_by_window(df).withColumns(
            {
                name: aggregate.over(full_window)
                for name, aggregate in aggregates.items()
            }
        )

    def process_hot_keys(df: DataFrame) -> DataFrame:
        deduplicated = _deduplicate_by_grouping(df)
        summaries = deduplicated.groupBy(*APPROACH_KEYS).agg(
            count("*").alias("polls"),
            F.min("ingested_at").alias("first_seen_at"),
            min_by("seconds", "ingested_at").alias("first_seconds"),
            F.max("ingested_at").alias("last_seen_at"),
            max_by("seconds", "ingested_at").alias("last_seconds"),
        )
        span_cols = ("first_seen_at", "last_seen_at")
        return join_spans(
            deduplicated, summaries, APPROACH_KEYS, "ingested_at", span_cols
        )

    return split_hot_keys(
        _select_raw_readings(predictions),
        APPROACH_KEYS,
        process_ordinary_keys,
        process_hot_keys,
    )


def _select_raw_readings(predictions: DataFrame) -> DataFrame:
    valid_rows = filter_not_null(predictions, *APPROACH_KEYS, "seconds")
    return valid_rows.select(*APPROACH_KEYS, "ingested_at", "seconds")


def _approach_window() -> WindowSpec:
    return Window.partitionBy(*APPROACH_SORT_KEYS).orderBy("ingested_at", "seconds")


def _deduplicate_by_window(df: DataFrame) -> DataFrame:
    is_duplicate = (
        lag("ingested_at").over(_approach_window()).eqNullSafe(col("ingested_at"))
    )
    return (
        df.withColumn("is_repeat", is_duplicate)
        .where(~col("is_repeat"))
        .drop("is_repeat")
    )


def _deduplicate_by_grouping(df: DataFrame) -> DataFrame:
    """Deduplicate by aggregation, which, unlike a window, combines rows before the shuffle."""
    return df.groupBy(*APPROACH_KEYS, "ingested_at").agg(
        F.min("seconds").alias("seconds")
    )
