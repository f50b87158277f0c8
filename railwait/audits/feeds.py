"""Feed reliability audits. A successful poll returns a JSON array, which may be empty."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sha2, struct, when

from railwait.functions.clock import HOUR, period_index
from railwait.functions.json_text import array_length
from railwait.functions.numbers import floor_div
from railwait.jobs.ingest import is_successful_response
from railwait.operators.projection import with_columns_no_pushdown
from railwait.operators.runs import PreviousValueGetter, collapse_runs

_POLLS_PER_BUCKET = 65_536


def _with_record_count(snapshots: DataFrame) -> DataFrame:
    """Add a ``records`` column with each poll's record count, or NULL if the poll failed."""
    record_count = when(is_successful_response(), array_length(col("body")))
    return with_columns_no_pushdown(snapshots, records=record_count)


def _poll_bucket_columns(time_col: str, snapshot_id_col: str) -> list[Column]:
    """Return two levels of bucket keys: id ranges within duplicates of a fetch, then hours."""
    fetch_bucket = struct(
        col(time_col), floor_div(col(snapshot_id_col), _POLLS_PER_BUCKET)
    )
    return [fetch_bucket, period_index(time_col, HOUR)]


def availability(snapshots: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Compute the poll success rate per URL, including unlisted and never-polled URLs."""
    is_successful = col("records").isNotNull()
    poll_stats = (
        _with_record_count(snapshots)
        .groupBy("url")
        .agg(
            count("*").alias("polls"),
            count_if(is_successful).alias("good_polls"),
            avg(is_successful.cast("int")).alias("availability"),
            F.max(when(is_successful, col("fetched_at"))).alias("last_good_at"),
        )
    )
    return endpoints.join(poll_stats, "url", "full").fillna(0, ["polls", "good_polls"])


def outages(snapshots: DataFrame) -> DataFrame:
    """Find runs of consecutive failed polls per feed, with their recovery times.

    Each run includes the successful poll that ends it, which provides the recovery time.
    """
    has_failed = col("records").isNull()
    fetched_at = col("fetched_at")
    polls = _with_record_count(snapshots).select(
        col("snapshot_id").alias("first_snapshot_id"),
        "url",
        fetched_at.alias("started_at"),
        when(has_failed, fetched_at).alias("last_failed_at"),
        has_failed.cast("bigint").alias("failed_polls"),
        when(~has_failed, fetched_at).alias("recovered_at"),
    )
    order_cols = ["started_at", "first_snapshot_id"]
    runs = collapse_runs(
        polls,
        keys=["url"],
        order=order_cols,
        blocks=_poll_bucket_columns(*order_cols),
        continues=lambda previous: previous("recovered_at").isNull(),
        totals=lambda _: {
            "last_failed_at": F.max("last_failed_at"),
            "failed_polls": F.sum("failed_polls"),
            "recovered_at": F.max("recovered_at"),
        },
    )
    return runs.where(col("failed_polls") > 0)


def frozen_spells(snapshots: DataFrame) -> DataFrame:
    """Find stale periods in which a feed's successful polls returned identical predictions.

    Response bodies are compared by hash to avoid shuffling them. Duplicate snapshots of the same
    fetch count as one poll.
    """
    successful_polls = _with_record_count(snapshots).where(col("records").isNotNull())
    polls = successful_polls.select(
        col("snapshot_id").alias("first_snapshot_id"),
        "url",
        col("fetched_at").alias("frozen_from"),
        col("fetched_at").alias("frozen_until"),
        lit(1).cast("bigint").alias("polls"),
        sha2("body", 256).alias("digest"),
        "records",
    )

    def build_aggregations(previous: PreviousValueGetter) -> dict[str, Column]:
        is_same_fetch = previous("frozen_until").eqNullSafe(col("frozen_from"))
        return {
            "frozen_until": F.max("frozen_until"),
            "polls": F.sum(col("polls") - is_same_fetch.cast("int")),
        }

    order_cols = ["frozen_from", "first_snapshot_id"]
    runs = collapse_runs(
        polls,
        keys=["url"],
        order=order_cols,
        blocks=_poll_bucket_columns(*order_cols),
        continues=lambda previous: previous("digest") == col("digest"),
        totals=build_aggregations,
    )
    return runs.where((col("polls") > 1) & (col("records") > 0)).drop(
        "digest", "records"
    )
