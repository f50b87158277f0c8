"""Topic health checks and reconciliation with the bronze layer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count_if,
    dense_rank,
    inline,
    lit,
    spark_partition_id,
    when,
)

from railwait.functions.bitmaps import bit_mask, word_index, set_bit_ranges
from railwait.functions.clock import CYCLE_SECONDS, period_start
from railwait.functions.json_text import get_or_default, is_valid_json, parse_object
from railwait.functions.numbers import floor_div
from railwait.jobs.consume import MAX_ERRORS
from railwait.operators.lookup import join_lookup
from railwait.operators.ordering import top_rows, with_running_totals
from railwait.operators.projection import union_all
from railwait.schemas import POSITION_KEYS
from railwait.sources.bronze import filter_files_with_offsets
from railwait.sources.scratch import materialize
from railwait.sources.topic import ERRORS, OK, SKIPPED, storable, with_status

# Process topic partitions in fixed-size offset buckets so that large partitions still scale.
_OFFSETS_PER_BUCKET = 262_144


def preview(messages: DataFrame, count: int = 5) -> DataFrame:
    """Return the line and station of the first ``count`` valid messages (``N/A`` for missing keys).

    Each task keeps only its local top N by partition and offset to minimise the shuffle.
    """
    fields = col("fields")
    parsed = parse_object(col("payload"), "map<string,string>")
    projected = (
        storable(messages)
        .withColumn("fields", parsed)
        .select(
            *POSITION_KEYS,
            get_or_default(fields, "lineName", "N/A").alias("line_name"),
            get_or_default(fields, "stationName", "N/A").alias("station"),
        )
    )
    rank = dense_rank().over(Window.partitionBy("task").orderBy(*POSITION_KEYS))
    ranked = projected.withColumn("task", spark_partition_id()).withColumn("rank", rank)
    candidates = ranked.where(col("rank") <= count).select(projected.columns)
    return top_rows(candidates.distinct(), POSITION_KEYS, count)


def error_budgets(messages: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Count deliveries by outcome per partition and cycle, and check the error budget.

    ``stop_offset`` is the first offset at which the error count exceeded ``max_errors``.
    """
    group_keys = ["msg_partition", "cycle_start"]
    status = col("status")
    is_error = status.isin(*ERRORS)
    # Only errors are grouped by offset; the rest aggregate to one row per partition and cycle.
    counts = (
        with_status(messages)
        .withColumn("cycle_start", period_start("msg_timestamp", CYCLE_SECONDS))
        .groupBy(*group_keys, when(is_error, col("msg_offset")).alias("error_offset"))
        .agg(
            count_if(status == OK).alias("ok"),
            count_if(status == SKIPPED).alias("skipped"),
            count_if(is_error).alias("errors"),
        )
    )
    offset_bucket = floor_div(col("error_offset"), _OFFSETS_PER_BUCKET)
    running_totals = with_running_totals(
        materialize(counts),
        group_keys,
        ["error_offset"],
        offset_bucket,
        {"so_far": (F.sum, "errors")},
    )
    return running_totals.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in ("ok", "skipped", "errors")),
        (F.sum("errors") > max_errors).alias("over_budget"),
        F.min(when(col("so_far") > max_errors, col("error_offset"))).alias(
            "stop_offset"
        ),
    )


def get_max_stored_offsets(files: DataFrame) -> DataFrame:
    """Return the maximum offset stored in bronze per topic partition, using only file names."""
    max_offset = F.max("msg_offset").alias("stored_offset")
    return materialize(
        filter_files_with_offsets(files).groupBy("msg_partition").agg(max_offset)
    )


def consumer_lag(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Compute the message count, traffic share and consumer lag per topic partition."""
    offset = col("msg_offset")
    is_pending = coalesce(offset > col("stored_offset"), lit(True))
    deliveries = messages.select(*POSITION_KEYS, "msg_timestamp")
    joined = join_lookup(
        deliveries, get_max_stored_offsets(files), ["msg_partition"], "left"
    )
    offset_bitmaps = joined.groupBy(
        "msg_partition", "stored_offset", word_index(offset)
    ).agg(
        bit_or(bit_mask(offset)).alias("present"),
        bit_or(when(is_pending, bit_mask(offset)).otherwise(0)).alias("waiting"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.min(when(is_pending, col("msg_timestamp"))).alias("oldest_waiting_at"),
    )
    lag_stats = materialize(
        offset_bitmaps.groupBy("msg_partition").agg(
            F.sum(bit_count("present")).alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.max("stored_offset").alias("stored_offset"),
            F.sum(bit_count("waiting")).alias("backlog"),
            F.min("oldest_waiting_at").alias("oldest_waiting_at"),
        )
    )
    share = col("messages") / lag_stats.agg(F.sum("messages")).scalar()
    return lag_stats.select(
        *lag_stats.columns[:2], share.alias("share"), *lag_stats.columns[2:]
    )


def reconcile(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the reconciliation status of every (partition, offset) in the topic or bronze."""
    delivered = with_status(messages).select(
        *POSITION_KEYS, (col("status") == OK).alias("storable")
    )
    is_valid = is_valid_json(col("content"))
    landed = filter_files_with_offsets(files).select(
        *POSITION_KEYS, is_valid.alias("valid")
    )
    offset_stats = (
        union_all([delivered, landed])
        .groupBy(*POSITION_KEYS)
        .agg(
            F.count("storable").alias("deliveries"),
            F.count("valid").alias("files"),
            bool_or("storable").alias("storable"),
            bool_or("valid").alias("valid"),
        )
    )
    status = (
        when(col("deliveries") == 0, "bronze_only")
        .when(~col("storable"), "unstorable")
        .when(col("valid"), "landed")
        .when(col("files") > 0, "damaged")
        .when(col("msg_offset") < col("stored_offset"), "lost")
        .otherwise("pending")
    )
    joined = join_lookup(
        offset_stats, get_max_stored_offsets(files), ["msg_partition"], "left"
    )
    return joined.select(*POSITION_KEYS, status.alias("status"), "deliveries", "files")


def offset_gaps(files: DataFrame) -> DataFrame:
    """Find missing ranges between the offsets stored in bronze for each topic partition."""
    offset = col("msg_offset")
    range_start = col("first")
    previous_end = col("previous")
    stored_ranges = (
        filter_files_with_offsets(files)
        .groupBy("msg_partition", word_index(offset).alias("word"))
        .agg(bit_or(bit_mask(offset)).alias("bits"))
        .select("msg_partition", inline(set_bit_ranges(col("word"), col("bits"))))
    )
    ranges_with_previous = with_running_totals(
        stored_ranges,
        keys=["msg_partition"],
        order=["first"],
        block=floor_div(range_start, _OFFSETS_PER_BUCKET),
        totals={"previous": (F.max, "last")},
        include_current=False,
    )
    return ranges_with_previous.where(range_start - previous_end > 1).select(
        "msg_partition",
        (previous_end + 1).alias("first_missing"),
        (range_start - 1).alias("last_missing"),
        (range_start - previous_end - 1).alias("missing"),
    )
