"""Streaming message deduplication and landing deadline checks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    first,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    schema_of_variant,
    sha2,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from railwait.functions.clock import MINUTE, seconds_between
from railwait.functions.json_text import parse_object
from railwait.functions.numbers import floor_div
from railwait.operators.lookup import join_lookup
from railwait.operators.partitioning import split_hot_keys
from railwait.operators.projection import (
    union_all,
    filter_not_null,
    with_columns_no_pushdown,
)
from railwait.schemas import POSITION_KEYS, POSITION_SORT_KEYS
from railwait.session import cached
from railwait.sources.batches import AppendTable, Batch
from railwait.sources.bronze import filter_files_with_offsets
from railwait.sources.merged import MergedTable
from railwait.sources.topic import storable, with_payload
from railwait.streaming.runner import run_batches

LANDING_DEADLINE = 10 * MINUTE

UNIQUE_MESSAGES_SCHEMA = "value_sha256 string, payload string, ingested_at string, msg_partition int, msg_offset bigint"
LANDINGS_SCHEMA = (
    "msg_partition int, msg_offset bigint, msg_timestamp timestamp, landed_at timestamp"
)

_SEEN_SCHEMA = "value_sha256 string, ingested_at string"
_OFFSETS_PER_PARTITION = 4_194_304


def unique_messages_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/messages", UNIQUE_MESSAGES_SCHEMA)


def deduplicate(
    messages: DataFrame, output: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct payload with an ``ingested_at`` once, regardless of offset or send time.

    Duplicates share the same ``ingested_at``, so previously seen hashes are partitioned by its
    hour. Each batch is compared only with the matching partitions, however long the history is.
    """
    spark = messages.sparkSession
    unique_table = unique_messages_table(spark, output)
    hour = concat(lit("h"), regexp_extract("ingested_at", r"\A\d{4}-\d\d-\d\dT\d\d", 0))
    seen_table = MergedTable(
        spark, f"{output}/seen", _SEEN_SCHEMA, lambda rows: rows, hour, in_pieces=True
    )

    ingested_at = parse_object(col("payload"), "struct<ingested_at variant>")[
        "ingested_at"
    ]
    timestamped_df = (
        with_columns_no_pushdown(with_payload(messages), stamp=ingested_at)
        .where(schema_of_variant("stamp") == "STRING")
        .select(
            sha2("msg_value", 256).alias("value_sha256"),
            "payload",
            col("stamp").cast("string").alias("ingested_at"),
            *POSITION_KEYS,
        )
    )

    def append_new_messages(rows: DataFrame, batch: Batch) -> None:
        position_aggs = (first(name).alias(name) for name in POSITION_KEYS)
        deduped_df = rows.groupBy("value_sha256", "payload", "ingested_at").agg(
            *position_aggs
        )
        with cached(deduped_df):
            unique_table.append(
                deduped_df.join(
                    seen_table.read_near(deduped_df), "value_sha256", "left_anti"
                ),
                batch,
            )
        seen_table.apply(
            unique_table.read(batch).select("value_sha256", "ingested_at"), batch
        )

    return run_batches(timestamped_df, append_new_messages, progress, every)


def _match_landings(rows: DataFrame) -> DataFrame:
    """Merge file rows into their message row. Unmatched files are kept until the message arrives."""

    def match_regular_keys(df: DataFrame) -> DataFrame:
        sent_at = F.max("msg_timestamp").over(Window.partitionBy(*POSITION_SORT_KEYS))
        return _earliest_landings(df.withColumn("msg_timestamp", sent_at))

    def match_hot_keys(df: DataFrame) -> DataFrame:
        sent_df = (
            filter_not_null(df, "msg_timestamp")
            .select(*POSITION_KEYS, "msg_timestamp")
            .distinct()
        )
        return _earliest_landings(
            join_lookup(df.drop("msg_timestamp"), sent_df, POSITION_KEYS, "left")
        )

    return split_hot_keys(rows, POSITION_KEYS, match_regular_keys, match_hot_keys)


def _earliest_landings(rows: DataFrame) -> DataFrame:
    is_unmatched = isnull("msg_timestamp")
    is_on_time = seconds_between("msg_timestamp", "landed_at").between(
        0, LANDING_DEADLINE
    )
    landed_at = col("landed_at")
    return (
        rows.groupBy(
            *POSITION_KEYS,
            "msg_timestamp",
            when(is_unmatched, landed_at).alias("waiting"),
        )
        .agg(F.min(when(is_unmatched | is_on_time, landed_at)).alias("landed_at"))
        .drop("waiting")
    )


def _landing_table(spark: SparkSession, output: str) -> MergedTable:
    offset_range = floor_div(col("msg_offset"), _OFFSETS_PER_PARTITION)
    partition = concat_ws("_", "msg_partition", offset_range)
    return MergedTable(spark, output, LANDINGS_SCHEMA, _match_landings, partition)


def read_landings(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of :func:`landing_check`, with one row per storable message."""
    messages = filter_not_null(_landing_table(spark, output).read(), "msg_timestamp")
    return messages.withColumn("on_time", isnotnull("landed_at"))


def landing_check(
    messages: DataFrame,
    files: DataFrame,
    output: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Match topic messages to landed files, regardless of arrival order or delay.

    The table is partitioned by offset range, so a batch rewrites only the ranges it touches,
    normally at the tail of the log.
    """
    table = _landing_table(messages.sparkSession, output)
    sent_df = storable(messages).select(*POSITION_KEYS, "msg_timestamp")
    landed_df = filter_files_with_offsets(files).select(
        *POSITION_KEYS, col("modified_at").alias("landed_at")
    )

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        with cached(rows):
            table.apply(rows, batch)

    return run_batches(union_all([sent_df, landed_df]), process_batch, progress, every)
