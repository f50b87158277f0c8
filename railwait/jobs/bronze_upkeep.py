"""Compact the bronze layer and backfill it from the topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import any_value, coalesce, col, lit, min_by

from railwait import schemas
from railwait.functions.clock import HOUR, period_index, utc_date
from railwait.functions.file_names import is_raw_name
from railwait.functions.json_text import is_valid_json
from railwait.schemas import POSITION_KEYS, POSITION_SORT_KEYS
from railwait.sources.batches import AppendTable, Batch
from railwait.sources.bronze import filter_files_with_offsets, with_lineage
from railwait.sources.topic import storable

log = logging.getLogger(__name__)

COMPACTED_SCHEMA = f"{schemas.BRONZE}, is_valid boolean"
MESSAGES_SCHEMA = "msg_partition int, msg_offset bigint, source string, payload string"


def get_compacted_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, COMPACTED_SCHEMA, ["consume_date"])


def compact_files(files_df: DataFrame, target_path: str) -> int:
    """Append new raw files to the date-partitioned table at ``target_path``; return the count.

    Lineage is parsed from file names into columns. Corrupt files are included and flagged as
    invalid. Source files are not modified.
    """
    table = get_compacted_table(files_df.sparkSession, target_path)
    records_df = with_lineage(files_df.where(is_raw_name(col("file_name")))).select(
        col("file_name").alias("record_name"),
        coalesce("consumed_at", "modified_at").alias("consumed_at"),
        *POSITION_KEYS,
        col("content").alias("payload"),
    )
    # Rebalance to coalesce low-volume hours into full-sized files and split skewed hours.
    new_records_df = (
        records_df.join(table.read(), "record_name", "left_anti")
        .withColumn("hour", period_index("consumed_at", HOUR))
        .hint("rebalance", "hour")
        .drop("hour")
    )
    derived_cols = {
        "is_valid": is_valid_json(col("payload")),
        "consume_date": utc_date("consumed_at"),
    }
    added_count = table.append(new_records_df.withColumns(derived_cols), Batch.fresh())
    log.info("compacted %d files into %s", added_count, target_path)
    return added_count


def get_message_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the deduplicated bronze table, with one valid row per partition and offset."""
    return AppendTable(spark, path, MESSAGES_SCHEMA)


def load_valid_files(files_df: DataFrame, target_path: str) -> int:
    """Insert the first valid file per new partition and offset; return the inserted row count."""
    valid_df = filter_files_with_offsets(files_df.where(is_valid_json(col("content"))))
    deduped_df = valid_df.groupBy(*POSITION_SORT_KEYS).agg(
        min_by("content", "file_name").alias("payload")
    )
    return _insert_missing(deduped_df, "bronze", target_path)


def backfill_from_topic(messages_df: DataFrame, target_path: str) -> int:
    """Insert storable messages missing from the message table; return the inserted row count."""
    deduped_df = (
        storable(messages_df)
        .groupBy(*POSITION_SORT_KEYS)
        .agg(any_value("payload").alias("payload"))
    )
    return _insert_missing(deduped_df, "topic", target_path)


def _insert_missing(df: DataFrame, source: str, target_path: str) -> int:
    table = get_message_table(df.sparkSession, target_path)
    missing_df = df.join(table.read(), POSITION_SORT_KEYS, "left_anti")
    labelled_df = missing_df.select(
        *POSITION_KEYS, lit(source).alias("source"), "payload"
    )
    inserted_count = table.append(labelled_df, Batch.fresh())
    log.info(
        "inserted %d messages from %s into %s", inserted_count, source, target_path
    )
    return inserted_count
