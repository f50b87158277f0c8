"""Run each job end to end on the tables in a data folder.

Outputs are written to a new folder in the cluster's shared scratch space, and the result is read
back from there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from railwait.jobs import (
    bronze_upkeep,
    consume,
    dashboard,
    export,
    fetch,
    history,
    incremental,
    ingest,
    pipeline,
    republish,
    transform,
    upload,
)
from railwait.plans import waits
from railwait.sources.gold import read_gold, to_gold, write_gold
from railwait.sources.scratch import create_scratch_folder, write_and_reload
from railwait.sources.tables import read_table, table_path
from railwait.sources.topic import FolderTopic, with_status


def fetch_live_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every line's endpoint once and return the stored responses and failures."""
    endpoints = read_table(spark, data_dir, "feed_endpoints")
    return fetch.fetch_snapshots(endpoints, create_scratch_folder(spark, "snapshots"))


def ingest_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed responses as enriched messages and describe each message on the topic."""
    scratch_dir = create_scratch_folder(spark, "ingest")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    ingest.ingest_snapshots(
        read_table(spark, data_dir, "feed_snapshots"), topic, scratch_dir
    )
    return ingest.describe_messages(topic.read())


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's outcome and counts, applying the producer's failure threshold."""
    return ingest.build_run_report(read_table(spark, data_dir, "feed_snapshots"))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses and individual elements that ingestion quarantines, with the reason."""
    return ingest.get_run_rejects(
        ingest.with_run_outcomes(read_table(spark, data_dir, "feed_snapshots"))
    )


def republish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored predictions to a new topic, then read them back and decode them."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"))
    republish.republish_predictions(read_table(spark, data_dir, "predictions"), topic)
    return republish.decode_predictions(topic.read())


def consume_topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic into a new raw layer, using message timestamps and no error threshold."""
    scratch_dir = create_scratch_folder(spark, "consume")
    consume.drain_topic(
        FolderTopic(spark, table_path(data_dir, "topic_messages")),
        f"{scratch_dir}/bronze",
        f"{scratch_dir}/progress",
        clock=col("msg_timestamp"),
        max_errors=None,
    )
    return consume.get_bronze_table(spark, f"{scratch_dir}/bronze").read()


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's malformed messages with their position, bytes and reason."""
    rejects = consume.get_malformed_messages(
        with_status(read_table(spark, data_dir, "topic_messages"))
    )
    quarantine_df, _ = write_and_reload(
        rejects, create_scratch_folder(spark, "quarantine")
    )
    return quarantine_df


def transform_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from all raw files."""
    gold_path = create_scratch_folder(spark, "gold")
    transform.rebuild_gold(read_table(spark, data_dir, "bronze_files"), gold_path)
    return read_gold(spark, gold_path)


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw file or record excluded from gold, and return the reasons."""
    rejects = transform.rejected_records(read_table(spark, data_dir, "bronze_files"))
    quarantine_df, _ = write_and_reload(
        rejects, create_scratch_folder(spark, "quarantine")
    )
    return quarantine_df.drop("content")


def dedupe_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gold table with redelivered messages deduplicated."""
    deduplicated_df = transform.build_deduplicated_gold(
        read_table(spark, data_dir, "bronze_files")
    )
    gold, _ = write_and_reload(deduplicated_df, create_scratch_folder(spark, "gold"))
    return gold


def bronze_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw layer into the prediction history that the analyses read."""
    return history.decode_history(read_table(spark, data_dir, "bronze_files"))


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the one-file-per-message raw layer into a date-partitioned table."""
    target_path = create_scratch_folder(spark, "bronze")
    bronze_upkeep.compact_files(
        read_table(spark, data_dir, "bronze_files"), target_path
    )
    return bronze_upkeep.get_compacted_table(spark, target_path).read()


def backfill_bronze_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid raw files by topic position, then backfill missing messages from the topic."""
    target_path = create_scratch_folder(spark, "bronze")
    bronze_upkeep.load_valid_files(
        read_table(spark, data_dir, "bronze_files"), target_path
    )
    bronze_upkeep.backfill_from_topic(
        read_table(spark, data_dir, "topic_messages"), target_path
    )
    return bronze_upkeep.get_message_table(spark, target_path).read()


def analyze_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold, then return a ten-row preview along with the table's size."""
    gold_path = create_scratch_folder(spark, "gold")
    write_gold(read_table(spark, data_dir, "predictions"), gold_path)
    return waits.preview(read_gold(spark, gold_path))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard panels and return their values."""
    output_path = create_scratch_folder(spark, "dashboard")
    gold = to_gold(read_table(spark, data_dir, "predictions"))
    dashboard.refresh_dashboard(
        gold, read_table(spark, data_dir, "stations"), output_path
    )
    return dashboard.read_panel_values(spark, output_path)


def export_gold_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage gold as JSON files and read them back."""
    staging_path = create_scratch_folder(spark, "staging")
    export.export_gold(read_table(spark, data_dir, "predictions"), staging_path)
    return export.read_export(spark, staging_path)


def ship_gold_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload gold as three files, then as two, under the last poll's date, and read the store."""
    predictions = read_table(spark, data_dir, "predictions")
    last_poll_micros = (
        predictions.agg(unix_micros(F.max("ingested_at"))).first()[0] or 0
    )
    upload_time = timestamp_micros(lit(last_poll_micros))
    scratch_dir = create_scratch_folder(spark, "shipping")
    for num_files in (3, 2):
        upload.export_and_upload_gold(
            predictions,
            f"{scratch_dir}/staging",
            f"{scratch_dir}/store",
            num_files,
            upload_time,
        )
    return upload.read_store(spark, f"{scratch_dir}/store")


def upsert_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the latest prediction for each train's approach to a station."""
    target_path = create_scratch_folder(spark, "latest")
    incremental.update_latest(spark, table_path(data_dir, "predictions"), target_path)
    return incremental.read_latest(spark, target_path)


def merge_late_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily waits per line and station.

    Late-arriving rows are merged into their original service date.
    """
    target_path = create_scratch_folder(spark, "daily")
    incremental.update_daily(spark, table_path(data_dir, "predictions"), target_path)
    return incremental.read_daily_stats(spark, target_path)


def feed_to_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed responses through topic, bronze and gold, and report on each line."""
    snapshots_path = table_path(data_dir, "feed_snapshots")
    lake_path = create_scratch_folder(spark, "lake")
    return pipeline.run_cycle(spark, snapshots_path, lake_path, keep_log=False).report
