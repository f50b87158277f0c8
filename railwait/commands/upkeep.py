"""Maintenance commands that compact and repair storage layers and update summary tables."""

from pyspark.sql import SparkSession

from railwait import schemas
from railwait.functions.file_names import RAW_PREFIX
from railwait.jobs import bronze_upkeep, incremental
from railwait.jobs.consume import get_malformed_messages
from railwait.jobs.republish import republish_predictions
from railwait.jobs.transform import build_deduplicated_gold
from railwait.jobs.upload import get_uploaded_staging_files
from railwait.sources.bronze import read_bronze
from railwait.sources.merged import list_superseded_folders
from railwait.sources.parquet import read_parquet, replace_parquet
from railwait.sources.topic import open_topic, with_status


def compact(
    spark: SparkSession,
    bronze: str,
    output: str,
    *,
    layout: str | None = None,
    prefix: str = RAW_PREFIX,
) -> dict:
    """Compact a bronze layer with one file per message into a date-partitioned table."""
    compacted_df = (
        bronze_upkeep.get_compacted_table(spark, output).read().select("record_name")
    )
    bronze_df = read_bronze(
        spark, bronze, layout, prefix, skip=compacted_df.toDF("file_name")
    )
    return {"added": bronze_upkeep.compact_files(bronze_df, output)}


def dedupe(
    spark: SparkSession, bronze: str, gold: str, *, layout: str | None = None
) -> dict:
    """Rebuild gold from deduplicated messages."""
    return {
        "rows": replace_parquet(
            build_deduplicated_gold(read_bronze(spark, bronze, layout)), gold
        )
    }


def backfill(
    spark: SparkSession,
    bronze: str,
    topic: str,
    output: str,
    *,
    layout: str | None = None,
) -> dict:
    """Load valid, deduplicated messages from bronze and backfill missing ones from the topic."""
    bronze_count = bronze_upkeep.load_valid_files(
        read_bronze(spark, bronze, layout), output
    )
    topic_count = bronze_upkeep.backfill_from_topic(
        open_topic(spark, topic).read(), output
    )
    return {"from_bronze": bronze_count, "from_topic": topic_count}


def malformed(spark: SparkSession, topic: str, quarantine: str) -> dict:
    """Quarantine every undecodable message still retained in the topic."""
    messages_df = with_status(open_topic(spark, topic).read())
    return {"rows": replace_parquet(get_malformed_messages(messages_df), quarantine)}


def republish(spark: SparkSession, predictions: str, topic: str) -> dict:
    """Republish the stored predictions to seed a new topic or consumer."""
    predictions_df = read_parquet(spark, predictions, schemas.PREDICTIONS)
    return {"sent": republish_predictions(predictions_df, open_topic(spark, topic))}


def update_latest(
    spark: SparkSession, predictions: str, output: str, *, batches: int = 1
) -> None:
    """Incrementally update the table of the latest prediction per approach."""
    incremental.update_latest(spark, predictions, output, batches)


def update_daily(
    spark: SparkSession, predictions: str, output: str, *, batches: int = 1
) -> None:
    """Update the daily wait totals, merging late-arriving rows into their event date."""
    incremental.update_daily(spark, predictions, output, batches)


def uploaded(spark: SparkSession, staging: str, target: str, output: str) -> dict:
    """List the staged files that were uploaded successfully and are safe to delete."""
    return {
        "rows": replace_parquet(
            get_uploaded_staging_files(spark, staging, target), output
        )
    }


def superseded(spark: SparkSession, folder: str) -> list[str]:
    """List an incremental table's superseded directories, which are safe to delete."""
    return list_superseded_folders(spark, folder)
