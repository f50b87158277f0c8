"""Named queries that run each audit on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railwait.audits import exports, feeds, lake, payloads, predictions, topic
from railwait.sources.tables import read_table, read_tables


def lake_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage metrics per layer and the JSON validity of bronze files."""
    bronze, staging = read_tables(spark, data_dir, "bronze_files", "staged_files")
    gold = read_table(spark, data_dir, "lake_files").where(col("layer") == "gold")
    return lake.health(lake.with_size(bronze), lake.with_size(staging), gold)


def layer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file count and total size of each storage layer."""
    return lake.compute_layer_stats(read_table(spark, data_dir, "lake_files"))


def layer_first_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first five files in each storage layer."""
    return lake.get_first_files_per_layer(read_table(spark, data_dir, "lake_files"))


def feed_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the poll success rate of each line's feed."""
    return feeds.availability(
        *read_tables(spark, data_dir, "feed_snapshots", "feed_endpoints")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed polls per feed, with their recovery times."""
    return feeds.outages(read_table(spark, data_dir, "feed_snapshots"))


def frozen_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale periods in which a feed repeatedly returned identical predictions."""
    return feeds.frozen_spells(read_table(spark, data_dir, "feed_snapshots"))


def preview_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line and station of the first five valid messages."""
    return topic.preview(read_table(spark, data_dir, "topic_messages"))


def consumer_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by outcome per partition and cycle, and check the error budget."""
    return topic.error_budgets(read_table(spark, data_dir, "topic_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message count, traffic share and consumer lag per topic partition."""
    return topic.consumer_lag(
        *read_tables(spark, data_dir, "topic_messages", "bronze_files")
    )


def topic_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with bronze to identify landed, lost, damaged and pending messages."""
    return topic.reconcile(
        *read_tables(spark, data_dir, "topic_messages", "bronze_files")
    )


def bronze_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the bronze layer."""
    return topic.offset_gaps(read_table(spark, data_dir, "bronze_files"))


def bronze_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root type, item count and first keys of each bronze JSON file."""
    return payloads.profile(read_table(spark, data_dir, "bronze_files"))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze fields, their JSON types and when each was first and last seen."""
    return payloads.schema_drift(read_table(spark, data_dir, "bronze_files"))


def staged_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged export against the gold schema."""
    files = read_table(spark, data_dir, "staged_files")
    return exports.audit_exports(exports.explode_export_lines(files))


def landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingestion-to-storage latency for predictions."""
    return predictions.landing_delay(read_table(spark, data_dir, "predictions"))


def prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid values and duplicates per line and day."""
    return predictions.daily_quality(
        *read_tables(spark, data_dir, "predictions", "stations")
    )


def unlocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations without coordinates and the number of affected predictions."""
    return predictions.unlocated_stations(
        *read_tables(spark, data_dir, "predictions", "stations")
    )


def station_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known station for each unmatched station name."""
    return predictions.name_repairs(
        *read_tables(spark, data_dir, "predictions", "stations")
    )
