"""Run one cycle of the full pipeline: ingest, consume, transform and report.

Each stage tracks its own progress and is idempotent, so a failed cycle can simply be rerun.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, current_timestamp, lit

from railwait.errors import JobFailed
from railwait.functions.waits import minutes
from railwait.jobs.consume import MAX_ERRORS, DrainCounts, get_bronze_table, drain_topic
from railwait.jobs.ingest import IngestCounts, ingest_new_snapshots
from railwait.jobs.transform import (
    TransformCounts,
    rebuild_gold_from_records,
    parse_raw_records,
)
from railwait.operators.projection import union_all
from railwait.schemas import GOLD_COLUMNS
from railwait.sources.batches import AppendTable, Batch
from railwait.sources.bronze import read_bronze
from railwait.sources.gold import read_gold
from railwait.sources.scratch import materialize, temporary_folder, write_and_reload
from railwait.sources.topic import FolderTopic, Topic

log = logging.getLogger(__name__)

CYCLE_LOG_SCHEMA = (
    "cycle int, status string, snapshots bigint, failed_snapshots bigint, topic_records bigint, "
    "bronze_records bigint, gold_records bigint, ended_at timestamp"
)


@dataclass(frozen=True)
class CycleResult:
    """Per-stage counts for one cycle, and the report on the resulting layers."""

    ingest: IngestCounts
    consume: DrainCounts
    transform: TransformCounts
    report: DataFrame


class AllResponsesFailed(JobFailed):
    """Raised when every new response fails. Messages already published remain on the topic."""

    def __init__(self, counts: IngestCounts, journal: str) -> None:
        super().__init__(f"every run failed, see {journal}: {counts}")


def build_line_report(records: DataFrame, gold: DataFrame) -> DataFrame:
    """Return bronze and gold record counts and gold wait statistics for each line."""
    bronze_counts = records.groupBy("line_name").agg(count("*").alias("bronze_records"))
    return (
        union_all([materialize(bronze_counts), gold])
        .groupBy("line_name")
        .agg(
            F.sum("bronze_records").alias("bronze_records"),
            count("seconds").alias("gold_records"),
            count_distinct("station").alias("stations"),
            minutes(avg("seconds")).alias("avg_wait_min"),
            minutes(F.min("seconds")).alias("next_train_min"),
        )
    )


def _run_downstream_stages(
    ingest_counts: IngestCounts, topic: Topic, lake: str, max_errors: int | None
) -> CycleResult:
    """Run the stages after ingest. Bronze is parsed once, for both gold and the report."""
    if ingest_counts.is_feed_dead:
        raise AllResponsesFailed(ingest_counts, f"{lake}/ingest")
    spark = topic.spark
    bronze_path = f"{lake}/bronze"
    gold_path = f"{lake}/gold"
    drain_counts = drain_topic(
        topic, bronze_path, f"{lake}/consume", max_errors=max_errors
    )
    with temporary_folder(spark, "records") as temp_dir:
        parsed_df = parse_raw_records(read_bronze(spark, bronze_path, "records"))
        records, _ = write_and_reload(
            parsed_df.select(*GOLD_COLUMNS, "reason"), temp_dir
        )
        transform_counts = rebuild_gold_from_records(records, gold_path)
        log.info(
            "cycle complete: %s, %s, %s", ingest_counts, drain_counts, transform_counts
        )
        return CycleResult(
            ingest_counts,
            drain_counts,
            transform_counts,
            build_line_report(records, read_gold(spark, gold_path)),
        )


def run_cycle(
    spark: SparkSession,
    snapshots: str,
    lake: str,
    topic: Topic | None = None,
    max_errors: int | None = MAX_ERRORS,
    keep_log: bool = True,
) -> CycleResult:
    """Process new snapshots through the topic, bronze and gold, all stored under ``lake``.

    If all snapshots fail, the cycle stops after ingest and raises :class:`AllResponsesFailed`; the
    next successful cycle processes the backlog. With ``keep_log``, the outcome is appended to the
    cycle log (see :func:`get_cycle_log_table`) on both success and failure.
    """
    topic = topic or FolderTopic(spark, f"{lake}/topic")
    ingest_counts = ingest_new_snapshots(snapshots, topic, f"{lake}/ingest")
    status = "failed"
    try:
        result = _run_downstream_stages(ingest_counts, topic, lake, max_errors)
        status = "ok"
        return result
    finally:
        if keep_log:
            _log_outcome(status, ingest_counts, topic, lake)


def get_cycle_log_table(spark: SparkSession, lake: str) -> AppendTable:
    """Return the cycle log table: one row per cycle, with each layer's final record count."""
    return AppendTable(spark, f"{lake}/cycles", CYCLE_LOG_SCHEMA)


def _log_outcome(
    status: str, ingest_counts: IngestCounts, topic: Topic, lake: str
) -> None:
    spark = topic.spark
    log_table = get_cycle_log_table(spark, lake)
    layers = {
        "topic_records": topic.read(),
        "bronze_records": get_bronze_table(spark, f"{lake}/bronze").read(),
        "gold_records": read_gold(spark, f"{lake}/gold"),
    }
    log_entry = (
        log_table.read()
        .agg((count("*") + 1).cast("int").alias("cycle"))
        .select(
            "cycle",
            lit(status).alias("status"),
            lit(ingest_counts.runs).cast("bigint").alias("snapshots"),
            lit(ingest_counts.failed_runs).cast("bigint").alias("failed_snapshots"),
            *(df.agg(count("*")).scalar().alias(name) for name, df in layers.items()),
            current_timestamp().alias("ended_at"),
        )
    )
    log_table.append(log_entry, Batch.fresh())
