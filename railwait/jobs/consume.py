"""Drain the topic into the append-only bronze layer, resuming from the last checkpoint."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp

from railwait import schemas
from railwait.errors import JobFailed
from railwait.functions.clock import utc_date
from railwait.functions.file_names import record_name
from railwait.schemas import POSITION_KEYS
from railwait.sources.batches import AppendTable, Batch
from railwait.sources.topic import ERRORS, OK, SKIPPED, STATUSES, Topic, with_status
from railwait.streaming.runner import run_batches

log = logging.getLogger(__name__)

MAX_ERRORS = 20

QUARANTINE_SCHEMA = (
    "msg_partition int, msg_offset bigint, msg_timestamp timestamp, reason string, "
    "value_hex string, deliveries bigint"
)


@dataclass(frozen=True)
class DrainCounts:
    stored: int
    skipped: int
    errors: int


class ErrorBudgetExceeded(JobFailed):
    """Raised on too many malformed messages. Data already read is stored or quarantined."""

    def __init__(self, counts: DrainCounts, max_errors: int) -> None:
        super().__init__(
            f"{counts.errors} malformed messages exceed the budget of {max_errors}"
        )
        self.counts = counts


def get_bronze_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the consumer's bronze table, with one row per stored delivery."""
    return AppendTable(spark, path, schemas.BRONZE, ["consume_date"])


def get_quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the quarantine table for messages that could not be decoded."""
    return AppendTable(spark, path, QUARANTINE_SCHEMA)


def bronze_records(messages_df: DataFrame, clock: Column) -> DataFrame:
    """Convert messages with status ``OK`` to bronze records with the full payload and lineage."""
    name = record_name(col("consumed_at"), *map(col, POSITION_KEYS))
    valid_df = messages_df.where(col("status") == OK).withColumn("consumed_at", clock)
    return valid_df.select(
        name.alias("record_name"),
        "consumed_at",
        *POSITION_KEYS,
        "payload",
        utc_date("consumed_at").alias("consume_date"),
    )


def get_malformed_messages(messages_df: DataFrame) -> DataFrame:
    """Return deduplicated messages with an error status, keeping their bytes for later repair."""
    return (
        messages_df.where(col("status").isin(*ERRORS))
        .groupBy(
            *POSITION_KEYS,
            "msg_timestamp",
            col("status").alias("reason"),
            F.hex("msg_value").alias("value_hex"),
        )
        .agg(count("*").alias("deliveries"))
    )


def drain_topic(
    topic: Topic,
    bronze: str,
    progress: str,
    quarantine: str | None = None,
    clock: Column | None = None,
    max_errors: int | None = MAX_ERRORS,
    batch_limit: int | None = None,
) -> DrainCounts:
    """Consume all currently available messages, storing each delivery exactly once, then stop.

    ``clock`` sets the consume timestamp and defaults to the current time. The error budget covers
    the whole run; ``None`` disables it. The batch that exceeds it is still committed, so that the
    next run resumes after the malformed messages instead of repeatedly failing on them.
    """
    spark = topic.spark
    bronze_table = get_bronze_table(spark, bronze)
    quarantine_table = get_quarantine_table(
        spark, quarantine or f"{bronze.rstrip('/')}_quarantine"
    )
    consumed_at = current_timestamp() if clock is None else clock
    status_counts: Counter[str] = Counter()

    def get_counts() -> DrainCounts:
        return DrainCounts(
            status_counts[OK],
            status_counts[SKIPPED],
            sum(status_counts[status] for status in ERRORS),
        )

    def check_error_budget() -> None:
        if max_errors is not None and get_counts().errors > max_errors:
            raise ErrorBudgetExceeded(get_counts(), max_errors)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        check_error_budget()
        messages_df = with_status(batch_df)
        if not bronze_table.holds(batch):
            observation = Observation()
            metrics = (
                count_if(col("status") == status).alias(status) for status in STATUSES
            )
            bronze_table.append(
                bronze_records(messages_df.observe(observation, *metrics), consumed_at),
                batch,
            )
            status_counts.update(observation.get)
            if not any(observation.get[status] for status in ERRORS):
                return
        # Reread the batch only if it has errors, or is a replay that may have had errors.
        quarantine_table.append(get_malformed_messages(messages_df), batch)

    try:
        run_batches(topic.stream(batch_limit), process_batch, progress)
    except StreamingQueryException:
        check_error_budget()
        raise
    log.info("%s", get_counts())
    check_error_budget()
    return get_counts()
