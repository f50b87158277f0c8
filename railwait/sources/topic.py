"""Message topics backed by Kafka or by a Parquet folder that emulates it."""

from dataclasses import asdict, dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    length,
    lit,
    spark_partition_id,
    struct,
    try_validate_utf8,
    when,
)

from railwait import schemas
from railwait.functions.constants import nested_literal
from railwait.functions.json_text import is_valid_json, starts_with_token
from railwait.operators.partitioning import row_index_in_partition
from railwait.operators.projection import with_columns_no_pushdown
from railwait.sources.batches import AppendTable, Batch
from railwait.sources.parquet import stream_parquet
from railwait.sources.storage import Location, VersionLog

RAW_TOPIC = "arrivals_raw"

# Validation statuses that a consumer assigns to message values.
OK = "ok"
SKIPPED = "skipped"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
ERRORS = (BAD_UTF8, BAD_JSON)
STATUSES = (OK, SKIPPED, *ERRORS)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Supports one producer at a time."""

    spark: SparkSession
    path: str
    name: str = RAW_TOPIC

    @property
    def _table(self) -> AppendTable:
        return AppendTable(
            self.spark, self.path, f"{schemas.TOPIC_MESSAGES}, origin string"
        )

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> int:
        """Publish rows of ``msg_value``, ``msg_timestamp`` and ``origin`` and return the count.

        Messages have no key, so each Spark partition writes to the topic partition with the same
        ID and assigns offsets without a shuffle. End offsets are logged with every batch to avoid
        scanning earlier messages. A batch that was already published is skipped.
        """
        batch = batch or Batch.fresh()
        if self._table.holds(batch):
            return 0
        offset_log = VersionLog(Location(self.spark, self.path) / "_offsets")
        latest_version = offset_log.newest()
        start_offsets = self._noted_ends(offset_log, latest_version)
        start_offset = get(
            nested_literal(start_offsets, "array<bigint>"), spark_partition_id()
        )
        records = messages.select(
            (coalesce(start_offset, lit(0)) + row_index_in_partition()).alias(
                "msg_offset"
            ),
            spark_partition_id().alias("msg_partition"),
            lit(self.name).alias("topic"),
            lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            "msg_timestamp",
            "origin",
        )

        def log_end_offsets(df: DataFrame) -> None:
            offset_log.add(
                latest_version + 1,
                {
                    "batch": asdict(batch),
                    "ends": _compute_end_offsets(df, start_offsets),
                },
            )

        return self._table.append(records, batch, log_end_offsets)

    def _noted_ends(self, offset_log: VersionLog, latest_version: int) -> list[int]:
        """Return the end offsets from the latest log entry whose batch was committed.

        An externally populated topic has no such entry, so it is scanned once instead.
        """
        for entry in map(offset_log.read, range(latest_version, 0, -1)):
            if self._table.holds(Batch(**entry["batch"])):
                return entry["ends"]
        return (
            _compute_end_offsets(self.read(), [])
            if Location(self.spark, self.path).has_entries()
            else []
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest message, with at most ``batch_limit`` files per batch."""
        folder = Location(self.spark, self.path)
        if not folder.exists():
            folder.make_folder()
        return stream_parquet(
            self.spark, self.path, schemas.TOPIC_MESSAGES, batch_limit
        )


def _compute_end_offsets(messages: DataFrame, previous_offsets: list[int]) -> list[int]:
    """Return each partition's next offset after these messages are appended."""
    offsets_df = messages.groupBy("msg_partition").agg(F.max("msg_offset") + 1)
    end_offsets = dict(enumerate(previous_offsets)) | dict(offsets_df.collect())
    return [
        end_offsets.get(partition, 0)
        for partition in range(max(end_offsets, default=-1) + 1)
    ]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str = RAW_TOPIC

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> int:
        """Publish at least once: Kafka cannot deduplicate a retried ``batch`` or task."""
        metrics = Observation()
        records = to_kafka_records(messages).observe(metrics, count("*").alias("rows"))
        writer = records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.option("topic", self.name).save()
        return metrics.get["rows"]

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self._subscription())
        )

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest offset, with at most ``batch_limit`` messages per batch."""
        rate_limit = (
            {} if batch_limit is None else {"maxOffsetsPerTrigger": batch_limit}
        )
        records = self.spark.readStream.load(
            format="kafka", **self._subscription(), **rate_limit
        )
        return from_kafka_records(records)

    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic."""
    uri = urlsplit(location)
    if uri.scheme == "kafka":
        return KafkaTopic(spark, uri.netloc, uri.path.strip("/") or RAW_TOPIC)
    return FolderTopic(spark, location)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    header = struct(
        lit("origin").alias("key"), col("origin").cast("binary").alias("value")
    )
    return messages.select(
        col("msg_value").alias("value"), array(header).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("msg_timestamp"),
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add the decoded message value as ``payload``, or NULL if it is not valid UTF-8."""
    text = try_validate_utf8(col("msg_value").cast("string"))
    return messages.withColumn("payload", text)


def with_status(messages: DataFrame) -> DataFrame:
    """Add ``payload`` and ``status``. Missing, empty and JSON null values are marked as skipped."""
    payload = col("payload")
    status = (
        when(col("msg_value").isNull() | (length("msg_value") == 0), SKIPPED)
        .when(payload.isNull(), BAD_UTF8)
        .when(~is_valid_json(payload), BAD_JSON)
        .when(starts_with_token(payload, "null"), SKIPPED)
        .otherwise(OK)
    )
    return with_columns_no_pushdown(with_payload(messages), status=status)


def storable(messages: DataFrame) -> DataFrame:
    """Return the messages that contain valid, non-null JSON, with their ``payload``."""
    return with_status(messages).where(col("status") == OK).drop("status")
