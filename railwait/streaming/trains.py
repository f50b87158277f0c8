"""The live next-train board, and alerts for trains that are about to arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, spark_partition_id, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from railwait.functions.waits import DUE_SECONDS, band_color
from railwait.operators.projection import filter_not_null
from railwait.schemas import APPROACH_KEYS
from railwait.session import session_settings
from railwait.sources.batches import AppendTable, Batch
from railwait.sources.merged import MergedTable
from railwait.streaming.runner import run_batches

BOARD_SCHEMA = (
    "line_name string, station string, as_of timestamp, seconds bigint, arrival_id string, "
    "color string"
)
ALERTS_SCHEMA = "line_name string, station string, arrival_id string, ingested_at timestamp, seconds bigint"

_NUM_BUCKETS = 32

# Alert deduplication state never expires, so store it on disk in RocksDB instead of on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _select_next_trains(rows: DataFrame) -> DataFrame:
    """Select one train per line and station by latest poll, then shortest wait, then lowest ID."""
    sort_key = struct(
        -unix_micros("as_of"), "seconds", isnull("arrival_id"), "arrival_id"
    )
    next_train = F.min(sort_key)
    return rows.groupBy("line_name", "station").agg(
        F.max("as_of").alias("as_of"),
        next_train["seconds"].alias("seconds"),
        next_train["arrival_id"].alias("arrival_id"),
        band_color(next_train["seconds"]).alias("color"),
    )


def _board_table(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(spark, output, BOARD_SCHEMA, _select_next_trains)


def read_board(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of :func:`next_train_board`."""
    return _board_table(spark, output).read()


def next_train_board(
    predictions: DataFrame, output: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the next train for each line and station. A late row never replaces a newer one."""
    board_table = _board_table(predictions.sparkSession, output)
    valid_df = filter_not_null(predictions, "line_name", "station", "seconds").select(
        *APPROACH_KEYS, "seconds", col("ingested_at").alias("as_of")
    )

    def upsert(batch_df: DataFrame, batch: Batch) -> None:
        board_table.apply(_select_next_trains(batch_df), batch)

    return run_batches(valid_df, upsert, progress, every)


def alert_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, ALERTS_SCHEMA)


def due_alerts(
    predictions: DataFrame, output: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Append one alert per approach, in the first batch that shows the train as due.

    The state store tracks which approaches have already been alerted on. Rows are deduplicated on
    a salted key first, so that a heavily duplicated key does not overload a single task.
    """
    due_df = filter_not_null(predictions, *APPROACH_KEYS).where(
        col("seconds") < DUE_SECONDS
    )
    salt = (spark_partition_id() % _NUM_BUCKETS).alias("lane")
    salted_df = due_df.select(*APPROACH_KEYS, "ingested_at", "seconds", salt)
    deduped_df = (
        salted_df.dropDuplicates([*APPROACH_KEYS, "lane"])
        .drop("lane")
        .dropDuplicates(APPROACH_KEYS)
    )
    alerts = alert_table(predictions.sparkSession, output)

    def append_alerts(batch_df: DataFrame, batch: Batch) -> None:
        if alerts.holds(batch):
            # Spark commits state only when the batch is evaluated, so force evaluation on replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            alerts.append(batch_df, batch)

    with session_settings(predictions.sparkSession, _ROCKSDB_STATE_CONFIG):
        return run_batches(deduped_df, append_alerts, progress, every)
