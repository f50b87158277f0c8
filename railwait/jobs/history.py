"""Decode the raw layer into the prediction history used for time-series analyses.

Unlike gold, the history keeps each record's poll, vehicle and direction, and includes records
without a valid wait time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, posexplode
from pyspark.sql.streaming import StreamingQuery

from railwait import schemas
from railwait.functions.clock import parse_iso_text
from railwait.functions.file_names import is_raw_name
from railwait.functions.json_text import integer_value, parse_records
from railwait.sources.batches import AppendTable
from railwait.sources.bronze import with_lineage
from railwait.streaming.runner import run_batches

_ENRICHED_RECORD_SCHEMA = (
    "struct<id string, lineName string, stationName string, timeToStation variant, "
    "vehicleId string, direction string, platformName string, ingested_at string, "
    "batch_index variant>"
)


def decode_history(files: DataFrame) -> DataFrame:
    """Return one prediction per JSON object in a table or stream of raw files.

    If missing or invalid, ``ingested_at`` falls back to the consume time and ``batch_index`` to
    the record's position in the file.
    """
    records = parse_records(col("content"), _ENRICHED_RECORD_SCHEMA)
    record = col("record")
    return (
        with_lineage(files.where(is_raw_name(col("file_name"))))
        .select(
            coalesce("consumed_at", "modified_at").alias("consumed_at"),
            posexplode(records).alias("place", "record"),
        )
        .where(record.isNotNull())
        .select(
            record["id"].alias("arrival_id"),
            record["lineName"].alias("line_name"),
            record["stationName"].alias("station"),
            integer_value(record["timeToStation"]).alias("seconds"),
            record["vehicleId"].alias("vehicle_id"),
            record["direction"].alias("direction"),
            record["platformName"].alias("platform"),
            coalesce(parse_iso_text(record["ingested_at"]), "consumed_at").alias(
                "ingested_at"
            ),
            coalesce(
                integer_value(record["batch_index"]).try_cast("int"), "place"
            ).alias("batch_index"),
            "consumed_at",
        )
    )


def get_history_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the prediction history table.

    Batches are written in consume-time order, so time-filtered scans skip most files.
    """
    return AppendTable(spark, path, schemas.PREDICTIONS)


def extend_history(
    files: DataFrame, output: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Append the predictions from each new raw file to the history, exactly once."""
    history_table = get_history_table(files.sparkSession, output)
    return run_batches(decode_history(files), history_table.append, progress, every)
