"""Re-encode stored predictions as messages to backfill a new topic or consumer."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    isnull,
    lit,
    map_values,
    size,
    struct,
    to_json,
)

from railwait.functions.clock import iso_text
from railwait.operators.partitioning import ensure_min_parallelism
from railwait.sources.batches import Batch
from railwait.sources.topic import Topic, with_payload

log = logging.getLogger(__name__)

# Maps each column name to its JSON key in the message payload.
MESSAGE_KEYS = {
    "arrival_id": "id",
    "line_name": "lineName",
    "station": "stationName",
    "seconds": "timeToStation",
    "ingested_at": "ingested_at",
    "batch_index": "batch_index",
}


def encode_predictions(predictions: DataFrame) -> DataFrame:
    """Serialize each row as a JSON message with the feed's field names and explicit nulls."""
    record = struct(*(col(column).alias(key) for column, key in MESSAGE_KEYS.items()))
    return predictions.withColumn("ingested_at", iso_text("ingested_at")).select(
        to_json(record, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
        current_timestamp().alias("msg_timestamp"),
        lit("history").alias("origin"),
    )


def decode_predictions(messages: DataFrame) -> DataFrame:
    """Deserialize prediction messages, counting JSON null values in ``null_fields``."""
    fields = col("fields")
    decoded = {column: fields[key] for column, key in MESSAGE_KEYS.items()}
    decoded["seconds"] = decoded["seconds"].cast("bigint")
    decoded["batch_index"] = decoded["batch_index"].cast("int")
    decoded["null_fields"] = size(F.filter(map_values(fields), isnull))
    parsed = from_json("payload", "map<string,string>")
    return (
        with_payload(messages)
        .select(parsed.alias("fields"))
        .withColumns(decoded)
        .drop("fields")
    )


def republish_predictions(
    predictions: DataFrame, topic: Topic, batch: Batch | None = None
) -> int:
    """Publish all predictions, including duplicates and null waits, and return the count."""
    published_count = topic.publish(
        encode_predictions(ensure_min_parallelism(predictions)), batch
    )
    log.info("republished %d predictions", published_count)
    return published_count
