"""Helpers for starting streaming queries."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from railwait.sources.batches import Batch
from railwait.sources.storage import Location

# Default trigger intervals for the pipeline cycle and for live views.
CYCLE_TRIGGER_INTERVAL = "2 minutes"
LIVE_TRIGGER_INTERVAL = "10 seconds"


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start the query. Without a trigger interval, block until all available data is processed."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_interval is not None:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch with an identifier that is stable across replays.

    The identifier includes a writer ID stored with the checkpoint. Batch IDs restart from zero
    with a new checkpoint, and those batches must not be mistaken for replays.
    """
    writer_id_file = Location(stream_df.sparkSession, checkpoint) / "writer"
    if not writer_id_file.exists():
        writer_id_file.create_text(uuid.uuid4().hex)
    writer_id = writer_id_file.read_text()
    writer = stream_df.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, Batch(writer_id, batch_id))
    )
    return start(writer, checkpoint, trigger_interval)
