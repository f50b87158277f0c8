"""Update the gold table incrementally from newly landed raw files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railwait.jobs.transform import transform_to_gold
from railwait.streaming.runner import CYCLE_TRIGGER_INTERVAL, start


def refresh_gold(
    files: DataFrame,
    gold: str,
    progress: str,
    every: str | None = CYCLE_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append each new file's rows to the gold table exactly once.

    Readers rely on the file sink's metadata log, so do not write a batch rebuild to the same path.
    """
    writer = transform_to_gold(files).writeStream.format("parquet").option("path", gold)
    return start(writer, progress, every)
