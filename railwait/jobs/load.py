"""Load the store's dated JSON exports into a table exactly once, quarantining invalid lines."""

import logging
from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from railwait import schemas
from railwait.functions.file_names import EXPORT_GLOB, parse_key_date, source_file_name
from railwait.functions.json_text import integer_value, parse_object, strip_whitespace
from railwait.operators.lookup import join_lookup
from railwait.operators.projection import with_columns_no_pushdown
from railwait.session import run_concurrently
from railwait.sources.batches import AppendTable, Batch
from railwait.sources.parquet import create_file_stream_reader
from railwait.sources.scratch import temporary_folder, write_and_reload
from railwait.sources.storage import Location
from railwait.streaming.runner import run_batches

log = logging.getLogger(__name__)

_LINE_KEY_SCHEMA = "export_date date, file_name string, line_number bigint"
_EXPORTED_ROW_SCHEMA = (
    "struct<arrival_id string, line_name string, station string, seconds variant>"
)

_FILE_KEY = ["export_date", "file_name"]
_SPLIT_KEY = [*_FILE_KEY, "split_start"]


@dataclass(frozen=True)
class LoadCounts:
    """File and line counts for a load. ``files`` counts only files with at least one line."""

    files: int = 0
    good_lines: int = 0
    bad_lines: int = 0


def get_loaded_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of valid lines, each with its source file and 1-based line number."""
    return AppendTable(spark, path, f"{_LINE_KEY_SCHEMA}, {schemas.GOLD}")


def get_bad_line_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the quarantine table stored next to the table from :func:`get_loaded_table`."""
    return AppendTable(
        spark, f"{path.rstrip('/')}_quarantine", f"{_LINE_KEY_SCHEMA}, content string"
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into gold columns and keep invalid lines in ``content``.

    Blank lines populate neither.
    """
    line = col("value")
    indexed_df = lines.withColumn("place", monotonically_increasing_id())
    parsed_df = with_columns_no_pushdown(
        indexed_df, row=parse_object(line, _EXPORTED_ROW_SCHEMA)
    ).select("*", "row.*")
    is_invalid = isnull("seconds") & (strip_whitespace(line) != "")
    return (
        parsed_df.withColumn("seconds", integer_value(col("seconds")))
        .withColumn("content", when(is_invalid, line))
        .drop("value", "row")
    )


def _compute_split_totals(lines: DataFrame) -> DataFrame:
    """Compute the line counts and line number offset of each input split.

    Adding the offset (``shift``) to a row ID (``place``) gives its line number in the file.
    """
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"),
        F.max("place").alias("last_place"),
        count("seconds").alias("good_lines"),
        count("content").alias("bad_lines"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*_FILE_KEY).orderBy("split_start")
    )
    return splits.withColumn("shift", cumulative_lines - col("last_place"))


def load_exports(
    spark: SparkSession, store_path: str, target_path: str, checkpoint: str
) -> LoadCounts:
    """Append the lines of the export files not yet recorded in ``checkpoint``.

    A line is valid if it is a JSON object with an integer ``seconds``. Blank lines count towards
    line numbers but are not loaded. Large files are split across tasks, and the store is never
    modified. Files are tracked by key, so load a date only after its final upload.
    """
    exports_dir = Location(spark, store_path) / "gold"
    if not exports_dir.exists():
        return LoadCounts()
    counts = Counter()

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        with temporary_folder(spark, "lines") as temp_dir:
            lines, _ = write_and_reload(_parse_lines(batch_df), f"{temp_dir}/lines")
            splits, _ = write_and_reload(
                _compute_split_totals(lines), f"{temp_dir}/splits"
            )
            joined_df = join_lookup(
                lines, splits.select(*_SPLIT_KEY, "shift"), _SPLIT_KEY
            )
            line_key = [*_FILE_KEY, (col("place") + col("shift")).alias("line_number")]
            valid_df = joined_df.where("seconds IS NOT NULL").select(
                *line_key, *schemas.GOLD_COLUMNS
            )
            invalid_df = joined_df.where("content IS NOT NULL").select(
                *line_key, "content"
            )
            totals = splits.agg(
                count_if(col("split_start") == 0).alias("files"),
                *(
                    zeroifnull(F.sum(name)).alias(name)
                    for name in ("good_lines", "bad_lines")
                ),
            )
            actions = [
                partial(get_loaded_table(spark, target_path).append, valid_df, batch),
                partial(
                    get_bad_line_table(spark, target_path).append, invalid_df, batch
                ),
                lambda: counts.update(totals.first().asDict()),
            ]
            run_concurrently(spark, actions)

    reader = create_file_stream_reader(spark, "value string")
    lines = reader.text(
        exports_dir.path, lineSep="\n", pathGlobFilter=EXPORT_GLOB
    ).select(
        parse_key_date("_metadata.file_path").alias("export_date"),
        source_file_name().alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        "value",
    )
    run_batches(lines.where("export_date IS NOT NULL"), load_batch, checkpoint)
    log.info("%s", LoadCounts(**counts))
    return LoadCounts(**counts)
