"""Bronze layer readers that normalize each layout to ``file_name, modified_at, content``.

``files``
    A flat or nested directory with one JSON document per file.
``archive``
    The same files stored in a Parquet table, one row per file.
``records``
    The date-partitioned table written by the consumer and the compaction job.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    overlay,
    raise_error,
    when,
)

from railwait import schemas
from railwait.functions.clock import utc_date
from railwait.functions.file_names import (
    JSON_SUFFIX,
    RAW_PREFIX,
    base_name,
    is_raw_name,
    is_record_name,
    parse_lineage,
)
from railwait.operators.projection import with_columns_no_pushdown
from railwait.sources.files import list_files, with_content
from railwait.sources.parquet import (
    create_file_stream_reader,
    read_parquet_or_empty,
    stream_parquet,
)
from railwait.sources.storage import Location

LAYOUTS = ("files", "archive", "records")

_TABLE_SCHEMAS = {"archive": schemas.BRONZE_FILES, "records": schemas.BRONZE}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RECORD_TO_FILE_COLUMNS = {
    "record_name": "file_name",
    "consumed_at": "modified_at",
    "payload": "content",
}


def detect_layout(spark: SparkSession, path: str) -> str:
    """Detect the layout from the first recognized entry under ``path``; default to ``records``."""
    return next(_iter_layout_hints(Location(spark, path)), "records")


def _iter_layout_hints(directory: Location) -> Iterator[str]:
    for name in directory.entries():
        if name.startswith(("_", ".")):
            continue
        if name.startswith(("batch=", "consume_date=")):
            yield "records"
        elif name.endswith(JSON_SUFFIX):
            yield "files"
        elif name.endswith(".parquet"):
            yield "archive"
        elif not (directory / name).is_file():
            yield from _iter_layout_hints(directory / name)


def read_bronze(
    spark: SparkSession,
    path: str,
    layout: str | None = None,
    prefix: str = RAW_PREFIX,
    skip: DataFrame | None = None,
    since: date | None = None,
) -> DataFrame:
    """Read the raw files in a bronze layer, returning an empty DataFrame if it does not exist.

    A custom file name ``prefix`` used by another collector is normalized to ``RAW_PREFIX``.
    Files whose ``file_name`` is in ``skip``, or that were stored before the UTC date ``since``,
    are excluded without being opened.
    """

    def apply_filters(files: DataFrame) -> DataFrame:
        raw_files = _filter_raw_files(files, prefix)
        raw_files = (
            raw_files
            if since is None
            else raw_files.where(utc_date("modified_at") >= since)
        )
        return (
            raw_files
            if skip is None
            else raw_files.join(skip, "file_name", "left_anti")
        )

    layout = layout or detect_layout(spark, path)
    if layout == "files":
        listing = list_files(spark, {"bronze": path})
        return with_content(apply_filters(listing)).select(
            *_RECORD_TO_FILE_COLUMNS.values()
        )
    df = read_parquet_or_empty(
        spark, path, f"{_TABLE_SCHEMAS[layout]}, consume_date date"
    )
    if since is not None:
        df = df.where(isnull("consume_date") | (col("consume_date") >= since))
    return apply_filters(_to_file_schema(df, layout))


def stream_bronze(
    spark: SparkSession,
    path: str,
    layout: str | None = None,
    prefix: str = RAW_PREFIX,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read newly landed files as a stream. See :func:`read_bronze` for the batch equivalent."""
    layout = layout or detect_layout(spark, path)
    if layout != "files":
        df = stream_parquet(spark, path, _TABLE_SCHEMAS[layout], files_per_batch)
        return _filter_raw_files(_to_file_schema(df, layout), prefix)
    reader = create_file_stream_reader(
        spark, _BINARY_FILE_SCHEMA, files_per_batch
    ).format("binaryFile")
    files = reader.load(path, pathGlobFilter=f"{prefix}*{JSON_SUFFIX}").select(
        base_name("path").alias("file_name"),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("content"),
    )
    return _filter_raw_files(files, prefix)


def _to_file_schema(df: DataFrame, layout: str) -> DataFrame:
    """Normalize to the file schema, raising an error on null file names.

    A table read with the wrong layout is all NULL and must not be mistaken for an empty layer.
    """
    layout_error = raise_error(f"the raw layer is not in the {layout} layout")
    files = df.withColumnsRenamed(_RECORD_TO_FILE_COLUMNS).select(
        *_RECORD_TO_FILE_COLUMNS.values()
    )
    return files.withColumn("file_name", coalesce("file_name", layout_error))


def _filter_raw_files(files: DataFrame, prefix: str) -> DataFrame:
    normalized_name = overlay("file_name", lit(RAW_PREFIX), 1, len(prefix))
    return files.where(is_raw_name(col("file_name"), prefix)).withColumn(
        "file_name", normalized_name
    )


def with_lineage(files: DataFrame) -> DataFrame:
    """Parse ``consumed_at``, ``msg_partition`` and ``msg_offset`` from the file name.

    If any of them fails to parse, all three are null.
    """
    file_name = col("file_name")
    with_record_name = files.withColumn(
        "_name", when(is_record_name(file_name), file_name)
    )
    lineage_columns = parse_lineage(col("_name"))
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in lineage_columns))
    parsed = with_columns_no_pushdown(with_record_name, **lineage_columns).drop("_name")
    return parsed.withColumns(
        {name: when(is_complete, col(name)) for name in lineage_columns}
    )


def filter_files_with_offsets(files: DataFrame) -> DataFrame:
    """Return files whose name encodes a message partition and offset, with lineage columns."""
    return with_lineage(files).where(col("msg_offset").isNotNull())
