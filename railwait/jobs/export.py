"""Stage a JSON copy of gold for upload."""

import logging
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, lit, row_number

from railwait import schemas
from railwait.errors import JobFailed
from railwait.functions.file_names import EXPORT_GLOB, EXPORT_PREFIX, JSON_SUFFIX
from railwait.session import run_concurrently
from railwait.sources.files import assemble_files, list_files
from railwait.sources.gold import to_gold
from railwait.sources.storage import Location, ManagedFolders

log = logging.getLogger(__name__)

ROWS_PER_PART = 1_000_000

_PART_GLOB = f"part-*{JSON_SUFFIX}"
_PARTS_LABEL = "parts=export"


def export_gold(
    gold: DataFrame,
    staging_path: str,
    files: int | None = None,
    rows_per_part: int = ROWS_PER_PART,
) -> list[str]:
    """Write gold as JSON lines to ``transformed_<n>.json`` files and return their names.

    The export overwrites the previous one, so it fails if the folder contains unrelated files.
    Without ``files``, each task writes its own file with no shuffle. On a mounted file system,
    files of more than ``rows_per_part`` rows are written in parallel by multiple tasks.
    """
    folder = Location(gold.sparkSession, staging_path)
    allowed = (EXPORT_GLOB, _PART_GLOB, f"{_PARTS_LABEL}-*", "_SUCCESS", "_temporary")
    unexpected = [
        name
        for name in folder.names()
        if not any(fnmatchcase(name, p) for p in allowed)
    ]
    if unexpected:
        raise JobFailed(
            f"{staging_path} holds more than an export, such as {unexpected[0]}"
        )

    df = to_gold(gold)
    if files is None:
        names = _write_per_task(df, folder)
    elif folder.is_mounted() and 0 < files * rows_per_part < df.count():
        names = _write_in_parts(df, folder, files, rows_per_part)
    else:
        names = _write_per_task(df.repartition(files), folder)
    log.info("staged %d files in %s", len(names), staging_path)
    return names


def _export_file_names(count: int) -> list[str]:
    return [f"{EXPORT_PREFIX}{index}{JSON_SUFFIX}" for index in range(count)]


def _write_per_task(df: DataFrame, folder: Location) -> list[str]:
    df.write.mode("overwrite").json(folder.path, compression="none")
    parts = [name for name in folder.names() if fnmatchcase(name, _PART_GLOB)]
    names = _export_file_names(len(parts))
    renames = (
        partial((folder / part).rename, folder / name)
        for part, name in zip(parts, names)
    )
    run_concurrently(folder.spark, renames)
    return names


def _write_in_parts(
    df: DataFrame, folder: Location, files: int, rows_per_part: int
) -> list[str]:
    """Write small part files without a shuffle, then concatenate them into the export files."""
    managed_folders = ManagedFolders()
    parts_dir = managed_folders.make(folder, _PARTS_LABEL)
    # Partition by a constant column so the part files are written to a run-specific subfolder.
    column, _, value = parts_dir.name.partition("=")
    writer = (
        df.withColumn(column, lit(value)).write.partitionBy(column).mode("overwrite")
    )
    writer = writer.options(
        partitionOverwriteMode="static", maxRecordsPerFile=rows_per_part
    )
    try:
        writer.json(folder.path, compression="none")
        results = assemble_files(
            _assign_parts_to_files(parts_dir, folder, files)
        ).collect()
    finally:
        managed_folders.remove(parts_dir)
    for result in results:
        if result.error is not None:
            raise JobFailed(f"could not write {result.target_path}: {result.error}")
    return _export_file_names(len(results))


def _assign_parts_to_files(
    parts_dir: Location, folder: Location, files: int
) -> DataFrame:
    """Assign each part file a ``target_path``, round-robin in order of size.

    The resulting files differ in size by at most one part.
    """
    listing = list_files(parts_dir.spark, {"parts": parts_dir.path}, recursive=False)
    index = (
        row_number().over(
            Window.partitionBy("layer").orderBy("size_bytes", "file_name")
        )
        - 1
    )
    path_prefix = f"{folder.qualified()}/{EXPORT_PREFIX}"
    path = concat(lit(path_prefix), (index % files).cast("string"), lit(JSON_SUFFIX))
    return listing.where(col("file_name").endswith(JSON_SUFFIX)).withColumn(
        "target_path", path
    )


def read_export(spark: SparkSession, staging_path: str) -> DataFrame:
    """Read an export with the gold schema, failing on malformed lines instead of yielding NULLs."""
    reader = spark.read.schema(schemas.GOLD)
    return reader.json(staging_path, mode="FAILFAST", pathGlobFilter=EXPORT_GLOB)
