"""Idempotently upload staged exports to date-partitioned keys, continuing after failures.

A ledger in the target store records each file's object key before the first attempt, and its
checksum after a successful upload. Only then is the file deleted, and only if the same run created
its staging folder. Other files stay in place for the folder's owner to clean up and are never
uploaded again.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    desc,
    lit,
    substr,
    when,
)

from railwait import schemas
from railwait.functions.file_names import (
    EXPORT_GLOB,
    base_name,
    build_object_key,
    is_export_name,
    parse_key_date,
)
from railwait.jobs.export import export_gold
from railwait.operators.ordering import top_rows_per_key
from railwait.operators.projection import union_all
from railwait.sources import file_tasks
from railwait.sources.batches import AppendTable, Batch
from railwait.sources.files import (
    RANGE_BYTES,
    assemble_files,
    list_files,
    remove_files_in_owned_folders,
    apply_file_action,
    write_files,
)
from railwait.sources.parquet import create_empty_df
from railwait.sources.storage import Location, ManagedFolders

log = logging.getLogger(__name__)

# Includes size and modification time, so a file restaged under the same name counts as new.
_FILE_KEY = ["file_path", "size_bytes", "modified_at"]
_CLAIM_COLUMNS = [*_FILE_KEY, "object_key", "claimed_at"]

_LEDGER_SCHEMA = (
    "file_path string, size_bytes bigint, modified_at timestamp, object_key string, "
    "claimed_at timestamp, sha256 string, error string"
)


@dataclass(frozen=True)
class UploadCounts:
    uploaded: int
    failed: int


def list_staged_exports(
    spark: SparkSession, staging: str, recursive: bool = False
) -> DataFrame:
    """List the export files in a staging folder."""
    files = list_files(spark, {"staging": staging}, recursive)
    return files.where(is_export_name(col("file_name")))


def _get_ledger_table(spark: SparkSession, target: str) -> AppendTable:
    return AppendTable(spark, f"{target}/_ledger/attempts", _LEDGER_SCHEMA)


def get_successful_uploads(spark: SparkSession, target: str) -> DataFrame:
    """Return successfully uploaded files with their object keys and checksums.

    A checksum ending in ``-<n>`` covers ``n`` byte ranges, as computed by :func:`assemble_files`.
    """
    return (
        _get_ledger_table(spark, target)
        .read()
        .where("sha256 IS NOT NULL")
        .drop("error")
    )


def get_uploaded_staging_files(
    spark: SparkSession, staging: str, target: str
) -> DataFrame:
    """Return uploaded files that remain in staging because a different run staged them."""
    staged = list_staged_exports(spark, staging, recursive=True)
    return staged.join(
        get_successful_uploads(spark, target), _FILE_KEY, "left_semi"
    ).select(*_FILE_KEY)


def _get_pending_uploads(
    files: DataFrame, ledger: DataFrame, timestamp: Column
) -> DataFrame:
    """Return staged files not yet uploaded, excluding those whose key a newer file claimed."""
    candidate_key = when(
        timestamp.isNotNull(), build_object_key(timestamp, col("file_name"))
    )
    staged = files.select(
        *_FILE_KEY, candidate_key.alias("offered_key"), lit(True).alias("is_staged")
    )
    file_states = (
        union_all([staged, ledger])
        .groupBy(*_FILE_KEY)
        .agg(
            coalesce(F.min("object_key"), F.min("offered_key")).alias("object_key"),
            coalesce(F.min("claimed_at"), current_timestamp()).alias("claimed_at"),
            (bool_or("is_staged") & (count("sha256") == 0)).alias("is_due"),
        )
    )
    latest_first = [desc("claimed_at"), desc("modified_at"), "file_path"]
    claims = file_states.where("object_key IS NOT NULL")
    return (
        top_rows_per_key(claims, ["object_key"], latest_first, 1)
        .where("is_due")
        .select(_CLAIM_COLUMNS)
    )


def _copy_claimed_files(
    claims: DataFrame, store: Location, range_bytes: int
) -> DataFrame:
    """Copy claimed files to their object keys and add each file's ``sha256`` or ``error``."""
    target_path = concat_ws("/", lit(store.qualified()), "object_key")
    files = claims.withColumn("target_path", target_path)
    is_large = lit(store.is_mounted()) & (col("size_bytes") > range_bytes)
    small_files = files.where(~is_large)
    large_files = files.where(is_large)
    copied = apply_file_action(
        small_files, "file_path", file_tasks.copy_file, "sha256 string, error string"
    )
    if not large_files.isEmpty():
        copied = copied.unionByName(
            large_files.join(assemble_files(large_files, range_bytes), "target_path")
        )
    return copied.drop("target_path")


def upload_files(
    files: DataFrame,
    target: str,
    timestamp: Column,
    drain: ManagedFolders | None = None,
    range_bytes: int = RANGE_BYTES,
) -> UploadCounts:
    """Copy the listed files byte for byte on the executors, skipping those already uploaded.

    ``timestamp`` sets the date in a new file's object key; where it is NULL, the file is only
    eligible for retry. Retries reuse the original key, so a retry after midnight cannot store a
    file under two dates. Files in the ``drain`` folders are deleted once the ledger records their
    upload. On a mounted file system, files larger than ``range_bytes`` are split across tasks.
    """
    spark = files.sparkSession
    ledger = _get_ledger_table(spark, target)
    claim_batch = Batch.fresh()
    attempt_batch = Batch.fresh()
    ledger.append(_get_pending_uploads(files, ledger.read(), timestamp), claim_batch)

    copied = _copy_claimed_files(
        ledger.read(claim_batch).select(_CLAIM_COLUMNS),
        Location(spark, target),
        range_bytes,
    )
    observation = Observation()
    metrics = count("sha256").alias("uploaded"), count("error").alias("failed")
    ledger.append(copied.observe(observation, *metrics), attempt_batch)
    if drain is not None:
        remove_files_in_owned_folders(
            ledger.read(attempt_batch).where("sha256 IS NOT NULL"), drain
        )
    counts = UploadCounts(**observation.get)
    log.log(logging.WARNING if counts.failed else logging.INFO, "%s", counts)
    return counts


def _timestamp_if_in_folder(folder: Location, timestamp: Column) -> Column:
    expected_path = concat_ws("/", lit(folder.qualified()), "file_name")
    return when(col("file_path") == expected_path, timestamp)


def _timestamp_or_now(timestamp: Column | None) -> Column:
    return lit(datetime.now(timezone.utc)) if timestamp is None else timestamp


def upload_exports(
    spark: SparkSession, staging: str, target: str, timestamp: Column | None = None
) -> UploadCounts:
    """Upload a staging folder's export files and retry failed uploads in its subfolders.

    ``timestamp`` defaults to the current time. If there are no files, the target is not touched.
    """
    files = list_staged_exports(spark, staging, recursive=True)
    if files.isEmpty():
        return UploadCounts(0, 0)
    return upload_files(
        files,
        target,
        _timestamp_if_in_folder(Location(spark, staging), _timestamp_or_now(timestamp)),
    )


def export_and_upload_gold(
    gold: DataFrame,
    staging: str,
    target: str,
    num_files: int | None = None,
    timestamp: Column | None = None,
) -> UploadCounts:
    """Export gold to a new folder under ``staging`` and move it to the store in one run.

    The export overwrites earlier exports for the same date. If those had more files, the stale
    ones are overwritten with empty files. Files that fail to upload stay in the folder and are
    retried by the next call to this function or :func:`upload_exports`.
    """
    spark = gold.sparkSession
    timestamp = _timestamp_or_now(timestamp)
    managed_folders = ManagedFolders()
    folder = managed_folders.make(Location(spark, staging), "export")
    exported_names = export_gold(gold, folder.path, num_files)

    name = base_name("object_key")
    same_date = (
        _get_ledger_table(spark, target)
        .read()
        .where(col("object_key") == build_object_key(timestamp, name))
    )
    path = concat_ws("/", lit(folder.qualified()), name).alias("file_path")
    stale_files = same_date.where(~name.isin(exported_names)).select(path).distinct()
    write_files(stale_files.withColumn("bytes", lit(b"")))

    staged = list_staged_exports(spark, staging, recursive=True)
    counts = upload_files(
        staged,
        target,
        _timestamp_if_in_folder(folder, timestamp),
        drain=managed_folders,
    )
    if counts.failed:
        log.warning("kept %d files under %s for the next run", counts.failed, staging)
    else:
        managed_folders.remove(folder)
    return counts


def list_stored_objects(spark: SparkSession, target: str) -> DataFrame:
    """List the export objects in the store with their sizes and recomputed checksums."""
    files = list_files(spark, {"export": f"{target}/gold"})
    exports = files.where(is_export_name(col("file_name")))
    checksums = apply_file_action(
        exports, "file_path", file_tasks.digest_file, "sha256 string"
    )
    key = substr("file_path", lit(len(Location(spark, target).qualified()) + 2))
    return checksums.select(key.alias("object_key"), "size_bytes", "sha256")


def read_store(spark: SparkSession, target: str) -> DataFrame:
    """Read the gold rows in the store with their ``export_date``, failing on malformed lines."""
    folder = Location(spark, target) / "gold"
    if not folder.exists():
        return create_empty_df(spark, f"export_date date, {schemas.GOLD}")
    reader = spark.read.schema(schemas.GOLD).option("recursiveFileLookup", True)
    df = reader.json(folder.path, mode="FAILFAST", pathGlobFilter=EXPORT_GLOB)
    return df.select(
        parse_key_date("_metadata.file_path").alias("export_date"),
        *schemas.GOLD_COLUMNS,
    )
