"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from railwait.errors import JobFailed
from railwait.sources.parquet import read_parquet, write_parquet
from railwait.sources.storage import Location, ManagedFolders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise JobFailed(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="railwait-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folders = ManagedFolders()
    folder = folders.make(get_checkpoint_folder(spark), label)
    folders.remove_at_exit(folder)
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new, empty shared folder that is deleted when the context exits."""
    folders = ManagedFolders()
    folder = folders.make(get_checkpoint_folder(spark), label)
    try:
        yield folder.path
    finally:
        folders.remove(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows so that downstream steps do not recompute the input."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Write the rows to Parquet and return the reloaded DataFrame and its row count.

    Loops use this instead of :func:`materialize` because reloading also resets the optimizer's
    size estimates, which would otherwise multiply with every join.
    """
    row_count = write_parquet(rows, path, partition_by)
    return read_parquet(rows.sparkSession, path, rows.schema), row_count
