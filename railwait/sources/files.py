"""Distributed file listing and file operations using DataFrames.

Spark's built-in file sources skip empty and hidden files and hold the entire listing in one
process. Here the executors list the tree one level at a time. When a level has fewer folders
than there are cores, each folder is sharded across several tasks.
"""

import math
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railwait.functions.numbers import truncating_div
from railwait.operators.partitioning import spread
from railwait.operators.projection import union_all
from railwait.sources import file_tasks
from railwait.sources.parquet import create_empty_df
from railwait.sources.scratch import materialize
from railwait.sources.storage import Location, ManagedFolders

LISTING_SCHEMA = "layer string, file_path string, file_name string, size_bytes bigint, modified_at timestamp"

RANGE_BYTES = 128 * 1024 * 1024


def list_files(
    spark: SparkSession, layers: Mapping[str, str], recursive: bool = True
) -> DataFrame:
    """List the files in each layer's folder. Missing folders produce no rows."""
    folders = {layer: Location(spark, path) for layer, path in layers.items()}
    roots = [
        struct(lit(layer).alias("layer"), lit(folder.qualified()).alias("file_path"))
        for layer, folder in folders.items()
        if folder.exists()
    ]
    if not roots:
        return create_empty_df(spark, LISTING_SCHEMA)

    schema = StructType.fromDDL(f"{LISTING_SCHEMA}, is_folder boolean")
    list_folders = partial(file_tasks.list_folders, to_arrow_schema(schema))
    cores = spark.sparkContext.defaultParallelism
    tasks = spark.range(len(roots) * cores, numPartitions=len(roots) * cores)
    root = array(*roots)[truncating_div(col("id"), cores)]
    pending = tasks.select(inline(array(root)), col("id") % cores)
    num_shards = cores
    levels = []
    while True:
        pending = pending.toDF("layer", "file_path", "share").withColumn(
            "shares", lit(num_shards)
        )
        metrics = Observation()
        entries = pending.mapInArrow(list_folders, schema)
        levels.append(
            materialize(
                entries.observe(metrics, count_if("is_folder").alias("folders"))
            )
        )
        if not recursive or not metrics.get["folders"]:
            return union_all(levels).where(~col("is_folder")).drop("is_folder")
        subfolders = levels[-1].where("is_folder")
        num_shards = math.ceil(cores / metrics.get["folders"])
        shard_ids = explode(sequence(lit(0), lit(num_shards - 1)))
        pending = subfolders.select("layer", "file_path", shard_ids).repartition(cores)


def apply_file_action(
    df: DataFrame, key: str, action: Callable, added_schema: str
) -> DataFrame:
    """Run a :mod:`file_tasks` action on each row; ``added_schema`` declares the new columns."""
    return _map_file_action(spread(df, key), action, added_schema)


def _map_file_action(df: DataFrame, action: Callable, added_schema: str) -> DataFrame:
    schema = StructType(df.schema.fields + StructType.fromDDL(added_schema).fields)
    process_partition = partial(
        file_tasks.for_each_row, action, to_arrow_schema(schema)
    )
    return df.mapInArrow(process_partition, schema)


def _run_for_each(files: DataFrame, action: Callable) -> None:
    results = apply_file_action(files, "file_path", action, "struct<>")
    results.write.format("noop").mode("append").save()


def write_files(files: DataFrame) -> None:
    """Write each row's ``bytes`` to its ``file_path``."""
    _run_for_each(files.select("file_path", "bytes"), file_tasks.write_file)


def assemble_files(sources: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Concatenate the source files for each ``target_path``, ordered by source path.

    Each task copies one byte range into a hidden temp file, so targets must be on a mounted file
    system. When the result is evaluated, each target is committed atomically or gets an ``error``.
    As in a multipart upload, ``sha256`` is the hash of the range digests, followed by a dash and
    the range count.
    """
    size = col("size_bytes")
    starts = sequence(lit(0), greatest(size - 1, lit(0)), lit(range_bytes))
    target_window = Window.partitionBy("target_path")
    temp_path = regexp_replace(
        "target_path", r"/([^/]*)\z", f"/.uploading-{uuid.uuid4().hex}-$1"
    )
    ranges = materialize(
        sources.select(
            "file_path", "size_bytes", "target_path", explode(starts).alias("start")
        )
        .withColumn("length", least(size - col("start"), lit(range_bytes)))
        .withColumn(
            "end", F.sum("length").over(target_window.orderBy("file_path", "start"))
        )
        .withColumn("offset", col("end") - col("length"))
        .withColumns(
            {
                "target_bytes": F.sum("length").over(target_window),
                "draft_path": temp_path,
            }
        )
    )
    tasks = ranges.repartition(max(1, ranges.count()))
    result_schema = "sha256 string, inode string, error string"
    # Materialize so that no range is rewritten after its temp file has been renamed.
    copied_ranges = materialize(
        _map_file_action(tasks, file_tasks.copy_range, result_schema)
    )
    digests = sort_array(collect_list(struct("offset", "sha256")))["sha256"]
    digest = concat_ws("-", sha2(unhex(array_join(digests, "")), 256), count("*"))
    temp_files = copied_ranges.groupBy("target_path", "draft_path").agg(
        when(count("error") == 0, digest).alias("sha256"),
        F.min("inode").alias("inode"),
        F.min("error").alias("error"),
    )
    results = _map_file_action(temp_files, file_tasks.finish_draft, "struct<>")
    return results.select("target_path", "sha256", "error")


def remove_files_in_owned_folders(
    files: DataFrame, owned_folders: ManagedFolders
) -> None:
    """Delete only the listed files that are directly in a folder created by this run."""
    if folders := frozenset(folder.qualified() for folder in owned_folders):
        _run_for_each(
            files.select("file_path"), partial(file_tasks.remove_file, folders)
        )


def with_content(files: DataFrame) -> DataFrame:
    """Add each listed file's text as ``content``."""
    binary_df = apply_file_action(
        files, "file_path", file_tasks.read_file, "bytes binary"
    )
    return binary_df.withColumn("content", col("bytes").cast("string")).drop("bytes")
