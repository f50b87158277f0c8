"""Partitioning helpers for balancing work across tasks and handling key skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

Transform = Callable[[DataFrame], DataFrame]

# Lower bound on the hot-key row threshold, regardless of table size.
SMALL_ROW_COUNT = 2_000

_BUCKETS_PER_TASK = 8

# monotonically_increasing_id is the partition ID times this value, plus a 0-based row index.
_IDS_PER_TASK = 2**33


def row_index_in_partition() -> Column:
    """Return each row's 0-based index within its partition."""
    return monotonically_increasing_id() % _IDS_PER_TASK


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it would otherwise leave most cores idle.

    Spark sizes scan tasks by bytes on disk, and JSON compresses about 30x in Parquet, so a
    single small file can take many seconds to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition small, compute-heavy rows by key across all cores, regardless of byte size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    hot: Transform,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Apply a skew-safe transform to hot keys and a cheaper one to the rest, then union them.

    ``ordinary`` may process all rows of a key in one task, which usually saves shuffles. ``hot``
    must produce the same result without doing so.

    A first pass hashes the key columns into a fixed number of buckets and counts their rows. All
    keys in a bucket are treated as hot if it exceeds half the average partition's row count.

    If ``rows_per_task`` is set, the input to ``ordinary`` is repartitioned by key based on its row
    count. Spark would otherwise size partitions by compressed bytes and cap their number at the
    session's shuffle partition count.
    """
    num_partitions = shuffle_partition_count(df.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(num_partitions * _BUCKETS_PER_TASK))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    hot_threshold = max(
        SMALL_ROW_COUNT, sum(bucket_sizes.values()) / num_partitions / 2
    )
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > hot_threshold
    ]

    def maybe_repartition(ordinary_df: DataFrame) -> DataFrame:
        if rows_per_task is None:
            return ordinary_df
        required_partitions = math.ceil(
            sum(size for size in bucket_sizes.values() if size <= hot_threshold)
            / rows_per_task
        )
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        return ordinary_df.repartition(max(num_cores, required_partitions), *keys)

    if not hot_buckets:
        return ordinary(maybe_repartition(df))
    is_hot = bucket.isin(hot_buckets)
    return ordinary(maybe_repartition(df.where(~is_hot))).unionByName(
        hot(df.where(is_hot))
    )
