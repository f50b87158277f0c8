"""Deterministic stratified sampling with a fixed sample size per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from railwait.operators.ordering import top_rows_per_key


def sample_per_key(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per key uniformly without replacement, or all rows if it has fewer.

    Adds ``weight``, the key's row count divided by its sampled row count. Randomness is hash-based,
    so the sample is independent of file layout, partitioning and task retries.
    """
    join_key = struct(*keys).alias("_key")
    counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    weights = counts.select(
        join_key, greatest(col("_rows") / size, lit(1.0)).alias("weight")
    )
    return (
        _draw_sample(df, keys, size, seed)
        .select("*", join_key)
        .join(weights, "_key")
        .drop("_key")
    )


def _uniform(seed: int, *values: Column | str) -> Column:
    """Hash the seed and values to a uniform number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *values), 12) + 0.5) / 2.0**52


def _draw_sample(df: DataFrame, keys: Sequence[str], size: int, seed: int) -> DataFrame:
    """Give each row an exponentially distributed score and keep the ``size`` lowest per key.

    Duplicate rows are aggregated to a count and their scores generated in ascending order. With
    ``n`` duplicates remaining, the next increment has rate ``n``, so every row is equally likely
    to be sampled.
    """
    columns = df.columns
    # The hash skips NULLs, so add null flags to distinguish (NULL, x) from (x, NULL).
    hash_inputs = [*columns, *(isnull(name) for name in columns)]

    def draw_increment(copy_index: Column) -> Column:
        return -log(_uniform(seed, *hash_inputs, copy_index)) / (
            col("_copies") - copy_index
        )

    row_counts = df.groupBy(*columns).agg(count("*").alias("_copies"))
    scored = row_counts.withColumn("_first", draw_increment(lit(0)))
    candidates = top_rows_per_key(scored, keys, ["_first", *columns], size)

    max_copy_index = least("_copies", lit(size)).cast("int") - 1
    exploded = candidates.withColumn("_copy", explode(sequence(lit(0), max_copy_index)))
    copy_window = Window.partitionBy(*keys, "position").orderBy("_copy")
    exploded = exploded.withColumn(
        "_time", F.sum(draw_increment(col("_copy"))).over(copy_window)
    )
    return top_rows_per_key(exploded, keys, ["_time", *columns], size).select(*columns)
