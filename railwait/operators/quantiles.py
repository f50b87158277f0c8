"""Exact per-key percentiles by iterative histogram refinement, without sorting or collecting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    signum,
    when,
)

from railwait.functions.numbers import truncating_div
from railwait.operators.lookup import join_lookup
from railwait.sources.scratch import materialize

# The initial histogram is logarithmic: integers below this value get a bucket each, and the full
# 64-bit range needs at most 90 times as many buckets.
_INITIAL_RESOLUTION = 4096

# Each refinement pass splits the remaining range into this many buckets.
_REFINEMENT_BUCKETS = 65536


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per key.

    Each result is the smallest value with at least the given percentage of rows at or below it.
    ``value_col`` is a non-null integer column and ``weight`` an optional frequency weight column.
    The output has the keys, ``total`` (the weighted row count) and one column per entry of
    ``percentiles``.

    Only bucket counts are shuffled. Each pass narrows to the bucket containing the target rank
    until a single value remains. This takes one pass for small values and at most five.
    """
    values_df = df.select(
        *keys,
        col(value_col).alias("_value"),
        (col(weight) if weight else lit(1)).alias("_rows")
    )
    double_value = col("_value").cast("double")
    initial_bucket = floor(
        signum(double_value) * log1p(F.abs(double_value)) * _INITIAL_RESOLUTION
    )
    target_rank = greatest(
        lit(1), truncating_div(col("total") * col("_percent") + 99, 100)
    )
    buckets_df = (
        _histogram(values_df, keys, initial_bucket)
        .withColumn("total", F.sum("_rows").over(Window.partitionBy(*keys)))
        .withColumn("_percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("_rank", target_rank)
    )
    search_keys = [*keys, "total", "_percent", "_rank"]
    ranges_df = materialize(_find_rank_buckets(buckets_df, search_keys))

    is_unresolved = col("_low") < col("_high")
    bucket_width = truncating_div(col("_high") - col("_low"), _REFINEMENT_BUCKETS) + 1
    while not ranges_df.where(is_unresolved).isEmpty():
        in_range_df = join_lookup(
            values_df, ranges_df.where(is_unresolved), keys
        ).where(col("_value").between(col("_low"), col("_high")))
        buckets_df = _histogram(
            in_range_df,
            search_keys,
            truncating_div(col("_value") - col("_low"), bucket_width),
        )
        ranges_df = materialize(
            ranges_df.where(~is_unresolved).unionByName(
                _find_rank_buckets(buckets_df, search_keys)
            )
        )

    percentile_cols = [
        F.max(when(col("_percent") == percent, col("_low"))).alias(name)
        for name, percent in percentiles.items()
    ]
    return ranges_df.groupBy(*keys, "total").agg(*percentile_cols)


def _histogram(values_df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Compute each bucket's row count, min and max value, and the row count of lower buckets."""
    buckets_df = values_df.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.sum("_rows").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_bucket"))
    return buckets_df.withColumn("_below", cumulative_count - col("_rows"))


def _find_rank_buckets(buckets_df: DataFrame, search_keys: Sequence[str]) -> DataFrame:
    """Return the value range containing each target rank, and the rank within that range."""
    local_rank = col("_rank") - col("_below")
    narrowed_cols = {
        "_rank": local_rank,
        "_low": when(local_rank == col("_rows"), col("_high")).otherwise(col("_low")),
        "_high": when(local_rank == 1, col("_low")).otherwise(col("_high")),
    }
    target_buckets_df = buckets_df.where(local_rank.between(1, col("_rows")))
    return target_buckets_df.withColumns(narrowed_cols).select(
        *search_keys, "_low", "_high"
    )
