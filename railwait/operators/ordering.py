"""Top-N, running totals and ranking without sorting all of a key's rows in one task."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    first,
    lit,
    row_number,
    spark_partition_id,
)

from railwait.functions.constants import nested_literal
from railwait.operators.partitioning import (
    row_index_in_partition,
    shuffle_partition_count,
)
from railwait.operators.projection import union_all
from railwait.sources.scratch import materialize

# An aggregate that can merge its own partial results (sum, min or max), and its input column.
AggregateSpec = tuple[Callable[[str], Column], str]


def top_rows(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows by ``order``, with a leading 1-based ``position`` column."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(count).select(position.alias("position"), "*")


def top_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based ``position`` column.

    Spark also applies the limit map-side, so a hot key shuffles only a few rows.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= count)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    totals: Mapping[str, AggregateSpec],
    include_current: bool = True,
    overall: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates over each key's rows up to the current row.

    ``block`` splits the ordered rows into ranges and must be non-decreasing along ``order``. Each
    block is pre-aggregated, receives a seed row with the totals of the preceding blocks, and is
    then scanned independently. ``overall`` maps additional output columns to entries of
    ``totals``; each holds that aggregate's final value for the key.
    """
    overall = overall or {}
    df = df.withColumns(
        {
            "_block": block,
            **{name: col(input_col) for name, (_, input_col) in totals.items()},
        }
    )
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds_df = (
        df.groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()))
        .select(
            *keys,
            "_block",
            lit(True).alias("_seed"),
            *(
                agg_fn(name).over(preceding_window).alias(name)
                for name, (agg_fn, _) in totals.items()
            ),
            *(
                totals[name][0](name).over(key_window).alias(output_col)
                for output_col, name in overall.items()
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(desc_nulls_last("_seed"), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    columns = {
        name: agg_fn(name).over(running_window) for name, (agg_fn, _) in totals.items()
    }
    columns |= {name: first(name).over(running_window) for name in overall}
    totals_df = union_all([df, seeds_df]).withColumns(columns)
    return totals_df.where(col("_seed").isNull()).drop("_block", "_seed")


def with_ranks(df: DataFrame, orderings: Mapping[str, Sequence[Column]]) -> DataFrame:
    """Add a 1-based global rank column for each ordering, which must be ascending with no ties.

    Each range partition is sorted and numbered locally, then offset by the row count of the
    preceding partitions.
    """
    num_partitions = shuffle_partition_count(df.sparkSession)
    for rank_col, order in orderings.items():
        sorted_df = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(
            *order
        )
        index_cols = {
            "_range": spark_partition_id(),
            rank_col: row_index_in_partition(),
        }
        indexed_df = materialize(sorted_df.withColumns(index_cols))
        partition_sizes = dict(indexed_df.groupBy("_range").count().collect())
        offsets = list(
            accumulate(
                (partition_sizes.get(i, 0) for i in range(num_partitions)), initial=1
            )
        )
        offset = nested_literal(offsets, "array<bigint>")[col("_range")]
        df = indexed_df.withColumn(rank_col, offset + col(rank_col)).drop("_range")
    return df
