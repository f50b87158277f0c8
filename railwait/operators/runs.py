"""Gaps-and-islands aggregation that scales to arbitrarily long runs and key histories."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

# Maps a column name to its value in the previous row.
PreviousValueGetter = Callable[[str], Column]


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    continues: Callable[[PreviousValueGetter], Column],
    totals: Callable[[PreviousValueGetter], Mapping[str, Column]],
) -> DataFrame:
    """Merge each key's consecutive rows into one row per maximal run.

    Each input row is a partial run with the same schema as a complete run. ``continues`` tests
    whether a row belongs to the same run as the previous row. ``totals`` maps columns to their
    aggregates, for which previous-row values are NULL at the start of a run. All other columns
    take their value from the run's first row.

    ``blocks`` split the sort order into ranges, from finest to coarsest. There is one pass per
    level and a final pass over the whole key, each merging rows within a block. Only a block's
    first and last runs can extend into another block, so only those are shuffled together in the
    next pass. Interior runs are final and get a ``_lane`` salt to keep them spread across tasks.
    """
    columns = df.columns
    value_columns = [name for name in columns if name not in keys]
    partition_keys = [*keys, "_block", "_lane"]
    window = Window.partitionBy(*partition_keys).orderBy(*order)

    is_start = col("_is_start")
    aggregates = {
        **{name: F.max(when(is_start, col(name))) for name in value_columns},
        **totals(lambda name: when(~is_start, col("_previous")[name])),
        "_at_edge": bool_or("_at_edge"),
    }
    salt = coalesce("_lane", when(~col("_at_edge"), xxhash64("_block")))

    null_bigint = lit(None).cast("bigint")
    whole_key_block = lit(0)
    df = df.withColumns({"_lane": null_bigint, "_finer_block": null_bigint})
    for block in [*blocks, whole_key_block]:
        df = (
            _with_run_numbers(
                df.withColumn("_block", block), value_columns, window, continues
            )
            .groupBy(*partition_keys, "_run")
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .select(*columns, salt.alias("_lane"), col("_block").alias("_finer_block"))
        )
    return df.select(*columns)


def _with_run_numbers(
    df: DataFrame,
    value_columns: Sequence[str],
    window: WindowSpec,
    continues: Callable[[PreviousValueGetter], Column],
) -> DataFrame:
    """Number each block's runs by a running count of starts, and flag its first and last rows."""
    previous = col("_previous")
    neighbour_columns = {
        "_previous": lag(struct(*value_columns, "_finer_block")).over(window),
        "_is_last": lead(lit(False), default=True).over(window),
    }
    # The previous pass already established that runs from the same finer block are separate.
    same_finer_block = (previous["_finer_block"] == col("_finer_block")).eqNullSafe(
        True
    )
    continues_run = continues(lambda name: previous[name]).eqNullSafe(True)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumns(neighbour_columns)
        .withColumn("_at_edge", previous.isNull() | col("_is_last"))
        .withColumn("_is_start", previous.isNull() | same_finer_block | ~continues_run)
        .withColumn("_run", count_if("_is_start").over(cumulative_window))
    )
