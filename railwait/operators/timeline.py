"""Time-series windows and joins, partitioned into time blocks to bound the work per task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from railwait.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    period_index,
    add_seconds,
    seconds_between,
)

# Default block length as a multiple of the lookback, so about one row in twelve is replicated.
_LOOKBACKS_PER_BLOCK = 12

_SPAN_SALTS = 128


def assign_time_blocks(
    df: DataFrame, time_col: str, lookback: int, block_seconds: int | None = None
) -> DataFrame:
    """Assign each row to a time ``_block``, replicating boundary rows into the adjacent block.

    ``_own`` is true for original rows and false for replicas. A window partitioned by key and
    ``_block`` then includes every row up to ``lookback`` seconds before each original row, or
    after it if ``lookback`` is negative.
    """
    block_seconds = block_seconds or abs(lookback) * _LOOKBACKS_PER_BLOCK
    own_block = period_index(time_col, block_seconds)
    overlap_block = period_index(add_seconds(time_col, lookback), block_seconds)
    blocks = when(own_block == overlap_block, array(own_block)).otherwise(
        array(own_block, overlap_block)
    )
    return df.withColumn("_block", explode(blocks)).withColumn(
        "_own", col("_block") == own_block
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    within: int,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add lag columns per key, NULL if the previous row is more than ``within`` seconds earlier.

    ``columns`` maps each output column name to its source column.
    """
    window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    is_in_range = seconds_between(lag(time_col).over(window), time_col) <= within
    lag_columns = {
        name: when(is_in_range, lag(source).over(window))
        for name, source in columns.items()
    }
    lagged = assign_time_blocks(df, time_col, within).withColumns(lag_columns)
    return lagged.where("_own").drop("_block", "_own")


def with_time_to_next_other_label(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label_col: str,
    within: int,
    output_col: str,
) -> DataFrame:
    """Add the seconds until the key's next row with a different label, from 0 to ``within``.

    Rows must be unique by keys, time and label. In descending time order, the next such row changes
    only when the label changes, so a single scan replaces a self-join on the keys.
    """
    desc_window = Window.partitionBy(*keys, "_block").orderBy(desc(time_col), label_col)
    change_time = when(
        lag(label_col).over(desc_window) != col(label_col),
        lag(time_col).over(desc_window),
    )
    is_tied = lead(time_col).over(desc_window) == col(time_col)
    flagged = assign_time_blocks(df, time_col, -within, 2 * within).withColumns(
        {"_change": change_time, "_tied": is_tied}
    )
    next_change_time = F.min("_change").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    wait = when(col("_tied"), 0.0).otherwise(
        seconds_between(time_col, next_change_time)
    )
    result = flagged.withColumn(output_col, when(wait <= within, wait))
    return result.where("_own").drop("_block", "_own", "_change", "_tied")


def with_trailing_moments(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, within: int
) -> DataFrame:
    """Add rolling statistics over each key's strictly earlier rows, up to ``within`` seconds back.

    Adds ``trailing_count``, ``trailing_mean`` and ``trailing_stddev`` (sample standard deviation)
    of ``value_col``. The block length equals the lookback, so a row's history is the tail of the
    previous block plus the head of its own. Both are expanding window frames, so the cost is linear
    regardless of row density, and pooling their statistics avoids subtracting large sums.
    """
    window = Window.partitionBy(*keys, "_block")
    frames = {
        "head": window.orderBy("_micros").rangeBetween(Window.unboundedPreceding, -1),
        "tail": window.orderBy(desc("_micros")).rangeBetween(
            Window.unboundedPreceding, within * MICROS_PER_SECOND
        ),
    }
    frame_stats = {}
    for frame_name, frame in frames.items():
        frame_value = when(col("_own") == (frame_name == "head"), col(value_col))
        frame_stats[f"_{frame_name}"] = struct(
            F.count(frame_value).over(frame).alias("size"),
            coalesce(avg(frame_value).over(frame), lit(0.0)).alias("mean"),
            coalesce(var_pop(frame_value).over(frame), lit(0.0)).alias("variance"),
        )
    block_rows = assign_time_blocks(df, time_col, within, within).withColumn(
        "_micros", unix_micros(time_col)
    )

    head, tail = col("_head"), col("_tail")
    count = head["size"] + tail["size"]
    total = head["size"] * head["mean"] + tail["size"] * tail["mean"]
    sum_squared_deviations = (
        head["size"] * head["variance"]
        + tail["size"] * tail["variance"]
        + try_divide(
            (head["mean"] - tail["mean"]) ** 2 * head["size"] * tail["size"], count
        )
    )
    return (
        block_rows.withColumns(frame_stats)
        .where("_own")
        .select(
            *df.columns,
            count.alias("trailing_count"),
            try_divide(total, count).alias("trailing_mean"),
            when(count > 1, sqrt(try_divide(sum_squared_deviations, count - 1))).alias(
                "trailing_stddev"
            ),
        )
    )


def join_spans(
    df: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span_cols: tuple[str, str],
) -> DataFrame:
    """Join rows to their key's single summary row, whose ``span_cols`` must bound their timestamps.

    The join is salted by hour. A short-lived key needs only one or two replicas of its summary,
    while a long-lived key is distributed across up to ``_SPAN_SALTS`` tasks.
    """
    first_hour, last_hour = (period_index(bound, HOUR) for bound in span_cols)
    hours = explode(
        sequence(first_hour, least(last_hour, first_hour + _SPAN_SALTS - 1))
    )
    salt = pmod("_salt", lit(_SPAN_SALTS))
    salted_rows = df.withColumn("_salt", period_index(time_col, HOUR)).withColumn(
        "_salt", salt
    )
    salted_spans = spans.withColumn("_salt", hours).withColumn("_salt", salt)
    return salted_rows.join(salted_spans, [*keys, "_salt"]).drop("_salt")
