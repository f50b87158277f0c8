"""Changes in metrics and rankings over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    unix_date,
    when,
)

from railwait.functions.clock import (
    CYCLE_SECONDS,
    DAY,
    HOUR,
    period_index,
    period_start,
    utc_date,
)
from railwait.functions.waits import minutes, total_seconds
from railwait.operators.lookup import join_lookup
from railwait.operators.ordering import top_rows_per_key, with_running_totals
from railwait.operators.partitioning import split_hot_keys
from railwait.operators.projection import filter_not_null
from railwait.operators.timeline import (
    assign_time_blocks,
    with_previous,
    with_trailing_moments,
)
from railwait.schemas import APPROACH_KEYS, APPROACH_SORT_KEYS
from railwait.sources.gold import filter_valid_waits
from railwait.sources.scratch import materialize


def kpi_history(predictions: DataFrame) -> DataFrame:
    """Compute the cumulative KPIs after each pipeline cycle that wrote data.

    A station counts as new in the cycle of its first row, which turns the distinct count into a
    running sum. A single scan computes both the cycle totals and each station's first cycle.
    """
    gold = filter_valid_waits(predictions).withColumn(
        "cycle", period_index("consumed_at", CYCLE_SECONDS)
    )
    is_cycle_group = isnotnull("cycle")
    cycle_stats = materialize(
        gold.groupingSets([["cycle"], ["station"]], "cycle", "station")
        .agg(
            period_start(F.min("consumed_at"), CYCLE_SECONDS).alias("cycle_start"),
            when(is_cycle_group, count("*")).alias("rows"),
            when(is_cycle_group, total_seconds(col("seconds"))).alias("total"),
            when(is_cycle_group, F.min("seconds")).alias("least"),
        )
        .groupBy("cycle_start")
        .agg(
            F.sum("rows").alias("new_arrivals"),
            count("station").alias("new_stations"),
            F.sum("total").alias("total"),
            F.min("least").alias("least"),
        )
    )
    totals = {
        "arrivals": (F.sum, "new_arrivals"),
        "stations": (F.sum, "new_stations"),
        "total": (F.sum, "total"),
        "least": (F.min, "least"),
    }
    day = period_index("cycle_start", DAY)
    return with_running_totals(cycle_stats, [], ["cycle_start"], day, totals).select(
        "cycle_start",
        "new_arrivals",
        "arrivals",
        "stations",
        minutes(col("total") / col("arrivals")).alias("avg_wait_min"),
        minutes(col("least")).alias("next_train_min"),
    )


def daily_busiest_stations(predictions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's busiest stations, with their rank on the previous day that has data.

    To avoid ranking every station, a top station's previous rank is computed as one plus the
    number of stations that outranked it on that day.
    """
    valid_rows = filter_not_null(predictions, "station", "seconds")
    daily_counts = valid_rows.groupBy(
        utc_date("ingested_at").alias("service_date"), "station"
    )
    daily_counts = materialize(daily_counts.agg(count("*").alias("arrivals")))
    top_stations = top_rows_per_key(
        daily_counts, ["service_date"], [desc("arrivals"), "station"], top_n
    )

    # An unpartitioned window is safe here because it covers only the top few stations per day.
    prior_days_window = Window.orderBy(unix_date("service_date")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    top_stations = top_stations.withColumn(
        "then", F.max("service_date").over(prior_days_window)
    )
    previous_counts = daily_counts.toDF("then", "station", "arrivals_then")
    top_stations = materialize(
        top_stations.join(previous_counts, ["then", "station"], "left")
    )

    station_pairs = join_lookup(
        daily_counts.toDF("then", "rival", "rival_arrivals"), top_stations, ["then"]
    )
    count_diff = col("rival_arrivals") - col("arrivals_then")
    previous_ranks = (
        station_pairs.where(
            (count_diff > 0) | ((count_diff == 0) & (col("rival") <= col("station")))
        )
        .groupBy("service_date", "position")
        .agg(count("*").cast("int").alias("previous_position"))
    )
    ranked = top_stations.join(previous_ranks, ["service_date", "position"], "left")
    return ranked.select(
        "service_date", "position", "station", "arrivals", "previous_position"
    )


def wait_anomalies(
    predictions: DataFrame,
    lookback: int = HOUR,
    min_polls: int = 5,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Flag anomalies by the z-score of each poll's mean wait against the line's recent polls.

    The standard deviation is floored at one second, so a constant history does not make every
    change an anomaly.
    """
    polls = (
        filter_not_null(predictions, "line_name", "seconds")
        .groupBy("line_name", "ingested_at")
        .agg(avg("seconds").alias("avg_seconds"))
    )
    rolling_stats = with_trailing_moments(
        polls, ["line_name"], "ingested_at", "avg_seconds", lookback
    )
    baseline = when(col("trailing_count") >= min_polls, col("trailing_mean"))
    z_score = (col("avg_seconds") - baseline) / greatest("trailing_stddev", lit(1.0))
    return rolling_stats.select(
        *polls.columns,
        col("trailing_count").alias("history_polls"),
        baseline.alias("baseline_seconds"),
        z_score.alias("z_score"),
        (F.abs(z_score) > z_threshold).eqNullSafe(True).alias("is_anomaly"),
    )


def poll_changes(predictions: DataFrame, within: int = 300) -> DataFrame:
    """Count the predictions added, retained and removed since the line's previous poll.

    An item is retained if it was last seen at the previous poll's timestamp, which avoids a
    self-join. Rows are partitioned by line and time block (one hour by default), so each task
    counts complete polls.
    """
    items = filter_not_null(predictions, *APPROACH_KEYS).select(
        *APPROACH_KEYS, "ingested_at"
    )
    partition_keys = ["line_name", "_block"]
    poll_counts = split_hot_keys(
        assign_time_blocks(items, "ingested_at", within),
        partition_keys,
        ordinary=lambda df: _count_poll_items(df.repartition(*partition_keys)),
        hot=lambda df: _count_poll_items(df.distinct()),
    )
    lag_columns = {"previous_at": "ingested_at", "previous_items": "items"}
    lagged = with_previous(
        poll_counts, ["line_name"], "ingested_at", within, lag_columns
    )
    retained_count = when(
        col("freshest") == col("previous_at"), col("freshest_items")
    ).otherwise(0)
    return filter_not_null(lagged, "previous_at").select(
        "line_name",
        "ingested_at",
        "previous_at",
        (col("items") - retained_count).alias("appeared"),
        retained_count.alias("stayed"),
        (col("previous_items") - retained_count).alias("vanished"),
    )


def _count_poll_items(items: DataFrame) -> DataFrame:
    """Count the distinct items in each poll.

    ``freshest`` is the latest earlier timestamp at which any of them was seen, and
    ``freshest_items`` is how many of them were seen at that timestamp.
    """
    poll_keys = ["line_name", "_block", "ingested_at"]
    approach_window = Window.partitionBy(*APPROACH_SORT_KEYS, "_block").orderBy(
        "ingested_at"
    )
    return (
        items.withColumn("last_seen", lag("ingested_at").over(approach_window))
        .where(col("_own") & ~col("last_seen").eqNullSafe(col("ingested_at")))
        .groupBy(*poll_keys, "last_seen")
        .count()
        .groupBy(*poll_keys)
        .agg(
            F.sum("count").alias("items"),
            F.max("last_seen").alias("freshest"),
            max_by("count", "last_seen").alias("freshest_items"),
        )
        .drop("_block")
    )
