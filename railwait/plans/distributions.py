"""Wait time distributions by line, station and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    when,
)

from railwait.functions.clock import MINUTE, is_weekend, utc_hour
from railwait.functions.numbers import floor_div
from railwait.functions.waits import BANDS, band_color, minutes, total_seconds
from railwait.operators.ordering import with_running_totals
from railwait.operators.projection import filter_not_null
from railwait.operators.quantiles import exact_percentiles

_BINS_PER_BLOCK = 65_536


def line_wait_distribution(gold: DataFrame) -> DataFrame:
    """Build each line's wait histogram in one-minute bins, with per-bin and cumulative shares."""
    wait_minute = floor_div(col("seconds"), MINUTE).alias("wait_minute")
    bins = gold.groupBy("line_name", wait_minute).agg(count("*").alias("arrivals"))
    totals = with_running_totals(
        bins,
        keys=["line_name"],
        order=["wait_minute"],
        block=floor_div(col("wait_minute"), _BINS_PER_BLOCK),
        totals={"so_far": (F.sum, "arrivals")},
        overall={"line_total": "so_far"},
    )
    return totals.select(
        *bins.columns,
        (col("arrivals") / col("line_total")).alias("share"),
        (col("so_far") / col("line_total")).alias("cumulative_share"),
    )


def station_wait_stats(gold: DataFrame) -> DataFrame:
    """Compute arrival and line counts, mean wait and exact wait percentiles per station."""
    valid_rows = filter_not_null(gold, "station")
    percentile_levels = {
        "min_seconds": 0,
        "median_seconds": 50,
        "p90_seconds": 90,
        "max_seconds": 100,
    }
    station_stats = valid_rows.groupBy("station").agg(
        count("*").alias("arrivals"),
        count_distinct("line_name").alias("lines"),
        minutes(avg("seconds")).alias("avg_minutes"),
    )
    percentiles = exact_percentiles(
        valid_rows, ["station"], "seconds", percentile_levels
    ).drop("total")
    return station_stats.join(percentiles, "station")


def wait_rollup(gold: DataFrame) -> DataFrame:
    """Roll up wait statistics and band counts at network, line and line-station level.

    The rollup runs on totals pre-aggregated by line and station, so the input rows are aggregated
    only once.
    """
    seconds = col("seconds")
    pre_aggregated = gold.groupBy("line_name", "station").agg(
        count("*").alias("rows"),
        total_seconds(seconds).alias("total"),
        F.min(seconds).alias("least"),
        *(count_if(band_color(seconds) == color).alias(color) for color in BANDS),
    )
    level = (
        when(grouping("line_name") == 1, "network")
        .when(grouping("station") == 1, "line")
        .otherwise("station")
    )
    rollup = pre_aggregated.rollup("line_name", "station").agg(
        F.sum("rows").alias("arrivals"),
        minutes(F.sum("total") / F.sum("rows")).alias("avg_minutes"),
        minutes(F.min("least")).alias("min_minutes"),
        *(F.sum(color).alias(color) for color in BANDS),
        level.alias("level"),
    )
    return rollup.where(col("arrivals") > 0).select(
        "level", *rollup.drop("level").columns
    )


def hourly_wait_profile(predictions: DataFrame) -> DataFrame:
    """Aggregate the wait for the next train by line, weekday or weekend, and UTC hour."""
    upcoming = filter_not_null(predictions, "line_name", "station").where(
        col("seconds") >= 0
    )
    readings = upcoming.groupBy("line_name", "station", "ingested_at").agg(
        F.min("seconds").alias("seconds")
    )
    return readings.groupBy(
        "line_name",
        is_weekend("ingested_at").alias("is_weekend"),
        utc_hour("ingested_at").alias("hour_of_day"),
    ).agg(
        count("*").alias("readings"),
        minutes(avg("seconds")).alias("avg_next_minutes"),
        minutes(F.max("seconds")).alias("max_next_minutes"),
    )
