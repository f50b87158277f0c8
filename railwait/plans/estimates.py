"""Approximate aggregates from fixed-size sketches, trading exactness for a single cheap pass."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from railwait.functions.clock import utc_date
from railwait.operators.projection import filter_not_null
from railwait.sources.gold import filter_valid_waits

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# With 2**14 registers, a HyperLogLog distinct count has a standard error of 0.8%.
_LOG_REGISTERS = 14

# A frequent-items sketch with m counters has an error of at most this factor * row count / m.
_FREQUENT_ITEMS_ERROR = 3.5


def wait_quantiles(gold: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate median and tail waits per line and network-wide. Each is an observed value."""
    estimates = percentile_approx(
        "seconds", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    rollup = gold.rollup("line_name").agg(
        when(grouping("line_name") == 1, "network").otherwise("line").alias("scope"),
        count("*").alias("arrivals"),
        estimates.alias("estimates"),
    )
    quantile_columns = (
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return rollup.where(col("arrivals") > 0).select(
        "scope", "line_name", "arrivals", *quantile_columns
    )


def distinct_counts(predictions: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct arrival ids and stations per day and over the trailing ``window_days``.

    Sketches are built once per day, then unioned to cover each trailing window.
    """

    def build_sketch(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, _LOG_REGISTERS)

    def estimate_union(sketches: Column | str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketches))

    def get_daily_value(value: Column) -> Column:
        return F.max(when(col("later") == 0, value))

    daily_sketches = (
        filter_valid_waits(predictions)
        .groupBy(utc_date("ingested_at").alias("day"))
        .agg(
            count("*").alias("rows"),
            build_sketch("arrival_id").alias("ids"),
            build_sketch("station").alias("stations"),
        )
    )
    rolling_counts = (
        daily_sketches.withColumn(
            "later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", "later").alias("service_date"))
        .agg(
            get_daily_value(col("rows")).alias("arrivals"),
            get_daily_value(hll_sketch_estimate("ids")).alias("ids_day"),
            get_daily_value(hll_sketch_estimate("stations")).alias("stations_day"),
            estimate_union("ids").alias("ids_week"),
            estimate_union("stations").alias("stations_week"),
        )
    )
    return filter_not_null(rolling_counts, "arrivals")


def busy_stations(
    gold: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find every station with at least ``min_share`` of the rows that have a non-null station.

    Regardless of station name cardinality, the count error is at most ``max_error`` times the row
    count. Stations just below the threshold may therefore be included.
    """
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    top_stations = call_function(
        "approx_top_k", col("station"), lit(top_k), lit(num_counters)
    )
    return (
        filter_not_null(gold, "station")
        .agg(top_stations.alias("leaders"), count("*").alias("total_arrivals"))
        .select(inline("leaders").alias("station", "est_arrivals"), "total_arrivals")
        .where(col("est_arrivals") >= (min_share - max_error) * col("total_arrivals"))
    )
