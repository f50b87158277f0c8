"""Data quality audits for stored predictions: latency, field validity and station names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from railwait.functions.clock import (
    CYCLE_SECONDS,
    HOUR,
    MICROS_PER_SECOND,
    period_start,
    utc_date,
)
from railwait.functions.names import normalise_name
from railwait.functions.numbers import sum_if
from railwait.operators.lookup import join_lookup
from railwait.operators.projection import filter_not_null
from railwait.operators.quantiles import exact_percentiles
from railwait.operators.spelling import fuzzy_match
from railwait.plans.maps import has_coordinates
from railwait.sources.gold import filter_valid_waits
from railwait.sources.scratch import materialize


def landing_delay(predictions: DataFrame) -> DataFrame:
    """Compute ingestion-to-storage latency statistics, in seconds, per ingestion hour."""
    delays = predictions.select(
        period_start("ingested_at", HOUR).alias("hour_start"),
        (unix_micros("consumed_at") - unix_micros("ingested_at")).alias("micros"),
    )
    counts = delays.groupBy("hour_start").agg(
        count("*").alias("records"),
        count_if(col("micros") > CYCLE_SECONDS * MICROS_PER_SECOND).alias(
            "late_records"
        ),
    )
    percentile_levels = {"median_delay": 50, "p99_delay": 99, "max_delay": 100}
    percentiles = exact_percentiles(delays, ["hour_start"], "micros", percentile_levels)
    seconds_cols = (
        (col(name) / MICROS_PER_SECOND).alias(name) for name in percentile_levels
    )
    return counts.join(percentiles, "hour_start").select(*counts.columns, *seconds_cols)


def daily_quality(predictions: DataFrame, stations: DataFrame) -> DataFrame:
    """Count NULL fields, negative waits, unknown stations and duplicates per line and day."""
    dedup_keys = [
        "line_name",
        "ingested_at",
        "batch_index",
        "arrival_id",
        "station",
        "seconds",
    ]
    deduplicated = predictions.groupBy(*dedup_keys).agg(count("*").alias("copies"))
    known_stations = stations.select("station", lit(True).alias("is_listed"))

    def count_rows_if(condition: Column) -> Column:
        return sum_if(condition, col("copies"))

    return (
        join_lookup(deduplicated, known_stations, ["station"], "left")
        .groupBy(utc_date("ingested_at").alias("service_date"), "line_name")
        .agg(
            F.sum("copies").alias("records"),
            count_rows_if(isnull("seconds")).alias("null_waits"),
            count_rows_if(isnull("station")).alias("null_stations"),
            count_rows_if(isnull("arrival_id")).alias("null_ids"),
            count_rows_if(col("seconds") < 0).alias("negative_waits"),
            count_rows_if(isnotnull("station") & isnull("is_listed")).alias(
                "unlisted_stations"
            ),
            F.sum(col("copies") - 1).alias("duplicates"),
        )
    )


def unlocated_stations(predictions: DataFrame, stations: DataFrame) -> DataFrame:
    """Report stations without coordinates, with the reason and the number of affected gold rows."""
    station_stats = materialize(
        filter_valid_waits(predictions)
        .groupBy("station")
        .agg(
            count("*").alias("arrivals"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    reason = (
        when(isnull("station"), "no_name")
        .when(isnull("is_listed"), "unlisted")
        .otherwise("no_coordinates")
    )
    share = col("arrivals") / station_stats.agg(F.sum("arrivals")).scalar()
    joined = station_stats.join(
        stations.withColumn("is_listed", lit(True)), "station", "left"
    )
    return joined.where(~has_coordinates()).select(
        "station",
        reason.alias("reason"),
        "arrivals",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def name_repairs(predictions: DataFrame, stations: DataFrame) -> DataFrame:
    """Suggest the closest known station within edit distance 2, if any, for each unmatched name."""
    named_predictions = filter_not_null(predictions, "station")
    station_counts = named_predictions.groupBy("station").agg(
        count("*").alias("records")
    )
    unmatched = station_counts.join(stations, "station", "left_anti")
    unmatched = materialize(
        unmatched.withColumn("spelling", normalise_name(col("station")))
    )
    known_stations = stations.groupBy(normalise_name(col("station")).alias("name"))
    known_stations = materialize(
        known_stations.agg(F.min("station").alias("suggestion"))
    )
    best_matches = (
        fuzzy_match(unmatched.select("spelling"), known_stations.select("name"))
        .join(known_stations, "name")
        .groupBy("spelling")
        .agg(F.min(struct("distance", "suggestion")).alias("best"))
    )
    suggestions = unmatched.join(best_matches, "spelling", "left")
    return suggestions.select("station", "records", "best.suggestion", "best.distance")
