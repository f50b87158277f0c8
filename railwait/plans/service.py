"""Service quality metrics: excess wait time, vehicle trips and trains dropped from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    max_by,
    struct,
    try_divide,
    unix_micros,
    xxhash64,
)

from railwait.functions.clock import (
    HOUR,
    MINUTE,
    period_index,
    seconds_between,
    utc_date,
)
from railwait.functions.numbers import weighted_mean
from railwait.functions.waits import DUE_SECONDS
from railwait.operators.lookup import join_salted
from railwait.operators.projection import filter_not_null
from railwait.operators.runs import collapse_runs
from railwait.plans.arrivals import arrival_times, polls, continuously_polled_gaps
from railwait.schemas import APPROACH_KEYS, APPROACH_SORT_KEYS
from railwait.sources.scratch import materialize

# A longer gap between a vehicle's consecutive arrivals starts a new trip.
MAX_LEG_SECONDS = 10 * MINUTE


def excess_waits(predictions: DataFrame) -> DataFrame:
    """Compute excess passenger wait relative to even headways, per day and line.

    A passenger arriving at random encounters a headway with probability proportional to its length
    and waits half of it on average. Mean wait therefore grows with the squared headways, so
    bunching increases it. Headways of any length are included unless they span a polling pause.
    """
    headway = col("gap")
    train_count = col("trains")
    covered_seconds = col("covered")
    stop_totals = (
        continuously_polled_gaps(predictions)
        .groupBy(
            utc_date("arrived_at").alias("service_date"),
            "line_name",
            "station",
            "direction",
        )
        .agg(
            F.sum(train_count).alias("gaps"),
            F.sum(headway * train_count).alias("covered"),
            F.sum(headway * headway * train_count).alias("squares"),
        )
    )
    actual_wait = try_divide(F.sum("squares"), 2 * F.sum(covered_seconds))
    even_wait = weighted_mean(covered_seconds / col("gaps") / 2, covered_seconds)
    return stop_totals.groupBy("service_date", "line_name").agg(
        F.sum("gaps").alias("gaps"),
        actual_wait.alias("avg_wait_seconds"),
        even_wait.alias("even_wait_seconds"),
        F.round(actual_wait - even_wait, 3).alias("excess_wait_seconds"),
    )


def trips(predictions: DataFrame) -> DataFrame:
    """Sessionize arrivals into trips per vehicle and direction, with endpoints and stop counts."""
    vehicle_keys = ["line_name", "vehicle_id", "direction"]
    stops = (
        filter_not_null(arrival_times(predictions), *vehicle_keys)
        .groupBy(*vehicle_keys, col("arrived_at").alias("started_at"))
        .agg(
            F.max("arrived_at").alias("ended_at"),
            F.min("station").alias("first_station"),
            F.max("station").alias("last_station"),
            count("*").alias("stops"),
        )
    )
    return collapse_runs(
        stops,
        keys=vehicle_keys,
        order=["started_at"],
        blocks=[period_index("started_at", HOUR)],
        continues=lambda previous: seconds_between(previous("ended_at"), "started_at")
        <= MAX_LEG_SECONDS,
        totals=lambda _: {
            "ended_at": F.max("ended_at"),
            "last_station": max_by("last_station", "ended_at"),
            "stops": F.sum("stops"),
        },
    )


def vanished_trains(predictions: DataFrame) -> DataFrame:
    """Find approaches that permanently dropped out of the feed before their predicted arrival.

    ``missed_at`` is the line's first poll without the approach. Malformed rows still count as
    evidence of the train: any later row with the same arrival id (regardless of station or wait,
    even with a null line), or a null-id row in the missed poll for the same station and vehicle.
    """
    poll_keys = ["line_name", "last_seen_at"]
    last_seen_at = col("last_seen_at")
    latest_prediction = F.min(
        struct(-unix_micros("ingested_at"), isnull("seconds"), "seconds")
    )
    last_observations = (
        filter_not_null(predictions, "arrival_id")
        .groupBy(*APPROACH_SORT_KEYS)
        .agg(
            F.min("vehicle_id").alias("vehicle_id"),
            F.max("ingested_at").alias("last_seen_at"),
            latest_prediction["seconds"].alias("last_seconds"),
        )
    )
    last_observations = materialize(last_observations)
    not_yet_due = filter_not_null(last_observations, *APPROACH_KEYS).where(
        col("last_seconds") >= DUE_SECONDS
    )
    poll_pairs = polls(predictions).select("line_name", "previous_poll", "ingested_at")
    missing = join_salted(
        not_yet_due, poll_pairs.toDF(*poll_keys, "missed_at"), poll_keys, "arrival_id"
    )
    missing = missing.where(
        seconds_between(last_seen_at, "missed_at") < col("last_seconds")
    )

    id_evidence = last_observations.groupBy("arrival_id", "line_name").agg(
        F.max(last_seen_at).alias("clue")
    )
    null_line_evidence = id_evidence.where("line_name IS NULL").drop("line_name")
    station_poll_keys = ["line_name", "station", col("ingested_at").alias("missed_at")]
    null_id_evidence = (
        predictions.where("arrival_id IS NULL")
        .groupBy(*station_poll_keys, "vehicle_id")
        .count()
    )
    null_id_evidence = null_id_evidence.withColumn("clue", col("missed_at")).drop(
        "count"
    )
    null_vehicle_evidence = null_id_evidence.where("vehicle_id IS NULL").drop(
        "vehicle_id"
    )
    for evidence in (
        id_evidence,
        null_line_evidence,
        null_id_evidence,
        null_vehicle_evidence,
    ):
        join_keys = [name for name in evidence.columns if name != "clue"]
        candidates = materialize(
            missing.withColumn("approach", xxhash64(*APPROACH_KEYS))
        )
        joined = join_salted(candidates, evidence, join_keys, "approach", "left")
        missing = joined.where(isnull("clue") | (col("clue") <= last_seen_at)).drop(
            "clue"
        )
    return missing.select(*APPROACH_KEYS, "last_seen_at", "last_seconds", "missed_at")
