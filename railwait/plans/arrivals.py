"""Arrivals inferred from countdowns, and the service quality metrics derived from them.

If the last reading of an approach (see :mod:`~railwait.plans.countdowns`) shows the train as due,
it is assumed to have arrived when that countdown reached zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnull,
    least,
    lit,
    struct,
    try_subtract,
    when,
)

from railwait.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    add_seconds,
    seconds_between,
)
from railwait.functions.numbers import truncating_div, sum_if, weighted_mean
from railwait.functions.waits import DUE_SECONDS, latest_wait
from railwait.operators.lookup import join_salted
from railwait.operators.ordering import with_running_totals
from railwait.operators.projection import filter_not_null
from railwait.operators.runs import collapse_runs
from railwait.operators.timeline import with_time_to_next_other_label, with_previous
from railwait.plans import countdowns
from railwait.schemas import APPROACH_KEYS, APPROACH_SORT_KEYS
from railwait.sources.scratch import materialize

# A longer interval between a line's polls is a polling outage, during which arrivals may be missed.
MAX_POLL_INTERVAL = 5 * MINUTE

# Headways and transfers describe the regular service, in which trains are at most this far apart.
MAX_HEADWAY = 30 * MINUTE
BUNCHING_THRESHOLD = 2 * MINUTE

# Over an interval in this range, a moving train's countdown decreases by at least
# STALL_DECREASE_THRESHOLD seconds.
STALL_INTERVAL_RANGE = (MINUTE, 5 * MINUTE)
STALL_DECREASE_THRESHOLD = 30

MAX_HORIZON_MINUTES = 30

_STOP_KEYS = ["station", "line_name", "direction"]


def get_last_approach_readings(predictions: DataFrame) -> DataFrame:
    """Return each approach's last reading, vehicle and direction, using map-side aggregation."""
    valid_rows = filter_not_null(predictions, *APPROACH_KEYS, "seconds")
    return valid_rows.groupBy(*APPROACH_SORT_KEYS).agg(
        F.min("vehicle_id").alias("vehicle_id"),
        F.min("direction").alias("direction"),
        F.max("ingested_at").alias("last_seen_at"),
        latest_wait("ingested_at").alias("last_seconds"),
    )


def arrival_times(predictions: DataFrame) -> DataFrame:
    """Filter :func:`get_last_approach_readings` to trains that arrived, and add ``arrived_at``."""
    return _filter_arrived(get_last_approach_readings(predictions))


def _filter_arrived(approaches: DataFrame) -> DataFrame:
    due_approaches = approaches.where(col("last_seconds").between(0, DUE_SECONDS - 1))
    return due_approaches.withColumn(
        "arrived_at", add_seconds("last_seen_at", col("last_seconds"))
    )


def inferred_arrivals(predictions: DataFrame) -> DataFrame:
    """Return one estimated arrival per train and station."""
    last_readings = countdowns.readings(predictions).where(
        col("ingested_at") == col("last_seen_at")
    )
    return _filter_arrived(last_readings).select(
        *APPROACH_KEYS, "arrived_at", "first_seen_at", "first_seconds", "polls"
    )


def forecasts(predictions: DataFrame) -> DataFrame:
    """Return the non-final, non-negative readings of arrived trains, with ``actual_seconds``."""
    is_forecast = (col("ingested_at") < col("last_seen_at")) & (col("seconds") >= 0)
    forecast_readings = _filter_arrived(
        countdowns.readings(predictions).where(is_forecast)
    )
    return forecast_readings.withColumn(
        "actual_seconds", seconds_between("ingested_at", "arrived_at")
    )


def error_by_horizon(predictions: DataFrame) -> DataFrame:
    """Compute forecast error per line and horizon. A positive error means the train was late."""
    horizon = least(truncating_div(col("seconds"), MINUTE), lit(MAX_HORIZON_MINUTES))
    error = col("actual_seconds") - col("seconds")
    return (
        forecasts(predictions)
        .groupBy("line_name", horizon.cast("int").alias("horizon_minutes"))
        .agg(
            count("*").alias("forecasts"),
            avg(error).alias("mean_error_seconds"),
            avg(F.abs(error)).alias("mean_abs_error_seconds"),
        )
    )


def polls(predictions: DataFrame) -> DataFrame:
    """Return each line's poll times with ``previous_poll``, which is NULL after an outage."""
    poll_times = (
        filter_not_null(predictions, "line_name")
        .select("line_name", "ingested_at")
        .distinct()
    )
    lag_columns = {"previous_poll": "ingested_at"}
    return with_previous(
        poll_times, ["line_name"], "ingested_at", MAX_POLL_INTERVAL, lag_columns
    )


def arrival_gaps(predictions: DataFrame) -> DataFrame:
    """Compute the ``gap`` between consecutive arrivals per station, line and direction.

    Gaps over ``MAX_HEADWAY`` are excluded. Simultaneous arrivals are counted rather than sorted,
    so rows are weighted by ``trains``: one row for the first train, and one with a zero gap for
    the rest.
    """
    arrivals = filter_not_null(arrival_times(predictions), "direction")
    arrival_counts = arrivals.groupBy(*_STOP_KEYS, "arrived_at").count()
    lag_columns = {"before": "arrived_at"}
    return _compute_gaps(
        with_previous(
            arrival_counts, _STOP_KEYS, "arrived_at", MAX_HEADWAY, lag_columns
        )
    )


def continuously_polled_gaps(predictions: DataFrame) -> DataFrame:
    """Like :func:`arrival_gaps`, but return gaps of any length that span no polling outage."""
    poll_keys = ["line_name", "last_seen_at"]
    resumed_at = when(isnull("previous_poll"), col("ingested_at"))
    flagged_polls = polls(predictions).select("line_name", "ingested_at", resumed_at)
    sessionized_polls = with_running_totals(
        materialize(flagged_polls.toDF(*poll_keys, "resumed_at")),
        keys=["line_name"],
        order=["last_seen_at"],
        block=period_index("last_seen_at", DAY),
        totals={"watched_since": (F.max, "resumed_at")},
    )
    valid_arrivals = filter_not_null(arrival_times(predictions), "direction")
    arrivals = materialize(
        valid_arrivals.select(*_STOP_KEYS, "arrived_at", "last_seen_at", "arrival_id")
    )
    arrival_counts = (
        join_salted(arrivals, sessionized_polls, poll_keys, "arrival_id")
        .groupBy(*_STOP_KEYS, "arrived_at")
        .agg(count("*").alias("count"), F.max("watched_since").alias("watched_since"))
    )
    lagged = with_running_totals(
        materialize(arrival_counts),
        keys=_STOP_KEYS,
        order=["arrived_at"],
        block=period_index("arrived_at", DAY),
        totals={"before": (F.max, "arrived_at")},
        include_current=False,
    )
    previous_at = col("before")
    return _compute_gaps(
        lagged.withColumn(
            "before", when(previous_at >= col("watched_since"), previous_at)
        )
    )


def _compute_gaps(lagged: DataFrame) -> DataFrame:
    first_gap = struct(
        seconds_between("before", "arrived_at").alias("gap"), lit(1).alias("trains")
    )
    zero_gaps = struct(lit(0.0).alias("gap"), (col("count") - 1).alias("trains"))
    gaps = lagged.select(*_STOP_KEYS, "arrived_at", inline(array(first_gap, zero_gaps)))
    return filter_not_null(gaps, "gap").where(col("trains") > 0)


def headways(predictions: DataFrame) -> DataFrame:
    """Compute headway and bunching statistics per line, station and direction."""
    gap, trains = col("gap"), col("trains")
    return (
        arrival_gaps(predictions)
        .groupBy("line_name", "station", "direction")
        .agg(
            F.sum(trains).alias("gaps"),
            weighted_mean(gap, trains).alias("avg_gap_seconds"),
            F.max(gap).alias("max_gap_seconds"),
            sum_if(gap < BUNCHING_THRESHOLD, trains).alias("bunched"),
        )
    )


def countdown_steps(predictions: DataFrame) -> DataFrame:
    """Return consecutive readings spaced within ``STALL_INTERVAL_RANGE``, with ``is_stalled``."""
    min_interval, max_interval = STALL_INTERVAL_RANGE
    steps = countdowns.steps(predictions, within=max_interval)
    eligible_steps = steps.where(
        seconds_between("previous_at", "ingested_at") >= min_interval
    )
    is_stalled = _is_stalled(col("previous_seconds"), col("seconds"))
    return eligible_steps.withColumn("is_stalled", is_stalled)


def _is_stalled(previous: Column, current: Column) -> Column:
    return coalesce(
        try_subtract(previous, current) < STALL_DECREASE_THRESHOLD, previous < current
    )


def stalls(predictions: DataFrame) -> DataFrame:
    """Return the intervals during which a train's countdown to a station was stalled."""
    stalled_steps = (
        countdown_steps(predictions)
        .where("is_stalled")
        .select(
            *APPROACH_KEYS,
            col("previous_at").alias("stalled_from"),
            col("ingested_at").alias("stalled_until"),
            lit(1).alias("steps"),
            col("previous_seconds").alias("seconds_at_start"),
        )
    )
    return collapse_runs(
        stalled_steps,
        keys=APPROACH_KEYS,
        order=["stalled_from"],
        blocks=[period_index("stalled_from", HOUR)],
        continues=lambda previous: previous("stalled_until") == col("stalled_from"),
        totals=lambda _: {
            "stalled_until": F.max("stalled_until"),
            "steps": F.sum("steps"),
        },
    )


def transfer_waits(predictions: DataFrame) -> DataFrame:
    """Compute the average wait for a train on another line, per interchange and arriving line."""
    arrival_counts = (
        arrival_times(predictions).groupBy("station", "line_name", "arrived_at").count()
    )
    transfers = with_time_to_next_other_label(
        arrival_counts, ["station"], "arrived_at", "line_name", MAX_HEADWAY, "wait"
    )
    trains, wait = col("count"), col("wait")
    line_stats = transfers.groupBy("station", "line_name").agg(
        F.sum(trains).alias("arrivals"),
        sum_if(wait.isNotNull(), trains).alias("connected"),
        weighted_mean(wait, trains).alias("avg_wait_seconds"),
    )
    line_stats = materialize(line_stats)
    interchanges = line_stats.groupBy("station").count().where(col("count") > 1)
    return line_stats.join(interchanges, "station", "left_semi")
