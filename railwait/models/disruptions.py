"""Detect periods in which a line's service deviates from its baseline.

Four signals are measured per line and ten-minute slot: the wait for the next train, the number of
stations per due train, the gaps between arrivals, and the fraction of stalled countdowns.
Baselines are computed per timetable hour, so infrequent night service is not flagged. They use
medians and quartiles, which are robust to the disruptions themselves.

Every polled slot is scored. Slots with few observations or an uncertain baseline need a larger
deviation to be flagged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from railwait.functions.clock import (
    DAY,
    MINUTE,
    period_index,
    period_start,
    add_seconds,
    timetable_hour,
)
from railwait.functions.constants import nested_literal
from railwait.functions.numbers import weighted_mean
from railwait.functions.waits import DUE_SECONDS
from railwait.operators.lookup import join_lookup
from railwait.operators.projection import union_all, filter_not_null
from railwait.operators.runs import collapse_runs
from railwait.plans.arrivals import countdown_steps, continuously_polled_gaps
from railwait.sources.scratch import materialize

SLOT_SECONDS = 10 * MINUTE

# Observations needed for full confidence in a signal, and slots needed to use a line's own level.
FULL_CONFIDENCE_OBSERVATIONS = 10
MIN_LINE_SLOTS = 5

# Days of data needed to use a line's own baseline for an hour. Below that, the baseline follows
# the network's hourly seasonality, which needs fewer days, summed across all lines.
MIN_LINE_DAYS = 5
MIN_NETWORK_DAYS = 3

# Minimum spread per signal, so that a line with very low variance is not flagged for noise.
# Sparsity is unbounded when no trains arrive, so it is compared on a log scale.
MIN_SPREAD = {"waits": 20.0, "sparsity": 0.2, "gaps": 30.0, "stalls": 0.04}

# Baseline sources, most reliable first, with the minimum spread as a fraction of the baseline.
BASES = {"hour": 0.15, "rhythm": 0.15, "line": 0.75, "network": 1.0}

# Minimum score for each severity, measured in spreads above the baseline.
SEVERITY_THRESHOLDS = {"severe": 8.0, "major": 5.0, "minor": 3.0}

# A normal distribution's interquartile range in standard deviations.
_IQR_PER_STDDEV = 1.349

_SIGNAL_TYPE = "struct<signal string, observed double, size bigint>"


def compute_slot_signals(predictions: DataFrame) -> DataFrame:
    """Compute the ``observed`` value and sample ``size`` of each ``signal`` per line and slot."""
    seconds = col("seconds")
    trains = col("trains")
    next_trains = (
        filter_not_null(predictions, "line_name")
        .groupBy("line_name", "station", "ingested_at")
        .agg(F.min(when(seconds < 0, 0).otherwise(seconds)).alias("seconds"))
    )

    def aggregate_by_slot(
        df: DataFrame, time_col: str, **signals: tuple[Column, Column]
    ) -> DataFrame:
        signal_structs = (
            struct(lit(name), observed.cast("double"), sample_size).cast(_SIGNAL_TYPE)
            for name, (observed, sample_size) in signals.items()
        )
        grouped = df.groupBy(
            "line_name", period_start(time_col, SLOT_SECONDS).alias("started_at")
        )
        aggregated = grouped.agg(array(*signal_structs).alias("signals"))
        return aggregated.select("line_name", "started_at", inline("signals"))

    waits = _median(seconds), count(seconds)
    sparsity = (count("*") + 1) / (count_if(seconds < DUE_SECONDS) + 1), count("*")
    gaps = weighted_mean(col("gap"), trains), F.sum(trains)
    stalls = avg(col("is_stalled").cast("int")), count("*")
    signals = [
        aggregate_by_slot(next_trains, "ingested_at", waits=waits, sparsity=sparsity),
        aggregate_by_slot(
            continuously_polled_gaps(predictions), "arrived_at", gaps=gaps
        ),
        aggregate_by_slot(countdown_steps(predictions), "ingested_at", stalls=stalls),
    ]
    return filter_not_null(union_all(signals), "observed")


def compute_hourly_baselines(signals: DataFrame) -> DataFrame:
    """Compute the baseline (``normal``) and ``basis`` per line, signal and timetable ``hour``."""
    hourly_stats = materialize(
        signals.groupBy("line_name", "signal", "hour").agg(
            _median(col("observed")).alias("own"),
            count_distinct(period_index("started_at", DAY)).alias("days"),
            count("*").alias("slots"),
        )
    )
    # Window partitions have at most one row per hour, and the broadcast one per signal and hour.
    line_window = Window.partitionBy("line_name", "signal")
    hourly_median = col("own")
    line_level = col("level")
    seasonality = col("rhythm")
    hourly_stats = hourly_stats.withColumn(
        "level", _median(hourly_median).over(line_window)
    )
    network_stats = hourly_stats.groupBy("signal", "hour").agg(
        when(
            F.sum("days") >= MIN_NETWORK_DAYS,
            _median(try_divide(hourly_median, line_level)),
        ).alias("rhythm"),
        _median(line_level).alias("usual"),
    )
    signal_window = Window.partitionBy("signal")
    network_stats = network_stats.withColumn(
        "usual", _median(col("usual")).over(signal_window)
    )
    seasonal_baseline = seasonality * _median(
        try_divide(hourly_median, seasonality)
    ).over(line_window)

    def make_estimate(basis: str, baseline: Column) -> Column:
        return struct(baseline.alias("normal"), lit(basis).alias("basis"))

    estimate = (
        when(col("days") >= MIN_LINE_DAYS, make_estimate("hour", hourly_median))
        .when(
            F.sum("slots").over(line_window) < MIN_LINE_SLOTS,
            make_estimate("network", col("usual")),
        )
        # Stalls are not scheduled, so timetable seasonality does not apply to them.
        .when(
            (col("signal") == "stalls") | seasonal_baseline.isNull(),
            make_estimate("line", line_level),
        )
        .otherwise(make_estimate("rhythm", seasonal_baseline))
    )
    baselines = hourly_stats.join(
        broadcast(network_stats), ["signal", "hour"]
    ).withColumn("estimate", estimate)
    return baselines.select("line_name", "signal", "hour", "estimate.*")


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5)


def with_anomaly_scores(signals: DataFrame) -> DataFrame:
    """Add the baseline (``normal``) and ``score``, the deviation in units of the line's spread."""
    signals = materialize(signals.withColumn("hour", timetable_hour("started_at")))
    baselines = materialize(compute_hourly_baselines(signals))
    with_baselines = join_lookup(signals, baselines, ["line_name", "signal", "hour"])

    observed = col("observed")
    baseline = col("normal")
    is_ratio = col("signal") == "sparsity"
    deviation = when(is_ratio, log(observed) - log(baseline)).otherwise(
        observed - baseline
    )
    quartiles = percentile_approx(deviation, [0.25, 0.5])
    # Disruptions only increase a signal, so estimate the spread from below the median.
    spreads = with_baselines.groupBy("line_name", "signal").agg(
        (2 * (quartiles[1] - quartiles[0]) / _IQR_PER_STDDEV).alias("spread")
    )
    min_spread = nested_literal(MIN_SPREAD, "map<string,double>")[col("signal")]
    scale = when(is_ratio, 1.0).otherwise(baseline)
    min_basis_spread = nested_literal(BASES, "map<string,double>")[col("basis")] * scale
    sample_penalty = sqrt(
        greatest(lit(1.0), FULL_CONFIDENCE_OBSERVATIONS / col("size"))
    )
    with_spreads = join_lookup(
        with_baselines, materialize(spreads), ["line_name", "signal"]
    )
    return with_spreads.withColumn(
        "score",
        deviation / (greatest("spread", min_spread, min_basis_spread) * sample_penalty),
    )


def find_disruptions(predictions: DataFrame) -> DataFrame:
    """Return one row per run of anomalous slots, with its severity and highest-scoring signal."""
    anomalous_slots = (
        with_anomaly_scores(compute_slot_signals(predictions))
        .where(col("score") >= min(SEVERITY_THRESHOLDS.values()))
        .groupBy("line_name", "started_at")
        .agg(
            F.max(struct("score", "signal", "observed", "normal", "basis")).alias(
                "worst"
            )
        )
        .withColumn("ended_at", add_seconds("started_at", SLOT_SECONDS))
    )
    periods = collapse_runs(
        anomalous_slots,
        keys=["line_name"],
        order=["started_at"],
        blocks=[period_index("started_at", DAY)],
        continues=lambda previous: previous("ended_at") == col("started_at"),
        totals=lambda _: {"ended_at": F.max("ended_at"), "worst": F.max("worst")},
    )
    severity_cases = (
        when(col("worst.score") >= threshold, name)
        for name, threshold in SEVERITY_THRESHOLDS.items()
    )
    return periods.select(
        "line_name",
        "started_at",
        "ended_at",
        coalesce(*severity_cases).alias("severity"),
        "worst.*",
    )
