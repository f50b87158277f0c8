"""Predict a train's arrival delay relative to its countdown.

A train's *drift* is its delay per second of countdown. It has three predictors at reading time:
the baseline drift for that time of the week, a per-line offset, and the drift observed since the
train was first announced. Features use no data from after the reading, which avoids leakage.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from railwait.functions.clock import (
    MINUTE,
    TIMETABLE_HOURS,
    seconds_between,
    timetable_hour,
)
from railwait.functions.constants import nested_literal
from railwait.models.fitting import fit_regression
from railwait.operators.lookup import join_lookup, size_in_bytes
from railwait.sources.scratch import materialize

# Held trains and implausible countdowns are unpredictable; cap them so they do not skew the fit.
DRIFT_LIMIT = 0.3
HORIZON_LIMIT = 30 * MINUTE

# Observation time at which a train's own drift gets a weight of 0.5.
HALF_TRUST_SECONDS = 5 * MINUTE

# Pseudo-count of the prior that shrinks each estimate towards the broader mean drift.
PRIOR_EXAMPLES = 20

FEATURES = ["horizon", "slot", "own_drift", "trust"]


def with_features(readings: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns to :func:`~railwait.plans.countdowns.readings`."""
    seconds = col("seconds").cast("double")
    elapsed = seconds_between("first_seen_at", "ingested_at")
    countdown_decrease = col("first_seconds") - seconds
    return readings.withColumns(
        {
            "horizon": greatest(lit(0.0), least(seconds, lit(HORIZON_LIMIT))),
            "slot": timetable_hour("ingested_at"),
            "own_drift": _capped_drift(
                elapsed - countdown_decrease, countdown_decrease
            ),
            "trust": elapsed / (elapsed + HALF_TRUST_SECONDS),
        }
    )


def _capped_drift(delay: Column, horizon: Column) -> Column:
    drift = delay / greatest(horizon, lit(MINUTE))
    return greatest(lit(-DRIFT_LIMIT), least(lit(DRIFT_LIMIT), drift))


def _actual_drift() -> Column:
    return _capped_drift(col("actual_seconds") - col("seconds"), col("seconds"))


@dataclass(frozen=True)
class UsualDrift:
    """Baseline drift: a smoothed mean per time slot, plus an offset per line."""

    by_slot: list[float]
    by_line: DataFrame
    line_bytes: int

    @classmethod
    def fit(cls, examples: DataFrame) -> "UsualDrift":
        count, total = col("examples"), col("total")
        line_slot_stats = examples.groupBy("line_name", "slot").agg(
            F.count("*").alias("examples"), F.sum(_actual_drift()).alias("total")
        )
        line_slot_stats = materialize(line_slot_stats)
        slot_stats = (
            line_slot_stats.groupBy("slot").agg(F.sum(count), F.sum(total)).collect()
        )
        global_mean = sum(drift_sum for _, _, drift_sum in slot_stats) / max(
            1, sum(n for _, n, _ in slot_stats)
        )
        by_slot = [global_mean] * TIMETABLE_HOURS
        for slot, n, drift_sum in slot_stats:
            by_slot[slot] = (drift_sum + global_mean * PRIOR_EXAMPLES) / (
                n + PRIOR_EXAMPLES
            )

        line_offset = F.sum(total - count * _lookup_by_slot(by_slot)) / (
            F.sum(count) + PRIOR_EXAMPLES
        )
        by_line = materialize(
            line_slot_stats.groupBy("line_name").agg(line_offset.alias("excess"))
        )
        return cls(by_slot, by_line, size_in_bytes(by_line))

    def apply(self, readings: DataFrame) -> DataFrame:
        """Add ``usual_drift``. Lines not seen in training fall back to the time slot's mean."""
        joined = join_lookup(
            readings, self.by_line, ["line_name"], "left", lookup_bytes=self.line_bytes
        )
        baseline = _lookup_by_slot(self.by_slot) + coalesce("excess", lit(0.0))
        return joined.withColumn("usual_drift", baseline).drop("excess")


def _lookup_by_slot(values: list[float]) -> Column:
    return nested_literal(values, "array<double>")[col("slot")]


@dataclass(frozen=True)
class DelayModel:
    """Delay regression trained on readings with ``actual_seconds``, for historical or live data."""

    usual_drift: UsualDrift
    delay: Column

    @classmethod
    def fit(cls, examples: DataFrame) -> "DelayModel":
        usual_drift = UsualDrift.fit(examples)
        horizon = col("horizon")
        baseline = col("usual_drift")
        own_drift = col("own_drift")
        # Drift at the cap means the train was held, which is a poor predictor of future drift.
        residual = when(
            F.abs(own_drift) < DRIFT_LIMIT, col("trust") * (own_drift - baseline)
        ).otherwise(0.0)
        features = [
            (horizon, MINUTE),
            (horizon * baseline, 10),
            (horizon * residual, 10),
        ]
        delay = fit_regression(
            usual_drift.apply(examples), features, horizon * _actual_drift()
        )
        return cls(usual_drift, delay)

    def apply(self, readings: DataFrame) -> DataFrame:
        """Add ``expected_delay`` in seconds. ``readings`` must already have the feature columns."""
        return self.usual_drift.apply(readings).withColumn("expected_delay", self.delay)
