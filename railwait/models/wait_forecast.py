"""Forecast the hourly mean wait per line and station.

The mean wait depends mostly on a station's position on its line, which determines how far ahead
trains are announced. The model therefore uses per-stop means with hierarchical shrinkage: a stop
with little data is shrunk toward its line's mean, which is in turn shrunk toward the network mean.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from railwait.functions.clock import HOUR, period_start
from railwait.functions.numbers import weighted_mean
from railwait.functions.waits import minutes
from railwait.operators.lookup import join_lookup
from railwait.operators.projection import filter_not_null
from railwait.sources.scratch import materialize

log = logging.getLogger(__name__)

# Weight of the prior (the parent level's mean), as a pseudocount of prediction rows.
PRIOR_ROWS = 10


@dataclass(frozen=True)
class ForecastErrors:
    """Mean absolute errors in minutes, weighted by arrivals. The baseline is the training mean."""

    model: float | None
    baseline: float | None


def forecast_waits(
    predictions_df: DataFrame, cutoff: Column
) -> tuple[DataFrame, ForecastErrors]:
    """Train on the hours before the cutoff, then forecast and evaluate the remaining hours."""
    stop_keys = ["line_name", "station"]
    hourly_df = materialize(
        filter_not_null(predictions_df, *stop_keys, "seconds")
        .groupBy(*stop_keys, period_start("ingested_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("arrivals"),
            minutes(avg("seconds")).alias("actual_minutes"),
        )
    )
    train_df = hourly_df.where(col("hour_start") < cutoff)
    arrivals = col("arrivals")
    actual = col("actual_minutes")

    network_mean = train_df.agg(weighted_mean(actual, arrivals)).first()[0] or 0.0
    forecast = lit(network_mean)
    scored_df = hourly_df.where(col("hour_start") >= cutoff)
    for level, keys in (("line", ["line_name"]), ("stop", stop_keys)):
        level_stats_df = train_df.groupBy(*keys).agg(
            F.sum(arrivals).alias(f"{level}_rows"),
            F.sum(actual * arrivals).alias(f"{level}_total"),
        )
        scored_df = join_lookup(scored_df, level_stats_df, keys, "left").fillna(
            0, level_stats_df.columns[-2:]
        )
        forecast = (col(f"{level}_total") + forecast * PRIOR_ROWS) / (
            col(f"{level}_rows") + PRIOR_ROWS
        )
    scored_df = scored_df.select(*hourly_df.columns, forecast.alias("forecast_minutes"))

    estimates = (col("forecast_minutes"), network_mean)
    mae_df = scored_df.agg(
        *(weighted_mean(F.abs(actual - estimate), arrivals) for estimate in estimates)
    )
    errors = ForecastErrors(*mae_df.first())
    log.info("%s", errors)
    return scored_df, errors
