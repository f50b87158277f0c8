"""Queries that train and apply each model on the predictions table and log its metrics."""

from pyspark.sql import DataFrame, SparkSession

from railwait.models.disruptions import find_disruptions
from railwait.models.holdout import holdout_start
from railwait.models.lateness import (
    correct_countdowns,
    build_corrected_board,
    predict_late_risk,
)
from railwait.models.station_profiles import cluster_stations
from railwait.models.wait_forecast import forecast_waits
from railwait.sources.gold import to_gold
from railwait.sources.tables import read_table


def wait_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly mean wait per line and station from earlier data."""
    predictions_df = read_table(spark, data_dir, "predictions")
    scored_df, _ = forecast_waits(predictions_df, holdout_start(predictions_df))
    return scored_df


def arrival_time_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the last week's countdowns with a model trained on earlier data."""
    predictions_df = read_table(spark, data_dir, "predictions")
    scored_df, _ = correct_countdowns(predictions_df, holdout_start(predictions_df))
    return scored_df


def late_train_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a delay over one minute for each countdown in the last week."""
    predictions_df = read_table(spark, data_dir, "predictions")
    scored_df, _ = predict_late_risk(predictions_df, holdout_start(predictions_df))
    return scored_df


def corrected_arrival_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current arrival board with corrected countdowns and late probabilities."""
    return build_corrected_board(read_table(spark, data_dir, "predictions"))


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by the shape of their wait distribution."""
    return cluster_stations(to_gold(read_table(spark, data_dir, "predictions")))


def disruption_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's periods of disrupted service and their severity."""
    return find_disruptions(read_table(spark, data_dir, "predictions"))
