import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from railwait import schemas
from railwait.catalog import load_sql_files
from railwait.models import queries
from railwait.models.holdout import holdout_start
from railwait.models.wait_forecast import forecast_waits
from railwait.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    at,
    make_prediction,
    collect_sorted_rows,
    table,
)

HELD_OUT_HOURS_SQL = load_sql_files()["held_out_hours"]


def test_every_holdout_hour_gets_a_finite_forecast(spark, any_data):
    result_df = queries.wait_forecast(spark, any_data)
    assert_matches_sql(result_df.drop("forecast_minutes"), HELD_OUT_HOURS_SQL, any_data)
    assert all(math.isfinite(row[-1]) for row in collect_sorted_rows(result_df))


def test_forecast_outperforms_training_mean(spark, sample_data):
    predictions_df = read_table(spark, sample_data, "predictions")
    scored_df, errors = forecast_waits(predictions_df, holdout_start(predictions_df))
    pdf = scored_df.toPandas()
    absolute_errors = (pdf.forecast_minutes - pdf.actual_minutes).abs()
    assert errors.model == pytest.approx(
        np.average(absolute_errors, weights=pdf.arrivals)
    )
    assert errors.model < 0.6 * errors.baseline


def test_unseen_stops_use_fallback_without_holdout_leakage():
    training_rows = [make_prediction(seconds=120)] * 1000 + [
        make_prediction(line_name="Blue", seconds=600)
    ] * 1000
    stops = [("Red", "Quay"), ("Blue", "New Halt"), ("New Line", "Quay")]
    holdout_rows = [
        make_prediction("a", *stop, seconds=99_999, polled=7200) for stop in stops
    ]
    scored_df, _ = forecast_waits(
        table(training_rows + holdout_rows, schemas.PREDICTIONS), lit(at(3600))
    )
    forecasts = dict(
        collect_sorted_rows(scored_df.select("line_name", "forecast_minutes"))
    )
    assert forecasts == pytest.approx({"Red": 2, "Blue": 10, "New Line": 6}, abs=0.05)
