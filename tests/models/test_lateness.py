import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from railwait import schemas
from railwait.catalog import load_sql_files
from railwait.models import queries
from railwait.models.holdout import area_under_roc, holdout_start
from railwait.models.lateness import (
    correct_countdowns,
    build_corrected_board,
    predict_late_risk,
)
from railwait.plans.board import arrival_board
from railwait.sources.tables import read_table
from tests.railway import line_predictions
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    database,
    collect_sorted_rows,
    table,
)

EXAMPLES_SQL = load_sql_files()["lateness_examples"]
READING_COLUMNS = "line_name, station, arrival_id, ingested_at, seconds"

DAY = 86_400
STOPS = ["Quay", "Mill", "Heath"]


def held_out(label_col: str) -> str:
    return f"SELECT {READING_COLUMNS}, {label_col} FROM ({EXAMPLES_SQL}) WHERE NOT is_training"


def simulate_predictions(
    days: list[int], polls: range = range(0, 3600, 120)
) -> list[dict]:
    """Simulate one line that runs on time and one that takes 20% longer than predicted."""
    times = [day * DAY + polled for day in days for polled in polls]
    slow_rows = line_predictions(
        "Slow", STOPS, times, clock=lambda polled: polled * 5 // 6
    )
    return line_predictions("Exact", STOPS, times) + slow_rows


def test_every_holdout_reading_gets_a_valid_estimate(spark, any_data):
    corrected_df = queries.arrival_time_correction(spark, any_data)
    assert_matches_sql(
        corrected_df.drop("corrected_seconds"), held_out("actual_seconds"), any_data
    )
    assert all(0 <= row[-1] < float("inf") for row in collect_sorted_rows(corrected_df))

    risks_df = queries.late_train_risk(spark, any_data)
    assert_matches_sql(risks_df.drop("late_probability"), held_out("is_late"), any_data)
    assert all(0 <= row[-1] <= 1 for row in collect_sorted_rows(risks_df))


def test_corrected_countdowns_have_lower_mae_than_feed(spark, sample_data):
    predictions_df = read_table(spark, sample_data, "predictions")
    scored_df, errors = correct_countdowns(
        predictions_df, holdout_start(predictions_df)
    )
    pdf = scored_df.toPandas()
    assert errors.model == pytest.approx(
        np.mean(abs(pdf.corrected_seconds - pdf.actual_seconds))
    )
    assert errors.feed == pytest.approx(np.mean(abs(pdf.seconds - pdf.actual_seconds)))
    assert errors.model < 0.8 * errors.feed


def test_late_risk_has_high_auc_and_outperforms_base_rate(spark, sample_data):
    predictions_df = read_table(spark, sample_data, "predictions")
    scored_df, auc = predict_late_risk(predictions_df, holdout_start(predictions_df))
    pdf = scored_df.toPandas()
    risk = pdf.late_probability.to_numpy()
    is_late = pdf.is_late.to_numpy()
    assert auc == pytest.approx(
        np.greater.outer(risk[is_late], risk[~is_late]).mean(), abs=1e-3
    )
    assert auc > 0.8

    base_rate_sql = f"SELECT avg(is_late::INT) FROM ({EXAMPLES_SQL}) WHERE is_training"
    [(base_rate,)] = database(sample_data).sql(base_rate_sql).fetchall()
    assert np.mean((risk - is_late) ** 2) < 0.8 * np.mean((base_rate - is_late) ** 2)


def test_estimates_do_not_leak_future_data():
    cutoff = lit(at(7 * DAY))
    now = at(7 * DAY + 1200)
    rows = simulate_predictions([0, 1, 7])
    delayed_rows = [
        (
            row | {"ingested_at": row["ingested_at"] + (at(500) - at(0))}
            if row["ingested_at"] > now
            else row
        )
        for row in rows
    ]
    original_df, delayed_df = (
        correct_countdowns(table(history, schemas.PREDICTIONS), cutoff)[0]
        .where(col("ingested_at") <= now)
        .drop("actual_seconds")
        for history in (rows, delayed_rows)
    )
    assert original_df.count() > 100
    assert_rows(delayed_df, collect_sorted_rows(original_df))


def test_corrected_board_flags_only_the_slow_line():
    predictions_df = table(simulate_predictions([0, 1]), schemas.PREDICTIONS)
    board_df = build_corrected_board(predictions_df)
    assert_rows(
        board_df.select(board_df.columns[:-2]),
        collect_sorted_rows(arrival_board(predictions_df)),
    )
    for train in board_df.collect():
        delay_factor = 1.2 if train.line_name == "Slow" else 1.0
        assert train.corrected_seconds == pytest.approx(
            train.seconds * delay_factor, abs=20
        )
        if train.seconds >= 600:
            assert (train.late_probability > 0.5) == (train.line_name == "Slow")


def test_corrected_board_preserves_every_train(spark, any_data):
    corrected_df = queries.corrected_arrival_board(spark, any_data).dropna()
    uncorrected_df = arrival_board(read_table(spark, any_data, "predictions"))
    assert_rows(
        corrected_df.select(uncorrected_df.columns), collect_sorted_rows(uncorrected_df)
    )


def test_auc_counts_ties_as_half():
    scores_df = table(
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)], "is boolean, p double"
    )
    assert area_under_roc(scores_df, "is", "p") == 3.5 / 4
    assert area_under_roc(scores_df.where("is"), "is", "p") is None
