"""Correct the feed's countdowns and predict each train's probability of being late."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, when

from railwait.functions.clock import MINUTE
from railwait.models.delays import FEATURES, DelayModel, with_features
from railwait.models.fitting import fit_probability
from railwait.models.holdout import area_under_roc
from railwait.operators.lookup import join_lookup
from railwait.plans import countdowns
from railwait.plans.arrivals import forecasts
from railwait.plans.board import arrival_board
from railwait.schemas import APPROACH_KEYS
from railwait.sources.scratch import (
    materialize,
    create_scratch_folder,
    write_and_reload,
)

log = logging.getLogger(__name__)

LATE_SECONDS = MINUTE

_READING_KEYS = [*APPROACH_KEYS, "ingested_at", "seconds"]


@dataclass(frozen=True)
class CorrectionErrors:
    """Mean absolute errors in seconds on the holdout readings."""

    model: float | None
    feed: float | None


def correct_countdowns(
    predictions_df: DataFrame, cutoff: Column
) -> tuple[DataFrame, CorrectionErrors]:
    """Train on approaches that ended before the cutoff and correct the holdout countdowns."""
    train_df, holdout_df = _split_examples(predictions_df, col("last_seen_at") < cutoff)
    estimates_df = DelayModel.fit(train_df).apply(holdout_df)
    scored_df = estimates_df.select(
        *_READING_KEYS, "actual_seconds", _corrected_seconds()
    )

    def mean_absolute_error(estimate_col: str) -> Column:
        return avg(F.abs(col("actual_seconds") - col(estimate_col)))

    mae_df = scored_df.agg(
        mean_absolute_error("corrected_seconds"), mean_absolute_error("seconds")
    )
    errors = CorrectionErrors(*mae_df.first())
    log.info("%s", errors)
    return scored_df, errors


def predict_late_risk(
    predictions_df: DataFrame, cutoff: Column
) -> tuple[DataFrame, float | None]:
    """Predict the late probability for readings of approaches that end at or after the cutoff.

    Returns the scored readings and their ROC AUC.
    """
    train_df, holdout_df = _split_examples(predictions_df, col("last_seen_at") < cutoff)
    model = DelayModel.fit(train_df)
    scored_df = model.apply(holdout_df).select(
        *_READING_KEYS, _is_late(), _late_probability(model, train_df)
    )
    auc = area_under_roc(scored_df, "is_late", "late_probability")
    log.info("area under the ROC curve: %s", auc)
    return scored_df, auc


def build_corrected_board(predictions_df: DataFrame) -> DataFrame:
    """Score the current arrival board with models trained on the full history."""
    train_df, _ = _split_examples(predictions_df, lit(True))
    model = DelayModel.fit(train_df)
    board_df = materialize(arrival_board(predictions_df))
    board_predictions_df = join_lookup(
        predictions_df, board_df.select(*APPROACH_KEYS), APPROACH_KEYS
    )
    latest_df = countdowns.readings(board_predictions_df).where(
        col("ingested_at") == col("last_seen_at")
    )
    estimates_df = model.apply(with_features(latest_df)).select(
        *APPROACH_KEYS, _corrected_seconds(), _late_probability(model, train_df)
    )
    return board_df.join(estimates_df, APPROACH_KEYS).select(
        *board_df.columns, *estimates_df.columns[-2:]
    )


def _split_examples(
    predictions_df: DataFrame, is_training: Column
) -> tuple[DataFrame, DataFrame]:
    """Split forecasts into training and holdout sets, materialized once for later passes.

    Training does not use ``station`` or ``arrival_id``, so both are NULL in the training set.
    """
    examples_df = with_features(forecasts(predictions_df)).select(
        "line_name",
        *(
            when(~is_training, col(name)).alias(name)
            for name in ("station", "arrival_id")
        ),
        "ingested_at",
        "seconds",
        "actual_seconds",
        *FEATURES,
        is_training.alias("is_training"),
    )
    scratch_dir = create_scratch_folder(predictions_df.sparkSession, "examples")
    stored_df, _ = write_and_reload(
        examples_df, scratch_dir, partition_by=["is_training"]
    )
    return stored_df.where("is_training"), stored_df.where("NOT is_training")


def _corrected_seconds() -> Column:
    corrected = col("seconds") + col("expected_delay")
    return greatest(corrected, lit(0.0)).alias("corrected_seconds")


def _is_late() -> Column:
    return (col("actual_seconds") - col("seconds") > LATE_SECONDS).alias("is_late")


def _late_probability(model: DelayModel, train_df: DataFrame) -> Column:
    features = [(col("expected_delay"), 2), (col("horizon"), MINUTE)]
    return fit_probability(model.apply(train_df), features, _is_late()).alias(
        "late_probability"
    )
