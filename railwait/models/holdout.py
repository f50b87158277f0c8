"""Evaluate models on a time-based holdout set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, timestamp_seconds

from railwait.functions.clock import DAY, period_index

# Number of probability bins used to compute ROC AUC.
SCORE_STEPS = 10_000


def holdout_start(predictions_df: DataFrame, days: int = 7) -> Column:
    """Return the start (midnight UTC) of the data's last ``days`` calendar days as a constant."""
    last_day = (
        predictions_df.agg(period_index(F.max("ingested_at"), DAY)).first()[0] or 0
    )
    return timestamp_seconds(lit((last_day - days + 1) * DAY))


def area_under_roc(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Compute ROC AUC from binned probabilities, or return None if either class is missing."""
    histogram_df = scored_df.groupBy(floor(col(probability_col) * SCORE_STEPS)).agg(
        count_if(label_col), count_if(~col(label_col))
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram_df.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
