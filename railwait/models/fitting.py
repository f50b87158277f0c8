"""Fit linear models on binned features, with a single pass over the training data."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, exp, floor, lit

from railwait.sources.scratch import materialize

# A feature column and its bin width. The column must have a bounded range.
Feature = tuple[Column, float]


def fit_regression(
    train_df: DataFrame, features: Sequence[Feature], label: Column
) -> Column:
    """Fit a least-squares regression and return its prediction as a column expression."""
    binned_df = train_df.groupBy(*_bin_features(features)).agg(
        avg(label).alias("label"), *_centroid_aggregates(features)
    )
    return _fit_linear_predictor(
        LinearRegression(solver="normal", regParam=1e-6), binned_df, features
    )


def fit_probability(
    train_df: DataFrame, features: Sequence[Feature], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression."""
    grouped = train_df.groupBy(
        *_bin_features(features), label.cast("double").alias("label")
    )
    estimator = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4)
    return 1 / (
        1
        + exp(
            -_fit_linear_predictor(
                estimator, grouped.agg(*_centroid_aggregates(features)), features
            )
        )
    )


def _bin_features(features: Sequence[Feature]) -> list[Column]:
    return [
        floor(feature / bin_width).alias(f"cell_{i}")
        for i, (feature, bin_width) in enumerate(features)
    ]


def _centroid_aggregates(features: Sequence[Feature]) -> list[Column]:
    means = array(*(avg(feature) for feature, _ in features))
    return [array_to_vector(means).alias("features"), count("*").alias("weight")]


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    binned_df: DataFrame,
    features: Sequence[Feature],
) -> Column:
    """Fit a linear predictor on weighted bins, whose count is bounded regardless of data size."""
    binned_df = materialize(binned_df.select("label", "features", "weight"))
    if binned_df.isEmpty():
        return lit(0.0)
    model = estimator.setWeightCol("weight").fit(binned_df)
    terms = (
        float(coef) * feature
        for coef, (feature, _) in zip(model.coefficients, features)
    )
    return sum(terms, lit(model.intercept))
