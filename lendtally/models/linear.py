"""Fit linear models with Spark ML and convert them to plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from lendtally.sources.scratch import materialize

# Keeps the fit well defined when a feature is constant or perfectly separates the classes.
RIDGE_PENALTY = 1e-4
# Partial sums are merged in nondeterministic order, which perturbs the weights' low bits.
# Rounding makes scores reproducible.
WEIGHT_DECIMALS = 7

# Named feature expressions, each scaled to roughly unit magnitude.
Features = Mapping[str, Column]


def clipped_ratio(
    numerator: Column | str, denominator: Column | str, otherwise: float
) -> Column:
    """Return the ratio clipped to [0, 1], or ``otherwise`` if the denominator is null or not positive."""
    numerator, denominator = (
        coalesce(value, lit(0)).cast("double") for value in (numerator, denominator)
    )
    return when(
        denominator > 0, least(greatest(numerator / denominator, lit(0.0)), lit(1.0))
    ).otherwise(otherwise)


def log1p_amount(amount: Column | str) -> Column:
    """Return ``ln(1 + amount)``, treating negative amounts as zero."""
    return log1p(greatest(amount, lit(0)).cast("double"))


def fit_logistic_regression(df: DataFrame, features: Features, label: Column) -> Column:
    """Fit a logistic regression and return the predicted probability, or the smoothed base rate if a class is absent.

    Uses iteratively reweighted least squares, which needs about six passes where a gradient method needs fifty.
    """
    training_df = _training_set(df, features, label)
    row_count, positive_count = training_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    model = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, tol=1e-3
    ).fit(training_df)
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def fit_linear_regression(
    df: DataFrame, features: Features, label: Column
) -> Column | None:
    """Fit least squares without an intercept in one pass. Return None if there are no rows or the label is constant."""
    training_df = _training_set(df, features, label)
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    model = GeneralizedLinearRegression(regParam=RIDGE_PENALTY, fitIntercept=False).fit(
        training_df
    )
    return _weighted_sum(features, model.coefficients, 0.0)


def _training_set(df: DataFrame, features: Features, label: Column) -> DataFrame:
    feature_array = array(*(feature.cast("double") for feature in features.values()))
    materialized_df = materialize(
        df.select(feature_array.alias("values"), label.cast("double").alias("label"))
    )
    return materialized_df.select(
        array_to_vector(col("values")).alias("features"), "label"
    )


def _weighted_sum(
    features: Features, weights: Sequence[float], intercept: float
) -> Column:
    terms = zip(features.values(), weights, strict=True)
    return sum(
        (
            feature.cast("double") * round(float(weight), WEIGHT_DECIMALS)
            for feature, weight in terms
        ),
        start=lit(round(intercept, WEIGHT_DECIMALS)),
    )
