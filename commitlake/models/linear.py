"""Linear and logistic models, trained with MLlib and applied as plain column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums vary slightly with task completion order. Rounding keeps the model
# reproducible for the same training data.
_ROUNDING_DIGITS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    def prediction(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Apply the logistic function to `prediction` to get a probability between 0 and 1."""
        return F.round(1 / (1 + F.exp(-self.prediction())), _ROUNDING_DIGITS)


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble numeric columns into the `features` vector that MLlib expects."""
    return array_to_vector(
        F.array(*(F.col(c).cast("double") for c in feature_cols))
    ).alias("features")


def fit_logistic(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    regularization: float = 0.01,
) -> LinearModel:
    """Fit a logistic regression on a boolean label.

    If either class is missing, the model predicts the Laplace-smoothed positive rate.
    """
    positives, negatives = train_df.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    if not (positives and negatives):
        return LinearModel(math.log((positives + 1) / (negatives + 1)))
    return _fit(
        LogisticRegression(regParam=regularization, tol=1e-4),
        train_df,
        feature_cols,
        label_col,
    )


def fit_linear(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    regularization: float = 0.001,
) -> LinearModel:
    """Fit a ridge regression in one pass. With no training data, the model predicts 0."""
    min_label, max_label = train_df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label == max_label:
        return LinearModel(float(min_label or 0))
    estimator = LinearRegression(regParam=regularization, solver="normal")
    return _fit(estimator, train_df, feature_cols, label_col)


def _fit(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> LinearModel:
    label = F.col(label_col).cast("double").alias("label")
    model = estimator.fit(train_df.select(feature_vector(feature_cols), label))
    weights = model.coefficients.toArray().round(_ROUNDING_DIGITS).tolist()
    return LinearModel(
        round(model.intercept, _ROUNDING_DIGITS), dict(zip(feature_cols, weights))
    )
