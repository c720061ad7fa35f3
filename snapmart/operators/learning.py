"""Linear models fitted by MLlib and applied as plain column expressions.

Training examples store their features in a numeric array. Insufficient training data produces a
constant model instead of an error, so a job can still run during cold start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from snapmart.sources.scratch import materialise, temporary_folder

# Just enough regularisation to keep the weights finite under collinearity or perfect separation.
_L2_REG_PARAM = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature."""

    intercept: float
    weights: tuple[float, ...] = ()

    def value(self, features: str) -> Column:
        terms = (F.col(features)[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, F.lit(self.intercept))

    def probability(self, features: str) -> Column:
        return 1 / (1 + F.exp(-self.value(features)))


def fit_regression(examples: DataFrame, features: str, label: Column) -> LinearModel:
    """Fit a least-squares regression in one distributed pass over the examples."""
    with _training_set(examples, features, label) as (train_df, label_stats):
        if not label_stats.vary:
            return LinearModel(label_stats.mean)
        return _to_linear_model(
            LinearRegression(solver="normal", regParam=_L2_REG_PARAM).fit(train_df)
        )


def fit_classifier(
    examples: DataFrame, features: str, label: Column, intercept: bool = True
) -> LinearModel:
    """Fit a logistic regression. Without an intercept, negating the features turns p into 1 - p."""
    with _training_set(examples, features, label) as (train_df, label_stats):
        if not label_stats.vary:
            num_positives = label_stats.size * label_stats.mean
            smoothed_odds = (num_positives + 1) / (label_stats.size - num_positives + 1)
            return LinearModel(math.log(smoothed_odds) if intercept else 0.0)
        estimator = LogisticRegression(
            regParam=_L2_REG_PARAM, fitIntercept=intercept, tol=1e-4
        )
        return _to_linear_model(estimator.fit(train_df))


@contextmanager
def _training_set(
    examples: DataFrame, features: str, label: Column
) -> Iterator[tuple[DataFrame, Row]]:
    """Materialise the examples once and yield them in MLlib format, along with label statistics."""
    with temporary_folder(examples.sparkSession) as temp_dir:
        materialised = materialise(
            examples.select(features, label.cast("double").alias("label")), temp_dir
        )
        label_stats = materialised.agg(
            F.count("*").alias("size"),
            F.coalesce(F.avg("label"), F.lit(0.0)).alias("mean"),
            (F.min("label") < F.max("label")).alias("vary"),
        )
        yield materialised.select(
            array_to_vector(features).alias("features"), "label"
        ), label_stats.first()


def _to_linear_model(
    mllib_model: LinearRegressionModel | LogisticRegressionModel,
) -> LinearModel:
    return LinearModel(
        mllib_model.intercept, tuple(map(float, mllib_model.coefficients))
    )
