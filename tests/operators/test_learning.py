import pytest
from pyspark.sql import functions as F

from snapmart.operators.learning import fit_classifier, fit_regression

EXAMPLE_SCHEMA = "x array<double>, y double"


def test_regression_recovers_linear_coefficients(frame):
    training_df = frame(
        EXAMPLE_SCHEMA, [([x, 5.0], 3 * x + 1) for x in map(float, range(10))]
    )
    model = fit_regression(training_df, "x", F.col("y"))
    assert (model.intercept, *model.weights) == pytest.approx((1, 3, 0), abs=0.01)


def test_classifier_trained_on_single_class_predicts_smoothed_prior(frame):
    training_df = frame(EXAMPLE_SCHEMA, [([1.0], 1.0), ([2.0], 1.0)])
    model = fit_classifier(training_df, "x", F.col("y"))
    assert training_df.select(model.probability("x")).first()[0] == pytest.approx(0.75)
