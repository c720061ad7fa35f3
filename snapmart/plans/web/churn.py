"""Churn prediction: which monthly active user-device pairs will be inactive next week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.calendar import MONTH_DAYS, DAYS_PER_WEEK, shift_period
from snapmart.functions.datelists import dates_between
from snapmart.operators.activity import datelists_as_of
from snapmart.operators.learning import fit_classifier
from snapmart.plans.web.devices import DEVICE_DATELIST_SPEC
from snapmart.plans.web.requests import USER_DEVICE_KEY
from snapmart.sources.scratch import materialise


def build_churn_features(
    snapshot: DataFrame, cutoffs: Sequence[date], log_start: date
) -> DataFrame:
    """Build features and a ``churned`` label per cutoff and monthly active user-device pair.

    The frequency, recency and tenure features use only dates up to the cutoff. The last feature is
    the log's coverage of the trailing month, since counts are incomplete soon after ``log_start``.
    """
    cutoff = F.col("cutoff")
    dates_col = DEVICE_DATELIST_SPEC.dates
    ages = F.col("ages")

    def count_active_days(window_days: int) -> Column:
        return F.size(F.filter(ages, lambda age: age < window_days))

    lookback_dates = dates_between(
        dates_col, F.date_sub(cutoff, MONTH_DAYS - 1), cutoff
    )
    next_week_dates = dates_between(
        dates_col, F.date_add(cutoff, 1), F.date_add(cutoff, DAYS_PER_WEEK)
    )
    churned = F.size(next_week_dates) == 0
    counts = [
        count_active_days(days)
        for days in (3, DAYS_PER_WEEK, 2 * DAYS_PER_WEEK, MONTH_DAYS)
    ]
    coverage_days = F.least(F.datediff(cutoff, F.lit(log_start)) + 1, F.lit(MONTH_DAYS))
    features = F.array(
        *map(F.log1p, [*counts, F.array_min(ages), F.array_max(ages), coverage_days])
    )
    return (
        snapshot.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumn(
            "ages", F.transform(lookback_dates, lambda day: F.datediff(cutoff, day))
        )
        .filter(F.size(ages) > 0)
        .select(
            *USER_DEVICE_KEY,
            cutoff,
            features.alias("features"),
            churned.alias("churned"),
        )
    )


def backtest_churn(events: DataFrame, as_of_date: date) -> DataFrame:
    """Train on every week that ended by ``as_of_date`` and predict churn for the next week."""
    snapshot = materialise(
        datelists_as_of(
            events, DEVICE_DATELIST_SPEC, shift_period(as_of_date, DAYS_PER_WEEK)
        )
    )
    log_start = (
        snapshot.agg(F.min(F.element_at(DEVICE_DATELIST_SPEC.dates, -1))).first()[0]
        or as_of_date
    )
    num_weeks = max((as_of_date - log_start).days // DAYS_PER_WEEK, 1)
    train_cutoffs = [
        shift_period(as_of_date, -DAYS_PER_WEEK * (week + 1))
        for week in range(num_weeks)
    ]
    model = fit_classifier(
        build_churn_features(snapshot, train_cutoffs, log_start),
        "features",
        F.col("churned"),
    )
    probability = model.probability("features").alias("churn_probability")
    return build_churn_features(snapshot, [as_of_date], log_start).select(
        *USER_DEVICE_KEY, "churned", probability
    )
