"""Forecast each host's hits for the next week.

A forecast is the host's level times a day-of-week factor. The factors are pooled across hosts, as
most have too little traffic to estimate their own weekly seasonality. The level is a weighted
median, which is robust to spikes and outages and minimises absolute error.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.calendar import (
    DAYS_PER_WEEK,
    explode_period_range,
    shift_period,
)
from snapmart.operators.activity import DAY
from snapmart.operators.metric_arrays import (
    arrays_since_first_activity,
    explode_metric_arrays,
)
from snapmart.plans.web.hosts import HOST_METRIC_ARRAY_SPEC
from snapmart.sources.scratch import materialise

# The weighted median needs integer weights. They decay from this scale to a minimum of 1.
_WEIGHT_SCALE = 1_000_000


def forecast_hits(
    daily_metrics: DataFrame,
    as_of_date: date,
    level_half_life: float = 7,
    seasonal_half_life: float = 28,
) -> DataFrame:
    """Forecast the seven days after ``as_of_date`` for hosts with any month-to-date hits.

    Uses all history up to ``as_of_date``, exponentially weighted by age. Half-lives are in days.
    """
    arrays = arrays_since_first_activity(
        daily_metrics, HOST_METRIC_ARRAY_SPEC, as_of_date
    )
    series = explode_metric_arrays(arrays, HOST_METRIC_ARRAY_SPEC)

    def decay_weight(half_life: float) -> Column:
        return (
            F.floor(
                _WEIGHT_SCALE
                * F.pow(0.5, F.datediff(F.lit(as_of_date), DAY) / half_life)
            )
            + 1
        )

    factors = _compute_weekday_factors(
        series, decay_weight(seasonal_half_life).cast("double")
    )

    def weekday_factor(date_col: str) -> Column:
        return F.lit(factors)[F.weekday(date_col)]

    level = F.percentile(
        F.col("hits") / weekday_factor(DAY), 0.5, decay_weight(level_half_life)
    )
    has_hits_this_month = (F.col("hits") > 0) & (
        F.col(DAY) >= as_of_date.replace(day=1)
    )
    return (
        series.groupBy("host")
        .agg(level.alias("level"), F.bool_or(has_hits_this_month).alias("is_current"))
        .filter("is_current")
        .withColumn(
            "forecast_date",
            explode_period_range(
                shift_period(as_of_date, 1), shift_period(as_of_date, DAYS_PER_WEEK)
            ),
        )
        .withColumn("predicted_hits", F.col("level") * weekday_factor("forecast_date"))
        .select("host", "forecast_date", "predicted_hits")
    )


def backtest_hits(daily_metrics: DataFrame, as_of_date: date) -> DataFrame:
    """Forecast from history up to ``as_of_date`` and join the actual hits for comparison."""
    daily_metrics = materialise(daily_metrics)
    actuals = daily_metrics.filter(F.col(DAY) > as_of_date).select(
        "host", F.col(DAY).alias("forecast_date"), "hits"
    )
    joined = forecast_hits(daily_metrics, as_of_date).join(
        actuals, ["host", "forecast_date"], "left"
    )
    return joined.select(
        "host",
        "forecast_date",
        F.zeroifnull("hits").alias("actual_hits"),
        "predicted_hits",
    )


def _compute_weekday_factors(series: DataFrame, weight: Column) -> list[float]:
    """Return each weekday's weighted mean hits over their average, Monday first; 1 if no hits."""
    weighted_mean = F.sum(weight * F.col("hits")) / F.sum(weight)
    means = dict(series.groupBy(F.weekday(DAY)).agg(weighted_mean).collect())
    total = sum(means.values())
    return [
        means[weekday] * len(means) / total if means.get(weekday) else 1.0
        for weekday in range(DAYS_PER_WEEK)
    ]
