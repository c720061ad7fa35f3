"""Reduced fact tables: each key's daily values stored as one array per metric, in date order.

The input has one row per key and active day. Inactive days are zero-filled in the arrays.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.calendar import explode_period_range, month_start
from snapmart.operators.activity import DAY, SNAPSHOT_DAY
from snapmart.operators.joins import repartition_to_buckets

MONTH = "month_date"


@dataclass(frozen=True)
class MetricArraySpec:
    """Key columns and a mapping from each daily metric to its array column name."""

    keys: tuple[str, ...]
    arrays: Mapping[str, str]


def advance_metric_arrays(
    previous_df: DataFrame | None,
    daily_df: DataFrame,
    spec: MetricArraySpec,
    start_date: date,
    end_date: date,
    num_buckets: int | None = None,
) -> DataFrame:
    """Build daily month-to-date snapshots from ``start_date`` to ``end_date`` in a single pass.

    Array element n is always day n of the month. Keys that first appear mid-month are padded with
    leading zeros, and all arrays reset on the first of each month.

    Args:
        previous_df: Snapshot for the day before ``start_date``. If None, start from an empty
            snapshot; ``daily_df`` must then include all data since the first of the month.
        num_buckets: Number of buckets to partition the result into, by key. A previous snapshot
            with the same bucketing is never shuffled.
    """
    scan_start = start_date.replace(day=1) if previous_df is None else start_date
    metrics_df = (
        daily_df.filter(F.col(DAY).between(scan_start, end_date))
        .groupBy(*spec.keys)
        .agg(_collect_metrics_by_day(spec))
    )
    metrics_df = repartition_to_buckets(metrics_df, spec.keys, num_buckets)
    snapshot_day = F.col(SNAPSHOT_DAY)
    month = F.col(MONTH)
    range_start = F.greatest(month, F.lit(scan_start))
    arrays = _build_array_columns(spec, range_start, snapshot_day)
    in_snapshot = F.exists(
        F.map_keys("_by_day"), lambda day: day.between(range_start, snapshot_day)
    )

    if previous_df is not None:
        stored_df = previous_df.select(
            *spec.keys, F.struct(*spec.arrays.values()).alias("_stored")
        )
        metrics_df = stored_df.join(metrics_df, list(spec.keys), "full")
        previous_arrays = F.when(month < scan_start, F.col("_stored"))
        zero_padding = F.array_repeat(F.lit(0), F.datediff(range_start, month))
        arrays = {
            name: F.concat(
                F.coalesce(previous_arrays[name], zero_padding), arrays[name]
            )
            for name in arrays
        }
        in_snapshot = previous_arrays.isNotNull() | in_snapshot

    snapshots_df = metrics_df.withColumn(
        SNAPSHOT_DAY, explode_period_range(start_date, end_date)
    )
    return _select_snapshot_columns(
        snapshots_df.withColumn(MONTH, month_start(snapshot_day)).filter(in_snapshot),
        spec,
        arrays,
    )


def correct_metric_arrays(
    latest_df: DataFrame,
    recomputed_df: DataFrame,
    spec: MetricArraySpec,
    recomputed_days: Collection[date],
    snapshot_days: Sequence[date],
    num_buckets: int | None = None,
) -> DataFrame:
    """Rebuild the snapshots for ``snapshot_days``, replacing the metrics for ``recomputed_days``.

    ``snapshot_days`` must be in ascending order, and ``latest_df`` must contain the last snapshot
    of each affected month. Keys with no remaining month-to-date activity are dropped from that
    day's snapshot.
    """
    is_active = F.exists(F.array(*spec.arrays), lambda value: value != 0)
    unchanged_df = explode_metric_arrays(latest_df, spec).filter(
        is_active & ~F.col(DAY).isin(*recomputed_days)
    )
    daily_df = unchanged_df.unionByName(recomputed_df)
    start_date = snapshot_days[0]
    end_date = snapshot_days[-1]
    rebuilt_df = advance_metric_arrays(
        None, daily_df, spec, start_date, end_date, num_buckets
    )
    return rebuilt_df.filter(F.col(SNAPSHOT_DAY).isin(*snapshot_days))


def build_monthly_arrays(
    daily_df: DataFrame, spec: MetricArraySpec, latest_day: Column
) -> DataFrame:
    """Build the final snapshot of each month, ending the latest month at ``latest_day``."""
    monthly_df = (
        daily_df.groupBy(*spec.keys, month_start(DAY).alias(MONTH))
        .agg(_collect_metrics_by_day(spec))
        .withColumn(SNAPSHOT_DAY, F.least(F.last_day(MONTH), latest_day))
    )
    return _select_snapshot_columns(
        monthly_df, spec, _build_array_columns(spec, F.col(MONTH), F.col(SNAPSHOT_DAY))
    )


def arrays_since_first_activity(
    daily_df: DataFrame, spec: MetricArraySpec, snapshot_day: date
) -> DataFrame:
    """Build a snapshot whose arrays start on each key's first active day, with no monthly reset."""
    metrics_df = (
        daily_df.filter(F.col(DAY) <= snapshot_day)
        .groupBy(*spec.keys)
        .agg(_collect_metrics_by_day(spec), F.min(DAY).alias("_first"))
        .withColumns(
            {
                SNAPSHOT_DAY: F.lit(snapshot_day),
                MONTH: F.lit(snapshot_day.replace(day=1)),
            }
        )
    )
    return _select_snapshot_columns(
        metrics_df,
        spec,
        _build_array_columns(spec, F.col("_first"), F.col(SNAPSHOT_DAY)),
    )


def explode_metric_arrays(snapshots_df: DataFrame, spec: MetricArraySpec) -> DataFrame:
    """Explode the arrays into one row per key and day, including inactive days.

    The last array element corresponds to the snapshot day.
    """
    array_length = F.size(next(iter(spec.arrays.values())))
    days = F.sequence(F.date_sub(SNAPSHOT_DAY, array_length - 1), SNAPSHOT_DAY)
    arrays_df = snapshots_df.select(
        *spec.keys,
        days.alias(DAY),
        *(
            F.col(array_name).alias(metric)
            for metric, array_name in spec.arrays.items()
        ),
    )
    return arrays_df.select(*spec.keys, F.inline(F.arrays_zip(DAY, *spec.arrays)))


def _collect_metrics_by_day(spec: MetricArraySpec) -> Column:
    entries = F.collect_list(F.struct(DAY, F.struct(*spec.arrays)))
    return F.map_from_entries(entries).alias("_by_day")


def _build_array_columns(
    spec: MetricArraySpec, start_date: Column, end_date: Column
) -> dict[str, Column]:
    def build_metric_array(metric: str) -> Column:
        return F.transform(
            F.sequence(start_date, end_date),
            lambda day: F.coalesce(F.try_element_at("_by_day", day)[metric], F.lit(0)),
        )

    return {
        array_name: build_metric_array(metric)
        for metric, array_name in spec.arrays.items()
    }


def _select_snapshot_columns(
    df: DataFrame, spec: MetricArraySpec, arrays: Mapping[str, Column]
) -> DataFrame:
    array_cols = (array.alias(name) for name, array in arrays.items())
    return df.select(SNAPSHOT_DAY, MONTH, *spec.keys, *array_cols)
