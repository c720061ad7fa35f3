"""Primary key and accepted-value checks, for violation reports and pre-write validation."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ERROR_EXAMPLES = 3


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of their target table."""


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return _any(F.isnull(column) for column in columns)


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null.

    ``distinct_rows`` is 1 for exact duplicates and higher for conflicting rows. Exact duplicates
    are counted before the shuffle and a key's distinct rows are spread across tasks, avoiding skew.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return (
        row_counts.groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .withColumn("has_null", any_null(keys))
        .filter((F.col("row_count") > 1) | F.col("has_null"))
    )


def find_domain_violations(
    df: DataFrame, column: str, allowed: Collection[str]
) -> DataFrame:
    """Return each non-null value of a column that is not in ``allowed``, with its row count."""
    return (
        df.filter(_is_outside_domain(column, allowed))
        .groupBy(F.lit(column).alias("column_name"), F.col(column).alias("bad_value"))
        .agg(F.count("*").alias("row_count"))
    )


def require_constraints(
    df: DataFrame,
    table_name: str,
    keys: Sequence[str],
    allowed: Mapping[str, Collection[str]],
) -> None:
    """Validate the primary key and enumerated columns in a single pass.

    Raises:
        ConstraintViolation: If a check fails. The message includes a few of the offending keys.
    """
    domain_checks = {
        f"bad_{column}": F.bool_or(_is_outside_domain(column, values))
        for column, values in allowed.items()
    }
    violations = [F.col(name) for name in domain_checks]
    if keys:
        violations += [F.col("rows") > 1, any_null(keys)]
    key_stats = df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        *(check.alias(name) for name, check in domain_checks.items()),
    )
    examples = (
        key_stats.filter(_any(violations))
        .orderBy(F.desc("rows"))
        .take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        raise ConstraintViolation(
            f"{table_name}: null or repeated key, or a value that is not allowed, "
            f"such as {[row.asDict() for row in examples]}"
        )


def _is_outside_domain(column: str, allowed: Collection[str]) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(*allowed)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))
