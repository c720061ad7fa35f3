"""Skew-resistant joins for data in which a few hot keys hold a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
It does nothing when one side is an aggregate or a bucketed table, and it detects skew by input size,
so it misses keys with high fan-out. These cases are common in a warehouse, so this module detects
and salts hot keys. All other keys join as usual, and salting never drops a row.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from snapmart.session import get_shuffle_partitions

ROWS_PER_SALT_SETTING = "spark.snapmart.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 25_000
"""A key is hot when it produces more joined rows than this."""

MAX_HOT_KEYS = 10_000
"""Maximum number of hot keys to broadcast. Any further key has under 0.01% of the joined rows."""

CATALOGUE_BYTES = 32 * 1024 * 1024
"""Maximum size of a lookup table that :func:`broadcast_join` will broadcast."""

_LOOKUP_JOINS = ("left", "inner", "left_semi", "left_anti")
_HOT_KEYS_IN_FILTER = 16
_SALT = "_salt"


@dataclass(frozen=True)
class Salting:
    """Salting plan for a join's hot keys.

    For each hot key, the rows on its largest side are distributed across several salts, and the rows
    on the other sides are replicated to every salt. Without hot keys the query plan is unchanged.

    Attributes:
        hot_keys: Each hot key with its number of salts and the index of the side to distribute.
        hottest: The top few hot keys by joined row count.
    """

    keys: tuple[str, ...]
    hot_keys: DataFrame | None = None
    hottest: tuple[Row, ...] = ()

    @classmethod
    def measure(
        cls, sides: Sequence[DataFrame], keys: Sequence[str], tasks: int = 1
    ) -> Salting:
        """Detect hot keys in one counting job. Any omitted join side must have few rows per key."""
        tagged = (
            side.select(*keys, F.lit(i).alias("_side")) for i, side in enumerate(sides)
        )
        count_cols = [f"_rows_{i}" for i in range(len(sides))]
        counts = (
            F.count_if(F.col("_side") == i).alias(name)
            for i, name in enumerate(count_cols)
        )
        key_counts = reduce(DataFrame.union, tagged).groupBy(*keys).agg(*counts)
        return cls.from_counts(
            key_counts, keys, [F.col(name) for name in count_cols], tasks
        )

    @classmethod
    def from_counts(
        cls,
        key_counts: DataFrame,
        keys: Sequence[str],
        counts: Sequence[Column],
        tasks: int = 1,
    ) -> Salting:
        """Detect hot keys from one row per key, where ``counts`` gives its row count on each side.

        Pass ``tasks`` if the join will use more tasks than the session's shuffle partition count.
        """
        spark = key_counts.sparkSession
        rows_per_salt = int(
            spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
        )
        largest_side = (
            F.array_position(F.array(*counts), F.array_max(F.array(*counts))) - 1
        )
        joined_rows = reduce(operator.mul, (count.cast("double") for count in counts))
        # A few salts per task are enough to balance the load; more would only add replication.
        max_salts = F.lit(4 * max(tasks, get_shuffle_partitions(spark)))
        num_salts = F.least(F.ceil(F.col("_rows") / rows_per_salt), max_salts)
        ranked = (
            key_counts.select(
                *keys, joined_rows.alias("_rows"), largest_side.alias("_dealt_side")
            )
            .filter(F.col("_rows") > rows_per_salt)
            .orderBy(F.desc("_rows"))
            .limit(MAX_HOT_KEYS)
            .select(
                F.struct(*keys).alias("_hot_key"),
                num_salts.alias("_salts"),
                "_dealt_side",
            )
        )
        hot_key_rows = ranked.collect()
        if not hot_key_rows:
            return cls(tuple(keys))
        hottest = tuple(row["_hot_key"] for row in hot_key_rows[:_HOT_KEYS_IN_FILTER])
        return cls(
            tuple(keys), spark.createDataFrame(hot_key_rows, ranked.schema), hottest
        )

    @property
    def join_columns(self) -> list[str]:
        """The columns used to partition and join the salted sides."""
        return list(self.keys) if self.hot_keys is None else [*self.keys, _SALT]

    def salted(
        self, side: DataFrame, side_index: int, evenly: bool = False
    ) -> DataFrame:
        """Salt the join side at ``side_index``.

        Salts are derived from the row hash and partition ID. ``evenly`` sorts each partition and
        assigns salts round-robin, which also spreads exact duplicates within a partition. Unlike
        ``rand()``, both modes assign the same salts to the same rows when a task is retried.
        """
        if self.hot_keys is None:
            return side
        matched = self._match_hot(side, "left")
        row_hash = _row_hash(side)
        if evenly:
            matched = matched.sortWithinPartitions(row_hash)
        salt_source = F.monotonically_increasing_id() if evenly else row_hash
        row_salt = F.pmod(
            salt_source.bitwiseXOR(F.xxhash64(F.spark_partition_id())), F.col("_salts")
        )
        salts = (
            F.when(F.isnull("_salts"), F.array(F.lit(0)))
            .when(F.col("_dealt_side") == side_index, F.array(row_salt))
            .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
        )
        with_salts = matched.select(*side.columns, salts.alias(_SALT))
        return with_salts.withColumn(_SALT, F.explode(_SALT))

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the measured facts, or any subset of them, to a lookup with few rows per key."""
        return (
            self.salted(facts, 0)
            .join(self.salted(lookup, 1), self.join_columns, how)
            .drop(_SALT)
        )

    def merge_join(self, facts: DataFrame, lookup: DataFrame) -> DataFrame:
        """Run an inner :meth:`join` as a sort-merge join, regardless of estimated input sizes."""
        sides = [self.salted(facts, 0), self.salted(lookup, 1)]
        return _merge_join(sides, self.join_columns).drop(_SALT)

    def only_hot(self, side: DataFrame) -> DataFrame:
        """Return only the rows with hot keys."""
        return self._match_hot(side, "left_semi")

    def without_hot(self, side: DataFrame) -> DataFrame:
        """Filter out the rows with hot keys. Rows with null keys may also be dropped."""
        # Literal predicates on the hottest keys let a scan of sorted files skip their row groups.
        # Only strings and integers are guaranteed to round-trip through Python unchanged.
        for key in self.hottest:
            if all(isinstance(value, (str, int)) for value in key):
                predicates = (
                    F.col(name) != value for name, value in zip(self.keys, key)
                )
                side = side.filter(reduce(operator.or_, predicates))
        return self._match_hot(side, "left_anti")

    def _match_hot(self, side: DataFrame, how: str) -> DataFrame:
        """Join to the broadcast hot keys, comparing structs so that null keys also match."""
        return side.join(
            F.broadcast(self.hot_keys), F.struct(*self.keys) == F.col("_hot_key"), how
        )


def fits_broadcast(rows: DataFrame, limit_bytes: int | None = None) -> bool:
    """Return whether the DataFrame's size, as Spark estimates it from files, is within the limit.

    The limit defaults to the session's ``spark.sql.autoBroadcastJoinThreshold``. A DataFrame of
    unknown size is treated as too large.
    """
    if limit_bytes is None:
        sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
        limit_bytes = sql_conf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(rows) <= limit_bytes


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which is very large when statistics are unavailable."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_to_buckets(
    rows: DataFrame, keys: Sequence[str], buckets: int | None
) -> DataFrame:
    """Repartition to match a table's bucketing, if any, so a join does not shuffle that table."""
    return rows.repartition(buckets, *keys) if buckets else rows


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    limit_bytes: int | None = None,
    measure_on: DataFrame | None = None,
) -> DataFrame:
    """Join facts, which may have hot or null keys, to a lookup table with few rows per key.

    The lookup is broadcast if it passes :func:`fits_broadcast`. Otherwise, one job counts the fact
    keys and a shuffle join runs with the hot keys salted. If the facts are expensive to compute, pass
    materialised data with a similar key distribution as ``measure_on``; the result is the same.
    """
    if how not in _LOOKUP_JOINS:
        raise ValueError(f"A lookup is one of {_LOOKUP_JOINS}, not {how!r}")
    if fits_broadcast(lookup, limit_bytes):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return Salting.measure([measure_on or facts], keys).join(facts, lookup, how)


def broadcast_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a small lookup table with a broadcast hint, even if automatic broadcast is disabled."""
    return lookup_join(facts, lookup, [key], how, CATALOGUE_BYTES)


def many_to_many_join(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    bucketed_sides: Sequence[DataFrame] | None = None,
    salting: Salting | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Inner-join tables that may all have duplicate keys, returning every row combination per key.

    Args:
        bucketed_sides: The same sides, read from tables bucketed identically on the keys. Non-hot
            keys then join without a shuffle. One task reads a whole bucket, so hot keys are still
            counted in and read from ``sides``, whose files Spark can split.
        salting: A precomputed salting plan, if the hot keys are already known.
        tasks: The minimum number of tasks for the shuffled part of the join.
    """
    sides = [side.dropna(subset=list(keys)) for side in sides]
    salting = salting or Salting.measure(sides, keys, tasks)
    if bucketed_sides is None:
        return _salted_shuffle_join(sides, salting, tasks)
    if salting.hot_keys is None:
        return _merge_join(bucketed_sides, keys)
    non_hot_joined = _merge_join(
        [salting.without_hot(side) for side in bucketed_sides], keys
    )
    hot_joined = _salted_shuffle_join(
        [salting.only_hot(side) for side in sides], salting, tasks
    )
    return non_hot_joined.unionByName(hot_joined)


def _salted_shuffle_join(
    sides: Sequence[DataFrame], salting: Salting, tasks: int
) -> DataFrame:
    # Use a fixed partition count, because Spark sizes tasks by their input rather than their output.
    tasks = max(tasks, get_shuffle_partitions(sides[0].sparkSession))
    salted_sides = [
        salting.salted(side, side_index, evenly=True).repartition(
            tasks, *salting.join_columns
        )
        for side_index, side in enumerate(sides)
    ]
    return _merge_join(salted_sides, salting.join_columns).drop(_SALT)


def _merge_join(sides: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    return reduce(
        lambda left, right: left.join(right.hint("merge"), list(columns)), sides
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash all columns, casting those that contain maps to strings since Spark cannot hash maps."""
    return F.xxhash64(
        *(
            F.col(name).cast("string") if "map<" in dtype else name
            for name, dtype in rows.dtypes
        )
    )
