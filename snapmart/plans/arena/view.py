"""The match view: match, player and medal rows joined on ``match_id``, with map and medal names.

``match_id`` is the only join key, so p player rows and m medal rows fan out to p * m rows. Only
jobs that need the individual rows run the full join. Counts and averages over the view use
:func:`get_join_inputs_with_counts`, which costs O(p + m). All functions expect typed exports.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.joins import (
    Salting,
    many_to_many_join,
    fits_broadcast,
    broadcast_join,
)
from snapmart.plans.arena.exports import TYPED_SCHEMAS, Exports
from snapmart.session import run_concurrently
from snapmart.sources.bucketed import BucketedTableSpec
from snapmart.sources.scratch import materialise
from snapmart.sources.tables import TableSpec
from snapmart.sources.warehouse import Warehouse

DEFAULT_BUCKET_COUNT = 16
BUCKETED_TABLE_NAMES = {
    "arena_matches": "bucketed_matches",
    "match_details": "bucketed_match_details",
    "medals_matches_players": "bucketed_medals_matches_players",
}

MATCH_SUMMARIES_SQL = """
SELECT match_id, listings * player_rows * medal_rows AS joined_rows,
       players, medal_kinds, most_kills
FROM (SELECT match_id, count(*) AS listings FROM bucketed_matches GROUP BY match_id)
JOIN (
    SELECT match_id, count(*) AS player_rows, count(DISTINCT player_gamertag) AS players,
           max(player_total_kills) AS most_kills
    FROM bucketed_match_details GROUP BY match_id
) USING (match_id)
JOIN (
    SELECT match_id, count(*) AS medal_rows, count(DISTINCT medal_id) AS medal_kinds
    FROM bucketed_medals_matches_players GROUP BY match_id
) USING (match_id)
"""
"""Example query on the bucketed tables: join size, distinct counts and maximum kills per match."""

_MATCH_COLUMNS = ("mapid", "playlist_id", "game_variant_id", "map_variant_id")
_PLAYER_COLUMNS = (
    "player_gamertag",
    "player_total_kills",
    "player_total_deaths",
    "did_win",
    "team_id",
)

MATCH_VIEW = TableSpec(
    "match_view",
    "match_id string, mapid string, playlist_id string, game_variant_id string, "
    "map_variant_id string, player_gamertag string, player_total_kills int, "
    "player_total_deaths int, did_win int, team_id string, medal_id string, count_medals int, "
    "medal_name string, map_name string",
)


class JoinInputs(NamedTuple):
    """The match, player and medal DataFrames that are joined to build the view."""

    matches: DataFrame
    players: DataFrame
    medals: DataFrame


class StoredExports(NamedTuple):
    """The stored exports, read both as plain files and as bucketed tables."""

    plain: Exports
    bucketed: Exports


def write_bucketed_tables(
    warehouse: Warehouse, exports: Exports, num_buckets: int = DEFAULT_BUCKET_COUNT
) -> StoredExports:
    """Overwrite the three large tables, bucketed and sorted by ``match_id``."""
    tables = {
        name: warehouse.bucketed(
            BucketedTableSpec(table_name, TYPED_SCHEMAS[name], "match_id")
        )
        for name, table_name in BUCKETED_TABLE_NAMES.items()
    }
    run_concurrently(
        warehouse.spark,
        lambda name: tables[name].replace(getattr(exports, name), num_buckets),
        tables,
    )
    return StoredExports(
        exports._replace(
            **{name: table.read_splittable() for name, table in tables.items()}
        ),
        exports._replace(**{name: table.read() for name, table in tables.items()}),
    )


def join_on_match(stored: StoredExports) -> DataFrame:
    """Join match, player and medal rows on ``match_id``, without adding map or medal names."""
    return many_to_many_join(
        _select_join_inputs(stored.plain),
        ["match_id"],
        _select_join_inputs(stored.bucketed),
    )


def match_view(
    exports: Exports,
    bucketed: Exports | None = None,
    counts: DataFrame | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Build the view, looking up names before the fan-out and dropping unknown map or medal IDs.

    Pass ``counts`` from :func:`count_rows_per_match` to detect skewed keys without recounting the
    tables. See :func:`many_to_many_join` for ``tasks``.
    """
    count_columns = [*map(F.col, JoinInputs._fields)]
    salting = counts and Salting.from_counts(counts, ["match_id"], count_columns, tasks)
    inputs = _get_join_inputs_with_names(exports)
    bucketed_inputs = bucketed and _get_join_inputs_with_names(bucketed)
    joined = many_to_many_join(inputs, ["match_id"], bucketed_inputs, salting, tasks)
    medal_columns = ("medal_id", "count_medals", "medal_name")
    return joined.select(
        "match_id", *_MATCH_COLUMNS, *_PLAYER_COLUMNS, *medal_columns, "map_name"
    )


def query_view(view_df: DataFrame, view_name: str, query: str) -> DataFrame:
    """Register the DataFrame as a temporary view and run a SQL query."""
    view_df.createOrReplaceTempView(view_name)
    return view_df.sparkSession.sql(query)


def audit_join(exports: Exports) -> DataFrame:
    """Count each match's rows per input table, rows dropped by lookups, and resulting view rows."""

    def tag_source(df: DataFrame, source: str) -> DataFrame:
        return df.select("match_id", F.lit(source).alias("source"), "listed")

    def flag_known_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        return broadcast_join(
            df, lookup_df.select(key, F.lit(True).alias("listed")), key, "left"
        )

    sources = [
        tag_source(
            flag_known_keys(exports.arena_matches, exports.maps, "mapid"), "match"
        ),
        tag_source(exports.match_details.withColumn("listed", F.lit(True)), "player"),
        tag_source(
            flag_known_keys(exports.medals_matches_players, exports.medals, "medal_id"),
            "medal",
        ),
    ]
    is_match = F.col("source") == "match"
    is_medal = F.col("source") == "medal"
    view_row_count = (
        (F.col("match_rows") - F.col("unknown_map_rows"))
        * F.col("player_rows")
        * (F.col("medal_rows") - F.col("unknown_medal_rows"))
    )
    return (
        reduce(DataFrame.union, sources)
        .filter(F.isnotnull("match_id"))
        .groupBy("match_id")
        .agg(
            F.count_if(is_match).alias("match_rows"),
            F.count_if(F.col("source") == "player").alias("player_rows"),
            F.count_if(is_medal).alias("medal_rows"),
            F.count_if(is_match & F.isnull("listed")).alias("unknown_map_rows"),
            F.count_if(is_medal & F.isnull("listed")).alias("unknown_medal_rows"),
        )
        .withColumn("view_rows", view_row_count)
    )


def count_rows_per_match(exports: Exports) -> DataFrame:
    """Return the ``matches``, ``players`` and ``medals`` row counts for each match in the view."""
    return materialise(
        audit_join(exports)
        .filter(F.col("view_rows") > 0)
        .select(
            "match_id",
            (F.col("match_rows") - F.col("unknown_map_rows")).alias("matches"),
            F.col("player_rows").alias("players"),
            (F.col("medal_rows") - F.col("unknown_medal_rows")).alias("medals"),
        )
    )


def count_view_rows(counts: DataFrame) -> int:
    """Compute the view's total row count from the output of :func:`count_rows_per_match`."""
    return (
        counts.agg(
            F.sum(F.col("matches") * F.col("players") * F.col("medals"))
        ).first()[0]
        or 0
    )


def get_join_inputs_with_counts(
    exports: Exports, counts: DataFrame | None = None
) -> JoinInputs:
    """Return the input rows that appear in the view, joined to :func:`count_rows_per_match`.

    Each row's fan-out in the view is the product of the other two inputs' counts.
    """
    counts, inputs = counts or count_rows_per_match(
        exports
    ), _get_join_inputs_with_names(exports)
    if fits_broadcast(counts):
        return JoinInputs(*(df.join(F.broadcast(counts), "match_id") for df in inputs))
    salting = Salting.from_counts(
        counts, ["match_id"], [F.greatest(*JoinInputs._fields)]
    )
    return JoinInputs(*(salting.join(df, counts) for df in inputs))


def profile_view(
    inputs: JoinInputs,
    columns: Sequence[str],
    profile_fn: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Profile the distinct values of each column, using the first join input that contains it."""
    remaining, profiles = list(columns), []
    for df in inputs:
        if available_columns := [name for name in remaining if name in df.columns]:
            profiles.append(profile_fn(df, available_columns))
            remaining = [name for name in remaining if name not in available_columns]
    if remaining:
        raise ValueError(f"The match view has no columns {remaining}")
    return reduce(DataFrame.unionByName, profiles)


def with_map_name(df: DataFrame, maps: DataFrame) -> DataFrame:
    """Add ``map_name``, dropping rows whose ``mapid`` is not in the lookup table."""
    return broadcast_join(
        df, maps.select("mapid", F.col("name").alias("map_name")), "mapid"
    )


def _select_join_inputs(exports: Exports) -> JoinInputs:
    medal_count = F.col("count").alias("count_medals")
    return JoinInputs(
        exports.arena_matches.select("match_id", *_MATCH_COLUMNS),
        exports.match_details.select("match_id", *_PLAYER_COLUMNS),
        exports.medals_matches_players.select("match_id", "medal_id", medal_count),
    )


def _get_join_inputs_with_names(exports: Exports) -> JoinInputs:
    inputs = _select_join_inputs(exports)
    medal_names = exports.medals.select("medal_id", F.col("name").alias("medal_name"))
    return inputs._replace(
        matches=with_map_name(inputs.matches, exports.maps),
        medals=broadcast_join(inputs.medals, medal_names, "medal_id"),
    )
