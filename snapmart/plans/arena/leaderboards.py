"""Leaderboards over the typed exports. All leaderboards include ties.

Each metric is aggregated at its own grain to avoid double counting. The ``*_in_view`` variants use
the grain of the match view, where join fan-out weights each match by its player rows times its
medal rows. They take the join inputs with their row counts, so the view itself is never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.joins import broadcast_join, lookup_join
from snapmart.operators.ranking import leaders, with_rank
from snapmart.plans.arena.exports import Exports
from snapmart.plans.arena.view import JoinInputs, with_map_name

KILLING_SPREE = "Killing Spree"

BUSIEST_MAP_AND_PLAYLIST_SQL = """
WITH audiences AS (
    SELECT mapid, playlist_id, map_name, count(DISTINCT player_gamertag) AS players
    FROM {view}
    WHERE playlist_id IS NOT NULL
    GROUP BY mapid, playlist_id, map_name
)
SELECT * FROM audiences WHERE players = (SELECT max(players) FROM audiences)
"""
"""Ad hoc query on the match view for the map and playlist with the most distinct players."""


def compute_average_kills(details: DataFrame) -> DataFrame:
    """Compute each player's average kills and game count. Also supports streaming DataFrames."""
    kills = F.sum("player_total_kills")
    games = F.count("*")
    per_player = _filter_valid_kill_rows(details).groupBy("player_gamertag")
    return per_player.agg((kills / games).alias("avg_kills"), games.alias("games"))


def get_top_players(exports: Exports) -> DataFrame:
    """Return the players with the most kills per game."""
    return leaders(compute_average_kills(exports.match_details), "avg_kills")


def get_top_playlists(exports: Exports) -> DataFrame:
    """Return the playlists with the most distinct matches."""
    return leaders(
        _count_distinct_matches(exports.arena_matches, "playlist_id"), "match_count"
    )


def get_top_maps(exports: Exports) -> DataFrame:
    """Return the maps in the lookup table with the most distinct matches."""
    counts = with_map_name(
        _count_distinct_matches(exports.arena_matches, "mapid"), exports.maps
    )
    return leaders(counts, "match_count").select("mapid", "map_name", "match_count")


def get_top_maps_for_medal(exports: Exports, medal: str) -> DataFrame:
    """Return the maps in the lookup table on which the named medal was earned most often."""
    earned_medals = broadcast_join(
        exports.medals_matches_players.filter(F.isnotnull("count")),
        exports.medals.filter(F.col("name") == medal).select("medal_id"),
        "medal_id",
    )
    totals = (
        earned_medals.groupBy("match_id")
        .agg(F.sum("count").alias("earned"))
        .join(_get_maps_per_match(exports), "match_id")
        .groupBy("mapid")
        .agg(F.sum("earned").alias("medal_total"))
    )
    totals_with_names = with_map_name(totals, exports.maps)
    return leaders(totals_with_names, "medal_total").select(
        "mapid", "map_name", "medal_total"
    )


def get_top_players_per_map(exports: Exports, top: int) -> DataFrame:
    """Return the players ranked ``top`` or better by total kills on each map in the lookup table."""
    kills = (
        lookup_join(
            _filter_valid_kill_rows(exports.match_details),
            _get_maps_per_match(exports),
            ["match_id"],
            "inner",
        )
        .groupBy("mapid", "player_gamertag")
        .agg(F.sum("player_total_kills").alias("kills"))
    )
    ranked = with_map_name(with_rank(kills, "kills", ["mapid"], top), exports.maps)
    return ranked.select("mapid", "map_name", "player_gamertag", "kills", "place")


def get_top_players_in_view(join_inputs: JoinInputs) -> DataFrame:
    """Return the players with the highest mean kills over view rows, including the null gamertag."""
    weight = F.col("matches") * F.col("medals")
    mean_kills = F.sum(F.col("player_total_kills") * weight) / F.sum(weight)
    valid_players = join_inputs.players.filter(F.isnotnull("player_total_kills"))
    return leaders(
        valid_players.groupBy("player_gamertag").agg(mean_kills.alias("score")), "score"
    )


def get_top_playlists_in_view(join_inputs: JoinInputs) -> DataFrame:
    """Return the playlists with the most view rows."""
    return _get_top_by_view_row_count(
        join_inputs.matches.filter(F.isnotnull("playlist_id")), "playlist_id"
    )


def get_top_maps_in_view(
    join_inputs: JoinInputs, medal: str | None = None
) -> DataFrame:
    """Return the maps with the most view rows, optionally filtered by medal name."""
    matches = join_inputs.matches
    if medal is not None:
        filtered_medals = join_inputs.medals.filter(F.col("medal_name") == medal)
        medal_counts = filtered_medals.groupBy("match_id").agg(
            F.count("*").alias("medals")
        )
        per_match_map = matches.groupBy("match_id", "mapid", "map_name")
        matches = per_match_map.agg(F.sum("players").alias("players")).join(
            medal_counts, "match_id"
        )
    return _get_top_by_view_row_count(matches, "mapid", "map_name")


def compute_map_playlist_totals(exports: Exports) -> DataFrame:
    """Count distinct matches and players by map and playlist, with subtotals and a grand total."""
    matches = exports.arena_matches.filter(F.isnotnull("match_id"))
    matches = matches.select("match_id", "mapid", "playlist_id").distinct()
    players = exports.match_details.select("match_id", "player_gamertag").dropna()
    # Union match IDs and gamertags into one column so a single distinct count covers both.
    members = (
        lookup_join(players, matches, ["match_id"], "inner")
        .select(
            "mapid", "playlist_id", F.lit(True).alias("is_player"), "player_gamertag"
        )
        .union(matches.select("mapid", "playlist_id", F.lit(False), "match_id"))
        .withColumnRenamed("player_gamertag", "member")
    )
    grains = {
        "map_playlist": ["mapid", "playlist_id"],
        "map": ["mapid"],
        "playlist": ["playlist_id"],
        "all": [],
    }
    member_keys = ["is_player", "member"]
    distinct_members = members.groupingSets(
        [member_keys + columns for columns in grains.values()],
        *member_keys,
        "mapid",
        "playlist_id",
    ).agg(F.get(F.lit(list(grains)), F.grouping_id().cast("int")).alias("grain"))
    return distinct_members.groupBy("grain", "mapid", "playlist_id").agg(
        F.count_if(~F.col("is_player")).alias("match_count"),
        F.count_if("is_player").alias("players"),
    )


def _get_top_by_view_row_count(matches: DataFrame, *columns: str) -> DataFrame:
    view_row_count = F.sum(F.col("players") * F.col("medals")).alias("score")
    return leaders(matches.groupBy(*columns).agg(view_row_count), "score")


def _filter_valid_kill_rows(details: DataFrame) -> DataFrame:
    return details.filter(
        F.isnotnull("player_gamertag") & F.isnotnull("player_total_kills")
    )


def _count_distinct_matches(matches: DataFrame, column: str) -> DataFrame:
    valid_matches = matches.select(column, "match_id").dropna()
    return valid_matches.groupBy(column).agg(
        F.count_distinct("match_id").alias("match_count")
    )


def _get_maps_per_match(exports: Exports) -> DataFrame:
    """Return each match's distinct maps. The lookup table's size bounds the rows per match."""
    known_map_matches = broadcast_join(
        exports.arena_matches, exports.maps.select("mapid"), "mapid"
    )
    return (
        known_map_matches.filter(F.isnotnull("match_id"))
        .select("match_id", "mapid")
        .distinct()
    )
