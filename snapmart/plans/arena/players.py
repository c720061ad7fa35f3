"""Player career stats, team appearances, ratings and medal sets, built from the untyped exports.

Only the string ``1`` counts as a win, so these jobs read raw strings and parse the numeric columns
they need.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.text import parse_unsigned_int
from snapmart.operators.joins import lookup_join
from snapmart.operators.ratings import elo_ratings
from snapmart.plans.arena.deliveries import PLAYER_KEY
from snapmart.session import get_shuffle_partitions
from snapmart.sources.scratch import materialise


def compute_career_stats(details: DataFrame, medal_rows: DataFrame) -> DataFrame:
    """Aggregate matches, wins, kills, deaths and medals per player.

    The two tables are unioned and aggregated per match and player to avoid join fan-out.
    """
    player_results = _parse_player_results(details).withColumn("played", F.lit(True))
    medal_counts = medal_rows.select(
        *PLAYER_KEY, parse_unsigned_int("count").alias("medal_total")
    )
    sum_exprs = [
        F.sum(F.zeroifnull(name)).alias(name)
        for name in ("kills", "deaths", "medal_total")
    ]
    career_stats = (
        player_results.unionByName(medal_counts, allowMissingColumns=True)
        .dropna(subset=list(PLAYER_KEY))
        .groupBy(*PLAYER_KEY)
        .agg(
            F.bool_or("played").alias("played"),
            F.bool_or("won").alias("won"),
            *sum_exprs,
        )
        .filter("played")
        .groupBy("player_gamertag")
        .agg(
            F.count("*").alias("match_count"),
            F.count_if("won").alias("wins"),
            *sum_exprs,
        )
    )
    kd_ratio = F.try_divide("kills", "deaths").alias("kill_death_ratio")
    return career_stats.select(
        "player_gamertag",
        "match_count",
        "wins",
        "kills",
        "deaths",
        kd_ratio,
        "medal_total",
    )


def build_appearances(details: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per match, team and player, for dated matches with two teams and one winner.

    ``won`` is the team's result, so it also distinguishes the two teams. ``played_on`` is the
    match's minimum completion date, as a string.
    """
    team_key = ["match_id", "team_id"]
    team_members = (
        _parse_player_results(details)
        .dropna(subset=[*team_key, "player_gamertag"])
        .groupBy(*team_key, "player_gamertag")
        .agg(
            F.bool_or("won").alias("won"),
            *(F.avg(name).alias(name) for name in ("kills", "deaths")),
        )
    )
    match_dates = (
        matches.dropna(subset=["match_id", "completion_date"])
        .groupBy("match_id")
        .agg(F.min("completion_date").alias("played_on"))
    )
    match_winners = (
        team_members.groupBy(*team_key)
        .agg(F.bool_or("won").alias("won"))
        .groupBy("match_id")
        .agg(
            F.count("*").alias("teams"),
            F.count_if("won").alias("winners"),
            F.max_by("team_id", "won").alias("winner"),
        )
        .filter((F.col("teams") == 2) & (F.col("winners") == 1))
        .join(match_dates, "match_id")
        .select("match_id", "winner", "played_on")
    )
    won = (F.col("team_id") == F.col("winner")).alias("won")
    return lookup_join(
        team_members, materialise(match_winners), ["match_id"], "inner"
    ).select("played_on", *team_key, "player_gamertag", won, "kills", "deaths")


def compute_elo_ratings(details: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each player's final Elo rating and number of team appearances."""
    column_mapping = {
        "played_on": "period",
        "match_id": "match",
        "player_gamertag": "player",
    }
    results = (
        build_appearances(details, matches)
        .select(*column_mapping, "won")
        .withColumnsRenamed(column_mapping)
    )
    return elo_ratings(results).withColumnRenamed("player", "player_gamertag")


def find_frequent_medal_sets(
    medal_rows: DataFrame, min_count: int = 5, support_denominator: int = 500
) -> DataFrame:
    """Find frequent itemsets of two or more medals, with one basket per player and match.

    An itemset must appear in at least ``min_count`` baskets and have a support of at least
    ``1 / support_denominator``. FP-growth finds itemsets of every size without enumerating each
    basket's subsets.
    """
    baskets = materialise(
        medal_rows.dropna(subset=[*PLAYER_KEY, "medal_id"])
        .groupBy(*PLAYER_KEY)
        .agg(F.collect_set("medal_id").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_frequency = max(min_count, math.ceil(basket_count / support_denominator))
    if min_frequency > basket_count:
        itemsets = baskets.withColumn("freq", F.lit(0).cast("long")).limit(0)
    else:
        # FPGrowth uses ceil(minSupport * count); subtract 0.5 to allow for floating-point error.
        fp_growth = FPGrowth(
            minSupport=(min_frequency - 0.5) / basket_count,
            numPartitions=get_shuffle_partitions(baskets.sparkSession),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter(F.size("items") >= 2).select(
        F.sort_array("items").alias("medal_ids"),
        F.col("freq").alias("baskets"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )


def _parse_player_results(details: DataFrame) -> DataFrame:
    return details.select(
        *PLAYER_KEY,
        "team_id",
        F.col("did_win").eqNullSafe("1").alias("won"),
        parse_unsigned_int("player_total_kills").alias("kills"),
        parse_unsigned_int("player_total_deaths").alias("deaths"),
    )
