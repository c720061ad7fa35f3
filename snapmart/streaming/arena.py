"""Streaming jobs over the arena game's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.joins import lookup_join
from snapmart.operators.ranking import with_rank
from snapmart.operators.upsert import get_new_records
from snapmart.plans.arena.exports import with_numbers
from snapmart.plans.arena.leaderboards import compute_average_kills
from snapmart.sources.tables import TableSpec
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming.jobs import StreamJob
from snapmart.streaming.sinks import (
    DEFAULT_PARTS,
    HashPartitioning,
    UpsertTable,
    update_running_totals,
    append_batch,
)


class PlayerLeaderboard(StreamJob):
    """Maintains a leaderboard of the ``top`` ranks by average kills per game.

    Stats are stored for every player, because a leader's average can drop and promote anyone else.
    Each hash partition's leaders are also stored, so a batch re-ranks only the affected partitions.
    """

    name = "live_player_leaderboard"
    inputs = ("match_details",)

    def __init__(
        self, warehouse: Warehouse, top: int = 100, parts: int = DEFAULT_PARTS
    ) -> None:
        super().__init__(warehouse)
        self.top = top
        stats_schema = "player_gamertag string, games bigint, avg_kills double"
        self.records = UpsertTable(
            warehouse, f"{self.name}_records", stats_schema, ["player_gamertag"], parts
        )
        self.leaders = warehouse.table(
            self.records.parts.spec(f"{self.name}_leaders", stats_schema)
        )
        self.board = warehouse.table(TableSpec(self.name, f"{stats_schema}, place int"))

    def prepare(self, details_df: DataFrame) -> DataFrame:
        return compute_average_kills(with_numbers(details_df))

    def store(self, batch_df: DataFrame, tag: str) -> None:
        self.records.upsert(batch_df, tag)
        partitioning = self.records.parts
        affected_partitions = self.records.table.partitions(tag)
        stats_df = self.records.table.read(affected_partitions).withColumn(
            partitioning.name, partitioning.number()
        )
        leaders_df = with_rank(stats_df, "avg_kills", [partitioning.name], self.top)
        self.leaders.replace(partitioning.placed(leaders_df), affected_partitions, tag)
        self.board.replace(
            with_rank(self.leaders.read(), "avg_kills", top=self.top), tag=tag
        )

    def result(self) -> DataFrame:
        return self.board.read()


class MapMedalTotals(StreamJob):
    """Joins the match and medal streams, regardless of arrival order, and totals medals per map.

    A native stream-stream join would keep every medal row in state indefinitely and send all rows
    of a skewed match to one task. Instead, both sides are buffered in tables, with medal rows
    pre-aggregated by match and medal. Each batch joins new medals to all known maps and earlier
    medals to new maps, reading only the hash partitions that contain its matches.
    """

    name = "live_map_medal_totals"
    inputs = ("arena_matches", "medals_matches_players")

    def __init__(self, warehouse: Warehouse, parts: int = DEFAULT_PARTS) -> None:
        super().__init__(warehouse)
        self.parts = HashPartitioning("match_id", parts)
        totals_schema = "medal_id string, medal_rows bigint, medal_total bigint"
        self.maps = warehouse.table(
            self.parts.spec(f"{self.name}_maps", "match_id string, mapid string")
        )
        self.medals = warehouse.table(
            self.parts.spec(f"{self.name}_medals", f"match_id string, {totals_schema}")
        )
        self.totals = warehouse.table(
            TableSpec(self.name, f"mapid string, {totals_schema}")
        )

    def prepare(self, matches_df: DataFrame, raw_medals_df: DataFrame) -> DataFrame:
        maps_df = matches_df.select("match_id", "mapid").dropna()
        medals_df = (
            with_numbers(raw_medals_df).select("match_id", "medal_id", "count").dropna()
        )
        return maps_df.unionByName(medals_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, tag: str) -> None:
        maps_df = batch_df.select("match_id", "mapid").dropna().distinct()
        affected_partitions = [
            row[0] for row in maps_df.select(self.parts.number()).distinct().collect()
        ]
        existing_maps_df = self.maps.read(affected_partitions)
        append_batch(
            self.maps,
            self.parts.placed(
                get_new_records(maps_df, existing_maps_df, maps_df.columns)
            ),
            tag,
        )
        medals_df = (
            batch_df.filter(F.isnotnull("medal_id"))
            .groupBy("match_id", "medal_id")
            .agg(F.count("*").alias("medal_rows"), F.sum("count").alias("medal_total"))
        )
        append_batch(self.medals, self.parts.placed(medals_df), tag)

        new_medals_df = self.medals.read_tagged(tag)
        new_maps_df = self.maps.read_tagged(tag)
        all_maps_df = self.maps.read(self.medals.partitions(tag))
        buffered_medals_df = self.medals.read_except(tag, self.maps.partitions(tag))
        join_keys = ["match_id", self.parts.name]
        joined_df = lookup_join(new_medals_df, all_maps_df, join_keys, "inner")
        joined_df = joined_df.unionByName(
            lookup_join(buffered_medals_df, new_maps_df, join_keys, "inner")
        ).drop(*join_keys)
        update_running_totals(self.totals, joined_df, ["mapid", "medal_id"], tag)

    def result(self) -> DataFrame:
        return self.totals.read()
