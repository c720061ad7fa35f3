"""Iterative graph algorithms on memberships, given as distinct (member, group) pairs.

Members are neighbours if they share a group. Member pairs within a group are never generated;
values propagate from members to groups and back, so each step costs one row per membership.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.joins import Salting, fits_broadcast, lookup_join
from snapmart.session import get_shuffle_partitions
from snapmart.sources.folders import Folder
from snapmart.sources.scratch import materialise, temporary_folder

_ITERATIONS_PER_CHECKPOINT = 4


def compute_pagerank(
    memberships: DataFrame,
    member_col: str,
    group_col: str,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Compute PageRank for a random walk from a member, via one of its groups, to any group member.

    Returns each member's number of ``groups`` and its ``score``. The scores sum to 1.
    """
    group_count = F.count("*").alias("groups")
    members = memberships.groupBy(member_col).agg(group_count)
    uniform_score = 1 / max(members.count(), 1)
    member_contribution = (F.col("score") / F.col("groups")).alias("_share")
    avg_contribution = F.avg("_share").alias("_share")
    updated_score = ((1 - damping) * uniform_score + damping * F.sum("_share")).alias(
        "score"
    )

    scores = members.withColumn("score", F.lit(uniform_score))
    with (
        temporary_folder(memberships.sparkSession) as checkpoint_dir,
        _cached_membership_joiner(memberships, member_col) as join_on_member,
        _cached_membership_joiner(memberships, group_col) as join_on_group,
    ):
        for iteration in range(iterations):
            if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialise(scores, checkpoint_dir)
            contributions = (
                join_on_member(scores.select(member_col, member_contribution))
                .groupBy(group_col)
                .agg(avg_contribution)
            )
            scores = (
                join_on_group(contributions)
                .groupBy(member_col)
                .agg(group_count, updated_score)
            )
        return materialise(scores)


def shortest_path_lengths(
    sources: DataFrame, memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Return each member's ``distance`` in hops from the nearest source, or null if unreachable."""
    with (
        temporary_folder(memberships.sparkSession) as checkpoint_dir,
        _cached_membership_joiner(memberships, member_col) as join_on_member,
        _cached_membership_joiner(memberships, group_col) as join_on_group,
    ):
        frontiers = [
            materialise(
                sources.select(member_col, F.lit(0).alias("distance")), checkpoint_dir
            )
        ]
        while not frontiers[-1].isEmpty():
            groups = (
                join_on_member(frontiers[-1]).select(group_col, "distance").distinct()
            )
            neighbours = join_on_group(groups).select(member_col, F.col("distance") + 1)
            # An already visited neighbour can only be in the current or previous BFS frontier.
            min_distances = _min_distance_per_member(
                [*frontiers[-2:], neighbours], member_col
            )
            frontiers.append(
                materialise(
                    min_distances.filter(F.col("distance") == len(frontiers)),
                    checkpoint_dir,
                )
            )
        return materialise(
            _min_distance_per_member(
                [*frontiers, memberships.select(member_col, F.lit(None))], member_col
            )
        )


def find_connected_components(
    memberships: DataFrame,
    member_col: str,
    group_col: str,
    output_dir: Folder | None = None,
) -> DataFrame:
    """Label each member with its connected ``component``, linking members through shared groups.

    Members with no neighbours are omitted. Uses local contraction (Łącki, Mirrokni and
    Włodarczyk, 2018): every node merges into the nearby node with the minimum hash, which shrinks
    the graph by a constant factor, so even a long chain needs only O(log n) iterations. The
    labels are materialised in ``output_dir`` if given, or in the shared folder otherwise.
    """
    hubs = memberships.groupBy(group_col).agg(F.min(member_col).alias("_b"))
    star_edges = lookup_join(memberships, hubs, [group_col], "inner").withColumnRenamed(
        member_col, "_a"
    )
    with temporary_folder(memberships.sparkSession) as checkpoint_dir:
        edges = materialise(_canonicalize_edges(star_edges), checkpoint_dir)
        merge_maps: list[DataFrame] = []
        while not edges.isEmpty():
            merge_map = materialise(
                _choose_representatives(edges, seed=len(merge_maps)), checkpoint_dir
            )
            contracted = _relabel(_relabel(edges, "_a", merge_map), "_b", merge_map)
            edges = materialise(_canonicalize_edges(contracted), checkpoint_dir)
            merge_maps.append(merge_map)
        labels = _compose_merges(merge_maps, checkpoint_dir) if merge_maps else edges
        return materialise(labels.toDF(member_col, "component"), output_dir)


@contextmanager
def _cached_membership_joiner(
    memberships: DataFrame, end: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache the memberships and yield a function that joins values to them on the key ``end``.

    Memberships are salted, repartitioned and sorted once, so each iteration shuffles only values.
    """
    salting = Salting.measure([memberships], [end])
    join_keys = salting.join_columns
    num_partitions = get_shuffle_partitions(memberships.sparkSession)
    partitioned = salting.salted(memberships, 0).repartition(num_partitions, *join_keys)
    partitioned = partitioned.sortWithinPartitions(*join_keys).persist()
    try:
        # Spark only reuses the cached partitioning and sort order once the cache is materialised.
        partitioned.count()
        yield lambda values: partitioned.join(
            salting.salted(values, 1).hint("merge"), join_keys
        )
    finally:
        partitioned.unpersist()


def _min_distance_per_member(distances: list[DataFrame], member_col: str) -> DataFrame:
    all_distances = reduce(DataFrame.union, distances)
    return all_distances.groupBy(member_col).agg(F.min("distance").alias("distance"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b")
    return edges.filter(F.col("_a") != F.col("_b")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node (``_a``) to the node with the minimum hash within two hops (``_into``)."""
    min_hash_node = F.min_by("_b", F.xxhash64("_b", F.lit(seed))).alias("_into")
    symmetric_edges = edges.union(edges.select("_b", "_a"))
    one_hop_map = (
        symmetric_edges.withColumn("_b", F.explode(F.array("_a", "_b")))
        .groupBy("_a")
        .agg(min_hash_node)
    )
    return _relabel(symmetric_edges, "_b", one_hop_map).groupBy("_a").agg(min_hash_node)


def _compose_merges(merge_maps: list[DataFrame], checkpoint_dir: Folder) -> DataFrame:
    """Resolve the first merge map's nodes through all later maps, which shrink each iteration."""
    first_map, *later_maps = merge_maps
    if not all(map(fits_broadcast, later_maps)):
        later_maps = [
            materialise(_compose_merges(later_maps, checkpoint_dir), checkpoint_dir)
        ]
    return reduce(
        lambda labels, merge_map: _relabel(labels, "_into", merge_map),
        later_maps,
        first_map,
    )


def _relabel(df: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    joined = lookup_join(df, merge_map.toDF(column, "_label"), [column])
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
