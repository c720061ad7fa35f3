"""Connected components of an exact set similarity join, computed without enumerating every edge.

1. Filter out sets with too many singleton shingles (found in no other set) to meet the threshold.
2. Bucket the remaining sets by their :mod:`snapmart.llm.partenum` signatures.
3. Compare each bucket's members with a single pivot rather than pairwise, and merge the resulting
   edges into components. This resolves a large cluster of duplicates in linear time.
4. Compare members outside a bucket's main component with its other members in growing batches,
   until they join it or the bucket is exhausted, so no edge that affects connectivity is missed.

Full sets are fetched only for pairs that their fixed-size *profiles* cannot rule out. A profile
holds the set's size, its shared shingle count and a parity bitmap of the shared shingles (Sandes,
Teodoro and Melo, "Bitmap filter", 2020). The Hamming distance between two bitmaps is a lower bound
on the size of the sets' symmetric difference.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from snapmart.llm.partenum import PartEnum
from snapmart.llm.steps import materialize_step
from snapmart.operators.graph import find_connected_components
from snapmart.operators.joins import many_to_many_join, lookup_join
from snapmart.sources.folders import Folder

_BITMAP = tuple(f"bits_{word}" for word in range(8))
_PROFILE = ("node", "size", "shared", *_BITMAP)
_MEMBER = (*_PROFILE, "component", "probes")
_FIRST_BATCH, _BATCH_GROWTH = 256, 16


def prefilter_isolated_sets(
    sets: DataFrame, key_cols: Sequence[str], scheme: PartEnum
) -> DataFrame:
    """Return ``key_cols`` and ``size`` for sets that a cheap check proves have no similar set.

    Only a fraction of the shingle hash space is counted: 1.5 times the fraction of singletons that
    the threshold allows in a set. This finds most isolated sets, with no false positives.
    """
    singletons = _group_singleton_shingles(
        sets, key_cols, 3 * (100 - scheme.percent) // 2
    )
    overlap_bounds = singletons.agg((F.col("size") - F.count("*")).alias("shared"))
    return overlap_bounds.filter(~_can_meet_threshold(scheme)).drop("shared")


def find_similarity_components(
    sets: DataFrame, scheme: PartEnum, steps: Folder
) -> DataFrame:
    """Return the ``component`` of every ``node`` that is similar to at least one other.

    ``sets`` must have the columns ``node``, ``size`` and non-empty ``shingles``.
    """
    sets = _filter_candidate_sets(sets, scheme, steps)
    signatures = scheme.signatures(sets.select("node", "shingles"))
    endpoints = F.min("node").alias("first"), F.max("node").alias("last")
    bucket_sizes = signatures.groupBy("signature").agg(
        F.count("*").alias("load"), *endpoints
    )
    bucket_sizes = materialize_step(bucket_sizes.filter(F.col("load") > 1), steps)
    # Most buckets hold exactly two nodes, which the min and max aggregates already identify.
    two_node_pairs = _with_profiles(bucket_sizes.filter(F.col("load") == 2), sets)
    entries = _bucket_entries(
        signatures, bucket_sizes.filter(F.col("load") > 2), sets, steps
    )
    links = [
        _verify_candidate_pairs(
            [two_node_pairs, _filter_probe_pairs(_with_pivots(entries, steps))],
            sets,
            scheme,
            steps,
        )
    ]
    labels = _connect(links, steps)

    buckets = _find_largest_components(with_component(entries, labels), steps)
    unresolved = entries
    # Hash members to positions in [0, bucket size) to avoid sorting a bucket in a single task.
    position = F.shiftrightunsigned(F.xxhash64("node"), 32) / 2.0**32 * F.col("load")
    batch_start, batch_end = 0, _FIRST_BATCH
    while True:
        pending = unresolved.filter(F.col("load") > batch_start)
        unresolved = materialize_step(
            _candidates_outside_largest_component(pending, buckets, labels, scheme),
            steps,
        )
        if unresolved.isEmpty():
            return labels
        batch = with_component(
            entries.filter((position >= batch_start) & (position < batch_end)), labels
        )
        pairs = many_to_many_join(
            [_as_member_struct(unresolved, "a"), _as_member_struct(batch, "b")],
            ["signature"],
        )
        links.append(
            _verify_candidate_pairs([_filter_probe_pairs(pairs)], sets, scheme, steps)
        )
        if not links[-1].isEmpty():
            labels = _connect(links, steps)
        batch_start = batch_end
        batch_end = batch_end * _BATCH_GROWTH


def with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Set each ``node``'s ``component`` from ``labels``, defaulting to the node's own id."""
    labelled = rows.drop("component").join(labels, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _group_singleton_shingles(
    sets: DataFrame, key_cols: Sequence[str], sample_percent: int = 100
) -> GroupedData:
    """Group shingles that occur only once by set, sampling ``sample_percent`` of the hash space."""
    columns = (*key_cols, "size")
    return (
        sets.select(*columns, F.explode("shingles").alias("shingle"))
        .filter(F.pmod("shingle", F.lit(100)) < sample_percent)
        .groupBy("shingle")
        .agg(F.count("*").alias("sets"), *(F.min(name).alias(name) for name in columns))
        .filter(F.col("sets") == 1)
        .groupBy(*columns)
    )


def _can_meet_threshold(scheme: PartEnum) -> Column:
    """Test a set against its best possible match: a set of exactly its ``shared`` shingles."""
    return scheme.is_similar(F.col("shared"), F.col("size"), F.col("shared"))


def _filter_candidate_sets(
    sets: DataFrame, scheme: PartEnum, steps: Folder
) -> DataFrame:
    """Return the sets that could meet the similarity threshold, with their profiles."""

    def bit_mask(shingle: Column, word_index: int) -> Column:
        bit_index = F.shiftrightunsigned(shingle, 40).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
        return F.when(
            F.shiftright(bit_index, 6) % len(_BITMAP) == word_index, mask
        ).otherwise(0)

    def build_shared_bitmap(name: str, word_index: int) -> Column:
        """XOR all shingles into the singleton bitmap word, so that the singletons cancel out."""
        return F.aggregate(
            "shingles",
            F.zeroifnull(name),
            lambda acc, x: acc.bitwiseXOR(bit_mask(x, word_index)),
        )

    bitmaps = (
        F.bit_xor(bit_mask(F.col("shingle"), i)).alias(name)
        for i, name in enumerate(_BITMAP)
    )
    singleton_stats = _group_singleton_shingles(sets, ("node",)).agg(
        F.count("*").alias("private"), *bitmaps
    )
    candidates = (
        sets.join(materialize_step(singleton_stats.drop("size"), steps), "node", "left")
        .withColumn("shared", F.col("size") - F.zeroifnull("private"))
        .filter(_can_meet_threshold(scheme))
        .withColumns(
            {name: build_shared_bitmap(name, i) for i, name in enumerate(_BITMAP)}
        )
    )
    return materialize_step(candidates.select(*_PROFILE, "shingles"), steps)


def _with_profiles(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    a, b = (sets.select(F.struct(*_PROFILE).alias(side)) for side in "ab")
    distinct_pairs = pairs.select("first", "last").distinct()
    with_first = distinct_pairs.join(a, F.col("first") == F.col("a.node"))
    return with_first.join(b, F.col("last") == F.col("b.node"))


def _bucket_entries(
    signatures: DataFrame, bucket_sizes: DataFrame, sets: DataFrame, steps: Folder
) -> DataFrame:
    """Return the members of the given buckets, flagging whether each ``probes`` its bucket."""
    band_keys = ["node", F.isnull("spare")]
    group_load = F.sum("load").over(Window.partitionBy(*band_keys, "group"))
    load_rank = F.dense_rank().over(
        Window.partitionBy(*band_keys).orderBy(F.desc("crowd"), "group")
    )
    entries = (
        signatures.join(bucket_sizes.select("signature", "load"), "signature")
        .repartition("node")
        .withColumn("crowd", group_load)
        .withColumn("probes", F.coalesce(load_rank > F.col("spare"), F.lit(False)))
        .join(sets.select(*_PROFILE, F.col("node").alias("component")), "node")
    )
    return materialize_step(entries.select("signature", "load", *_MEMBER), steps)


def _with_pivots(entries: DataFrame, steps: Folder) -> DataFrame:
    """Pair each entry with its bucket's pivot.

    The pivot is the member with the lowest singleton ratio, as it is closest to the source text.
    """
    singleton_ratio = 1 - F.col("shared") / F.col("size")
    pivots = entries.groupBy("signature").agg(
        F.min(F.struct(singleton_ratio, *_MEMBER)).alias("b")
    )
    return _as_member_struct(entries, "a").join(
        materialize_step(pivots, steps), "signature"
    )


def _find_largest_components(entries: DataFrame, steps: Folder) -> DataFrame:
    """Find the largest component of each bucket that spans multiple components.

    Returns a ``node`` of that component and the bucket's minimum set size as ``least_size``.
    """
    component_stats = entries.groupBy("signature", "component").agg(
        F.count("*").alias("rows"), F.min("size").alias("size")
    )
    buckets = component_stats.groupBy("signature").agg(
        F.count("*").alias("components"),
        F.max(F.struct("rows", "component"))["component"].alias("node"),
        F.min("size").alias("least_size"),
    )
    return materialize_step(buckets.filter(F.col("components") > 1), steps)


def _candidates_outside_largest_component(
    entries: DataFrame, buckets: DataFrame, labels: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return entries outside their bucket's main component that could still match in the bucket."""
    main_col = F.col("component").alias("main")
    main_components = with_component(buckets, labels).select(
        "signature", "least_size", main_col
    )
    can_match = scheme.is_similar(F.col("shared"), F.col("size"), F.col("least_size"))
    labelled = with_component(entries, labels).join(main_components, "signature")
    return labelled.filter((F.col("component") != F.col("main")) & can_match).select(
        entries.columns
    )


def _as_member_struct(entries: DataFrame, side: str) -> DataFrame:
    return entries.select("signature", F.struct(*_MEMBER).alias(side))


def _filter_probe_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs where ``a`` and ``b`` are in different components and the larger set probes."""
    a, b = F.col("a"), F.col("b")
    larger_probes = a["probes"] & (a["size"] >= b["size"]) | b["probes"] & (
        b["size"] >= a["size"]
    )
    return pairs.filter((a["component"] != b["component"]) & larger_probes)


def _verify_candidate_pairs(
    pair_dfs: list[DataFrame], sets: DataFrame, scheme: PartEnum, steps: Folder
) -> DataFrame:
    """Return the node ids ``a`` and ``b`` of the profile pairs whose sets meet the threshold."""
    a, b = F.col("a"), F.col("b")
    hamming_distance = sum(F.bit_count(a[word].bitwiseXOR(b[word])) for word in _BITMAP)
    overlap_bound = F.shiftright(a["shared"] + b["shared"] - hamming_distance, 1)
    can_match = scheme.is_similar(
        F.least(a["shared"], b["shared"], overlap_bound), a["size"], b["size"]
    )
    endpoints = F.least("a.node", "b.node").alias("a"), F.greatest(
        "a.node", "b.node"
    ).alias("b")
    candidates = reduce(
        DataFrame.union, (df.filter(can_match).select(*endpoints) for df in pair_dfs)
    )
    with_shingles = candidates = materialize_step(candidates.distinct(), steps)
    for side in "ab":
        shingles = sets.select(
            F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")
        )
        with_shingles = lookup_join(
            with_shingles, shingles, [side], "inner", measure_on=candidates
        )
    set_cols = F.array_intersect("set_a", "set_b"), "set_a", "set_b"
    similar = with_shingles.filter(
        scheme.is_similar(*(F.size(col).cast("long") for col in set_cols))
    )
    return materialize_step(similar.select("a", "b"), steps)


def _connect(links: list[DataFrame], steps: Folder) -> DataFrame:
    endpoints = F.explode(F.array("a", "b")).alias("node")
    return find_connected_components(
        reduce(DataFrame.union, links).select(endpoints, "a"), "node", "a", steps
    )
