"""Audience size estimates using sketches, which can be merged unlike exact distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.calendar import month_start
from snapmart.functions.sketches import (
    SKETCH_LG_K,
    build_hll_sketch,
    build_theta_sketch,
)
from snapmart.operators.activity import DAY
from snapmart.operators.metric_arrays import MONTH
from snapmart.plans.web.requests import hits
from snapmart.sources.tables import TableSpec
from snapmart.sources.warehouse import Warehouse

VISITOR_SUMMARIES = TableSpec(
    name="host_visitor_summaries",
    schema="host string, activity_date date, hits bigint, visitors binary",
    key=("host", DAY),
    partition=DAY,
)


def write_daily_summaries(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Write hits and a visitor HLL sketch per host and day in ``events``; return the full table."""
    table = warehouse.table(VISITOR_SUMMARIES)
    summaries = (
        hits(events)
        .groupBy("host", F.to_date("event_time").alias(DAY))
        .agg(F.count("*").alias("hits"), build_hll_sketch("user_id").alias("visitors"))
    )
    table.replace(summaries.hint("rebalance", DAY))
    return table.read()


def estimate_monthly_visitors(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries to exact hits and estimated unique visitors per host and month."""
    return summaries.groupBy("host", month_start(DAY).alias(MONTH)).agg(
        F.sum("hits").alias("hits"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors_estimate"),
    )


def estimate_audience_overlap(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of the busiest hosts.

    The pairwise comparison uses one sketch per host, so its cost is bounded by ``top_n`` alone.
    """
    visits = events.select("host", "user_id").dropna()
    top_hosts = (
        visits.groupBy("host").count().orderBy(F.desc("count"), "host").limit(top_n)
    )
    sketches = (
        visits.join(F.broadcast(top_hosts), "host", "left_semi")
        .groupBy("host")
        .agg(build_theta_sketch("user_id").alias("users"))
        .agg(F.collect_list(F.struct("host", "users")).alias("hosts"))
    )

    def estimate_pair_overlap(a: Column, b: Column) -> Column:
        union_size = F.theta_sketch_estimate(
            F.theta_union(a.users, b.users, SKETCH_LG_K)
        )
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(a.users, b.users)
        )
        return F.struct(
            a.host.alias("host_a"),
            b.host.alias("host_b"),
            union_size.alias("either_estimate"),
            F.least(intersection_size, union_size).alias("shared_estimate"),
        )

    def estimate_host_overlaps(a: Column) -> Column:
        return F.transform(
            F.filter("hosts", lambda b: a.host < b.host),
            lambda b: estimate_pair_overlap(a, b),
        )

    return sketches.select(
        F.inline(F.flatten(F.transform("hosts", estimate_host_overlaps)))
    )
