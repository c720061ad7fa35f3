"""The cumulative ``actors`` table: yearly snapshots of each actor's films and quality class."""

from __future__ import annotations

import json
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.tiers import Tier
from snapmart.operators.dimensions import (
    Classification,
    DimensionSpec,
    advance_dimension,
    attribute_snapshots,
    attributes_as_of,
    dimension_as_of,
    restate_dimension,
)
from snapmart.operators.joins import repartition_to_buckets
from snapmart.plans.cumulative import CumulativeLoad, choose_bucket_count, read_snapshot
from snapmart.sources.tables import Table, TableSpec
from snapmart.sources.warehouse import Warehouse

FIRST_YEAR = 1970

# Classifies an actor for each year by the mean rating of their films in that year.
QUALITY_CLASSIFICATION = Classification(
    name="quality_class",
    value="rating",
    tiers=(
        Tier("star", 8, inclusive=False),
        Tier("good", 7),
        Tier("average", 6),
        Tier("bad"),
    ),
)

ACTOR_DIMENSION = DimensionSpec(
    keys=("actor",),
    period="year",
    fields=("film", "votes", "rating", "filmid"),
    records="films",
    snapshot_period="current_year",
    classes=(QUALITY_CLASSIFICATION,),
)

ACTORS = TableSpec(
    name="actors",
    schema=(
        "actor string, quality_class string, "
        "films array<struct<year:int, film:string, votes:int, rating:float, filmid:string>>, "
        "is_active boolean, current_year int"
    ),
    key=("actor", "current_year"),
    partition="current_year",
    allowed={QUALITY_CLASSIFICATION.name: QUALITY_CLASSIFICATION.labels},
    bucket_by=ACTOR_DIMENSION.keys,
    # Every snapshot repeats the titles of all earlier films, so the table is mostly text.
    compression="zstd",
)


def filter_valid_credits(credits_df: DataFrame) -> DataFrame:
    """Keep credits with a non-null actor from ``FIRST_YEAR`` onwards, including duplicates."""
    return credits_df.filter(F.isnotnull("actor") & (F.col("year") >= FIRST_YEAR))


def build_actors_load(warehouse: Warehouse, credits_df: DataFrame) -> CumulativeLoad:
    """Build the yearly cumulative load for the ``actors`` table.

    Each snapshot records a watermark per film year: the latest load date it has ingested.
    """
    table = warehouse.table(ACTORS)
    facts_df = filter_valid_credits(credits_df)
    get_source_watermark = cache(lambda: _get_latest_load_date(credits_df))

    def advance_snapshots(
        previous_df: DataFrame | None, first_year: int, last_year: int, num_buckets: int
    ) -> DataFrame:
        return advance_dimension(
            previous_df, facts_df, ACTOR_DIMENSION, first_year, last_year, num_buckets
        )

    def serialise_watermarks(first_year: int, last_year: int) -> str:
        watermarks = dict.fromkeys(
            range(FIRST_YEAR, last_year + 1), get_source_watermark()
        )
        return json.dumps(watermarks | _read_load_watermarks(table, first_year - 1))

    return CumulativeLoad(table, facts_df, advance_snapshots, serialise_watermarks)


def restate_snapshots(warehouse: Warehouse, credits_df: DataFrame) -> list[int]:
    """Apply late-arriving credits to the stored snapshots and return the rewritten years.

    Each late credit is added to its own year's snapshot and all later ones. Duplicates of stored
    credits still count, so late arrivals are identified by load date alone. ``credits_df`` may
    contain all credits or only recent ones, but must cover complete load dates with no gaps.
    """
    table = warehouse.table(ACTORS)
    stored_years = table.partitions()
    watermarks = _read_load_watermarks(table, max(stored_years, default=0))
    if None in watermarks.values():
        raise LookupError(
            f"{ACTORS.name} does not say which deliveries it holds; load it again"
        )
    watermark_map = F.create_map(
        *(F.lit(item) for entry in watermarks.items() for item in entry)
    )
    year_watermark = watermark_map.cast("map<int,date>")[F.col("year")]
    late_credits_df = filter_valid_credits(credits_df).filter(
        F.col("loaded_on") > year_watermark
    )
    earliest_year, latest_load_date = late_credits_df.agg(
        F.min("year"), F.max("loaded_on")
    ).first()
    if earliest_year is None:
        return []

    affected_years = [year for year in stored_years if year >= earliest_year]
    num_buckets = choose_bucket_count(table, credits_df)
    latest_df = read_snapshot(table, stored_years[-1])
    restated_df = restate_dimension(
        latest_df, late_credits_df, ACTOR_DIMENSION, affected_years, num_buckets
    )
    watermarks_json = json.dumps(
        {
            year: max(watermark, latest_load_date.isoformat())
            for year, watermark in watermarks.items()
        }
    )
    table.replace(
        restated_df, affected_years, buckets=num_buckets, note=watermarks_json
    )
    return affected_years


def with_restatement_outcome(
    snapshots_df: DataFrame, previous_df: DataFrame, num_buckets: int | None = None
) -> DataFrame:
    """Add ``outcome``: whether the restatement kept, updated or inserted each row.

    Snapshots read with matching bucketing are neither shuffled nor sorted. They are the streamed
    side of a hash join against one small row per actor, which holds that actor's film count in
    each year before the restatement.
    """
    year = F.col("current_year")
    film_count = F.size("films.year")
    counts_by_year = F.map_from_entries(
        F.collect_list(F.struct(year, "_length"))
    ).alias("_lengths")
    film_counts_df = repartition_to_buckets(
        previous_df.select("actor", year, film_count.alias("_length")),
        ["actor"],
        num_buckets,
    )
    counts_by_actor_df = film_counts_df.groupBy("actor").agg(counts_by_year)
    previous_film_count = F.try_element_at("_lengths", year)
    outcome = (
        F.when(previous_film_count.isNull(), "inserted")
        .when(F.size("films") > previous_film_count, "updated")
        .otherwise("kept")
    )
    joined_df = snapshots_df.join(
        counts_by_actor_df.hint("shuffle_hash"), "actor", "left"
    )
    return joined_df.select(*snapshots_df.columns, outcome.alias("outcome"))


def build_snapshot_as_of(credits_df: DataFrame, year: int) -> DataFrame:
    """Rebuild the snapshot for ``year`` directly from the credits."""
    return dimension_as_of(filter_valid_credits(credits_df), ACTOR_DIMENSION, year)


def build_yearly_states(credits_df: DataFrame, last_year: int) -> DataFrame:
    """Return each actor's yearly quality class and active flag since debut, without ``films``."""
    return attribute_snapshots(
        filter_valid_credits(credits_df), ACTOR_DIMENSION, last_year
    )


def build_states_as_of(credits_df: DataFrame, year: int) -> DataFrame:
    """Return each actor's quality class and active flag as of ``year``, without ``films``."""
    return attributes_as_of(filter_valid_credits(credits_df), ACTOR_DIMENSION, year)


def _get_latest_load_date(credits_df: DataFrame) -> str:
    return (credits_df.agg(F.max("loaded_on")).first()[0] or date.min).isoformat()


def _read_load_watermarks(table: Table, snapshot_year: int) -> dict[int, str | None]:
    """Read the watermark for each film year from a snapshot's metadata.

    Returns an empty dict if the snapshot does not exist. Years without a watermark map to None.
    """
    if snapshot_year not in table.partitions():
        return {}
    watermarks = json.loads(table.note(snapshot_year) or "{}")
    return {
        year: watermarks.get(str(year)) for year in range(FIRST_YEAR, snapshot_year + 1)
    }
