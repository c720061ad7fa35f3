"""Select and validate the sort order used to store the match view."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.operators.profile import estimated_cardinalities
from snapmart.plans.arena.exports import Exports
from snapmart.plans.arena.view import (
    MATCH_VIEW,
    JoinInputs,
    get_join_inputs_with_counts,
    count_rows_per_match,
    match_view,
    profile_view,
    count_view_rows,
)
from snapmart.sources.layouts import (
    footprints,
    read_layouts,
    estimate_sort_partitions,
    write_layouts,
)
from snapmart.sources.scratch import materialise, temporary_folder
from snapmart.sources.tables import Table
from snapmart.sources.warehouse import Warehouse

# Low-cardinality and high-cardinality sort orders.
LAYOUTS = {"low": ("mapid", "playlist_id"), "high": ("player_gamertag",)}

SORT_COLUMNS = ("playlist_id", "mapid", "player_gamertag", "match_id")
ID_COLUMNS = (*SORT_COLUMNS, "game_variant_id", "map_variant_id", "team_id", "medal_id")


def build_sortable_view(exports: Exports, counts: DataFrame | None = None) -> DataFrame:
    """Build the match view with partitions small enough to sort in memory.

    The inputs are repartitioned before the join fans out, so the view itself is never shuffled.
    """
    counts = counts or count_rows_per_match(exports)
    return match_view(
        exports, counts=counts, tasks=estimate_sort_partitions(count_view_rows(counts))
    )


def write_sorted_copies(warehouse: Warehouse, view: DataFrame) -> dict[str, Table]:
    """Overwrite the two sorted copies of the match view."""
    return write_layouts(warehouse, MATCH_VIEW, view, LAYOUTS)


def summarise_copies(copies: Mapping[str, Table]) -> DataFrame:
    """Aggregate rows, players and kills by copy, map and playlist. All copies should match."""

    def summarise(df: DataFrame) -> DataFrame:
        return df.groupBy("mapid", "playlist_id").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("player_gamertag").alias("players"),
            F.coalesce(F.sum("player_total_kills"), F.lit(0)).alias("kills"),
        )

    return read_layouts(copies, summarise)


def get_candidate_sort_orders(
    join_inputs: JoinInputs, cardinalities: Mapping[str, int]
) -> dict[str, Sequence[str]]:
    """Return the sort orders to benchmark, given the cardinality of each ID column.

    ``rising`` orders columns by ascending cardinality, which maximises run lengths when they are
    independent. ``nested`` does the same within the match, player and medal columns in turn, which
    keeps rows duplicated by the join adjacent.
    """
    ascending_order = sorted(
        cardinalities, key=lambda name: (cardinalities[name], name)
    )
    nested_order = dict.fromkeys(
        name for df in join_inputs for name in ascending_order if name in df.columns
    )
    return LAYOUTS | {"rising": ascending_order, "nested": list(nested_order)}


def recommend_sort_order(exports: Exports) -> DataFrame:
    """Write a temporary copy of the view per candidate sort order and compare storage sizes."""
    counts = count_rows_per_match(exports)
    join_inputs = get_join_inputs_with_counts(exports, counts)
    cardinalities = dict(
        profile_view(join_inputs, ID_COLUMNS, estimated_cardinalities).collect()
    )
    sort_orders = get_candidate_sort_orders(join_inputs, cardinalities)
    view = build_sortable_view(exports, counts)
    with temporary_folder(view.sparkSession) as folder:
        temp_warehouse = Warehouse(view.sparkSession, folder.path)
        sizes = materialise(
            footprints(write_layouts(temp_warehouse, MATCH_VIEW, view, sort_orders))
        )

    def map_sort_columns(func: Callable[[str], object]) -> Column:
        values = (
            F.lit([func(name) for name in columns]) for columns in sort_orders.values()
        )
        return F.map_from_arrays(F.lit(list(sort_orders)), F.array(*values))[
            F.col("layout")
        ]

    # An unpartitioned window is cheap here because there is only one row per candidate.
    size_window = Window.orderBy("total_size_bytes", "layout")
    min_size = F.first("total_size_bytes").over(size_window)
    return sizes.select(
        "layout",
        map_sort_columns(str).alias("sort_columns"),
        map_sort_columns(cardinalities.get)
        .cast("array<bigint>")
        .alias("distinct_estimates"),
        "row_count",
        "file_count",
        "total_size_bytes",
        F.try_divide("total_size_bytes", min_size).alias("size_ratio"),
        (F.row_number().over(size_window) == 1).alias("recommended"),
    )
