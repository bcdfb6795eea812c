"""Row-level neighbour queries for any DataFrame with ``x_m`` and ``y_m`` columns.

Each operator deduplicates rows by position, searches once per position and joins the results back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadsignal.functions.geo import POSITION
from roadsignal.functions.sql import aliased_columns, quoted
from roadsignal.operators.ordering import top_k
from roadsignal.operators.skew import join_back
from roadsignal.runtime import materialize, materialize_with_metrics
from roadsignal.spatial.neighbors import (
    count_within_radius,
    distinct_positions,
    nearest_per_tile,
    nearest_within,
    search_radii,
    with_radius,
)
from roadsignal.spatial.tiles import TILE_CAPACITY, Tiling


def with_neighbor_counts(
    df: DataFrame,
    radius: float,
    position: Sequence[str] = (),
    capacity: int = TILE_CAPACITY,
) -> DataFrame:
    """Return rows that have coordinates, with counts of rows and positions within ``radius``, including their own.

    ``position`` lists extra columns that distinguish positions, such as the original latitude and longitude.
    """
    points = materialize(distinct_positions(df, keep=position))
    counts = count_within_radius(Tiling.of(points, capacity), points, radius)
    return join_back(df.where("x_m is not null"), counts, [*position, *POSITION])


def with_nearest_place(
    df: DataFrame,
    places: DataFrame,
    key: str,
    max_distance: float,
    capacity: int = TILE_CAPACITY,
) -> DataFrame:
    """Left-join each row to the nearest place within ``max_distance``, breaking ties by lowest ``key``.

    Adds the matched place's columns and ``distance_m``.
    """
    place_cols = [key, *places.drop(key, *POSITION).columns]
    place_positions = distinct_positions(
        places, **{name: f"min_by({quoted(name)}, {key})" for name in place_cols}
    )
    queries = materialize_with_metrics(
        with_radius(distinct_positions(df), max_distance)
    )
    tiling = Tiling.of(materialize(place_positions), capacity)
    return join_back(
        df,
        nearest_within(
            tiling, queries.rows, place_cols, 1, queries.n_rows, max_distance
        ),
        POSITION,
    )


def nearest_rows(
    df: DataFrame, key: str, k: int, capacity: int = TILE_CAPACITY
) -> DataFrame:
    """Pair each ``key`` that has coordinates with itself and its ``k - 1`` nearest other keys at any distance."""
    key_positions = materialize(
        df.where("x_m is not null").select(key, *POSITION).distinct()
    )
    # Keys at the same position are equidistant from any query, so at most k per position are needed.
    candidates = top_k(key_positions, [key], k, "place", POSITION).selectExpr(
        "*", "1L as weight"
    )
    tiling = Tiling.of(materialize(candidates), capacity)

    resolved, unresolved, _ = search_radii(tiling, k, asked="place = 1")
    queries = materialize(resolved.unionByName(unresolved).select(*POSITION, "radius"))
    tile_matches = nearest_per_tile(tiling, queries, [key], k, tiling.n_points)
    # Merge the per-tile results and count the keys at each position in a single shuffle.
    neighbor_lists = (
        tile_matches.selectExpr(*POSITION, f"struct(distance_m, {key}) as found")
        .unionByName(
            key_positions.selectExpr(*POSITION, "1L as weight"),
            allowMissingColumns=True,
        )
        .groupBy(*POSITION)
        .agg(
            *aliased_columns(
                weight="sum(weight)",
                nearest=f"slice(sort_array(collect_list(found)), 1, {k})",
            )
        )
    )
    other_neighbors = (
        f"slice(filter(nearest, other -> other.{key} != {key}), 1, {k - 1})"
    )
    return (
        join_back(key_positions, neighbor_lists, POSITION)
        .selectExpr(
            key,
            f"posexplode(array_prepend({other_neighbors}, struct(0D as distance_m, {key})))",
        )
        .selectExpr(
            key,
            "pos + 1 as neighbor_no",
            f"col.{key} as neighbor_{key}",
            "col.distance_m",
        )
    )
