"""Exact density clustering (DBSCAN; Ester et al., 1996) on a grid (after Gan and Tao, 2015).

Grid cells are sized so that all points in a cell are neighbours, so clusters are the connected
components of a graph of cells rather than of points. In dense regions, cell totals and a few
extreme points resolve most cases without a neighbour search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadsignal.functions.geo import (
    BOUNDING_BOX,
    MIN_DISTANCE_TO_BOX,
    POSITION,
    cell_index,
)
from roadsignal.functions.sql import column_map, double, aliased_columns
from roadsignal.operators.ordering import number_rows
from roadsignal.operators.sieve import BloomFilter, digest_expr
from roadsignal.operators.skew import join_back
from roadsignal.runtime import MaterializedTable, materialize, materialize_with_metrics
from roadsignal.schema import KEY
from roadsignal.spatial.components import connected_components
from roadsignal.spatial.neighbors import (
    count_within_radius,
    distinct_positions,
    label_pairs_within_radius,
)
from roadsignal.spatial.tiles import (
    RADIUS_PADDING_FACTOR,
    TILE_COLUMNS,
    TILE_CAPACITY,
    Tiling,
    with_tile_columns,
)

NOISE = -1

# Cells are numbered row by row on a square grid of this width, which spans far more than the globe.
_GRID_WIDTH = 2**31
_GRID_CELLS = _GRID_WIDTH**2
# Offsets to half of the cells that can contain a neighbour; symmetry covers the other half.
_FORWARD_CELL_OFFSETS = [
    dx * _GRID_WIDTH + dy for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]
# Side length of the cells used to prefilter rows that are guaranteed to be noise.
_PREFILTER_CELL_SIZE_M = 64


@dataclass(frozen=True)
class Density:
    """DBSCAN parameters: a core point has at least ``min_reports`` rows within ``radius_m``, including its own."""

    radius_m: float
    min_reports: int

    def __post_init__(self) -> None:
        if self.radius_m <= 0 or self.min_reports < 1:
            raise ValueError("the radius and the number of reports must be positive")


# About the width of a large junction, and enough reports to justify a permanent intervention.
HOTSPOT_DENSITY = Density(radius_m=150, min_reports=200)


def tile_positions(
    df: DataFrame, key: str = KEY, capacity: int = TILE_CAPACITY, **aggregates: str
) -> Tiling:
    """Tile the distinct positions, each with its minimum key, a negative id and any extra SQL aggregates.

    The tiling can be reused for clustering at any density.
    """
    positions = distinct_positions(df, first_key=f"min({key})", **aggregates)
    return Tiling.of(
        materialize(
            positions.selectExpr("*", "-1 - monotonically_increasing_id() as point")
        ),
        capacity,
    )


def _with_cells(points: DataFrame, radius: float) -> DataFrame:
    """Add each point's ``cell`` id. A point outside the grid gets its own cell."""
    x, y = (
        cell_index(axis, double(radius / math.sqrt(2) / RADIUS_PADDING_FACTOR))
        for axis in POSITION
    )
    half_width = _GRID_WIDTH // 2
    cell_id = (
        f"(bigint({x}) + {half_width}) * {_GRID_WIDTH} + bigint({y}) + {half_width}"
    )
    is_on_grid = f"greatest(abs({x}), abs({y})) < {half_width - 2}"
    return points.selectExpr(
        "*", f"if({is_on_grid}, {cell_id}, {_GRID_CELLS} - point) as cell"
    )


def _mark_cores(tiling: Tiling, density: Density) -> DataFrame:
    """Add ``is_core`` and ``label``: the cell id for core points and the point id otherwise."""
    # The search assigns its own tile columns, so keep only the level of each point's original tile.
    points = tiling.points.drop("tile_x", "tile_y").withColumnRenamed(
        "tile_level", "level"
    )
    points = _with_cells(points, density.radius_m)

    def mark_by_neighbor_count(queries: DataFrame) -> DataFrame:
        neighbor_counts = count_within_radius(tiling, queries, density.radius_m)
        return neighbor_counts.selectExpr(
            *points.columns, f"n_neighbors >= {density.min_reports} as is_core"
        )

    if tiling.is_divided:
        cells = points.groupBy("cell").agg(
            *aliased_columns(
                n="count(1)", is_core=f"sum(weight) >= {density.min_reports}"
            )
        )
        marked_by_cell = join_back(points, cells, ["cell"], weight="n")
        marked = marked_by_cell.where("is_core").unionByName(
            mark_by_neighbor_count(marked_by_cell.where("not is_core").drop("is_core"))
        )
    else:
        marked = mark_by_neighbor_count(points)
    labelled = marked.selectExpr(
        "* except (cell, point)", "if(is_core, cell, point) as label"
    )
    return materialize(with_tile_columns(labelled, "level").drop("level"))


def _find_adjacent_cells(cores: DataFrame, radius: float) -> DataFrame:
    """Return pairs of core cells whose bounding boxes are within ``radius``, with the second cell's box.

    ``is_linked`` is true when their extreme core points are already within ``radius``, as in dense regions.
    """
    extreme_points = ", ".join(
        f"{agg_name}_by(struct(x_m, y_m), x_m {sign} y_m)"
        for agg_name in ("min", "max")
        for sign in "+-"
    )
    cells = cores.groupBy("label").agg(
        *aliased_columns(outermost=f"array({extreme_points})", **BOUNDING_BOX)
    )
    forward_labels = ", ".join(f"label + {offset}" for offset in _FORWARD_CELL_OFFSETS)
    box_gaps = ", ".join(
        f"greatest({axis}_min - own.{axis}_max, own.{axis}_min - {axis}_max, 0)"
        for axis in "xy"
    )
    squared_distance = " + ".join(
        f"(a.{axis} - b.{axis}) * (a.{axis} - b.{axis})" for axis in POSITION
    )
    is_linked = f"exists(own.outermost, a -> exists(outermost, b -> {squared_distance} <= {double(radius * radius)}))"
    return (
        cells.selectExpr(
            "struct(*) as own", f"explode(array({forward_labels})) as other_label"
        )
        .join(cells.withColumnRenamed("label", "other_label"), "other_label")
        .where(f"hypot({box_gaps}) <= {double(radius * RADIUS_PADDING_FACTOR)}")
        .selectExpr(
            "own.label", "other_label", f"{is_linked} as is_linked", *BOUNDING_BOX
        )
    )


def _find_reachable_cells(
    tiling: Tiling, points: DataFrame, radius: float
) -> DataFrame:
    """Pair each ``label`` with core cells (``other_label``) within ``radius``, including core cell self-pairs."""
    cores = points.where("is_core")
    load = tiling.own_load(radius)
    if not tiling.is_divided:
        return label_pairs_within_radius(tiling, points, cores, radius, load)

    adjacent_cells = materialize(_find_adjacent_cells(cores, radius))
    unresolved_pairs = adjacent_cells.where("not is_linked").selectExpr(
        "label as doubtful", *BOUNDING_BOX
    )
    join_condition = expr(
        f"label = doubtful and {MIN_DISTANCE_TO_BOX} <= {double(radius * RADIUS_PADDING_FACTOR)}"
    )
    candidate_cores = cores.join(
        materialize_with_metrics(unresolved_pairs).join_side(),
        join_condition,
        "left_semi",
    )
    queries = candidate_cores.union(
        points.where(f"not is_core or label > {_GRID_CELLS}")
    )
    searched_pairs = label_pairs_within_radius(tiling, queries, cores, radius, load)
    linked_pairs = adjacent_cells.where("is_linked").select("label", "other_label")
    return searched_pairs.union(linked_pairs).union(
        cores.select("label").distinct().select("label", "label")
    )


def cluster_positions(tiling: Tiling, density: Density) -> DataFrame:
    """Return each position from ``tile_positions`` with its ``weight``, ``cluster_id`` and ``role``.

    Clusters are numbered from 0 in order of their minimum core key. A border point gets the lowest
    cluster id among the core points within the radius and never merges clusters.
    """
    points = _mark_cores(tiling, density)
    reachable_pairs = materialize(
        _find_reachable_cells(tiling, points, density.radius_m)
    )
    cell_components = connected_components(
        reachable_pairs.where("label >= 0").toDF("a", "b")
    )
    component_lookup = cell_components.join_side()

    first_keys = (
        points.where("is_core")
        .selectExpr("label as node", "first_key")
        .join(component_lookup, "node")
    )
    clusters = first_keys.groupBy("component").agg(
        *aliased_columns(first_key="min(first_key)")
    )
    numbered_clusters = number_rows(
        clusters,
        ["first_key", "component"],
        "cluster_no",
        max_rows=cell_components.n_rows,
    ).drop("first_key")
    cluster_lookup = (
        reachable_pairs.toDF("label", "node")
        .where("label < 0 or label = node")
        .join(component_lookup, "node")
        .join(
            cell_components.part(numbered_clusters, cell_components.n_rows).join_side(),
            "component",
        )
        .groupBy("label")
        .agg(*aliased_columns(cluster_id="min(cluster_no) - 1"))
    )
    return points.join(
        materialize_with_metrics(cluster_lookup).join_side(), "label", "left"
    ).selectExpr(
        *tiling.points.drop(*TILE_COLUMNS, "first_key", "point").columns,
        f"coalesce(cluster_id, {NOISE}) as cluster_id",
        "case when is_core then 'core' when cluster_id is null then 'noise' else 'border' end as role",
    )


def label_rows(df: DataFrame, positions: MaterializedTable) -> DataFrame:
    """Add ``cluster_id`` and ``role`` to each row from the clustered ``positions``.

    Rows in prefilter cells that contain only noise are labelled directly, without a shuffle.
    """
    labels = positions.rows.select(*POSITION, "weight", "cluster_id", "role")
    if positions.is_small:
        return join_back(df, positions.part(labels, positions.n_rows), POSITION)
    cell_hash = digest_expr(
        cell_index(axis, str(_PREFILTER_CELL_SIZE_M)) for axis in POSITION
    )
    bloom_filter = BloomFilter.of(
        labels.where(f"not (cluster_id <=> {NOISE} and role <=> 'noise')"), cell_hash
    )
    (candidate_rows, noise_rows), (candidate_labels, _) = bloom_filter.split(
        df, cell_hash
    ), bloom_filter.split(labels, cell_hash)
    labelled_noise = noise_rows.selectExpr(
        "*",
        f"nvl2(x_m, {NOISE}L, null) as cluster_id",
        "nvl2(x_m, 'noise', null) as role",
    )
    return join_back(candidate_rows, candidate_labels, POSITION).unionByName(
        labelled_noise
    )


def dbscan(
    df: DataFrame,
    density: Density = HOTSPOT_DENSITY,
    key: str = KEY,
    capacity: int = TILE_CAPACITY,
) -> DataFrame:
    """Cluster on ``x_m`` and ``y_m``, adding ``cluster_id`` and ``role``; both are null without a position."""
    return label_rows(
        df,
        materialize_with_metrics(
            cluster_positions(tile_positions(df, key, capacity), density)
        ),
    )


def approximate_dbscan(
    df: DataFrame,
    density: Density = HOTSPOT_DENSITY,
    tolerance: float = 0.1,
    key: str = KEY,
) -> DataFrame:
    """Add a ``cluster_id`` bounded by the exact clusterings at ``radius_m`` and ``radius_m * (1 + tolerance)``.

    Rows are snapped to a grid, which bounds the number of positions within the radius at any density.
    Snapping changes a distance by less than half the tolerance; the other half is added to the radius.
    """
    half_tolerance_m = density.radius_m * tolerance / 2
    grid_step = double(half_tolerance_m / math.sqrt(2) / RADIUS_PADDING_FACTOR)
    snapped = df.selectExpr("*", "struct(x_m, y_m) as _exact").withColumns(
        column_map(
            **{axis: f"rint({axis} / {grid_step}) * {grid_step}" for axis in POSITION}
        )
    )
    labelled = dbscan(
        snapped, Density(density.radius_m + half_tolerance_m, density.min_reports), key
    )
    return labelled.selectExpr("* except (x_m, y_m, role, _exact)", "_exact.*")
