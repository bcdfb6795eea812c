"""Spatial partitioning for neighbour searches.

Points are partitioned into square tiles, and each tile is subdivided until it holds at most a fixed
number of points, regardless of density. A query is routed only to the tiles within its search
radius, each tile is searched independently, and the caller aggregates the partial results.
Point pairs are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadsignal.functions.geo import BOUNDING_BOX, MIN_DISTANCE_TO_BOX, cell_index
from roadsignal.functions.sql import double, aliased_columns, total
from roadsignal.runtime import (
    MaterializedTable,
    fits_broadcast,
    materialize,
    materialize_with_metrics,
)

# A tile of level L is a grid cell with sides of 2**L metres.
TILE_COLUMNS = ["tile_level", "tile_x", "tile_y"]
MAX_TILE_LEVEL = 13
TILE_CAPACITY = 50_000
# A task handles queries from up to this many full tiles: its own and its eight neighbours.
QUERY_TILES = 9

# Pad the radius when routing so that floating-point error cannot exclude points on the boundary.
RADIUS_PADDING_FACTOR = 1 + 1e-9
PADDED_RADIUS = f"(radius * {double(RADIUS_PADDING_FACTOR)})"

# Per-tile search function: (queries, points) -> results.
TileSearchFn = Callable[[pa.Table, pa.Table], pa.Table]


def with_tile_columns(points: DataFrame, level: str) -> DataFrame:
    """Add the tile columns for the given level."""
    cell_exprs = [
        f"{cell_index(f'{axis}_m', f'pow(2, {level})')} as tile_{axis}" for axis in "xy"
    ]
    return points.selectExpr("*", f"{level} as tile_level", *cell_exprs)


def _overlapping_cells_sql(lower: str, upper: str, cell_size: str) -> str:
    """Return SQL that explodes an interval shorter than a cell into the one or two cells it overlaps."""
    return f"explode(array_distinct(array({cell_index(lower, cell_size)}, {cell_index(upper, cell_size)})))"


def _route_on_uniform_grid(queries: DataFrame) -> DataFrame:
    """Route queries to tiles without a join. Requires a uniform tile size and small search radii."""
    routed = queries.selectExpr("*", f"{MAX_TILE_LEVEL} as tile_level")
    for axis in "xy":
        cells_expr = _overlapping_cells_sql(
            f"{axis}_m - {PADDED_RADIUS}",
            f"{axis}_m + {PADDED_RADIUS}",
            f"pow(2, {MAX_TILE_LEVEL})",
        )
        routed = routed.selectExpr("*", f"{cells_expr} as tile_{axis}")
    return routed


def _salt_tiles(
    routed: DataFrame, points: DataFrame, queries_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each tile's queries in proportion to their count, and replicate its points for every salt."""
    salt_counts = materialize_with_metrics(
        routed.groupBy(*TILE_COLUMNS).agg(
            *aliased_columns(_salts=f"ceil(count(1) / {queries_per_task})")
        )
    ).join_side()
    return (
        routed.join(salt_counts, TILE_COLUMNS).selectExpr(
            "* except (_salts)", "pmod(xxhash64(x_m, y_m), _salts) as _salt"
        ),
        points.join(salt_counts, TILE_COLUMNS).selectExpr(
            "* except (_salts)", "explode(sequence(0L, _salts - 1)) as _salt"
        ),
    )


def _cogroup_by_tile(
    queries: DataFrame,
    points: DataFrame,
    keys: list[str],
    search_fn: TileSearchFn,
    schema: StructType,
) -> DataFrame:
    def search_tile(tile_queries: pa.Table, tile_points: pa.Table) -> pa.Table:
        return (
            search_fn(tile_queries.drop_columns(keys), tile_points)
            if tile_queries.num_rows and tile_points.num_rows
            else pa.table({})
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
    grouped_queries, grouped_points = (
        df.toDF(*df.columns).groupBy(*keys) for df in (queries, points)
    )
    return grouped_queries.cogroup(grouped_points).applyInArrow(
        search_tile, schema.toNullable()
    )


def search_by_query_tile(
    queries: DataFrame,
    points: DataFrame,
    search_fn: TileSearchFn,
    schema: StructType,
    radius: float,
) -> DataFrame:
    """Like ``Tiling.search`` on a uniform grid, but replicate points to each query's tile so its result is complete."""
    replicated_points = _route_on_uniform_grid(
        points.drop(*TILE_COLUMNS).selectExpr("*", f"{double(radius)} as radius")
    ).drop("radius")
    return _cogroup_by_tile(
        with_tile_columns(queries, str(MAX_TILE_LEVEL)),
        replicated_points,
        TILE_COLUMNS,
        search_fn,
        schema,
    )


@dataclass(frozen=True)
class Tiling:
    """Points with their assigned tile, plus one row per tile with its ``tile_weight`` and bounding box."""

    points: DataFrame
    tiles: MaterializedTable
    capacity: int

    @classmethod
    def of(cls, points: DataFrame, capacity: int = TILE_CAPACITY) -> Tiling:
        """Partition materialized points (``x_m``, ``y_m``, ``weight``) into tiles. Assumes few duplicate positions."""
        extent = "greatest(x_max - x_min, y_max - y_min)"
        split_condition = f"tile_points > {capacity} and {extent} > 0"
        finer_level_expr = f"int(floor(log2({extent}) - log2(greatest(sqrt(tile_points / {capacity}), 2)))) as finer_level"
        tiled_points = with_tile_columns(points, str(MAX_TILE_LEVEL))
        while True:
            tiles = materialize_with_metrics(
                tiled_points.groupBy(*TILE_COLUMNS).agg(
                    *aliased_columns(
                        tile_points="count(1)",
                        tile_weight="sum(weight)",
                        **BOUNDING_BOX,
                    )
                ),
                n_crowded=f"count_if({split_condition})",
                levels="collect_set(tile_level)",
                n_points=total("tile_points"),
                weight=total("tile_weight"),
                span="coalesce(max(greatest(-x_min, x_max, -y_min, y_max)), 0)",
            )
            if not tiles.figures["n_crowded"]:
                return cls(tiled_points, tiles, capacity)
            tiles_to_split = tiles.part(
                tiles.rows.where(split_condition).selectExpr(
                    *TILE_COLUMNS, finer_level_expr
                ),
                tiles.figures["n_crowded"],
            )
            points_with_level = tiled_points.join(
                tiles_to_split.join_side(), TILE_COLUMNS, "left"
            ).selectExpr(
                *points.columns, "coalesce(finer_level, tile_level) as new_level"
            )
            tiled_points = materialize(
                with_tile_columns(points_with_level, "new_level").drop("new_level")
            )

    @property
    def n_points(self) -> int:
        return self.tiles.figures["n_points"]

    @property
    def weight(self) -> int:
        return self.tiles.figures["weight"]

    @property
    def levels(self) -> list[int]:
        return self.tiles.figures["levels"] or [MAX_TILE_LEVEL]

    @property
    def is_divided(self) -> bool:
        """Whether any tile exceeded the capacity and was subdivided."""
        return self.levels != [MAX_TILE_LEVEL]

    @property
    def top_level(self) -> int:
        """A level whose cell size is more than twice the largest absolute coordinate."""
        return max(math.frexp(self.tiles.figures["span"])[1] + 1, MAX_TILE_LEVEL)

    def is_plain_grid(self, max_radius: float) -> bool:
        """Return whether all tiles have the maximum size and ``max_radius`` is small relative to it."""
        return not self.is_divided and max_radius < 2.0 ** (MAX_TILE_LEVEL - 2)

    def own_load(self, max_radius: float = math.inf) -> int:
        """Return an upper bound on queries per tile when the queries are a subset of the tiled points."""
        return (
            min(self.n_points, QUERY_TILES * self.capacity)
            if self.is_plain_grid(max_radius)
            else self.n_points
        )

    def route(self, queries: DataFrame) -> DataFrame:
        """Join each query (``x_m``, ``y_m``, ``radius``) to every tile within its search radius.

        Search discs and tiles vary in size, so each pair is joined at the grid level of the larger one,
        where the disc overlaps at most four cells and the tile exactly one.
        """
        cell_size = "pow(2, _level)"
        span = double(self.tiles.figures["span"])
        min_level = min(self.levels)
        tile_index = self.tiles.rows.selectExpr(
            "*", f"explode(sequence(tile_level, {self.top_level})) as _level"
        )
        tile_index = tile_index.selectExpr(
            "*",
            *[f"{cell_index(f'{axis}_min', cell_size)} as _{axis}" for axis in "xy"],
        )
        can_broadcast = fits_broadcast(
            queries.sparkSession,
            2 * self.tiles.n_bytes * (self.top_level - min_level + 1),
        )

        query_level = f"int(ceil(least(greatest(log2(2.01 * {PADDED_RADIUS}), {min_level}), {self.top_level})))"
        join_levels = ", ".join(f"greatest(_own, {level})" for level in self.levels)
        probes = queries.selectExpr("*", f"{query_level} as _own")
        probes = probes.selectExpr(
            "*", f"explode(array_distinct(array({join_levels}))) as _level"
        )
        for axis in "xy":
            cells_expr = _overlapping_cells_sql(
                f"greatest({axis}_m - {PADDED_RADIUS}, -{span})",
                f"least({axis}_m + {PADDED_RADIUS}, {span})",
                cell_size,
            )
            probes = probes.selectExpr("*", f"{cells_expr} as _{axis}")
        return (
            probes.join(
                tile_index.hint("broadcast" if can_broadcast else "merge"),
                ["_level", "_x", "_y"],
            )
            .where(
                f"_level = greatest(_own, tile_level) and {MIN_DISTANCE_TO_BOX} <= {PADDED_RADIUS}"
            )
            .drop("_level", "_x", "_y", "_own")
        )

    def search(
        self,
        queries: DataFrame,
        points: DataFrame,
        search_fn: TileSearchFn,
        schema: StructType,
        max_radius: float = math.inf,
        max_load: float = math.inf,
        route_filter: str = "true",
    ) -> DataFrame:
        """Run ``search_fn(queries, points)`` on each tile's ``points`` and the queries routed to it.

        ``max_radius`` and ``max_load`` are known upper bounds on the query radius and on queries per
        tile. If skew is possible, queries are counted per tile and overloaded tiles are salted.
        ``route_filter`` is a SQL predicate on the query-tile pairs from ``route``; only matches are searched.
        """
        if self.is_plain_grid(max_radius) and route_filter == "true":
            routed = _route_on_uniform_grid(queries)
        else:
            routed = (
                self.route(queries)
                .where(route_filter)
                .selectExpr(*queries.columns, *TILE_COLUMNS)
            )
        keys = TILE_COLUMNS
        if max_load > QUERY_TILES * self.capacity:
            routed, points = _salt_tiles(materialize(routed), points, 2 * self.capacity)
            keys = [*TILE_COLUMNS, "_salt"]
        return _cogroup_by_tile(routed, points, keys, search_fn, schema)
