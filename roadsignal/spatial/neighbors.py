"""Exact radius and nearest-neighbour searches over tiled points.

Rows are first deduplicated by position, so a position shared by a large fraction of the
table costs no more to search than any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from roadsignal.functions.geo import MAX_DISTANCE_TO_BOX, POSITION
from roadsignal.functions.sql import column_map, double, aliased_columns, quoted
from roadsignal.operators.ordering import top_k
from roadsignal.runtime import materialize_with_metrics, get_shuffle_partitions
from roadsignal.spatial.blocks import coordinates, nearest_candidates, within_radius
from roadsignal.spatial.tiles import (
    PADDED_RADIUS,
    RADIUS_PADDING_FACTOR,
    TILE_COLUMNS,
    Tiling,
    search_by_query_tile,
)

# Outliers can be compared against every tile as long as the number of pairs stays within this limit.
_MAX_OUTLIER_PAIRS = 1_000_000


def distinct_positions(
    df: DataFrame, keep: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Return one row per non-null position, with its row count as ``weight``."""
    return (
        df.where("x_m is not null")
        .groupBy(*keep, *POSITION)
        .agg(*aliased_columns(weight="count(1)", **aggregates))
    )


def with_radius(queries: DataFrame, radius: float) -> DataFrame:
    return queries.selectExpr("*", f"{double(radius)} as radius")


def _extended(table: pa.Table, **columns) -> pa.Table:
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})


def _weighted_points(tiling: Tiling) -> DataFrame:
    return tiling.points.selectExpr(*TILE_COLUMNS, *POSITION, "weight")


def count_within_radius(tiling: Tiling, queries: DataFrame, radius: float) -> DataFrame:
    """Add the weight (``n_neighbors``) and count (``n_positions``) within ``radius`` to a subset of the tiled points.

    Tiles entirely within the radius contribute their totals directly, so in dense regions only boundary tiles are searched.
    """

    def count_in_tile(asked: pa.Table, points: pa.Table) -> pa.Table:
        weights = points["weight"].to_numpy()
        counts = np.zeros((2, asked.num_rows), dtype=np.int64)
        for query_idx, point_idx, in_radius in within_radius(
            coordinates(asked), coordinates(points), radius
        ):
            counts[0, query_idx] += in_radius @ weights[point_idx]
            counts[1, query_idx] += in_radius.sum(axis=1)
        return _extended(
            asked.drop_columns("radius"), n_neighbors=counts[0], n_positions=counts[1]
        )

    schema = (
        StructType(list(queries.schema))
        .add("n_neighbors", "long")
        .add("n_positions", "long")
    )
    radius_queries = with_radius(queries, radius)
    load = tiling.own_load(radius)
    if tiling.is_plain_grid(radius):
        return search_by_query_tile(
            radius_queries, _weighted_points(tiling), count_in_tile, schema, radius
        )
    if 2.0 ** min(tiling.levels) > radius:
        partial_counts = tiling.search(
            radius_queries,
            _weighted_points(tiling),
            count_in_tile,
            schema,
            radius,
            load,
        )
    else:
        is_inside = (
            f"({MAX_DISTANCE_TO_BOX} * {double(RADIUS_PADDING_FACTOR)} <= radius)"
        )
        interior_counts = (
            tiling.route(radius_queries)
            .where(is_inside)
            .select(*queries.columns, "tile_weight", "tile_points")
        )
        boundary_counts = tiling.search(
            radius_queries,
            _weighted_points(tiling),
            count_in_tile,
            schema,
            radius,
            load,
            f"not {is_inside}",
        )
        partial_counts = boundary_counts.union(interior_counts)
    return partial_counts.groupBy(*queries.columns).agg(
        *aliased_columns(n_neighbors="sum(n_neighbors)", n_positions="sum(n_positions)")
    )


def label_pairs_within_radius(
    tiling: Tiling, queries: DataFrame, points: DataFrame, radius: float, max_load: int
) -> DataFrame:
    """Return (``label``, ``other_label``) for query-point pairs within ``radius``; may contain duplicates.

    Both inputs must have an integer ``label``, and ``points`` must be rows of the tiling.
    """

    def find_pairs_in_tile(asked: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("label")
        query_labels = asked["label"].to_numpy()
        point_labels = candidates["label"].to_numpy()
        pairs = [np.empty((2, 0), dtype=np.int64)]
        for query_idx, point_idx, in_radius in within_radius(
            coordinates(asked), coordinates(candidates), radius
        ):
            labels, label_offsets = np.unique(
                point_labels[point_idx], return_index=True
            )
            has_match = np.broadcast_to(
                np.logical_or.reduceat(in_radius, label_offsets, axis=1),
                (len(query_idx), len(labels)),
            )
            row_idx, col_idx = has_match.nonzero()
            pairs.append(np.stack([query_labels[query_idx[row_idx]], labels[col_idx]]))
        pair_table = pa.table(
            list(np.concatenate(pairs, axis=1)), names=["label", "other_label"]
        )
        return pair_table.group_by(
            pair_table.column_names, use_threads=False
        ).aggregate([])

    schema = StructType().add("label", "long").add("other_label", "long")
    radius_queries = with_radius(queries.selectExpr(*POSITION, "label"), radius)
    return tiling.search(
        radius_queries,
        points.selectExpr(*TILE_COLUMNS, *POSITION, "label"),
        find_pairs_in_tile,
        schema,
        radius,
        max_load,
    )


def nearest_per_tile(
    tiling: Tiling,
    queries: DataFrame,
    point_cols: Sequence[str],
    k: int,
    max_load: int,
    max_radius: float = math.inf,
) -> DataFrame:
    """Return candidates for ``nearest_within``: up to ``k`` points per query from each tile within its radius."""
    key = point_cols[0]

    def find_nearest_in_tile(asked: pa.Table, points: pa.Table) -> pa.Table:
        points, radii = points.sort_by(key), asked["radius"].to_numpy()
        nearest_idx = np.zeros((asked.num_rows, k), dtype=np.int64)
        distances = np.full((asked.num_rows, k), np.nan)
        unit_weights = np.ones(points.num_rows, dtype=np.int64)
        for query_idx, point_idx, squared_distances in nearest_candidates(
            coordinates(asked),
            radii * RADIUS_PADDING_FACTOR,
            coordinates(points),
            unit_weights,
            k,
        ):
            block_distances = np.sqrt(squared_distances, out=squared_distances)
            row_idx = np.arange(len(query_idx))
            for rank in range(min(k, len(point_idx))):
                min_idx = block_distances.argmin(axis=1)
                nearest_idx[query_idx, rank], distances[query_idx, rank] = (
                    point_idx[min_idx],
                    block_distances[row_idx, min_idx],
                )
                block_distances[row_idx, min_idx] = np.inf
        in_radius = distances <= radii[:, None]
        matches = {
            name: points[name].take(nearest_idx[in_radius]) for name in point_cols
        }
        return _extended(
            asked.drop_columns("radius").take(in_radius.nonzero()[0]),
            **matches,
            distance_m=distances[in_radius],
        )

    points = tiling.points.select(*TILE_COLUMNS, *POSITION, *point_cols)
    query_rows = queries.drop("radius")
    schema = StructType(
        [*query_rows.schema, *[points.schema[name] for name in point_cols]]
    ).add("distance_m", "double")
    return tiling.search(
        queries, points, find_nearest_in_tile, schema, max_radius, max_load
    )


def nearest_within(
    tiling: Tiling,
    queries: DataFrame,
    point_cols: Sequence[str],
    k: int,
    max_load: int,
    max_radius: float = math.inf,
) -> DataFrame:
    """Left-join each distinct query to its ``k`` nearest points within its own ``radius``.

    Returns the query columns, ``point_cols`` and ``distance_m``. Ties are broken by the first column
    in ``point_cols``. Weights are ignored.
    """
    tile_matches = nearest_per_tile(
        tiling, queries, point_cols, k, max_load, max_radius
    )
    query_rows = queries.drop("radius")
    candidates = tile_matches.unionByName(query_rows, allowMissingColumns=True)
    ranked = top_k(
        candidates,
        ["distance_m nulls last", quoted(point_cols[0])],
        k,
        "_rank",
        query_rows.columns,
    )
    return ranked.where("distance_m is not null or _rank = 1").drop("_rank")


def _smallest_distances(
    asked: pa.Table, radii: np.ndarray, points: pa.Table, k: int
) -> np.ndarray:
    """Return each query's ``k`` smallest distances, unsorted and padded with infinity."""
    smallest_squared = np.full((asked.num_rows, k), np.inf)
    weights = points["weight"].to_numpy()
    for query_idx, point_idx, squared_distances in nearest_candidates(
        coordinates(asked),
        radii * RADIUS_PADDING_FACTOR,
        coordinates(points),
        weights,
        k,
    ):
        squared_distances.partition(min(k, len(point_idx)) - 1, axis=1)
        smallest_squared[query_idx, : len(point_idx)] = squared_distances[:, :k]
    return np.sqrt(smallest_squared, out=smallest_squared)


def _sparse_tile_search_radii(tiling: Tiling, k: int) -> DataFrame:
    """For each tile with weight below ``k``, return the diagonal of an enclosing tile group with weight at least ``k``."""
    # Centre cells on the grid nodes so that consecutive levels never share a cell boundary.
    tile_levels = tiling.tiles.rows.selectExpr(
        "*", f"explode(sequence(tile_level, {tiling.top_level})) as level"
    )
    tile_cells = tile_levels.selectExpr(
        "*", *[f"rint({axis}_min / pow(2, level)) as {axis}" for axis in "xy"]
    )
    aggregates = aliased_columns(
        group_weight="sum(tile_weight)",
        diagonal="hypot(max(x_max) - min(x_min), max(y_max) - min(y_min))",
    )
    groups = (
        tile_cells.groupBy("level", "x", "y")
        .agg(*aggregates)
        .where(f"group_weight >= {k}")
    )
    sparse_tiles = tile_cells.where(f"tile_weight < {k}").join(
        groups, ["level", "x", "y"]
    )
    return sparse_tiles.groupBy(*TILE_COLUMNS).agg(
        *aliased_columns(reach=f"min(diagonal) * {double(RADIUS_PADDING_FACTOR)}")
    )


def search_radii(
    tiling: Tiling, k: int, asked: str = "true", limit: float = math.inf
) -> tuple[DataFrame, DataFrame, int]:
    """Find the ``radius`` enclosing a weight of ``k`` for each point matching the SQL predicate ``asked``.

    Returns a tuple of the points resolved within their own tile (null radius if it exceeds ``limit``),
    the unresolved points with an upper bound on their search radius, and the unresolved point count.
    """

    def compute_local_radii(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["_asked"]).drop_columns("_asked")
        radii = _smallest_distances(
            queries, np.full(queries.num_rows, limit), tile, k
        ).max(axis=1)
        return _extended(
            queries, radius=np.minimum(radii, limit), is_full=radii <= limit
        )

    edge_distances = [
        f"abs({axis}_m - (tile_{axis} + {edge}) * pow(2, tile_level))"
        for axis in "xy"
        for edge in (0, 1)
    ]
    is_resolved = f"({PADDED_RADIUS} <= least({', '.join(edge_distances)}))"
    schema = (
        StructType(list(tiling.points.schema))
        .add("radius", "double")
        .add("is_full", "boolean")
        .toNullable()
    )
    flagged = tiling.points.selectExpr("*", f"{asked} as _asked")
    local_radii = materialize_with_metrics(
        flagged.repartition(get_shuffle_partitions(flagged), *TILE_COLUMNS)
        .groupBy(*TILE_COLUMNS)
        .applyInArrow(compute_local_radii, schema),
        n_bounded=f"count_if(not {is_resolved})",
        n_stray="count_if(radius = double('inf'))",
    )
    resolved = (
        local_radii.rows.where(is_resolved)
        .withColumns(column_map(radius="if(is_full, radius, null)"))
        .drop("is_full", *TILE_COLUMNS)
    )
    unresolved = local_radii.rows.where(f"not {is_resolved}").drop("is_full")
    if limit < math.inf:
        return (
            resolved,
            unresolved.drop(*TILE_COLUMNS),
            local_radii.figures["n_bounded"],
        )

    n_outliers = local_radii.figures["n_stray"]
    if n_outliers * max(n_outliers, tiling.tiles.n_rows) > _MAX_OUTLIER_PAIRS:
        unresolved = unresolved.join(
            materialize_with_metrics(_sparse_tile_search_radii(tiling, k)).join_side(),
            TILE_COLUMNS,
            "left",
        )
        unresolved = unresolved.selectExpr(
            "* except (radius, reach)", "least(radius, reach) as radius"
        )
    # An isolated point near a dense region only needs to search to the far corner of the nearest tile with weight >= k.
    min_radius_expr = f"min(least(radius, if(tile_weight >= {k}, {MAX_DISTANCE_TO_BOX} * {double(RADIUS_PADDING_FACTOR)}, null)))"
    tightened = (
        tiling.route(unresolved.drop(*TILE_COLUMNS))
        .groupBy(resolved.drop("radius").columns)
        .agg(*aliased_columns(radius=min_radius_expr))
    )
    return resolved, tightened, local_radii.figures["n_bounded"]


def k_distances(
    tiling: Tiling, k: int, asked: str = "true", limit: float = math.inf
) -> DataFrame:
    """Add each tiled point's distance to its ``k``-th nearest row, including its own rows.

    The SQL predicate ``asked`` selects the query points; all points still count as neighbours.
    ``k_distance_m`` is null if it exceeds ``limit`` or there are fewer than ``k`` rows.
    """

    def find_distances_in_tile(queries: pa.Table, points: pa.Table) -> pa.Table:
        radii = queries["radius"].to_numpy()
        distances = np.sort(_smallest_distances(queries, radii, points, k), axis=1)
        in_radius = (distances <= radii[:, None]) & (distances < np.inf)
        offsets = np.concatenate([[0], in_radius.sum(axis=1).cumsum()])
        return _extended(
            queries.drop_columns("radius"),
            distances=pa.ListArray.from_arrays(offsets, distances[in_radius]),
        )

    resolved, unresolved, n_unresolved = search_radii(tiling, k, asked, limit)
    query_schema = resolved.drop("radius").schema
    schema = StructType(list(query_schema)).add("distances", ArrayType(DoubleType()))
    load = min(n_unresolved, tiling.own_load(limit))
    # Each tile within a point's search radius contributes at most k distances.
    merged = (
        tiling.search(
            unresolved,
            _weighted_points(tiling),
            find_distances_in_tile,
            schema,
            limit,
            load,
        )
        .groupBy(query_schema.names)
        .agg(
            *aliased_columns(
                radius=f"get(sort_array(flatten(collect_list(distances))), {k - 1})"
            )
        )
    )
    return resolved.unionByName(merged).withColumnRenamed("radius", "k_distance_m")
