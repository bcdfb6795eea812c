"""The k-distance curve and derived statistics for choosing a clustering radius.

A row's k-distance is the k-th smallest of its distances to all rows with coordinates, including itself.
Neighbours are never downsampled, because that would lower the density and shift the curve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadsignal.functions.geo import POSITION
from roadsignal.functions.sql import literal_list, aliased_columns, total
from roadsignal.operators.ordering import OrderedRows, top_k
from roadsignal.operators.reshape import aggregate_each, count_by
from roadsignal.operators.sampling import expand_with_row_ids, sample_exactly
from roadsignal.operators.skew import replicate_rows
from roadsignal.runtime import MaterializedTable, materialize, materialize_with_metrics
from roadsignal.schema import SEED
from roadsignal.spatial.neighbors import distinct_positions, k_distances
from roadsignal.spatial.tiles import TILE_CAPACITY, Tiling

# At this sample size, the probability of an error of two percentile points is below 1e-6.
DEFAULT_SAMPLE_SIZE = 20_000
# Added to the share gained by doubling the radius, so the elbow score stays finite when no rows are gained.
MIN_GAIN = 0.05


def materialize_weighted(positions: DataFrame) -> MaterializedTable:
    """Materialize positions with metrics for their total (``weight``) and maximum (``heaviest``) weight."""
    return materialize_with_metrics(
        positions, weight=total("weight"), heaviest="coalesce(max(weight), 0)"
    )


def sample_positions(
    positions: MaterializedTable, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample the rows underlying ``materialize_weighted`` positions; ``n`` is the sampled count per position."""
    expanded_rows = expand_with_row_ids(
        positions.rows, "weight", positions.figures["heaviest"], POSITION
    )
    sampled_rows = sample_exactly(
        expanded_rows, sample_size, seed, positions.figures["weight"]
    )
    return count_by(sampled_rows, *positions.rows.drop("weight").columns)


def _build_tiling(df: DataFrame, capacity: int) -> Tiling:
    return Tiling.of(materialize(distinct_positions(df)), capacity)


def _cumulative_k_distance_counts(tiling: Tiling, k: int) -> DataFrame:
    """Return each distinct k-distance with its row count (``n``) and inclusive cumulative count (``upto``)."""
    distance_counts = (
        k_distances(tiling, k)
        .groupBy("k_distance_m")
        .agg(*aliased_columns(n="sum(weight)"))
    )
    ordered = OrderedRows.of(
        distance_counts.where(str(tiling.weight >= k)),
        ["k_distance_m"],
        max_rows=tiling.n_points,
    )
    return ordered.running_totals(upto="n").rows


def k_distance_curve(df: DataFrame, k: int, capacity: int = TILE_CAPACITY) -> DataFrame:
    """Return the k-distances of rows with coordinates, ranked ascending; empty for fewer than ``k`` rows."""
    distance_counts = materialize_with_metrics(
        _cumulative_k_distance_counts(_build_tiling(df, capacity), k),
        longest="coalesce(max(n), 0)",
    )
    points = replicate_rows(
        distance_counts.rows, "n", distance_counts.figures["longest"]
    )
    return points.selectExpr("upto - n + copy_no as position", "k_distance_m")


def compute_dense_shares(
    df: DataFrame, k: int, radii: Sequence[int], capacity: int = TILE_CAPACITY
) -> DataFrame:
    """For each candidate radius, compute the share of rows with coordinates that have at least ``k`` rows within it."""
    distances = k_distances(_build_tiling(df, capacity), k, limit=float(max(radii)))
    count_exprs = {
        r: {
            "n_points": total("weight"),
            "n_dense": total(f"if(k_distance_m <= {r}, weight, 0)"),
        }
        for r in radii
    }
    return aggregate_each(distances, "radius_m", count_exprs).selectExpr(
        "*", "try_divide(n_dense, n_points) as dense_share"
    )


def find_elbow(df: DataFrame, k: int, capacity: int = TILE_CAPACITY) -> DataFrame:
    """Return the radius at the elbow of the k-distance curve and the share of core points at that radius.

    Past the elbow, doubling the radius adds few core points. Each radius is therefore scored as its core
    share, times the non-core share at twice the radius, divided by the share gained by doubling. The score
    uses only shares, so outliers contribute by count rather than by distance. Rows with a k-distance of 0
    carry no information about the radius and are excluded; the result is empty if no others remain.
    """
    tiling = _build_tiling(df, capacity)
    curve = materialize_with_metrics(
        _cumulative_k_distance_counts(tiling, k).where("k_distance_m > 0"),
        size=total("n"),
    )
    n_nonzero = max(curve.figures["size"], 1)
    thresholds_expr = "stack(2, k_distance_m, false, n, 2 * k_distance_m, true, 0L) as (distance, is_doubled, gained)"
    ordered = OrderedRows.of(
        curve.rows.selectExpr("*", thresholds_expr),
        ["distance", "is_doubled"],
        max_rows=2 * curve.n_rows,
    )
    doubled_counts = ordered.running_totals(reached="gained").rows.where("is_doubled")

    core_share = f"((upto - {tiling.weight - n_nonzero}) / {n_nonzero})"
    doubled_share = f"(reached / {n_nonzero})"
    elbow_score = f"{core_share} * (1 - {doubled_share}) / ({doubled_share} - {core_share} + {MIN_GAIN})"
    elbow = top_k(doubled_counts, [f"{elbow_score} desc", "k_distance_m desc"], 1)
    return elbow.select(
        *aliased_columns(
            min_reports=str(k), radius_m="k_distance_m", n_points=f"{tiling.weight}L"
        ),
        *aliased_columns(n_dense="upto", dense_share=f"upto / {tiling.weight}"),
    )


def estimate_curve(
    df: DataFrame,
    k: int,
    percentiles: Sequence[int],
    probes: int = DEFAULT_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Estimate curve percentiles from the exact k-distances of ``probes`` sampled rows against the full dataset."""
    points = materialize_weighted(distinct_positions(df))
    tiling = Tiling.of(
        points.rows.join(
            materialize_with_metrics(
                sample_positions(points, probes, seed)
            ).join_side(),
            POSITION,
            "left",
        )
    )
    sample_distances = k_distances(tiling, k, asked="n is not null").where(
        str(tiling.weight >= k)
    )
    return (
        OrderedRows.of(sample_distances, ["k_distance_m", *POSITION], max_rows=probes)
        .running_totals(upto="n")
        .rows.selectExpr("*", f"explode(array({literal_list(percentiles)})) as pct")
        .where(f"upto * 100 >= pct * {min(probes, tiling.weight)}L")
        .groupBy("pct")
        .agg(
            *aliased_columns(
                n_points=f"{tiling.weight}L", k_distance_m="min(k_distance_m)"
            )
        )
    )
