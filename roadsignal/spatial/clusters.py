"""Cluster profiling and validation for reports or positions labelled with a ``cluster_id``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadsignal.functions.geo import CITY_PROJECTION, POSITION, Projection
from roadsignal.functions.sql import double, literal, aliased_columns, percent, total
from roadsignal.operators.categories import modes
from roadsignal.operators.quantiles import quantiles_from_counts
from roadsignal.operators.reshape import aggregate_each, count_by, finite_value_counts
from roadsignal.operators.skew import join_back
from roadsignal.runtime import (
    materialize,
    materialize_with_metrics,
    ensure_min_parallelism,
)
from roadsignal.schema import KEY, LABEL, SEED
from roadsignal.spatial.blocks import coordinates
from roadsignal.spatial.dbscan import (
    HOTSPOT_DENSITY,
    NOISE,
    Density,
    cluster_positions,
    tile_positions,
)
from roadsignal.spatial.density import sample_positions, materialize_weighted
from roadsignal.spatial.proximity import with_nearest_place

IS_CLUSTERED = f"cluster_id > {NOISE}"
IS_NOISE = f"cluster_id = {NOISE}"

# Minimum length and elongation (length-to-width ratio) of a corridor, followed by the two shape labels.
CORRIDOR_LENGTH_M = 1000
CORRIDOR_ELONGATION = 3
CORRIDOR = "corredor"
INTERSECTION = "crucero/zona"

# A cluster whose minor-axis variance is below this value, in square metres, is treated as having zero width.
DEGENERATE_VARIANCE = 1e-6

# Places beyond this distance are more likely to give a misleading name than a useful one. The format
# strings are fallback names for hotspots whose nearest place has no road, or that have no place in range.
MAX_NAMING_DISTANCE_M = 1000
NAME_WITHOUT_ROAD = "%s (%s, %s)"
NAME_WITHOUT_PLACE = "Zona densa (%s)"

SILHOUETTE_SAMPLE = 20_000
MAX_SILHOUETTE_SAMPLE = 500_000
_DISTANCE_BATCH_SIZE = MAX_SILHOUETTE_SAMPLE

_MODE_ALIASES = {
    "alcaldia_catalogo": "borough",
    "incidente_c4": "dominant_incident",
    "franja": "peak_band",
}
PROFILED_COLUMNS = ("latitud", "longitud", LABEL, *_MODE_ALIASES)


def cluster_outcomes_by_position(
    reports_df: DataFrame, density: Density = HOTSPOT_DENSITY
) -> DataFrame:
    """Return clustered positions with their ``n_real`` counts, plus one null-cluster row for unlocated reports.

    Counts and rates can be computed from the result without joining cluster labels back to the reports.
    """
    located_df = cluster_positions(
        tile_positions(reports_df, n_real=f"sum({LABEL})"), density
    )
    unlocated_df = reports_df.where("x_m is null").agg(
        *aliased_columns(weight="count(1)", n_real=total(LABEL))
    )
    return located_df.unionByName(unlocated_df, allowMissingColumns=True)


def aggregate_labelled_positions(labelled_df: DataFrame) -> DataFrame:
    """Aggregate reports that already have ``cluster_id`` and ``role`` into ``cluster_outcomes_by_position`` format."""
    return labelled_df.groupBy(*POSITION, "cluster_id", "role").agg(
        *aliased_columns(weight="count(1)", n_real=total(LABEL))
    )


def _sum_where(condition: str, value_expr: str = "weight") -> str:
    return total(f"if({condition}, {value_expr}, 0)")


def compute_coverage(outcomes_df: DataFrame) -> DataFrame:
    """Compute the cluster count and clustered share of located reports from ``cluster_outcomes_by_position`` output."""
    counts = aliased_columns(
        n_points=_sum_where("cluster_id is not null"),
        n_unlocated=_sum_where("cluster_id is null"),
        n_clusters="coalesce(max(cluster_id) + 1, 0)",
        n_clustered=_sum_where(IS_CLUSTERED),
        n_noise=_sum_where(IS_NOISE),
    )
    percentages = aliased_columns(
        pct_clustered=percent("n_clustered", "n_points", 1),
        pct_noise=percent("n_noise", "n_points", 1),
    )
    return outcomes_df.agg(*counts).select("*", *percentages)


def count_roles(positions_df: DataFrame) -> DataFrame:
    """Return the cluster count, the report count for each DBSCAN role and the size of the largest cluster."""
    roles = ("core", "border", "noise")
    sizes_df = positions_df.groupBy("cluster_id").agg(
        *aliased_columns(**{role: _sum_where(f"role = '{role}'") for role in roles})
    )
    return sizes_df.selectExpr(
        f"count_if({IS_CLUSTERED}) as n_clusters",
        *[f"{total(role)} as n_{role}" for role in roles],
        "coalesce(max(core + border), 0) as largest_cluster",
    )


def compare_cluster_and_noise_rates(outcomes_df: DataFrame) -> DataFrame:
    """Compute the confirmation rates of clustered and noise reports from ``cluster_outcomes_by_position`` output."""
    counts = {
        area: {"n": _sum_where(condition), "n_real": _sum_where(condition, "n_real")}
        for area, condition in {"cluster": IS_CLUSTERED, "noise": IS_NOISE}.items()
    }
    return aggregate_each(outcomes_df, "area", counts).selectExpr(
        "*", f"{percent('n_real', 'n', 1)} as pct_real"
    )


def compute_profiles(labelled_df: DataFrame) -> DataFrame:
    """Compute each cluster's size, centroid, confirmation rate, borough, dominant incident and peak time band."""
    sums = aliased_columns(
        n="count(1)", lat="sum(latitud)", lon="sum(longitud)", n_real=f"sum({LABEL})"
    )
    grouped_df = materialize(
        labelled_df.where(IS_CLUSTERED).groupBy("cluster_id", *_MODE_ALIASES).agg(*sums)
    )
    metrics = aliased_columns(
        n="sum(n)",
        centroid_lat="sum(lat) / sum(n)",
        centroid_lon="sum(lon) / sum(n)",
        pct_real=percent("sum(n_real)", "sum(n)", 1),
    )
    modes_df = modes(
        grouped_df, list(_MODE_ALIASES), by=["cluster_id"], weight="n"
    ).withColumnsRenamed(_MODE_ALIASES)
    return (
        grouped_df.groupBy("cluster_id")
        .agg(*metrics)
        .join(modes_df, "cluster_id", "left")
    )


def compute_shapes(positions_df: DataFrame) -> DataFrame:
    """Compute each cluster's elongation, major-axis length and shape from materialized positions."""

    def compute_weighted_means(df: DataFrame, **exprs: str) -> DataFrame:
        means = {
            name: f"sum({expr} * weight) / sum(weight)" for name, expr in exprs.items()
        }
        return df.groupBy("cluster_id").agg(
            *aliased_columns(n_positions="count(1)", **means)
        )

    clustered_df = positions_df.where(IS_CLUSTERED)
    centred_df = join_back(
        clustered_df,
        compute_weighted_means(clustered_df, x0="x_m", y0="y_m"),
        ["cluster_id"],
        "n_positions",
    )
    centred_df = centred_df.selectExpr(
        "cluster_id", "weight", "x_m - x0 as x", "y_m - y0 as y"
    )

    # The eigenvalues of a 2 x 2 covariance matrix are its mean variance plus and minus an offset.
    mean = "(xx + yy) / 2"
    offset = "hypot((xx - yy) / 2, xy)"
    major = f"({mean} + {offset})"
    minor = f"({mean} - {offset})"
    axes_df = compute_weighted_means(
        centred_df, xx="x * x", xy="x * y", yy="y * y"
    ).selectExpr(
        "cluster_id",
        "n_positions",
        f"if({minor} >= {DEGENERATE_VARIANCE}, sqrt({major} / {minor}), null) as elongation",
        f"if({offset} > 1e-12 * {mean}, atan2(2 * xy, xx - yy) / 2, 0) as angle",
    )
    axis_coord = "x * cos(angle) + y * sin(angle)"
    is_corridor = f"length_m >= {CORRIDOR_LENGTH_M} and (elongation is null or elongation >= {CORRIDOR_ELONGATION})"
    return (
        join_back(centred_df, axes_df, ["cluster_id"], "n_positions")
        .groupBy("cluster_id")
        .agg(
            *aliased_columns(
                n="sum(weight)",
                elongation="max(elongation)",
                length_m=f"max({axis_coord}) - min({axis_coord})",
            )
        )
        .selectExpr(
            "*",
            f"if({is_corridor}, {literal(CORRIDOR)}, {literal(INTERSECTION)}) as shape",
        )
    )


def with_nearest_road(
    df: DataFrame, gazetteer_df: DataFrame, projection: Projection = CITY_PROJECTION
) -> DataFrame:
    """Add ``place_id``, ``road`` and ``distance_m`` of the nearest place within ``MAX_NAMING_DISTANCE_M``, if any."""
    places_df = projection.with_metres(gazetteer_df, "lat", "lon").select(
        "place_id", "road", *POSITION
    )
    return with_nearest_place(df, places_df, "place_id", MAX_NAMING_DISTANCE_M)


def with_hotspot_names(
    profiles_df: DataFrame,
    gazetteer_df: DataFrame,
    projection: Projection = CITY_PROJECTION,
) -> DataFrame:
    """Name each profiled cluster after the road nearest its centroid, falling back to its borough."""
    centroids_df = materialize(
        projection.with_metres(profiles_df, "centroid_lat", "centroid_lon")
    )
    borough = "coalesce(borough, '?')"
    lat, lon = (f"format_number(centroid_{axis}, '0.000')" for axis in ("lat", "lon"))
    name_expr = f"""case
        when place_id is null then format_string({literal(NAME_WITHOUT_PLACE)}, {borough})
        when road is null then format_string({literal(NAME_WITHOUT_ROAD)}, {borough}, {lat}, {lon})
        else road end"""
    matched_df = with_nearest_road(centroids_df, gazetteer_df, projection)
    return matched_df.selectExpr(
        *profiles_df.columns, "place_id", "distance_m", f"{name_expr} as hotspot_name"
    )


def diff_clusterings(old_labels_df: DataFrame, new_labels_df: DataFrame) -> DataFrame:
    """Return one row per old/new cluster pair that shares a folio, and one per unmatched cluster, paired with -1.

    Sizes count distinct folios. A pair's status is ``stayed`` for a one-to-one match and ``regrouped`` otherwise.
    """
    old_id, new_id = id_columns = ("old_cluster_id", "new_cluster_id")
    old_df = old_labels_df.where(IS_CLUSTERED).selectExpr(
        KEY, f"cluster_id as {old_id}"
    )
    new_df = new_labels_df.where(IS_CLUSTERED).selectExpr(
        KEY, f"cluster_id as {new_id}"
    )
    combined_df = old_df.unionByName(new_df, allowMissingColumns=True)
    transitions_df = materialize(
        count_by(
            combined_df.groupBy(KEY).agg(
                *aliased_columns(**{name: f"min({name})" for name in id_columns})
            ),
            *id_columns,
        )
    )

    def summarize_clusters(
        id_column: str, other_id_column: str, side: str
    ) -> DataFrame:
        metrics = aliased_columns(
            **{f"n_{side}": "sum(n)", f"{side}_partners": f"count({other_id_column})"}
        )
        return (
            transitions_df.where(f"{id_column} is not null")
            .groupBy(id_column)
            .agg(*metrics)
        )

    status_expr = f"""case when {old_id} = {NOISE} then 'appeared' when {new_id} = {NOISE} then 'vanished'
        when old_partners = 1 and new_partners = 1 then 'stayed' else 'regrouped' end"""
    pairs_df = (
        transitions_df.dropna()
        .join(summarize_clusters(old_id, new_id, "old"), old_id, "full")
        .join(summarize_clusters(new_id, old_id, "new"), new_id, "full")
    )
    filled_df = pairs_df.fillna(NOISE, list(id_columns)).fillna(0)
    return filled_df.selectExpr(
        *id_columns, f"{status_expr} as status", "n_old", "n_new", "n as n_shared"
    )


def compute_rate_spread(outcomes_df: DataFrame, min_size: int) -> DataFrame:
    """Summarize the spread of cluster confirmation rates around the overall rate.

    Takes ``cluster_outcomes_by_position`` output and compares only clusters with at least ``min_size`` reports.
    """
    is_eligible = f"{IS_CLUSTERED} and n >= {min_size}"
    cluster_totals = materialize_with_metrics(
        outcomes_df.groupBy("cluster_id").agg(
            *aliased_columns(n="sum(weight)", n_real="sum(n_real)")
        ),
        overall=percent("sum(n_real)", "sum(n)"),
        n_used=f"count_if({is_eligible})",
    )
    rates_df = cluster_totals.rows.where(is_eligible).selectExpr(
        f"{percent('n_real', 'n')} as pct"
    )
    overall_pct = double(cluster_totals.figures["overall"])
    n_eligible = cluster_totals.figures["n_used"]
    median = None
    if n_eligible:
        counts_df = finite_value_counts(rates_df, ["pct"])
        median = quantiles_from_counts(
            counts_df, {"pct": n_eligible}, [0.5], n_eligible
        )["pct"][0].value
    return rates_df.agg(
        *aliased_columns(
            n_clusters="count(1)",
            global_pct=overall_pct,
            min_pct="min(pct)",
            median_pct=double(median),
        ),
        *aliased_columns(
            max_pct="max(pct)",
            n_above=f"count_if(pct > {overall_pct})",
            n_below=f"count_if(pct < {overall_pct})",
        ),
    )


def silhouette(
    positions_df: DataFrame, sample_size: int = SILHOUETTE_SAMPLE, seed: int = SEED
) -> DataFrame:
    """Compute the mean Euclidean silhouette score on a uniform sample of the clustered reports.

    The score needs all pairwise distances within the sample, so the sample is broadcast to every task.
    Its size is capped and does not grow with the table.
    """
    if sample_size > MAX_SILHOUETTE_SAMPLE:
        raise ValueError(
            f"a silhouette sample holds at most {MAX_SILHOUETTE_SAMPLE} reports"
        )
    members = materialize_weighted(
        positions_df.where(IS_CLUSTERED).select("cluster_id", *POSITION, "weight")
    )
    sample_df = materialize(sample_positions(members, sample_size, seed))
    broadcast_sample = positions_df.sparkSession.sparkContext.broadcast(
        sample_df.toArrow().sort_by("cluster_id")
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (xs, ys), weights = coordinates(broadcast_sample.value), broadcast_sample.value[
            "n"
        ].to_numpy().astype(float)
        cluster_ids, offsets = np.unique(
            broadcast_sample.value["cluster_id"].to_numpy(), return_index=True
        )
        sizes = np.add.reduceat(weights, offsets)
        block_size = _DISTANCE_BATCH_SIZE // max(len(xs), 1)
        for block in (
            batch[start:][:block_size]
            for batch in batches
            for start in range(0, len(batch), block_size)
        ):
            (x, y), cluster_idx = coordinates(block), cluster_ids.searchsorted(
                block["cluster_id"].to_numpy()
            )
            distances = np.sqrt((xs - x[:, None]) ** 2 + (ys - y[:, None]) ** 2)
            sums = np.add.reduceat(distances * weights, offsets, axis=1)
            is_own_cluster = cluster_idx[:, None] == np.arange(len(sizes))
            intra_dist = sums[is_own_cluster] / np.maximum(sizes[cluster_idx] - 1, 1)
            inter_dist = np.where(is_own_cluster, np.inf, sums / sizes).min(axis=1)
            max_dist = np.maximum(intra_dist, inter_dist)
            is_defined = (sizes[cluster_idx] > 1) & (max_dist > 0) & (max_dist < np.inf)
            scores = np.divide(
                inter_dist - intra_dist,
                max_dist,
                out=np.zeros(len(block)),
                where=is_defined,
            )
            yield block.select(["cluster_id", "n"]).append_column(
                "score", pa.array(scores)
            )

    mean_expr = "if(min(cluster_id) < max(cluster_id), sum(score * n) / sum(n), null)"
    scored_df = ensure_min_parallelism(sample_df).mapInArrow(
        score_batches, "cluster_id long, n long, score double"
    )
    return scored_df.agg(
        *aliased_columns(
            n_clustered=f"{members.figures['weight']}L",
            n_sampled=total("n"),
            silhouette=mean_expr,
        )
    )
