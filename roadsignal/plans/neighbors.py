"""Jobs for coordinate projection, nearest-neighbour search and local density analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsignal.functions.geo import POSITION
from roadsignal.functions.sql import round_half_even, aliased_columns
from roadsignal.plans.inputs import load_projected_reports
from roadsignal.schema import KEY
from roadsignal.sources.tables import read_table
from roadsignal.spatial import density, proximity
from roadsignal.spatial.clusters import with_nearest_road
from roadsignal.spatial.settings import DEFAULT_CLUSTERING, ClusteringConfig

CANDIDATE_RADII_M = (50, 100, 150, 200, 300)


def project_to_metres(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Project report coordinates to local metres, and back to degrees."""
    reports = load_projected_reports(spark, data_dir, clustering.origin)
    lat = clustering.origin.latitude()
    lon = clustering.origin.longitude()
    degree_columns = aliased_columns(
        lat_back=round_half_even(lat, 9), lon_back=round_half_even(lon, 9)
    )
    return reports.select(KEY, *POSITION, *degree_columns)


def radius_neighbor_counts(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Measure local density by counting the reports within the clustering radius of each report."""
    reports = load_projected_reports(spark, data_dir, clustering.origin)
    radius = clustering.density(reports).radius_m
    neighbor_counts = proximity.with_neighbor_counts(
        reports, radius, position=["latitud", "longitud"]
    )
    is_core = f"n_neighbors >= {clustering.min_reports}"
    return neighbor_counts.selectExpr(
        KEY, "n_neighbors", "n_positions", f"{is_core} as is_core"
    )


def nearest_reports(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Find each report's five nearest neighbours, with no distance limit and the report itself ranked first."""
    reports = load_projected_reports(spark, data_dir, clustering.origin)
    return proximity.nearest_rows(reports, KEY, k=5)


def nearest_place(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Match each report to the nearest gazetteer place within 1 km to look up its road."""
    reports = load_projected_reports(spark, data_dir, clustering.origin)
    matched = with_nearest_road(
        reports, read_table(spark, data_dir, "gazetteer"), clustering.origin
    )
    return matched.select(KEY, "place_id", "road", "distance_m")


def k_distance_curve(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Return the sorted distances from each report to its k-th nearest neighbour (k=200 by default)."""
    reports = load_projected_reports(spark, data_dir, clustering.origin)
    return density.k_distance_curve(reports, clustering.min_reports)


def approx_k_distance_curve(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Estimate the k-distance curve at every fifth percentile, which is much cheaper than computing it in full."""
    reports = load_projected_reports(spark, data_dir, clustering.origin)
    return density.estimate_curve(reports, clustering.min_reports, range(5, 100, 5))


def dense_share(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Compute the share of reports that would be DBSCAN core points at each candidate radius."""
    reports = load_projected_reports(spark, data_dir, clustering.origin)
    return density.compute_dense_shares(
        reports, clustering.min_reports, CANDIDATE_RADII_M
    )


def choose_radius(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Suggest the clustering radius at the elbow of the full k-distance curve."""
    reports = load_projected_reports(spark, data_dir, clustering.origin)
    return density.find_elbow(reports, clustering.min_reports)
