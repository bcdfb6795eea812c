"""Jobs that detect, profile, name and validate incident hotspots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadsignal.functions.geo import Projection
from roadsignal.functions.sql import double
from roadsignal.operators.ordering import number_rows, top_k
from roadsignal.operators.reshape import union_all
from roadsignal.operators.skew import join_back
from roadsignal.plans.inputs import load_prepared_reports, load_projected_reports
from roadsignal.runtime import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from roadsignal.schema import KEY
from roadsignal.sources.tables import (
    read_table,
    create_local_dataframe,
    write_and_reload,
    write_and_reload_all,
    write_table,
)
from roadsignal.spatial import clusters
from roadsignal.spatial.dbscan import (
    HOTSPOT_DENSITY,
    Density,
    approximate_dbscan,
    cluster_positions,
    label_rows,
    tile_positions,
)
from roadsignal.spatial.settings import DEFAULT_CLUSTERING, ClusteringConfig

N_TOP_HOTSPOTS = 12
# Ordered from coarse (high-volume corridors) to fine (single junctions).
SWEPT_DENSITIES = (HOTSPOT_DENSITY, Density(100, 100), Density(50, 50))
# Example custom config: a different origin, smaller hotspots, and a radius derived from the k-distance curve.
TUNED_CLUSTERING = ClusteringConfig(
    radius_m=None, min_reports=100, origin=Projection(lat=19.40, lon=-99.10)
)

_DESCRIPTION_COLUMNS = "hotspot_name n pct_real centroid_lat centroid_lon borough dominant_incident peak_band shape".split()
_RANKING_SCHEMA = (
    "position int, cluster_id long, min_reports int, radius_m double, hotspot_name string, n long, pct_real double, "
    "centroid_lat double, centroid_lon double, borough string, dominant_incident string, peak_band string, shape string"
)


def locate_hotspots(
    prepared: DataFrame,
    gazetteer: DataFrame,
    output_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Cluster the reports, write the labels, profiles, summaries and settings, and return ``top_hotspots``."""
    spark, clustering = prepared.sparkSession, clustering.with_radius(prepared)
    positions = materialize_with_metrics(clustering.outcomes(prepared))

    def write_labels_and_build_profiles() -> DataFrame:
        labelled = label_rows(clustering.origin.with_metres(prepared), positions)
        labels = write_and_reload(
            labelled.select(KEY, "cluster_id", "role", *clusters.PROFILED_COLUMNS),
            f"{output_dir}/labels",
        )
        return clusters.with_hotspot_names(
            clusters.compute_profiles(labels), gazetteer, clustering.origin
        )

    def build_profiles_with_shapes() -> DataFrame:
        profiles, shapes = run_concurrently(
            spark,
            [
                write_labels_and_build_profiles,
                lambda: clusters.compute_shapes(positions.rows).drop("n"),
            ],
        )
        return profiles.join(shapes, "cluster_id")

    table_builders = {
        "profiles": build_profiles_with_shapes,
        "coverage": lambda: clusters.compute_coverage(positions.rows),
        "cluster_vs_noise": lambda: clusters.compare_cluster_and_noise_rates(
            positions.rows
        ),
        "settings": lambda: clustering.as_table(spark),
    }
    top_hotspots = top_k(
        write_and_reload_all(spark, table_builders, output_dir)["profiles"],
        ["n desc", "cluster_id"],
        N_TOP_HOTSPOTS,
    )
    return write_and_reload(
        top_hotspots.select("position", "cluster_id", *_DESCRIPTION_COLUMNS),
        f"{output_dir}/top_hotspots",
    )


def find_hotspots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Cluster all reports with DBSCAN and return the twelve largest hotspots with their profiles, shapes and names."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    return locate_hotspots(
        load_prepared_reports(spark, data_dir),
        gazetteer,
        resolve_output_folder(spark, output_dir),
        clustering,
    )


def tuned_hotspot_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clustering: ClusteringConfig = TUNED_CLUSTERING,
) -> DataFrame:
    """Rank all hotspots using a custom config. The ranking is empty if automatic radius selection finds no radius."""
    folder = resolve_output_folder(spark, output_dir)
    clustering = clustering.with_radius(load_prepared_reports(spark, data_dir))
    if clustering.radius_m is None and not clustering.labels_path:
        write_table(clustering.as_table(spark), f"{folder}/settings")
        return write_and_reload(
            create_local_dataframe(spark, [], StructType.fromDDL(_RANKING_SCHEMA)),
            f"{folder}/ranking",
        )
    find_hotspots(spark, data_dir, folder, clustering)
    ranked_profiles = number_rows(
        spark.read.parquet(f"{folder}/profiles"), ["n desc", "cluster_id"], "position"
    )
    param_exprs = [
        f"{clustering.min_reports} as min_reports",
        f"{double(clustering.radius_m)} as radius_m",
    ]
    ranking = ranked_profiles.selectExpr(
        "int(position) as position", "cluster_id", *param_exprs, *_DESCRIPTION_COLUMNS
    )
    return write_and_reload(ranking, f"{folder}/ranking")


def hotspot_map_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Write the hotspot map dataset: each geolocated report joined to its cluster profile."""
    labelled = clustering.labelled(load_prepared_reports(spark, data_dir))
    places = read_table(spark, data_dir, "gazetteer")
    named_profiles = clusters.with_hotspot_names(
        clusters.compute_profiles(labelled), places, clustering.origin
    )
    display_columns = ["hotspot_name", "dominant_incident", "borough", "pct_real"]
    points = labelled.where("x_m is not null").selectExpr(
        KEY,
        "latitud",
        "longitud",
        "cluster_id",
        f"{clusters.IS_NOISE} as is_noise",
        f"if({clusters.IS_CLUSTERED}, cluster_id, null) as hotspot",
    )
    enriched_points = join_back(
        points,
        named_profiles.selectExpr("cluster_id as hotspot", "n", *display_columns),
        ["hotspot"],
        "n",
    )
    return write_and_reload(
        enriched_points.drop("hotspot"),
        f"{resolve_output_folder(spark, output_dir)}/map_points",
    )


def dbscan_labels(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Label every report with its exact DBSCAN cluster, or as noise."""
    return clustering.labelled(load_prepared_reports(spark, data_dir)).select(
        KEY, "cluster_id", "role"
    )


def approx_dbscan_labels(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Label geolocated reports with approximate DBSCAN (10% radius tolerance), which is faster on very dense data."""
    prepared = load_prepared_reports(spark, data_dir)
    geolocated = clustering.origin.with_metres(prepared).where("x_m is not null")
    return approximate_dbscan(geolocated, clustering.density(prepared)).select(
        KEY, "cluster_id"
    )


def dbscan_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN with decreasing radius and ``min_reports`` values to find junctions rather than corridors."""
    tiling = tile_positions(load_projected_reports(spark, data_dir))

    def summarize(density: Density) -> DataFrame:
        param_exprs = [
            f"{density.radius_m} as radius_m",
            f"{density.min_reports} as min_reports",
        ]
        return clusters.count_roles(cluster_positions(tiling, density)).selectExpr(
            *param_exprs, "*"
        )

    return union_all(
        run_concurrently(
            spark, [partial(summarize, density) for density in SWEPT_DENSITIES]
        )
    )


def cluster_summary(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Return the number of hotspots and the share of incidents they contain."""
    return clusters.compute_coverage(
        clustering.outcomes(load_prepared_reports(spark, data_dir))
    )


def cluster_profiles(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Compute each hotspot's size, centroid, confirmation rate, borough, dominant incident and peak time band."""
    return clusters.compute_profiles(
        clustering.labelled(load_prepared_reports(spark, data_dir))
    )


def cluster_morphology(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Classify hotspots as corridors, which need patrols, or junctions, which a fixed unit can cover."""
    return clusters.compute_shapes(
        materialize(clustering.outcomes(load_prepared_reports(spark, data_dir)))
    )


def name_hotspots(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Name every hotspot after the nearest road, falling back to its borough to avoid an unreliable match."""
    profiles = cluster_profiles(spark, data_dir, clustering)
    named_profiles = clusters.with_hotspot_names(
        profiles, read_table(spark, data_dir, "gazetteer"), clustering.origin
    )
    return named_profiles.select("cluster_id", "place_id", "distance_m", "hotspot_name")


def cluster_silhouette(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Compute the silhouette score to measure hotspot cohesion and separation."""
    return clusters.silhouette(
        clustering.outcomes(load_prepared_reports(spark, data_dir))
    )


def cluster_rate_spread(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Validate hotspots using the spread of their confirmation rates, an outcome not used for clustering."""
    return clusters.compute_rate_spread(
        clustering.outcomes(load_prepared_reports(spark, data_dir)),
        clustering.min_reports,
    )


def cluster_vs_noise(
    spark: SparkSession,
    data_dir: str,
    clustering: ClusteringConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Compare the confirmation rate inside hotspots with that of noise points."""
    return clusters.compare_cluster_and_noise_rates(
        clustering.outcomes(load_prepared_reports(spark, data_dir))
    )
