import math

import numpy as np
import pytest

from roadsignal.functions.geo import CITY_PROJECTION
from roadsignal.plans import hotspots, hotspots_sql
from roadsignal.plans.inputs import load_projected_reports
from roadsignal.spatial import clusters, components
from roadsignal.spatial.components import connected_components
from roadsignal.spatial.dbscan import Density, approximate_dbscan, dbscan
from roadsignal.spatial.tiles import TILE_CAPACITY
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import make_edge_case_points, create_points_df, table


def assert_exact_clustering(spark, points, density, capacity=TILE_CAPACITY):
    labels, is_core = brute_force.dbscan(points, density.radius_m, density.min_reports)
    roles = np.where(is_core, "core", np.where(labels < 0, "noise", "border"))
    result_df = dbscan(
        create_points_df(spark, points, unlocated=1), density, capacity=capacity
    ).orderBy("folio")
    assert result_df.select("cluster_id", "role").collect() == [
        *zip(labels, roles),
        (None, None),
    ]
    return labels.tolist()


def create_labelled_positions_df(spark, points, labels, weight=1):
    rows = [
        (int(label), float(x), float(y), weight)
        for label, (x, y) in zip(labels, points)
    ]
    return table(spark, rows, "cluster_id long, x_m double, y_m double, weight long")


def test_shared_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    points = np.array([[x, 0.0] for x in (0, 3, 6, 10, 20, 30, 34, 37, 40, 100)])
    assert assert_exact_clustering(spark, points, Density(10, 4)) == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        -1,
    ]


@pytest.mark.parametrize(
    ("density", "capacity"),
    [(Density(25, 5), TILE_CAPACITY), (Density(60, 2), 150)],
    ids=str,
)
def test_clusters_match_brute_force(spark, density, capacity):
    assert (
        max(assert_exact_clustering(spark, make_edge_case_points(), density, capacity))
        > 2
    )


def test_clusters_match_brute_force_on_large_dense_data_code_paths(spark, as_if_large):
    rng = np.random.default_rng(2)
    x_coords = rng.uniform(0, 300, 400)
    streets = [
        np.stack([x_coords, x_coords + gap * math.sqrt(2)], axis=1) + 3_000
        for gap in (0, 25.01, 50)
    ]
    assert_exact_clustering(
        spark,
        np.concatenate([make_edge_case_points(), *streets]),
        Density(25, 5),
        capacity=150,
    )


def test_connected_components_reduces_edges_at_each_level_for_chain_and_star(
    spark, as_if_large, monkeypatch
):
    chain = range(1_000)
    star = range(2_000, 2_300)
    edge_counts = []
    edges = [*zip(chain, chain[1:]), *[(star[0], node) for node in star], (-5, -5)]

    def connected_components_spy(edges_df):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df)

    monkeypatch.setattr(components, "connected_components", connected_components_spy)
    result_pdf = connected_components_spy(
        table(spark, edges, "a long, b long")
    ).rows.toPandas()

    assert sorted(result_pdf.groupby("component").node.agg(sorted)) == [
        [-5],
        list(chain),
        list(star),
    ]
    assert len(edge_counts) > 2 and edge_counts == sorted(edge_counts, reverse=True)


def assert_clustering_within_bounds(points, labels, radius, min_reports):
    inner_labels, is_inner_core = brute_force.dbscan(points, radius, min_reports)
    outer_labels, is_outer_core = brute_force.dbscan(points, 1.1 * radius, min_reports)
    assert (labels[inner_labels >= 0] >= 0).all() and (
        labels[outer_labels < 0] < 0
    ).all()
    assert all(
        len(set(labels[is_inner_core & (inner_labels == cluster)])) == 1
        for cluster in range(inner_labels.max() + 1)
    )
    is_neighbor = brute_force.distances(points, points) <= 1.1 * radius
    is_reachable = np.stack(
        [
            is_neighbor[:, is_outer_core & (outer_labels == cluster)].any(axis=1)
            for cluster in range(outer_labels.max() + 1)
        ]
    )
    assert all(
        is_reachable[:, labels == cluster].all(axis=1).any()
        for cluster in range(labels.max() + 1)
    )


def test_approximate_dbscan_is_bounded_by_exact_clusterings(spark):
    points = np.random.default_rng(3).uniform(0, 1_000, (900, 2))
    result_pdf = (
        approximate_dbscan(create_points_df(spark, points), Density(45, 8))
        .orderBy("folio")
        .toPandas()
    )
    assert (result_pdf[["x_m", "y_m"]].to_numpy() == points).all()
    assert_clustering_within_bounds(points, result_pdf.cluster_id.to_numpy(), 45, 8)


def test_approximate_report_labels_and_silhouette_agree_with_brute_force(
    spark, small_data
):
    located_df = (
        load_projected_reports(spark, small_data)
        .where("x_m is not null")
        .orderBy("folio")
    )
    points = np.array(located_df.select("x_m", "y_m").collect())
    result_pdf = (
        hotspots.approx_dbscan_labels(spark, small_data).orderBy("folio").toPandas()
    )
    assert_clustering_within_bounds(points, result_pdf.cluster_id.to_numpy(), 150, 200)

    labels, _ = brute_force.dbscan(points, 150, 200)
    n_clustered = (labels >= 0).sum()
    expected = brute_force.silhouette(points[labels >= 0], labels[labels >= 0])
    assert_same_rows(
        hotspots.cluster_silhouette(spark, small_data),
        [(n_clustered, n_clustered, expected)],
    )


def test_map_points_match_sql_on_large_data_code_paths(spark, small_data, as_if_large):
    assert_matches_sql(
        hotspots.hotspot_map_points(spark, small_data),
        hotspots_sql.MAP_POINTS,
        small_data,
    )


def test_computes_shapes_for_corridor_line_square_and_single_point(spark):
    rng = np.random.default_rng(0)
    corridor = (
        rng.normal(0, [400, 20], (200, 2)) @ np.array([[0.6, 0.8], [-0.8, 0.6]]) + 1e7
    )
    line = [[0, 0], [600, -800]]
    square = [[0, 0], [0, 2_000], [2_000, 0], [2_000, 2_000]]
    single_point = [[0.1, 0.7]]
    labels = np.repeat(range(4), [200, 2, 4, 1])
    positions_df = create_labelled_positions_df(
        spark, [*corridor, *line, *square, *single_point], labels, weight=3
    )
    (minor_variance, major_variance), axes = np.linalg.eigh(
        np.cov(corridor.T, bias=True)
    )
    assert_same_rows(
        clusters.compute_shapes(positions_df),
        [
            (
                0,
                600,
                math.sqrt(major_variance / minor_variance),
                np.ptp((corridor - 1e7) @ axes[:, 1]),
                "corredor",
            ),
            (1, 6, None, 1_000.0, "corredor"),
            (2, 12, 1.0, 2_000.0, "crucero/zona"),
            (3, 3, None, 0.0, "crucero/zona"),
        ],
    )


def test_hotspots_are_named_by_road_position_or_borough(spark):
    centroids = [
        (0, 19.4, CITY_PROJECTION.lon, "Lomazul"),
        (1, 19.3104, -99.2036, "Lomazul"),
        (2, 19.5, CITY_PROJECTION.lon, None),
    ]
    centroids_df = table(
        spark,
        centroids,
        "cluster_id long, centroid_lat double, centroid_lon double, borough string",
    )
    places = [
        (1, 19.401, CITY_PROJECTION.lon, "Calle Uno"),
        (2, 19.31, -99.2, None),
        (3, 19.51, CITY_PROJECTION.lon, "Calle Lejana"),
    ]
    named_df = clusters.with_hotspot_names(
        centroids_df,
        table(spark, places, "place_id long, lat double, lon double, road string"),
    )
    assert_same_rows(
        named_df.select("place_id", "hotspot_name"),
        [(1, "Calle Uno"), (2, "Lomazul (19.310, -99.204)"), (None, "Zona densa (?)")],
    )


def test_silhouette_of_known_sampled_and_single_clusters(spark):
    positions_df = create_labelled_positions_df(
        spark, [[0, 0], [1, 0], [4, 0], [5, 0], [2, 0]], [0, 0, 1, 1, -1]
    )
    assert tuple(clusters.silhouette(positions_df).first()) == pytest.approx(
        (4, 4, 0.746032)
    )
    assert clusters.silhouette(positions_df.where("cluster_id < 1")).first() == (
        2,
        2,
        None,
    )

    labels = np.arange(600) % 3
    points = np.random.default_rng(0).normal(labels[:, None] * 5, 1, (600, 2))
    sampled_result = clusters.silhouette(
        create_labelled_positions_df(spark, points, labels, weight=2), sample_size=700
    ).first()
    assert tuple(sampled_result) == pytest.approx(
        (1_200, 700, brute_force.silhouette(points, labels)), abs=0.02
    )
