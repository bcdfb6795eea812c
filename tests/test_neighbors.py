from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadsignal.functions.geo import CITY_PROJECTION
from roadsignal.plans import neighbors
from roadsignal.plans.inputs import load_projected_reports
from roadsignal.spatial import blocks, density, proximity
from roadsignal.spatial.neighbors import distinct_positions
from roadsignal.spatial.tiles import TILE_CAPACITY, Tiling
from tests.brute_force import distances
from tests.compare import assert_same_rows, get_executed_plan
from tests.samples import make_edge_case_points, create_points_df, table

POINTS = make_edge_case_points()
PAIRWISE_DISTANCES = distances(POINTS, POINTS)

lattice_points = st.lists(
    st.tuples(st.integers(-12, 12), st.integers(-12, 12)), min_size=1, max_size=120
).map(lambda points: np.array(points, dtype=float))


@given(lattice_points, lattice_points, st.integers(0, 15))
@settings(deadline=None, database=None)
def test_blocks_yield_each_pair_within_radius_exactly_once(queries, points, radius):
    pair_counts = np.zeros((len(queries), len(points)), dtype=int)
    with patch.object(blocks, "DISTANCES_PER_BLOCK", 10):
        for query_indices, point_indices, is_neighbor in blocks.within_radius(
            queries.T, points.T, radius
        ):
            pair_counts[np.ix_(query_indices, point_indices)] += is_neighbor
    assert (pair_counts == (distances(queries, points) <= radius)).all()


@given(lattice_points, lattice_points, st.integers(1, 6))
@settings(deadline=None, database=None)
def test_candidates_include_k_nearest_weighted_points(queries, points, k):
    weights = np.arange(len(points)) % 4 + 1
    radii = np.full(len(queries), np.inf)
    expected = np.sort(distances(queries, points.repeat(weights, axis=0)))[:, :k]
    seen_indices = []
    with patch.object(blocks, "DISTANCES_PER_BLOCK", 10):
        for query_indices, _, squared_distances in blocks.nearest_candidates(
            queries.T, radii, points.T, weights, k
        ):
            assert (
                np.sqrt(np.sort(squared_distances))[:, :k] == expected[query_indices]
            ).all()
            seen_indices += query_indices.tolist()
    assert sorted(seen_indices) == list(range(len(queries)))


def test_projection_round_trips_known_coordinates_and_nulls_invalid_ones(spark):
    df = table(
        spark,
        [(19.4326, -99.1332), (19.4, float("inf"))],
        "latitud double, longitud double",
    )
    valid_row, invalid_row = (
        CITY_PROJECTION.with_metres(df)
        .selectExpr(
            "x_m", "y_m", CITY_PROJECTION.latitude(), CITY_PROJECTION.longitude()
        )
        .collect()
    )
    assert tuple(valid_row) == pytest.approx((-336.081072, 8025.204, 19.4326, -99.1332))
    assert invalid_row == (None,) * 4


def test_no_tile_exceeds_its_capacity(spark):
    tiling = Tiling.of(distinct_positions(create_points_df(spark, POINTS)), capacity=60)
    assert tiling.is_divided and tiling.weight == len(POINTS)
    assert max(tile.tile_points for tile in tiling.tiles.rows.collect()) <= 60


@pytest.mark.parametrize(
    ("radius", "capacity"), [(25, TILE_CAPACITY), (25, 40), (9_000, 150)]
)
def test_neighbor_counts_match_brute_force(spark, radius, capacity):
    counts_df = proximity.with_neighbor_counts(
        create_points_df(spark, POINTS, unlocated=2), radius, capacity=capacity
    )
    n_positions = (distances(POINTS, np.unique(POINTS, axis=0)) <= radius).sum(axis=1)
    expected = zip(
        range(len(POINTS)), (PAIRWISE_DISTANCES <= radius).sum(axis=1), n_positions
    )
    assert_same_rows(
        counts_df.selectExpr("int(folio)", "n_neighbors", "n_positions"), expected
    )


def test_tiles_fully_or_partially_within_radius_are_counted_once(spark, either_size):
    # On a lattice, many points lie exactly on the radius boundary: 13 is the hypotenuse of 5 and 12.
    lattice = np.argwhere(np.ones((24, 24))).astype(float)
    points = np.concatenate([lattice, lattice[::7]])
    counts_df = proximity.with_neighbor_counts(
        create_points_df(spark, points), 13, capacity=20
    )
    expected_counts = [
        (distances(points, candidates) <= 13).sum(axis=1)
        for candidates in (points, lattice)
    ]
    assert_same_rows(
        counts_df.selectExpr("int(folio)", "n_neighbors", "n_positions"),
        zip(range(len(points)), *expected_counts),
    )


@pytest.mark.parametrize(("k", "capacity"), [(30, TILE_CAPACITY), (300, 100)])
def test_k_distance_curve_matches_brute_force(spark, k, capacity):
    curve_df = density.k_distance_curve(
        create_points_df(spark, POINTS, unlocated=2), k, capacity
    )
    assert_same_rows(
        curve_df, enumerate(np.sort(np.sort(PAIRWISE_DISTANCES)[:, k - 1]), start=1)
    )


def test_k_distances_of_sparse_points_match_brute_force_without_broadcast(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.uniform(-4e4, 4e4, (1_200, 2)), POINTS])
    curve_df = density.k_distance_curve(
        create_points_df(spark, points), 40, capacity=150
    )
    assert_same_rows(
        curve_df, enumerate(np.sort(np.sort(distances(points, points))[:, 39]), start=1)
    )


def test_dense_shares_match_brute_force(spark):
    shares_df = density.compute_dense_shares(
        create_points_df(spark, POINTS), 9, [0, 25, 50, 400]
    )
    expected = [
        (radius, (np.sort(PAIRWISE_DISTANCES)[:, 8] <= radius).sum())
        for radius in (0, 25, 50, 400)
    ]
    assert_same_rows(shares_df.select("radius_m", "n_dense"), expected)


def assert_nearest_neighbors(result_df, positions: dict, k: int):
    """Check each point's k nearest neighbors by distance rather than ID, since ties may be broken arbitrarily."""
    index_by_key = {key: i for i, key in enumerate(positions)}
    distance_matrix = distances(*[np.array(list(positions.values()))] * 2)
    neighbors_by_key = (
        result_df.toPandas().sort_values(["folio", "neighbor_no"]).groupby("folio")
    )
    assert set(neighbors_by_key.groups) == set(index_by_key)
    for key, neighbors_pdf in neighbors_by_key:
        point_distances = distance_matrix[index_by_key[key]]
        assert (
            neighbors_pdf.neighbor_folio.iloc[0] == key
            and neighbors_pdf.neighbor_folio.is_unique
        )
        assert list(neighbors_pdf.neighbor_no) == list(
            range(1, min(k, len(index_by_key)) + 1)
        )
        assert (
            list(neighbors_pdf.distance_m)
            == [
                point_distances[index_by_key[neighbor_key]]
                for neighbor_key in neighbors_pdf.neighbor_folio
            ]
            == sorted(point_distances)[:k]
        )


@pytest.mark.parametrize(
    ("points", "capacity"),
    [(POINTS, 80), (POINTS[:3], TILE_CAPACITY)],
    ids=["awkward", "few"],
)
def test_nearest_rows_match_brute_force(spark, points, capacity):
    points_df = create_points_df(spark, points, unlocated=1)
    nearest_df = proximity.nearest_rows(
        points_df.union(points_df), "folio", 5, capacity
    )
    assert_nearest_neighbors(
        nearest_df, {f"{i:05d}": point for i, point in enumerate(points)}, 5
    )


def test_nearest_rows_merges_tile_results_in_one_shuffle(spark, as_if_large):
    points = np.random.default_rng(0).uniform(-50, 50, (40, 2))
    with patch.object(
        proximity, "join_back", wraps=proximity.join_back
    ) as join_back_spy:
        nearest_df = proximity.nearest_rows(create_points_df(spark, points), "folio", 5)
    assert (
        get_executed_plan(join_back_spy.call_args.args[1])
        .partition("FlatMapCoGroupsInArrow")[0]
        .count("Exchange")
        == 1
    )
    assert_nearest_neighbors(
        nearest_df, {f"{i:05d}": point for i, point in enumerate(points)}, 5
    )


def test_nearest_reports_match_brute_force(spark, small_data):
    located_rows = (
        load_projected_reports(spark, small_data)
        .select("folio", "x_m", "y_m")
        .dropna()
        .collect()
    )
    assert_nearest_neighbors(
        neighbors.nearest_reports(spark, small_data),
        {folio: (x, y) for folio, x, y in located_rows},
        5,
    )


def test_nearest_place_uses_inclusive_radius_and_breaks_ties_by_lowest_id(
    spark, either_size
):
    places = [
        (9, -50.0, 0.0),
        (4, 50.0, 0.0),
        (7, 50.0, 0.0),
        (1, None, None),
        (2, 8_200.0, 0.0),
    ]
    points_df = create_points_df(
        spark,
        np.array([[0.0, 0], [-40, 0], [150, 0], [150.001, 0], [8_190, 0]]),
        unlocated=1,
    )
    matched_df = proximity.with_nearest_place(
        points_df, table(spark, places, "id int, x_m double, y_m double"), "id", 100
    )
    actual = matched_df.orderBy("folio").select("id", "distance_m").collect()
    assert actual == [(4, 50), (9, 10), (4, 100), (None, None), (2, 10), (None, None)]


def test_elbow_separates_hotspots_from_background(spark):
    rng = np.random.default_rng(0)
    blobs = [rng.normal(centre, 10, (150, 2)) for centre in (-2_000, 0, 2_000)]
    points = np.concatenate(
        [
            *blobs,
            rng.uniform(-5_000, 5_000, (1_000, 2)),
            np.zeros((100, 2)) + 777,
            [[1e7, 0]],
        ]
    )
    elbow = density.find_elbow(create_points_df(spark, points), 20).first()
    assert 10 < elbow.radius_m < 100
    assert (
        elbow.n_dense
        == (np.sort(distances(points, points))[:, 19] <= elbow.radius_m).sum()
    )
    assert elbow.n_dense == pytest.approx(550, abs=20)


@pytest.mark.parametrize("n_clustered", [240, 900, 1_890])
def test_elbow_is_detected_anywhere_on_curve_despite_outliers(spark, n_clustered):
    rng = np.random.default_rng(1)
    blobs = [
        rng.normal(centre, 10, (n_clustered // 3, 2)) for centre in (-2_000, 0, 2_000)
    ]
    background = rng.uniform(-5_000, 5_000, (1_985 - n_clustered, 2))
    outliers = rng.uniform(1e6, 1e7, (15, 2))
    elbow = density.find_elbow(
        create_points_df(spark, np.concatenate([*blobs, background, outliers])), 20
    ).first()
    assert elbow.n_dense == pytest.approx(n_clustered, abs=8)


def test_estimated_curve_and_selected_radius_match_exact_curve(spark, medium_data):
    exact_distances = np.sort(
        neighbors.k_distance_curve(spark, medium_data)
        .toArrow()["k_distance_m"]
        .to_numpy()
    )

    def get_percentile(pct):
        return np.quantile(exact_distances, pct / 100, method="inverted_cdf")

    full_curve_df = neighbors.approx_k_distance_curve(spark, medium_data)
    assert_same_rows(
        full_curve_df,
        [(pct, len(exact_distances), get_percentile(pct)) for pct in range(5, 100, 5)],
    )
    sampled_curve_df = density.estimate_curve(
        load_projected_reports(spark, medium_data), 200, [20, 50, 90], probes=8_000
    )
    for pct, _, estimate in sampled_curve_df.collect():
        assert get_percentile(pct - 2) <= estimate <= get_percentile(pct + 2)
    elbow = neighbors.choose_radius(spark, medium_data).first()
    assert elbow.radius_m in exact_distances and elbow.dense_share == pytest.approx(
        (exact_distances <= elbow.radius_m).mean()
    )
