import numpy as np

from roadsignal.runtime import materialize
from roadsignal.spatial.neighbors import count_within_radius, distinct_positions
from roadsignal.spatial.tiles import Tiling
from tests.brute_force import distances
from tests.compare import assert_same_rows, get_executed_plan
from tests.samples import create_points_df


def test_neighbor_counts_at_tile_corner_need_no_shuffle_after_cogroup(spark):
    points = np.array(
        [[x, y] for x in range(-100, 101, 10) for y in range(-100, 101, 10)],
        dtype=float,
    )
    positions = materialize(distinct_positions(create_points_df(spark, points)))
    counts = count_within_radius(Tiling.of(positions), positions, 50).select(
        "x_m", "y_m", "n_neighbors"
    )
    assert (
        "Exchange"
        not in get_executed_plan(counts).partition("FlatMapCoGroupsInArrow")[0]
    )
    assert_same_rows(
        counts,
        zip(*points.T.tolist(), (distances(points, points) <= 50).sum(axis=1).tolist()),
    )
