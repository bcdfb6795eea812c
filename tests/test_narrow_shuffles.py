"""Tests that operators avoid shuffling wide columns. Rows are synthetic and padded with long strings."""

import numpy as np

from roadsignal.operators import quality
from roadsignal.spatial.dbscan import Density, dbscan
from tests.compare import assert_same_rows, get_shuffle_bytes
from tests.samples import create_points_df, table


def test_duplicates_are_counted_without_shuffling_full_rows(spark):
    rows = [(str(i), "z" * 1_000, None) for i in range(1_000)]
    rows += [rows[0], ("1", None, "z" * 1_000), ("2", "z" * 999, "z")]
    counts_df = quality.count_duplicates(
        table(spark, rows, "folio string, a string, b string"), "folio", {"all": "true"}
    )
    assert_same_rows(counts_df, [("all", 1_003, 1, 3)])
    assert 0 < get_shuffle_bytes(counts_df) < 200_000


def test_noise_far_from_any_cluster_is_labelled_without_a_shuffle(spark, as_if_large):
    points = np.array(
        [[0.0, 0]] * 3 + [[30, 30]] + [[100.0 * i, 0] for i in range(1, 300)]
    )
    points_df = create_points_df(spark, points, unlocated=1).selectExpr(
        "*", "repeat(folio, 200) as note"
    )
    labelled_df = dbscan(points_df, Density(10, 3))
    actual = [
        (row.cluster_id, row.role)
        for row in sorted(labelled_df.collect(), key=lambda row: row.folio)
    ]
    assert actual == [(0, "core")] * 3 + [(-1, "noise")] * 300 + [(None, None)]
    assert 0 < get_shuffle_bytes(labelled_df) < 30_000
