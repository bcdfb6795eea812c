"""Tests for jobs that use custom configuration or read persisted results."""

from dataclasses import replace

import numpy as np
import pytest

from roadsignal import cli
from roadsignal.functions.geo import Projection
from roadsignal.operators.drift import feature_drift
from roadsignal.plans import followups, hotspots, neighbors
from roadsignal.plans.inputs import WithPrepared
from roadsignal.schema import FeatureSpec
from roadsignal.sources.export import HEADER
from roadsignal.spatial import clusters
from roadsignal.spatial.settings import ClusteringConfig
from tests.compare import assert_same_rows
from tests.samples import append_table_file, make_report, table


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    """Write 600 confirmed reports along a street, 300 at a junction (half confirmed) and 50 isolated false reports."""
    points = [(19.40, -99.10 + 0.00002 * i, "A") for i in range(600)]
    points += [
        (19.45 + 0.00001 * (i % 17), -99.05 + 0.00001 * (i // 17), "AF"[i % 2])
        for i in range(300)
    ]
    points += [(19.0 + 0.02 * i, -99.4, "F") for i in range(50)]
    reports = [
        make_report(f"{i:04d}", latitud=lat, longitud=lon, codigo_cierre=code)
        for i, (lat, lon, code) in enumerate(points)
    ]
    data_dir = tmp_path_factory.mktemp("town")
    append_table_file(
        data_dir,
        "gazetteer",
        [{"place_id": 1, "lat": 19.401, "lon": -99.094, "road": "Calle Larga"}],
    )
    return append_table_file(data_dir, "incident_reports", reports)


def test_hotspot_study_uses_auto_selected_radius(spark, town, tmp_path):
    config = ClusteringConfig(None, min_reports=20, origin=Projection(19.40, -99.10))
    radius = neighbors.choose_radius(spark, town, config).first().radius_m
    ranking_df = hotspots.tuned_hotspot_study(spark, town, str(tmp_path), config)
    # The junction is ten times denser than the street, so the k-distance elbow comes right after the junction's points.
    assert 2 < radius < 6
    expected = [(1, 0, 20, radius, "Zona densa (Lomazul)", 300, 50.0, "crucero/zona")]
    assert_same_rows(ranking_df.select(*ranking_df.columns[:7], "shape"), expected)
    assert spark.read.parquet(f"{tmp_path}/settings").collect() == [
        (19.40, -99.10, radius, 20, None)
    ]


def test_analysis_is_reproducible_from_stored_reports_and_labels(
    spark, town, tmp_path, capsys
):
    config = ClusteringConfig(min_reports=100)
    initial_df = followups.analyse_stored_reports(spark, town, str(tmp_path), config)
    expected = (
        950,
        750 / 950,
        180.0,
        None,
        2,
        900,
        50,
        1,
        83.3,
        0.0,
        50.0,
        75.0,
        100.0,
    )
    assert_same_rows(initial_df.drop("silhouette"), [expected])
    assert initial_df.first().silhouette > 0.9

    source = WithPrepared("no raw data here", f"{tmp_path}/prepared")
    labels_path = f"{tmp_path}/labels"
    rerun_df = followups.analyse_stored_reports(
        spark, source, None, replace(config, labels_path=labels_path)
    )
    assert_same_rows(rerun_df, initial_df)
    cli.main(
        [
            "cluster_vs_noise",
            "--data",
            "none",
            "--prepared",
            source.prepared_path,
            "--labels",
            labels_path,
        ],
        spark,
    )
    assert "83.3" in capsys.readouterr().out


def test_refresh_detects_hotspots_added_and_removed_by_export(spark, town, tmp_path):
    changes = [(f"{i:04d}", "D", 19.45) for i in range(600, 750)]
    changes += [(f"new{i}", "F", 19.30) for i in range(200)]
    lines = [
        f"{folio},2023-06-16 14:05:00,,{code},{lat},-99.095,,,,Verde,"
        for folio, code, lat in changes
    ]
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *lines]))
    assert sorted(
        followups.refresh_hotspots(
            spark, town, str(tmp_path), f"{tmp_path}/export.csv"
        ).collect()
    ) == [
        (-1, 0, "appeared", 0, 200, 0, "Zona densa (Verde)"),
        (0, -1, "vanished", 300, 0, 0, "Zona densa (Lomazul)"),
    ]
    assert spark.read.parquet(f"{tmp_path}/labels").count() == 950


def test_diff_clusterings_classifies_each_change_type(spark):
    transitions = [(0, 5), (0, 5), (0, -1), (1, 6), (1, 7), (2, 7), (3, None), (-1, 8)]
    old_rows, new_rows = (
        [(str(i), ids[side]) for i, ids in enumerate(transitions)] * 2
        for side in (0, 1)
    )
    changes_df = clusters.diff_clusterings(
        *(
            table(spark, rows, "folio string, cluster_id long")
            for rows in (old_rows, new_rows)
        )
    )
    assert sorted(changes_df.collect()) == [
        (-1, 8, "appeared", 0, 1, 0),
        (0, 5, "stayed", 3, 2, 2),
        (1, 6, "regrouped", 2, 1, 1),
        (1, 7, "regrouped", 2, 2, 1),
        (2, 7, "regrouped", 1, 2, 1),
        (3, -1, "vanished", 1, 0, 0),
    ]


def test_computes_drift_for_numeric_and_categorical_features(spark, either_size):
    schema = "x double, kind string"
    baseline_df = table(
        spark, [(1.0, "a"), (2.0, "a"), (4.0, "b"), (4.0, "b"), (np.inf, None)], schema
    )
    current_df = table(spark, [(3.0, "a"), (4.0, "A"), (5.0, "a"), (6.0, "a")], schema)
    expected = [("x", 4, 4, 0.2, 0.0, 0.5, 2), ("kind", 4, 4, 0.2, 0.0, 0.5, 1)]
    assert_same_rows(
        feature_drift(
            baseline_df, current_df, FeatureSpec(numeric=("x",), categorical=("kind",))
        ),
        expected,
    )
