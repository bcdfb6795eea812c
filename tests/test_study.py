import math

import pytest

from roadsignal import cli
from roadsignal.plans.hotspots_sql import CLUSTER_SUMMARY
from roadsignal.plans.preparation_sql import PREPARED_REPORTS
from roadsignal.plans.study import Study, full_study_run
from tests import brute_force
from tests.compare import assert_same_rows, connect


def test_resumed_study_reruns_only_incomplete_stage(
    spark, small_data, tmp_path, monkeypatch
):
    def fail_after_partial_write(study, source, folder):
        source.write.parquet(f"{folder}/labels")
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Study, "cluster", fail_after_partial_write)
        full_study_run(spark, small_data, str(tmp_path))
    for completed_stage in ("prepare", "explore", "classify"):
        monkeypatch.setattr(Study, completed_stage, fail_after_partial_write)
    stages = full_study_run(spark, small_data, str(tmp_path))

    conn = connect(small_data)
    prepared = conn.execute(PREPARED_REPORTS).df()
    n_prepared = len(prepared)
    assert_same_rows(
        stages,
        [
            (1, "prepare", len(conn.execute("FROM incident_reports").df()), n_prepared),
            (2, "explore", n_prepared, prepared.tipo_entrada.nunique()),
            (3, "classify", n_prepared, math.ceil(n_prepared / 5)),
            (
                4,
                "cluster",
                n_prepared,
                conn.execute(CLUSTER_SUMMARY).df().n_clustered[0],
            ),
        ],
    )
    with pytest.raises(ValueError, match="another seed"):
        full_study_run(spark, small_data, str(tmp_path), seed=7)

    predictions_by_model = (
        spark.read.parquet(f"{tmp_path}/classify/predictions")
        .toPandas()
        .groupby("model_name")
    )
    comparison = spark.read.parquet(f"{tmp_path}/classify/comparison")
    assert set(predictions_by_model.groups) == {
        "baseline",
        "forest",
        "network",
        "final",
    }
    for metrics in comparison.collect():
        predictions = predictions_by_model.get_group(metrics.model_name)
        assert (metrics.n_train, metrics.n_test) == (
            n_prepared - len(predictions),
            len(predictions),
        )
        assert metrics.f1_macro == pytest.approx(
            brute_force.f1_macro(predictions.is_real, predictions.prediction)
        )
        assert metrics.auc == pytest.approx(
            brute_force.auc(predictions.is_real, predictions.p_real)
        )
    assert [row.model_name for row in comparison.where("auc < 0.65").collect()] == [
        "baseline"
    ]
    assert {path.name for path in (tmp_path / "classify" / "models").iterdir()} == {
        "final",
        "network",
    }


def test_cli_runs_prints_and_saves_analysis(spark, small_data, tmp_path, capsys):
    cli.main(
        ["rate_by_time_band", "--data", small_data, "--output", str(tmp_path)], spark
    )
    cli.main(
        [
            "export_quarantine",
            "--data",
            small_data,
            "--output",
            str(tmp_path),
            "--show",
            "0",
        ],
        spark,
    )
    assert "Madrugada" in capsys.readouterr().out
    assert {path.name for path in tmp_path.iterdir()} == {
        "rate_by_time_band",
        "quarantine",
    }


def test_cli_accepts_only_options_supported_by_subcommand():
    parser = cli.build_parser()
    assert "find_hotspots" in parser.format_help()
    assert (
        parser.parse_args(["full_study_run", "--data", "in", "--seed", "7"]).seed == 7
    )
    with pytest.raises(SystemExit):
        parser.parse_args(["class_balance", "--data", "in", "--model", "saved"])
