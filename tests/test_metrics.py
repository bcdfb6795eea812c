import math

import numpy as np
import pytest

from roadsignal.operators import metrics
from roadsignal.plans import evaluation, evaluation_sql
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import table


def create_predictions_df(spark, **models):
    rows = [
        (name, int(label), float(p), int(p > 0.5))
        for name, pairs in models.items()
        for label, p in pairs
    ]
    return table(
        spark, rows, "model_name string, is_real tinyint, p_real double, prediction int"
    )


def test_computes_metrics_from_known_confusion_matrix(spark):
    confusion_df = table(
        spark, [(24_822, 7_144, 11_991, 14_020)], "tp long, fp long, fn long, tn long"
    )
    actual = confusion_df.selectExpr(*metrics.HEADLINE_MEASURES.values()).first()
    assert tuple(actual) == pytest.approx((0.6700, 0.6581, 0.6753), abs=5e-5)


def test_tied_scores_get_half_auc_credit_and_absent_classes_are_excluded(spark):
    predictions_df = create_predictions_df(
        spark,
        tied=[(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)],
        constant=[(0, 1), (1, 1)],
        one_class=[(1, 0.9)],
    )
    assert_same_rows(
        metrics.compare(predictions_df),
        [
            ("tied", 4, 0.75, 11 / 15, 11 / 15, 0.875),
            ("constant", 2, 0.5, 1 / 3, 1 / 3, 0.5),
            ("one_class", 1, 1.0, 1.0, 1.0, None),
        ],
    )
    class_report_df = metrics.class_report(predictions_df).where(
        "model_name = 'one_class'"
    )
    assert_same_rows(
        class_report_df,
        [
            ("one_class", entry, 1.0, 1.0, 1.0, 1)
            for entry in ("1", "macro", "weighted")
        ],
    )


def test_roc_curve_drops_only_points_between_equal_steps(spark):
    curve_df = metrics.roc_points(
        create_predictions_df(
            spark, m=[(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (0, 0.5)]
        )
    )
    assert curve_df.orderBy("point_no").select(
        "point_no", "threshold", "tp", "fp"
    ).collect() == [
        (0, None, 0, 0),
        (1, 0.9, 1, 0),
        (2, 0.7, 3, 0),
        (3, 0.5, 3, 2),
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (evaluation.roc_curve, evaluation_sql.ROC_CURVE),
        (evaluation.compare_models, evaluation_sql.MODEL_COMPARISON),
        (evaluation.dispatch_priority, evaluation_sql.DISPATCH_PRIORITY),
    ],
    ids=["curve", "area", "priority"],
)
def test_ordered_results_match_sql_when_range_partitioned(
    spark, small_data, as_if_large, query, sql
):
    assert_matches_sql(query(spark, small_data), sql, small_data)


def test_thresholds_are_compared_as_doubles(spark):
    scores = [
        -3.0,
        7.0,
        *(
            math.nextafter(pct / 100, direction)
            for pct in range(101)
            for direction in (-1, pct / 100, 2)
        ),
    ]
    sweep_df = metrics.sweep_thresholds(
        create_predictions_df(spark, m=[(1, p) for p in scores])
    )
    expected = [(pct, sum(p > pct / 100 for p in scores)) for pct in range(101)]
    assert_same_rows(sweep_df.select("threshold_pct", "tp"), expected)


def test_approx_auc_is_within_tolerance_across_score_distributions(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(12_000) < 0.3).astype(int)
    base_scores = rng.normal(labels, 1)
    scores = {
        "spread": base_scores,
        "tied": np.rint(base_scores),
        "squeezed": 0.5 + base_scores * 1e-9,
        "constant": np.ones(12_000),
    }
    predictions_df = create_predictions_df(
        spark,
        **{name: zip(labels, values) for name, values in scores.items()},
        one_class=[(0, 0.2)],
    )

    estimates = {
        name: stats for name, *stats in metrics.estimate_auc(predictions_df).collect()
    }

    assert estimates.pop("one_class") == [0, 1, None]
    for name, values in scores.items():
        expected = [labels.sum(), (1 - labels).sum(), brute_force.auc(labels, values)]
        assert estimates[name] == pytest.approx(expected, abs=0.002)


def test_approx_auc_is_within_tolerance_for_logged_models(spark, small_data):
    exact_auc = {
        row.model_name: row.auc
        for row in evaluation.compare_models(spark, small_data).collect()
    }
    approx_auc = {
        row.model_name: row.approx_auc
        for row in evaluation.approx_roc_auc(spark, small_data).collect()
    }
    assert approx_auc == pytest.approx(exact_auc, abs=0.002)
