"""Evaluation of logged model predictions against actual report outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsignal.functions.reports import DISPLAY_DECIMALS, class_text
from roadsignal.functions.sql import round_half_even, aliased_columns
from roadsignal.operators import metrics
from roadsignal.operators.metrics import MODEL
from roadsignal.operators.ordering import number_rows
from roadsignal.plans.inputs import load_scored_reports
from roadsignal.schema import KEY, LABEL
from roadsignal.sources.tables import read_table

CHANNEL = "tipo_entrada"


def flag_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to its label and channel, and flag errors and false negatives."""
    scored_df = load_scored_reports(spark, data_dir, [CHANNEL])
    return metrics.flag_errors(
        scored_df.select("score_id", KEY, MODEL, CHANNEL, LABEL, "prediction")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return metrics.confusion_cells(load_scored_reports(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 per class, with macro and weighted averages."""
    return metrics.class_report(load_scored_reports(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve over all its distinct scores."""
    return metrics.roc_points(load_scored_reports(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models on accuracy, macro F1, weighted F1 and exact ROC AUC."""
    return metrics.compare(load_scored_reports(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002 without sorting its scores."""
    return metrics.estimate_auc(load_scored_reports(spark, data_dir))


def error_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank intake channels by error rate for each model."""
    return metrics.error_rates(load_scored_reports(spark, data_dir, [CHANNEL]), CHANNEL)


def false_negatives_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the six channels with the most false negatives for each model."""
    return metrics.top_false_negatives(
        load_scored_reports(spark, data_dir, [CHANNEL]), CHANNEL
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false negatives (missed incidents) and false positives (unnecessary dispatches) across thresholds."""
    return metrics.sweep_thresholds(load_scored_reports(spark, data_dir))


def dispatch_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's minimum-cost decision threshold for several false negative costs."""
    return metrics.min_cost_thresholds(
        load_scored_reports(spark, data_dir), miss_costs=(1, 2, 5, 10)
    )


def abstention_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's accuracy as more low-confidence predictions are referred for manual review."""
    return metrics.abstention_bands(
        load_scored_reports(spark, data_dir), margins_pct=range(0, 45, 5)
    )


def dispatch_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's scored reports by descending ``p_real``, with display labels for dispatchers."""
    scores_df = metrics.valid_scores(read_table(spark, data_dir, "model_scores"))
    ranked_df = number_rows(
        scores_df, ["p_real desc", "score_id"], "priority", by=[MODEL]
    )
    display_columns = aliased_columns(
        p_rounded=round_half_even("p_real", DISPLAY_DECIMALS),
        predicted_class=class_text("prediction"),
    )
    return ranked_df.select("score_id", KEY, MODEL, "priority", *display_columns)
