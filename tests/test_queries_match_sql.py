"""Check each query that has a SQL equivalent against DuckDB, using data with edge cases."""

import pytest

from roadsignal.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    hotspots,
    hotspots_sql,
    neighbors,
    neighbors_sql,
    preparation,
    preparation_sql,
)
from tests.compare import assert_matches_sql, get_executed_plan
from tests.samples import copy_with_edge_cases

SQL_EQUIVALENTS = {
    preparation.ingest_csv_export: preparation_sql.INGESTED_REPORTS,
    preparation.export_quarantine: preparation_sql.QUARANTINED_LINES,
    preparation.prepare_reports: preparation_sql.PREPARED_REPORTS,
    preparation.merge_export_into_prepared: preparation_sql.MERGED_REPORTS,
    preparation.preparation_audit: preparation_sql.PREPARATION_AUDIT,
    preparation.custom_step_audit: preparation_sql.CUSTOM_STEP_AUDIT,
    preparation.validate_reports: preparation_sql.RULE_CHECKS,
    preparation.load_gazetteer: preparation_sql.PLACES_IN_METRES,
    exploration.exploration_report: exploration_sql.EXPLORATION_HEADLINES,
    exploration.data_dictionary: exploration_sql.DATA_DICTIONARY,
    exploration.closure_code_mix: exploration_sql.CLOSURE_CODE_MIX,
    exploration.alternative_target_balance: exploration_sql.TARGET_BALANCES,
    exploration.class_balance: exploration_sql.CLASS_BALANCE,
    exploration.missing_report: exploration_sql.MISSING_VALUES,
    exploration.duplicate_report: exploration_sql.REPEATED_ROWS,
    exploration.top_category_values: exploration_sql.TOP_CATEGORY_VALUES,
    exploration.numeric_summary: exploration_sql.NUMERIC_SUMMARY,
    exploration.closing_time_outliers: exploration_sql.CLOSING_TIME_OUTLIERS,
    exploration.closing_time_boxplot: exploration_sql.CLOSING_TIME_BOXPLOT,
    exploration.clip_closing_times: exploration_sql.CLIPPED_CLOSING_TIMES,
    exploration.hour_histogram: exploration_sql.HOUR_HISTOGRAM,
    exploration.ordered_distribution: exploration_sql.ORDERED_DISTRIBUTION,
    exploration.rate_by_channel: exploration_sql.RATE_BY_CHANNEL,
    exploration.rate_by_borough: exploration_sql.RATE_BY_BOROUGH,
    exploration.rate_by_time_band: exploration_sql.RATE_BY_TIME_BAND,
    exploration.borough_channel_counts: exploration_sql.BOROUGH_CHANNEL_COUNTS,
    exploration.channel_mix: exploration_sql.CHANNEL_MIX,
    exploration.channel_time_profile: exploration_sql.CHANNEL_TIME_PROFILE,
    exploration.spearman_matrix: exploration_sql.SPEARMAN_MATRIX,
    exploration.feature_target_association: exploration_sql.FEATURE_TARGET_ASSOCIATION,
    features.select_features: features_sql.MODELLING_TABLE,
    features.split_balance: features_sql.SPLIT_BALANCE,
    features.balanced_weights: features_sql.BALANCED_WEIGHTS,
    features.impute_features: features_sql.IMPUTED_FEATURES,
    features.one_hot_encode: features_sql.INDICATOR_SLOTS,
    features.standardize_features: features_sql.STANDARDIZED_FEATURES,
    features.assemble_features: features_sql.FEATURE_VECTORS,
    evaluation.flag_prediction_errors: evaluation_sql.PREDICTION_ERRORS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.compare_models: evaluation_sql.MODEL_COMPARISON,
    evaluation.error_rate_by_channel: evaluation_sql.ERROR_RATE_BY_CHANNEL,
    evaluation.false_negatives_by_channel: evaluation_sql.FALSE_NEGATIVES_BY_CHANNEL,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.dispatch_threshold: evaluation_sql.DISPATCH_THRESHOLD,
    evaluation.abstention_band: evaluation_sql.ABSTENTION_BAND,
    evaluation.dispatch_priority: evaluation_sql.DISPATCH_PRIORITY,
    neighbors.project_to_metres: neighbors_sql.PROJECTED_COORDINATES,
    neighbors.radius_neighbor_counts: neighbors_sql.RADIUS_NEIGHBOR_COUNTS,
    neighbors.nearest_place: neighbors_sql.NEAREST_PLACE,
    neighbors.k_distance_curve: neighbors_sql.K_DISTANCE_CURVE,
    neighbors.dense_share: neighbors_sql.DENSE_SHARE,
    hotspots.find_hotspots: hotspots_sql.TOP_HOTSPOTS,
    hotspots.hotspot_map_points: hotspots_sql.MAP_POINTS,
    hotspots.dbscan_labels: hotspots_sql.DBSCAN_LABELS,
    hotspots.dbscan_parameter_sweep: hotspots_sql.DENSITY_SWEEP,
    hotspots.cluster_summary: hotspots_sql.CLUSTER_SUMMARY,
    hotspots.cluster_profiles: hotspots_sql.CLUSTER_PROFILES,
    hotspots.cluster_morphology: hotspots_sql.CLUSTER_SHAPES,
    hotspots.name_hotspots: hotspots_sql.HOTSPOT_NAMES,
    hotspots.cluster_rate_spread: hotspots_sql.CLUSTER_RATE_SPREAD,
    hotspots.cluster_vs_noise: hotspots_sql.CLUSTER_VS_NOISE,
    preparation.prepare_with_user_steps: preparation_sql.STRICTLY_PREPARED_REPORTS,
}


@pytest.fixture(scope="module")
def comparisons(side_by_side, spark, small_data, tmp_path_factory):
    """Run the selected comparisons concurrently, since each one mostly waits on small Spark jobs."""
    data_dir = copy_with_edge_cases(small_data, tmp_path_factory.mktemp("rough"))

    def compare_with_sql(query):
        result = query(spark, data_dir)
        assert "CartesianProduct" not in get_executed_plan(
            result
        ) and "NestedLoopJoin" not in get_executed_plan(result)
        assert_matches_sql(result, SQL_EQUIVALENTS[query], data_dir)

    return side_by_side(compare_with_sql)


@pytest.mark.parametrize("query", SQL_EQUIVALENTS, ids=lambda query: query.__name__)
def test_query_matches_sql_equivalent(comparisons, query):
    comparisons[query].result()
