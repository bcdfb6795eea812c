"""Feature engineering: the modelling table, data splits, class weights and preprocessing of incoming reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from roadsignal.ml.features import (
    FillMissing,
    FillMissingModel,
    IndexCategories,
    SelectFeatures,
    Standardize,
    count_categories,
    feature_array,
    slot_width,
)
from roadsignal.ml.flow import forest_columns
from roadsignal.ml.tuning import N_FOLDS, TUNING_ROWS
from roadsignal.operators import sampling
from roadsignal.operators.reshape import stack
from roadsignal.operators.sampling import ROW_ID, Strata
from roadsignal.plans.inputs import load_prepared_reports
from roadsignal.runtime import run_concurrently, resolve_output_folder
from roadsignal.schema import INTAKE_FEATURES, KEY, LABEL, FeatureSpec
from roadsignal.sources.tables import read_table, write_and_reload


def _cast_features(reports: DataFrame, features: FeatureSpec) -> DataFrame:
    return SelectFeatures(
        numeric=features.numeric, categorical=features.categorical
    ).transform(reports)


def build_modelling_table(
    prepared: DataFrame, features: FeatureSpec = INTAKE_FEATURES
) -> DataFrame:
    """Select the folio, typed features and label of each prepared report."""
    return _cast_features(prepared, features).select(KEY, *features.columns, LABEL)


def _load_incoming_features(spark: SparkSession, data_dir: str) -> DataFrame:
    incoming = read_table(spark, data_dir, "incoming_reports")
    return _cast_features(incoming, INTAKE_FEATURES).select(
        KEY, *INTAKE_FEATURES.columns
    )


def _fit_pipeline(
    spark: SparkSession, data_dir: str, stages: Sequence[Estimator]
) -> PipelineModel:
    return Pipeline(stages=list(stages)).fit(select_features(spark, data_dir))


def _build_strata(spark: SparkSession, data_dir: str) -> Strata:
    return Strata(load_prepared_reports(spark, data_dir).select(KEY, LABEL))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table from the features available at intake."""
    return build_modelling_table(load_prepared_reports(spark, data_dir))


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an exact 80/20 stratified train/test split, plus each split's row count and confirmation rate."""
    folder = resolve_output_folder(spark, output_dir)
    split = write_and_reload(
        _build_strata(spark, data_dir).split().drop(ROW_ID), f"{folder}/split"
    )
    write_and_reload(sampling.split_class_balance(split), f"{folder}/split_balance")
    return split


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the confirmation rates of the training set, test set and full dataset."""
    return sampling.split_class_balance(_build_strata(spark, data_dir).split())


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a fixed-size stratified sample of the training set for hyperparameter tuning."""
    training = _build_strata(spark, data_dir).split().where("split_name = 'train'")
    return Strata(training).sample(TUNING_ROWS).select(KEY, LABEL)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign reports to stratified cross-validation folds."""
    return _build_strata(spark, data_dir).folds(N_FOLDS).drop(ROW_ID)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each report so that both classes contribute equally to training."""
    return sampling.with_balanced_weights(
        load_prepared_reports(spark, data_dir).select(KEY, LABEL)
    )


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features in incoming reports with the medians and modes of the prepared reports."""
    imputer = FillMissing(
        numeric=INTAKE_FEATURES.numeric, categorical=INTAKE_FEATURES.categorical
    )
    return _fit_pipeline(spark, data_dir, [imputer]).transform(
        _load_incoming_features(spark, data_dir)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index and vector size for each incoming report and categorical feature."""
    columns = INTAKE_FEATURES.categorical
    encoder = _fit_pipeline(
        spark,
        data_dir,
        [FillMissing(categorical=columns), IndexCategories(columns=columns)],
    )
    encoded = encoder.transform(_load_incoming_features(spark, data_dir))
    encoding_exprs = {
        name: {"width": str(slot_width(encoded, name)), "slot": name}
        for name in columns
    }
    return stack(encoded, "feature", encoding_exprs, keep=[KEY])


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features of incoming reports using the prepared reports' mean and standard deviation."""
    columns = INTAKE_FEATURES.numeric
    scaled = _fit_pipeline(spark, data_dir, [Standardize(columns=columns)]).transform(
        _load_incoming_features(spark, data_dir)
    )
    return scaled.selectExpr(KEY, *[f"{name} as {name}_z" for name in columns])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the random forest and neural network feature vectors for incoming reports."""
    modelling_table = select_features(spark, data_dir)
    numeric_columns = INTAKE_FEATURES.numeric
    # Both pipelines use the same medians and categories, so fit them only once.
    median_imputer, scaler, category_counts = run_concurrently(
        spark,
        [
            lambda: FillMissing(numeric=numeric_columns).fit(modelling_table),
            lambda: Standardize(columns=numeric_columns).fit(modelling_table),
            lambda: count_categories(modelling_table, INTAKE_FEATURES.categorical),
        ],
    )
    modes = {
        name: max(sorted(counts.keys() - {None}), key=counts.get, default=None)
        for name, counts in category_counts.items()
    }
    forest_pipeline = PipelineModel(
        [
            median_imputer,
            FillMissingModel(fills=modes),
            IndexCategories().from_counts(category_counts),
        ]
    )
    network_pipeline = PipelineModel(
        [
            median_imputer,
            scaler,
            IndexCategories(null_is_category=True).from_counts(category_counts),
        ]
    )
    encoded = forest_pipeline.transform(
        _load_incoming_features(spark, data_dir).selectExpr("*", "struct(*) as report")
    )
    forest_vector = feature_array(encoded, forest_columns(INTAKE_FEATURES)).alias(
        "forest_vector"
    )
    encoded = network_pipeline.transform(encoded.select("report.*", forest_vector))
    return encoded.select(
        KEY,
        "forest_vector",
        feature_array(encoded, INTAKE_FEATURES.columns).alias("network_vector"),
    )
