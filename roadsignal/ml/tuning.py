"""Cross-validated grid search over the random forest's maximum depth and minimum leaf size."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame

from roadsignal.functions.sql import array_mean, array_std, literal, aliased_columns
from roadsignal.ml.flow import forest_classifier, score_once
from roadsignal.operators.metrics import F1_MACRO, N_SCORED, confusion_counts
from roadsignal.operators.ordering import rank_categories
from roadsignal.operators.reshape import union_all
from roadsignal.operators.sampling import Strata
from roadsignal.runtime import run_concurrently, materialize
from roadsignal.schema import INTAKE_FEATURES, SEED, FeatureSpec

# Hyperparameter grid, fold count and sample size. A depth of None means unlimited.
DEPTHS = (None, 20)
LEAF_SIZES = (1, 20)
N_FOLDS = 3
TUNING_ROWS = 80_000
# Fitting a forest holds it in driver memory and leaves cores idle between tree levels. Candidates therefore run
# in parallel, but each runs its folds sequentially so that the largest forests are never fitted at the same time.
MAX_PARALLEL_CANDIDATES = 3

_CANDIDATE_COLUMNS = ["candidate", "max_depth", "min_leaf"]


def search_forest(
    df: DataFrame,
    depths: Sequence[int | None] = DEPTHS,
    leaf_sizes: Sequence[int] = LEAF_SIZES,
    n_folds: int = N_FOLDS,
    features: FeatureSpec = INTAKE_FEATURES,
    seed: int = SEED,
    **settings: Any,
) -> DataFrame:
    """Return the cross-validated macro F1 of each depth and leaf size pair, ranked by ``position`` (1 is best).

    All candidates use the same stratified folds. Preprocessing and class weights are refitted for each fold.
    """
    folds_df = materialize(Strata(df, seed=seed).folds(n_folds))
    *preprocessing, forest = forest_classifier(
        features, seed=seed, **settings
    ).getStages()
    candidates = enumerate(itertools.product(depths, leaf_sizes), start=1)

    def preprocess_fold(fold: int) -> DataFrame:
        return materialize(
            Pipeline(stages=preprocessing)
            .fit(folds_df.where(f"fold != {fold}"))
            .transform(folds_df)
        )

    def evaluate_fold(
        fold: int, candidate_id: int, depth: int | None, leaf_size: int
    ) -> DataFrame:
        param_map = {forest.max_depth: depth, forest.min_leaf: leaf_size}
        model = forest.fit(preprocessed_dfs[fold].where(f"fold != {fold}"), param_map)
        counts = confusion_counts(
            score_once(model, preprocessed_dfs[fold].where(f"fold = {fold}")), ["fold"]
        )
        candidate_cols = aliased_columns(
            candidate=str(candidate_id),
            max_depth=f"int({literal(depth)})",
            min_leaf=str(leaf_size),
        )
        return counts.select("*", *candidate_cols)

    def cross_validate(
        candidate_id: int, depth: int | None, leaf_size: int
    ) -> DataFrame:
        return union_all(
            [evaluate_fold(fold, candidate_id, depth, leaf_size) for fold in folds]
        )

    spark, folds = df.sparkSession, range(n_folds)
    preprocessed_dfs = run_concurrently(
        spark, [partial(preprocess_fold, fold) for fold in folds]
    )
    trials = [
        partial(cross_validate, candidate_id, *candidate)
        for candidate_id, candidate in candidates
    ]
    counts = run_concurrently(spark, trials, MAX_PARALLEL_CANDIDATES)
    results = (
        union_all(counts)
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(
            *aliased_columns(
                n_rows=f"sum({N_SCORED})",
                fold_f1=f"sort_array(collect_list(struct(fold, {F1_MACRO} as f1))).f1",
            )
        )
        .select(
            "*",
            *aliased_columns(
                mean_f1=array_mean("fold_f1"), std_f1=array_std("fold_f1")
            ),
        )
    )
    return rank_categories(results, ["mean_f1 desc", "candidate"])


def best_settings(search_results: DataFrame) -> dict[str, int | None]:
    """Return the best hyperparameters as keyword arguments for ``forest_classifier``."""
    return (
        search_results.where("position = 1")
        .select("max_depth", "min_leaf")
        .first()
        .asDict()
    )
