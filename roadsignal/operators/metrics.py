"""Evaluation metrics for binary classifiers, computed for any number of models at once.

The operators take a scored DataFrame with ``model_name``, the label ``is_real``, ``prediction`` (0 or 1)
and the probability ``p_real``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadsignal.functions.sql import (
    group_total,
    round_half_even,
    is_finite,
    literal_list,
    aliased_columns,
    percent,
    quoted,
)
from roadsignal.operators.categories import MIN_SUPPORT
from roadsignal.operators.ordering import OrderedRows, rank_categories, top_k, window
from roadsignal.operators.reshape import count_by, struct_array, stack
from roadsignal.operators.skew import join_back
from roadsignal.runtime import coalesce_for_sketching, materialize_with_metrics
from roadsignal.schema import KEY, LABEL

MODEL = "model_name"

# The cells of a confusion matrix as (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Metrics derived from the confusion counts. A class that appears in neither the labels nor the
# predictions has a null F1 and is excluded from the macro average.
N_SCORED = "(tp + fp + fn + tn)"
ACCURACY = f"try_divide(tp + tn, {N_SCORED})"
_F1_REAL = "try_divide(2 * tp, 2 * tp + fp + fn)"
_F1_OTHER = "try_divide(2 * tn, 2 * tn + fp + fn)"
F1_MACRO = f"coalesce(({_F1_REAL} + {_F1_OTHER}) / 2, {_F1_REAL}, {_F1_OTHER})"
F1_WEIGHTED = f"try_divide(coalesce({_F1_REAL}, 0) * (tp + fn) + coalesce({_F1_OTHER}, 0) * (tn + fp), {N_SCORED})"
HEADLINE_MEASURES = {
    "accuracy": ACCURACY,
    "f1_macro": F1_MACRO,
    "f1_weighted": F1_WEIGHTED,
}

# Fraction of (positive, negative) pairs ranked correctly, with ties counting half. Expects one row per distinct score.
_ROC_AUC = (
    "try_divide(sum(other * (real_above - real / 2)), double(sum(real)) * sum(other))"
)


def valid_scores(log_df: DataFrame) -> DataFrame:
    """Filter a scoring log to the successfully scored entries."""
    return log_df.where(f"{is_finite('p_real')} and prediction in (0, 1)")


def with_outcomes(
    log_df: DataFrame, prepared_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Join each valid logged score to its prepared report's label and ``columns``, dropping unmatched scores.

    Both sides are reduced to one row per folio before the join, so duplicate or frequently scored
    reports cause neither join fan-out nor skew. If the scored folios are small enough to broadcast,
    a semi join filters the reports during the scan, so only matching reports are shuffled.
    """
    scores_df = valid_scores(log_df)
    reports_df = prepared_df.select(KEY, LABEL, *columns)
    folio_counts = materialize_with_metrics(count_by(scores_df, KEY))
    if folio_counts.is_small:
        reports_df = reports_df.join(folio_counts.join_side(), KEY, "left_semi")
    outcomes_df = folio_counts.rows.join(reports_df.dropDuplicates([KEY]), KEY, "left")
    return join_back(scores_df, outcomes_df, [KEY], "n").where(f"{LABEL} is not null")


def flag_errors(scored_df: DataFrame) -> DataFrame:
    is_false_negative = f"{LABEL} = 1 and prediction = 0"
    return scored_df.select(
        "*",
        *aliased_columns(
            is_error=f"{LABEL} != prediction", is_false_negative=is_false_negative
        ),
    )


def confusion_counts(scored_df: DataFrame, by: Sequence[str] = (MODEL,)) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group."""
    count_exprs = {
        cell: f"count_if({LABEL} = {label} and prediction = {prediction})"
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    }
    return scored_df.groupBy(*by).agg(*aliased_columns(**count_exprs))


def confusion_cells(scored_df: DataFrame) -> DataFrame:
    """Return each model's confusion matrix as four (``actual``, ``predicted``, ``n``) rows."""
    cells = (
        {"actual": str(label), "predicted": str(prediction), "n": cell}
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    )
    return confusion_counts(scored_df).selectExpr(
        MODEL, f"inline({struct_array(cells)})"
    )


def class_report(scored_df: DataFrame, decimals: int = 4) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with their 'macro' and 'weighted' averages."""
    class_metrics = {
        "precision_value": ("try_divide(tn, tn + fn)", "try_divide(tp, tp + fp)"),
        "recall_value": ("try_divide(tn, tn + fp)", "try_divide(tp, tp + fn)"),
        "f1": (_F1_OTHER, _F1_REAL),
    }
    # Every entry is a weighted mean of the two classes; an absent class has zero weight.
    has_negative = "int(tn + fp + fn > 0)"
    has_positive = "int(tp + fp + fn > 0)"
    entries = {
        "0": {"w_other": has_negative, "w_real": "0", "support": "tn + fp"},
        "1": {"w_other": "0", "w_real": has_positive, "support": "tp + fn"},
        "macro": {"w_other": has_negative, "w_real": has_positive, "support": N_SCORED},
        "weighted": {"w_other": "tn + fp", "w_real": "tp + fn", "support": N_SCORED},
    }
    mean_exprs = {
        name: round_half_even(
            f"(nvl({negative}, 0) * w_other + nvl({positive}, 0) * w_real) / (w_other + w_real)",
            decimals,
        )
        for name, (negative, positive) in class_metrics.items()
    }
    weighted_df = stack(
        confusion_counts(scored_df), "entry", entries, keep=[MODEL, *CONFUSION_CELLS]
    ).where("w_other + w_real > 0")
    return weighted_df.select(MODEL, "entry", *aliased_columns(**mean_exprs), "support")


def _cumulative_counts_by_score(scored_df: DataFrame) -> OrderedRows:
    """Return one row per model and distinct score, with cumulative label counts at or above that score."""
    score_counts_df = confusion_counts(scored_df, [MODEL, "p_real"]).selectExpr(
        "*", "tp + fn as real", "tn + fp as other"
    )
    return OrderedRows.of(score_counts_df, ["p_real desc"], [MODEL]).running_totals(
        real_above="real", other_above="other"
    )


def compare(scored_df: DataFrame) -> DataFrame:
    """Compute accuracy, macro and weighted F1, and exact ROC AUC for each model."""
    sum_exprs = {cell: f"sum({cell})" for cell in CONFUSION_CELLS}
    totals_df = (
        _cumulative_counts_by_score(scored_df)
        .rows.groupBy(MODEL)
        .agg(*aliased_columns(**sum_exprs, auc=_ROC_AUC))
    )
    return totals_df.select(
        MODEL, *aliased_columns(n=N_SCORED, **HEADLINE_MEASURES), "auc"
    )


def roc_points(scored_df: DataFrame) -> DataFrame:
    """Compute each model's exact ROC curve from (0, 0), dropping intermediate points between equal steps."""
    scores = _cumulative_counts_by_score(scored_df)
    step = "array(real, other)"
    is_first = "real_above + other_above = real + other"
    totals_df = scores.rows.groupBy(MODEL).agg(
        *aliased_columns(n_real="sum(real)", n_other="sum(other)")
    )
    vertices = scores.with_next("next_step", step).where(
        f"{is_first} or not next_step <=> {step}"
    )
    point = {
        "point_no": "point_no",
        "threshold": "p_real",
        "tp": "real_above",
        "fp": "other_above",
    }
    origin = {"point_no": "0", "threshold": "null", "tp": "0", "fp": "0"}
    return (
        vertices.running_totals(point_no="1")
        .rows.selectExpr(
            MODEL,
            f"inline(if({is_first}, {struct_array([origin, point])}, {struct_array([point])}))",
        )
        .join(totals_df, MODEL)
        .selectExpr(
            MODEL,
            *point,
            "try_divide(tp, n_real) as tpr",
            "try_divide(fp, n_other) as fpr",
        )
    )


def estimate_auc(scored_df: DataFrame, n_quantiles: int = 1_000) -> DataFrame:
    """Approximate ROC AUC from one quantile sketch per model and label.

    Evenly spaced quantiles approximate each label's score distribution to within ``0.75 / n_quantiles``,
    so the AUC error is at most twice that, even with ties.
    """
    levels = ", ".join(f"{(i + 0.5) / n_quantiles!r}D" for i in range(n_quantiles))
    sketch_expr = f"percentile_approx(p_real, array({levels}), {4 * n_quantiles})"
    quantiles_df = (
        coalesce_for_sketching(scored_df)
        .groupBy(MODEL, LABEL)
        .agg(*aliased_columns(n="count(1)", quantiles=sketch_expr))
        .selectExpr(
            MODEL,
            f"int({LABEL}) as real",
            f"1 - {LABEL} as other",
            "n",
            "explode(quantiles) as p_real",
        )
    )
    return (
        quantiles_df.repartition(MODEL)
        .groupBy(MODEL, "p_real")
        .agg(
            *aliased_columns(
                n_real="max(real * n)",
                n_other="max(other * n)",
                real="sum(real)",
                other="sum(other)",
            )
        )
        .selectExpr("*", f"sum(real) {window([MODEL], ['p_real desc'])} as real_above")
        .groupBy(MODEL)
        .agg(
            *aliased_columns(
                n_real="max(n_real)", n_other="max(n_other)", approx_auc=_ROC_AUC
            )
        )
    )


def sweep_thresholds(scored_df: DataFrame) -> DataFrame:
    """Compute confusion counts and macro F1 at thresholds of 0%, 1%, ..., 100%.

    A row is predicted positive if its score is strictly above the threshold.
    """
    nearest_pct = "rint(least(greatest(p_real, 0), 1) * 100)"
    # Bucket each score by the lowest threshold it does not exceed, or 101 if it exceeds them all.
    bucketed_df = scored_df.selectExpr(
        MODEL,
        LABEL,
        f"int({nearest_pct}) + int(p_real > {nearest_pct} / 100) as rejected_from",
    )
    count_exprs = {
        cell: f"sum(if({LABEL} = {label} and int(threshold_pct < rejected_from) = {prediction}, n, 0))"
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    }
    return (
        count_by(bucketed_df, *bucketed_df.columns)
        .selectExpr("*", "explode(sequence(0, 100)) as threshold_pct")
        .groupBy(MODEL, "threshold_pct")
        .agg(*aliased_columns(**count_exprs))
        .selectExpr("*", f"{F1_MACRO} as f1_macro")
    )


def min_cost_thresholds(scored_df: DataFrame, miss_costs: Sequence[int]) -> DataFrame:
    """Find the minimum-cost threshold for each model and ``miss_cost``.

    ``miss_cost`` is the cost of a false negative (missed incident) relative to a false positive (unnecessary
    dispatch). Ties go to the lowest threshold, since it has the fewest false negatives.
    """
    costs_df = sweep_thresholds(scored_df).selectExpr(
        "*", f"explode(array({literal_list(miss_costs)})) as miss_cost"
    )
    cost_expr = "(fn * miss_cost + fp)"
    min_cost_df = top_k(
        costs_df, [cost_expr, "threshold_pct"], 1, by=[MODEL, "miss_cost"]
    )
    return min_cost_df.selectExpr(
        MODEL,
        "miss_cost",
        "threshold_pct",
        "fn",
        "fp",
        f"{cost_expr} / {N_SCORED} as mean_cost",
    )


def abstention_bands(scored_df: DataFrame, margins_pct: Sequence[int]) -> DataFrame:
    """Compute the manual review volume and remaining accuracy when a model abstains on scores near 50%.

    Scores above 50% plus the margin are predicted positive, and scores at or below 50% minus the margin
    are predicted negative. The rest are referred for manual review.
    """
    is_upper = "threshold_pct >= 50"
    is_lower = "threshold_pct <= 50"
    count_exprs = {
        cell: f"sum(if({is_upper if prediction else is_lower}, {cell}, 0))"
        for cell, (_, prediction) in CONFUSION_CELLS.items()
    }
    metric_cols = aliased_columns(
        n_referred=f"n - {N_SCORED}",
        referred_share=f"1 - {N_SCORED} / n",
        accuracy=ACCURACY,
    )
    return (
        sweep_thresholds(scored_df)
        .selectExpr("*", "abs(threshold_pct - 50) as margin_pct", f"{N_SCORED} as n")
        .where(f"margin_pct in ({literal_list(margins_pct)})")
        .groupBy(MODEL, "margin_pct", "n")
        .agg(*aliased_columns(**count_exprs))
        .select(MODEL, "margin_pct", *metric_cols, "fn", "fp")
    )


def error_rates(
    scored_df: DataFrame, column: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Rank the values of ``column`` with at least ``min_support`` rows by descending error rate, per model."""
    counts_df = (
        flag_errors(scored_df)
        .groupBy(MODEL, column)
        .agg(*aliased_columns(n="count(1)", n_errors="count_if(is_error)"))
        .where(f"{quoted(column)} is not null and n >= {min_support}")
    )
    ranked_df = rank_categories(
        counts_df, ["n_errors / n desc", quoted(column)], by=[MODEL]
    )
    return ranked_df.select(
        MODEL,
        "position",
        column,
        "n",
        "n_errors",
        *aliased_columns(pct_error=percent("n_errors", "n", 1)),
    )


def top_false_negatives(scored_df: DataFrame, column: str, k: int = 6) -> DataFrame:
    """Return the ``k`` values of ``column`` with the most false negatives for each model."""
    false_negatives_df = (
        count_by(flag_errors(scored_df).where("is_false_negative"), MODEL, column)
        .select(
            MODEL,
            column,
            *aliased_columns(n_missed="n", total_missed=group_total("n", [MODEL])),
        )
        .where(f"{quoted(column)} is not null")
    )
    ranked_df = top_k(
        false_negatives_df, ["n_missed desc", quoted(column)], k, by=[MODEL]
    )
    return ranked_df.select(MODEL, "position", column, "n_missed", "total_missed")
