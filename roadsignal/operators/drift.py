"""Feature distribution drift between two DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadsignal.functions.sql import (
    finite,
    literal_list,
    aliased_columns,
    quoted,
    total,
)
from roadsignal.operators.ordering import OrderedRows
from roadsignal.operators.reshape import in_domain_order, stack
from roadsignal.runtime import materialize_with_metrics
from roadsignal.schema import FeatureSpec

_SIDES = ("old", "new")


def feature_drift(
    old_df: DataFrame, new_df: DataFrame, features: FeatureSpec
) -> DataFrame:
    """Compute ``drift`` and ``n_unseen`` per ``feature``, along with each input's non-null count and null rate.

    Drift is the Kolmogorov-Smirnov distance for numeric features and the total variation distance for
    categorical features. A value in ``new_df`` is unseen if its category is absent from ``old_df`` or it lies
    outside the old numeric range. Each input is scanned once; all later steps use the counts per distinct value.
    """
    feature_exprs = {
        name: {"number": finite(name), "category": "string(null)"}
        for name in features.numeric
    }
    feature_exprs |= {
        name: {"number": "double(null)", "category": f"string({quoted(name)})"}
        for name in features.categorical
    }
    unpivoted_dfs = [
        stack(df, "feature", feature_exprs).selectExpr("*", f"'{s}' as side")
        for s, df in zip(_SIDES, (old_df, new_df))
    ]
    count_aggs = aliased_columns(
        **{side: f"count_if(side = '{side}')" for side in _SIDES}
    )
    counts = materialize_with_metrics(
        DataFrame.union(*unpivoted_dfs)
        .groupBy("feature", "number", "category")
        .agg(*count_aggs)
    )

    is_not_null = "(number is not null or category is not null)"
    totals = materialize_with_metrics(
        counts.rows.groupBy("feature").agg(
            *aliased_columns(
                **{
                    f"n_{side}": total(f"if({is_not_null}, {side}, 0)")
                    for side in _SIDES
                }
            ),
            *aliased_columns(
                **{
                    f"null_share_{s}": f"try_divide(sum(if({is_not_null}, 0, {s})), sum({s}))"
                    for s in _SIDES
                }
            ),
        )
    )
    ordered = OrderedRows.of(
        counts.rows.where(is_not_null),
        ["number", "category"],
        ["feature"],
        counts.n_rows,
    )
    cumulative_df = ordered.running_totals(old_upto="old", new_upto="new").rows.join(
        totals.join_side(), "feature"
    )

    is_numeric = f"array_contains(array({literal_list(features.numeric)}), feature)"
    ks_distance = "max(abs(try_divide(old_upto, n_old) - try_divide(new_upto, n_new)))"
    tv_distance = "sum(abs(try_divide(old, n_old) - try_divide(new, n_new))) / 2"
    is_unseen = "old = 0 and (number is null or old_upto in (0, n_old))"
    drift_df = cumulative_df.groupBy("feature").agg(
        *aliased_columns(
            drift=f"if({is_numeric}, {ks_distance}, {tv_distance})",
            n_unseen=f"sum(if({is_unseen}, new, 0))",
        )
    )
    report_df = in_domain_order(
        totals.rows.join(drift_df, "feature", "left"), "feature", features.columns
    )
    return report_df.drop("position").fillna(0, ["n_old", "n_new", "n_unseen"])
