"""Summary statistics, outlier counts, box plots and histograms for numeric columns.

All operators ignore null and non-finite values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadsignal.functions.sql import (
    double,
    finite,
    is_finite,
    literal_list,
    aliased_columns,
    percent,
    quoted,
)
from roadsignal.operators.quantiles import (
    QUARTILES,
    Quantile,
    bracket_levels,
    exact_quantiles,
    quantiles_from_counts,
    refine_quantiles,
    sketch_quantiles,
)
from roadsignal.operators.reshape import aggregate_each, finite_value_counts
from roadsignal.runtime import materialize, materialize_with_metrics

# Tukey fences lie IQR_MULTIPLIER interquartile ranges outside the quartiles. Long tails are capped at
# CAP_FACTOR times the upper fence.
IQR_MULTIPLIER = 1.5
CAP_FACTOR = 1.2

_QUARTILE_NAMES = ("q1", "median", "q3")


def _fences(q1: str, q3: str) -> tuple[str, str]:
    return (
        f"({q1} - {IQR_MULTIPLIER} * ({q3} - {q1}))",
        f"({q3} + {IQR_MULTIPLIER} * ({q3} - {q1}))",
    )


def _quartiles(df: DataFrame, column: str) -> list[Quantile]:
    return exact_quantiles(df, [column], QUARTILES).get(column, [])


def _quartile_literals(quartiles: Sequence[Quantile]) -> list[str]:
    return [double(quartile.value) for quartile in quartiles] or [double(None)] * len(
        QUARTILES
    )


def _tail_cap(quartiles: Sequence[Quantile], cap_factor: float) -> float:
    if not quartiles:
        return math.inf
    q1, _, q3 = (quartile.value for quartile in quartiles)
    return cap_factor * (q3 + IQR_MULTIPLIER * (q3 - q1))


def summarize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max, exact quartiles, skewness and excess kurtosis per column."""

    def build_stat_exprs(value: str) -> dict[str, str]:
        has_variance = f"min({value}) < max({value})"
        return {
            "mean": f"avg({value})",
            "std": f"case when {has_variance} then stddev_samp({value}) when count({value}) > 1 then 0D end",
            "min_value": f"min({value})",
            "max_value": f"max({value})",
            "skewness": f"if({has_variance}, skewness({value}), null)",
            "kurtosis": f"if({has_variance}, kurtosis({value}), null)",
        }

    stats_df = materialize(
        sketch_quantiles(df, columns, bracket_levels(QUARTILES), more=build_stat_exprs)
    )
    quartiles = refine_quantiles(df, stats_df.collect(), QUARTILES)
    literals_by_quartile = zip(
        *[_quartile_literals(quartiles.get(name, [])) for name in columns]
    )
    column_index = (
        f"int(array_position(array({literal_list(columns)}), column_name)) - 1"
    )
    quartile_exprs = [
        f"array({', '.join(values)})[{column_index}] as {q}"
        for q, values in zip(_QUARTILE_NAMES, literals_by_quartile)
    ]
    return stats_df.selectExpr(
        "column_name",
        "n",
        "mean",
        "std",
        "min_value",
        *quartile_exprs,
        "max_value",
        "skewness",
        "kurtosis",
    )


def estimate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and the upper fence for each column in a single pass."""
    quartile_exprs = [
        f"estimates[{i}] as {name}" for i, name in enumerate(_QUARTILE_NAMES)
    ]
    estimates_df = sketch_quantiles(df, columns, QUARTILES).selectExpr(
        "column_name", "n", *quartile_exprs
    )
    return estimates_df.selectExpr("*", f"{_fences('q1', 'q3')[1]} as upper_fence")


def upper_outliers(
    df: DataFrame, column: str, summary_df: DataFrame | None = None
) -> DataFrame:
    """Count values strictly above the upper fence. Pass the output of ``summarize`` to reuse its quartiles."""
    if summary_df is None:
        q1, _, q3 = _quartile_literals(_quartiles(df, column))
    else:
        q1, q3 = map(
            double,
            summary_df.where(summary_df.column_name == column)
            .select("q1", "q3")
            .first(),
        )
    _, upper_fence = _fences(q1, q3)
    n = f"count({finite(column)})"
    n_outliers = f"count_if({finite(column)} > {upper_fence})"
    return df.agg(
        *aliased_columns(
            n=n, q1=q1, q3=q3, iqr=f"{q3} - {q1}", upper_fence=upper_fence
        ),
        *aliased_columns(n_outliers=n_outliers, pct_outliers=percent(n_outliers, n)),
    )


def clip_tail(
    df: DataFrame, column: str, output_col: str, cap_factor: float = CAP_FACTOR
) -> DataFrame:
    """Keep rows with a finite value and add it as ``output_col``, capped at ``cap_factor`` times the upper fence."""
    value = quoted(column)
    cap = _tail_cap(_quartiles(df, column), cap_factor)
    return df.where(is_finite(value)).selectExpr(
        "*", f"least({value}, {double(cap)}) as {quoted(output_col)}"
    )


def box_plots(df: DataFrame, column: str, cap_factor: float = CAP_FACTOR) -> DataFrame:
    """Compute box plot statistics for a column before ('raw') and after ('clipped') capping its upper tail."""

    def build_stat_exprs(value: str, quartiles: Sequence[Quantile]) -> dict[str, str]:
        q1, median, q3 = _quartile_literals(quartiles)
        lower_fence, upper_fence = _fences(q1, q3)
        return {
            "n": "count(1)",
            "min_value": f"min({value})",
            "q1": q1,
            "median": median,
            "q3": q3,
            "max_value": f"max({value})",
            "whisker_low": f"least(min(if({value} >= {lower_fence}, {value}, null)), {q1})",
            "whisker_high": f"greatest(max(if({value} <= {upper_fence}, {value}, null)), {q3})",
            "n_below": f"count_if({value} < {lower_fence})",
            "n_above": f"count_if({value} > {upper_fence})",
        }

    raw_quartiles = _quartiles(df, column)
    value = f"double({quoted(column)})"
    cap = _tail_cap(raw_quartiles, cap_factor)
    variants = {
        "raw": build_stat_exprs(value, raw_quartiles),
        "clipped": build_stat_exprs(
            f"least({value}, {double(cap)})",
            [quartile.capped(cap) for quartile in raw_quartiles],
        ),
    }
    return aggregate_each(df.where(is_finite(value)), "variant", variants)


def histogram(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Compute an equal-width histogram over the column's range, along with its ``mean`` and ``median``.

    Each bin includes its lower edge, and the last bin also includes the maximum. The result is empty
    if the column has no finite values.
    """
    counts = materialize_with_metrics(
        finite_value_counts(df, [column]),
        low="coalesce(min(value), 0)",
        high="coalesce(max(value), 0)",
        size="sum(n)",
        mean="sum(value * n) / sum(n)",
    )
    low, high, n_values, mean = (
        counts.figures[name] for name in ("low", "high", "size", "mean")
    )
    if low == high:
        low, high = low - 0.5, high + 0.5
    median = (
        quantiles_from_counts(counts.rows, {column: n_values}, [0.5], counts.n_rows)[
            column
        ][0].value
        if n_values
        else None
    )

    range_start = double(low)
    range_width = double(high - low)
    binned_df = counts.rows.selectExpr(
        f"least(floor((value - {range_start}) * {n_bins} / {range_width}), {n_bins - 1}) as bin",
        "n",
    )
    all_bins_df = df.sparkSession.range(
        n_bins if n_values else 0, numPartitions=1
    ).selectExpr("id", "0")
    return (
        binned_df.union(all_bins_df)
        .groupBy("bin")
        .agg(*aliased_columns(n="sum(n)"))
        .selectExpr(
            "int(bin + 1) as bin_no",
            f"{range_start} + {range_width} * bin / {n_bins} as bin_low",
            f"{range_start} + {range_width} * (bin + 1) / {n_bins} as bin_high",
            "n",
            f"{double(mean)} as mean",
            f"{double(median)} as median",
        )
    )
