"""Measures of association between columns: contingency tables, chi-square tests and rank correlation."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadsignal.functions.sql import (
    double,
    finite,
    group_total,
    literal,
    aliased_columns,
    percent,
    quoted,
    total,
)
from roadsignal.operators.categories import MIN_SUPPORT
from roadsignal.operators.ordering import OrderedRows, rank_categories, top_k
from roadsignal.operators.reshape import (
    count_by,
    in_domain_order,
    unpivot,
    struct_array,
)
from roadsignal.operators.skew import join_back
from roadsignal.runtime import MaterializedTable, materialize, materialize_with_metrics
from roadsignal.schema import LABEL

MIN_P_VALUE = 1e-300


def pair_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Count rows per observed combination of two columns, excluding rows where either is null."""
    return count_by(
        df.where(f"{quoted(a)} is not null and {quoted(b)} is not null"), a, b
    )


def contingency_table(df: DataFrame, a: str, b: str) -> DataFrame:
    """Return observed and expected counts for every combination of the two columns' values."""
    cells = materialize_with_metrics(pair_counts(df, a, b), n=total("n"))
    a_totals = cells.rows.groupBy(a).agg(*aliased_columns(a_total="double(sum(n))"))
    b_totals = materialize_with_metrics(
        rank_categories(
            cells.rows.groupBy(b).agg(*aliased_columns(b_total="sum(n)")),
            [quoted(b)],
            "b_no",
        )
    )
    return (
        a_totals.selectExpr("*", f"explode(sequence(1, {b_totals.n_rows})) as b_no")
        .join(b_totals.join_side(), "b_no")
        .join(cells.join_side(), [a, b], "left")
        .select(
            a,
            b,
            *aliased_columns(
                n="coalesce(n, 0)", expected=f"a_total * b_total / {cells.figures['n']}"
            ),
        )
    )


def top_value_shares(
    df: DataFrame, group_col: str, column: str, k: int, leave_out: Sequence[str] = ()
) -> DataFrame:
    """Return per-group percentages for the top ``k`` values, ranked by percentage summed across groups.

    Values in ``leave_out`` count towards the denominators but are excluded from the output.
    ``group_position`` ranks groups by size, and ``value_position`` ranks values by summed percentage.
    """
    pct_expr = percent("n", group_total("n", [group_col]))
    shares_df = materialize(
        pair_counts(df, group_col, column).selectExpr("*", f"{pct_expr} as pct")
    )
    # Decimal sums do not depend on the order of addition, so the ranking is deterministic.
    weights_df = shares_df.groupBy(column).agg(
        *aliased_columns(weight="double(sum(cast(pct as decimal(24, 20))))")
    )
    top_values_df = top_k(
        weights_df.where(~col(column).isin(*leave_out)),
        ["weight desc", quoted(column)],
        k,
        "value_position",
    )
    group_sizes_df = shares_df.groupBy(group_col).agg(*aliased_columns(n="sum(n)"))
    return (
        rank_categories(group_sizes_df, ["n desc", quoted(group_col)], "group_position")
        .selectExpr("*", f"explode(sequence(1, {k})) as value_position")
        .join(top_values_df, "value_position")
        .join(shares_df.drop("n"), [group_col, column], "left")
        .select(
            "group_position",
            group_col,
            "value_position",
            column,
            *aliased_columns(pct="coalesce(pct, 0)"),
        )
    )


def chi_square_tail(statistic: float, dof: int) -> float:
    """Compute the chi-square survival function using the finite series for integer degrees of freedom."""
    if dof == 0 or statistic <= 0:
        return 1.0
    half_stat, offset = statistic / 2, dof % 2 / 2
    terms = (
        math.exp(
            (offset + j) * math.log(half_stat) - half_stat - math.lgamma(offset + j + 1)
        )
        for j in range(dof // 2)
    )
    p_value = math.fsum(terms) + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0)
    return min(p_value, 1.0) if p_value >= MIN_P_VALUE else 0.0


def chi_square(
    cells_df: DataFrame, a: str, b: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V from each sparse contingency table (``a``, ``b``, ``n``).

    Empty cells are never generated: each contributes its expected count, which is derived from the
    marginal totals. Yates' continuity correction is applied to 2x2 tables.
    """
    marginal_cols = aliased_columns(
        a_total=group_total("n", [*by, a]), b_total=group_total("n", [*by, b])
    )
    marginals_df = cells_df.select(
        "*", *aliased_columns(grand=group_total("n", by))
    ).select("*", *marginal_cols)
    expected = "(double(a_total) * b_total / grand)"
    empty_cells_term = "double(a_total) * (grand - sum(b_total)) / grand"
    per_value_aggs = aliased_columns(
        part=f"sum(pow(n - {expected}, 2) / {expected}) + {empty_cells_term}",
        gap=f"max(abs(n - {expected}))",
        new_b_values="count_if(place = 1)",
    )
    stats_df = (
        rank_categories(marginals_df, [quoted(a)], "place", by=[*by, b])
        .groupBy(*by, a, "a_total", "grand")
        .agg(*per_value_aggs)
        .groupBy(*by)
        .agg(
            *aliased_columns(
                n=total("a_total"),
                r="count(1)",
                c=total("new_b_values"),
                plain="sum(part)",
                gap="max(gap)",
            )
        )
    )
    # In a 2x2 table, |observed - expected| is the same for all four cells.
    corrected_chi2 = "if(gap > 0.5, plain * pow((gap - 0.5) / gap, 2), 0)"
    return (
        stats_df.selectExpr("*", "greatest(r - 1, 0) * greatest(c - 1, 0) as dof")
        .selectExpr(
            "*",
            f"case dof when 0 then 0 when 1 then {corrected_chi2} else plain end as chi2",
        )
        .select(
            *by,
            "n",
            "chi2",
            "dof",
            *aliased_columns(
                cramers_v="if(dof > 0, sqrt(chi2 / n / (least(r, c) - 1)), null)"
            ),
        )
    )


def independence_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """Run a chi-square test of independence on two categorical columns, with Cramér's V as the effect size."""
    result = materialize_with_metrics(
        chi_square(pair_counts(df, a, b), a, b), statistic="max(chi2)", dof="max(dof)"
    )
    p_value = chi_square_tail(**result.figures)
    return result.rows.selectExpr(
        "n", "chi2", "dof", f"{double(p_value)} as p_value", "cramers_v"
    )


def screen_against_label(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str = LABEL,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Measure each categorical column's association with the label.

    Also reports the minimum and maximum positive rate among values with at least ``min_support`` rows.
    """
    unpivoted_df = unpivot(df, columns, "string", keep=[label_col]).where(
        "value is not null"
    )
    cells_df = materialize(count_by(unpivoted_df, "column_name", "value", label_col))
    rates_df = (
        cells_df.groupBy("column_name", "value")
        .agg(
            *aliased_columns(
                share=f"if(sum(n) >= {min_support}, sum(n * {quoted(label_col)}) / sum(n), null)"
            )
        )
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                n_values="count(1)",
                min_real_share="min(share)",
                max_real_share="max(share)",
            )
        )
    )
    stats_df = chi_square(cells_df, "value", label_col, by=["column_name"]).join(
        rates_df, "column_name"
    )
    return (
        in_domain_order(stats_df, "column_name", columns)
        .select(
            "column_name",
            "n",
            "n_values",
            "chi2",
            "cramers_v",
            "min_real_share",
            "max_real_share",
        )
        .fillna(0, ["n", "n_values", "chi2"])
    )


def _tie_counts(df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct ``value`` in each column.

    The result has one count column per input column, covering only the rows where that column is non-null.
    """
    not_null_flags = {f"has_{c}": f"{c} is not null" for c in df.columns}
    unpivoted_df = unpivot(
        df.select("*", *aliased_columns(**not_null_flags)),
        df.columns,
        "double",
        keep=not_null_flags,
    )
    count_aggs = aliased_columns(**{c: f"count_if(has_{c})" for c in df.columns})
    return (
        unpivoted_df.where("value is not null")
        .groupBy("column_name", "value")
        .agg(*count_aggs)
    )


def rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman's correlation for every ordered pair of columns, using pairwise-complete rows.

    A value's rank depends on which rows are non-null in the paired column. The first scan therefore counts
    each distinct value once per paired column, which gives the ranks and their variances. The second scan
    joins the ranks back and sums all products in one aggregation. Joins that may need a shuffle run first,
    while the rows are still narrow.
    """
    aliases = {f"c{i}": literal(name) for i, name in enumerate(columns)}
    values_df = df.selectExpr(
        *[f"{finite(name)} as {c}" for c, name in zip(aliases, columns)]
    )
    ties_df = materialize(_tie_counts(values_df))
    sum_exprs = {c: f"sum({c})" for c in aliases} | {
        f"cubes_{c}": f"sum(double({c}) * {c} * {c})" for c in aliases
    }
    column_stats = (
        ties_df.groupBy("column_name")
        .agg(*aliased_columns(n_distinct="count(1)", **sum_exprs))
        .collect()
    )
    totals = defaultdict(
        Counter, {row.column_name: row.asDict() for row in column_stats}
    )

    by_cardinality_desc = sorted(aliases, key=lambda c: -totals[c]["n_distinct"])
    ordered = OrderedRows.of(
        ties_df,
        ["value"],
        ["column_name"],
        max_rows=totals[by_cardinality_desc[0]]["n_distinct"],
    )
    ranks = materialize_with_metrics(
        ordered.running_totals(**{f"upto_{c}": c for c in aliases}).rows
    )

    def get_rank_scope(a: str, b: str) -> str:
        """Return the column whose non-null rows ``a`` is ranked over.

        If ``b`` is non-null wherever ``a`` is, the ranking over all values of ``a`` is reused.
        """
        return a if totals[a][b] == totals[a][a] else b

    for a in by_cardinality_desc:
        scopes = dict.fromkeys(get_rank_scope(a, b) for b in aliases if b != a)
        centred_ranks = [
            f"upto_{b} - ({b} + {totals[a][b]}L) / 2 as {a}_{b}" for b in scopes
        ]
        lookup_df = ranks.rows.where(f"column_name = '{a}'").selectExpr(
            f"value as {a}", f"{a} as weight", *centred_ranks
        )
        n_distinct = totals[a]["n_distinct"]
        values_df = join_back(
            values_df,
            MaterializedTable(
                lookup_df, n_distinct, 8 * (len(lookup_df.columns) + 1) * n_distinct, {}
            ),
            [a],
        ).drop(a)

    def compute_sum_of_squares(a: str, b: str) -> float:
        n = float(totals[a][b])
        return max(n * n * n - totals[a][f"cubes_{b}"], 0) / 12

    def build_rho_expr(a: str, b: str) -> str:
        sum_of_products = (
            double(compute_sum_of_squares(a, a))
            if a == b
            else f"sum({a}_{get_rank_scope(a, b)} * {b}_{get_rank_scope(b, a)})"
        )
        return f"try_divide({sum_of_products}, {double(math.sqrt(compute_sum_of_squares(a, b) * compute_sum_of_squares(b, a)))})"

    entries = struct_array(
        {
            "column_a": aliases[a],
            "column_b": aliases[b],
            "n": f"{totals[a][b]}L",
            "rho": build_rho_expr(*sorted([a, b])),
        }
        for a, b in itertools.product(aliases, aliases)
    )
    return values_df.agg(*aliased_columns(entries=entries)).selectExpr(
        "inline(entries)"
    )
