"""Counts, shares and confirmation rates per category.

Each operator aggregates first, so a dominant category costs one row per task in the shuffle, and
windows only ever see one row per category.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from roadsignal.functions.sql import (
    group_total,
    literal_list,
    literal,
    aliased_columns,
    percent,
    quoted,
)
from roadsignal.operators.ordering import rank_categories, top_k
from roadsignal.operators.reshape import (
    aggregate_each,
    count_by,
    unpivot,
    struct_array,
    row_weight,
)
from roadsignal.schema import LABEL

# Rates of groups with fewer rows than this are too noisy to act on.
MIN_SUPPORT = 100


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Count and percentage of each value, most frequent first. Null is a value of its own."""
    ranked = rank_categories(
        count_by(rows, column), ["n desc", f"{quoted(column)} nulls last"]
    )
    return ranked.select(
        "position", column, "n", *aliased_columns(pct=percent("n", group_total("n"), 2))
    )


def top_values(rows: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Each column's ``k`` most frequent values, null included, and its number of distinct values."""
    counts = count_by(unpivot(rows, columns, "string"), "column_name", "value")
    # Mentioning n keeps this branch's first shuffle equal to the other's, so both share one scan.
    distinct = counts.groupBy("column_name").agg(
        *aliased_columns(n_distinct="count_if(value is not null and n > 0)")
    )
    return (
        top_k(counts, ["n desc", "value nulls last"], k, by=["column_name"])
        .join(distinct, "column_name")
        .selectExpr("column_name", "position", "value as category", "n", "n_distinct")
    )


def modes(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Per group, each text column's most frequent non-null value, the smallest on ties.

    ``weight`` is the count behind each row, for rows that are already aggregated.
    """
    values = unpivot(
        rows.selectExpr("*", f"{weight} as _weight"),
        columns,
        "string",
        keep=[*by, "_weight"],
    )
    counts = (
        values.where("value is not null")
        .groupBy(*by, "column_name", "value")
        .agg(*aliased_columns(n="sum(_weight)"))
    )
    winners = {
        name: f"min(if(column_name = {literal(name)}, struct(-n, value), null)).value"
        for name in columns
    }
    return counts.groupBy(*by).agg(*aliased_columns(**winners))


def ordered_counts(rows: DataFrame, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows per listed value of each column, in listed order; null for a value that never occurs."""
    entries = struct_array(
        {
            "dimension": literal(column),
            "position": literal(position),
            "category": literal(value),
            "n": f"sum(if({quoted(column)} = {literal(value)}, {row_weight(rows)}, null))",
        }
        for column, domain in domains.items()
        for position, value in enumerate(domain, start=1)
    )
    return rows.selectExpr(f"{entries} as entries").selectExpr("inline(entries)")


def class_counts(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Size and share of each class, and the ratio of class 1 to class 0."""
    n_real, n_other = (
        group_total(f"if({quoted(label)} = {value}, n, 0)") for value in (1, 0)
    )
    return count_by(rows, label).selectExpr(
        "*",
        f"n / {group_total('n')} as share",
        f"try_divide({n_real}, {n_other}) as real_to_other",
    )


def target_balances(rows: DataFrame, targets: Mapping[str, str]) -> DataFrame:
    """The class balance under each SQL definition of the target, which is null for rows it leaves out."""
    balances = {
        name: {
            "n_real": f"count_if({flag} = 1)",
            "n_other": f"count_if({flag} = 0)",
            "real_share": f"avg({flag})",
        }
        for name, flag in targets.items()
    }
    return aggregate_each(rows, "definition", balances)


def rate_by(
    rows: DataFrame, column: str, label: str = LABEL, volume_decimals: int = 2
) -> DataFrame:
    """Volume and confirmation rate of each non-null value, beside the overall rate.

    Rows without a value get no row of their own but count in the overall figures.
    """
    weight = row_weight(rows)
    counts = rows.groupBy(column).agg(
        *aliased_columns(n=f"sum({weight})", n_real=f"sum({quoted(label)} * {weight})")
    )
    rates = aliased_columns(
        pct_volume=percent("n", group_total("n"), volume_decimals),
        pct_real=percent("n_real", "n", 1),
        global_pct_real=percent(group_total("n_real"), group_total("n"), 1),
    )
    return counts.select(column, "n", *rates).where(f"{quoted(column)} is not null")


def share_profile(
    rows: DataFrame,
    group: str,
    column: str,
    shares: Mapping[str, str],
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """For each well-supported group, how its rows divide over some values of ``column``.

    ``shares`` maps each of those values to the name of its percentage column.
    """
    counted = rows.where(
        f"{quoted(group)} is not null and {quoted(column)} in ({literal_list(shares)})"
    )
    weight = row_weight(rows)
    parts = {
        name: percent(
            f"sum(if({quoted(column)} = {literal(value)}, {weight}, 0))",
            f"sum({weight})",
        )
        for value, name in shares.items()
    }
    return (
        counted.groupBy(group)
        .agg(*aliased_columns(n=f"sum({weight})", **parts))
        .where(f"n >= {min_support}")
    )
