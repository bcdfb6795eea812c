"""Reshaping helpers for computing many aggregates in a single pass over a table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from roadsignal.functions.sql import (
    is_finite,
    literal_list,
    literal,
    aliased_columns,
    quoted,
    total,
)

# Maps each output row's key to its SQL expressions, by column name.
Variants = Mapping[str | int, Mapping[str, str]]

# Column of a pre-aggregated table that holds the number of source rows each row represents.
ROW_COUNT = "_row_count"


def row_weight(df: DataFrame) -> str:
    """Return the row weight expression, so operators give the same result on raw and pre-aggregated input."""
    return ROW_COUNT if ROW_COUNT in df.columns else "1"


def struct_array(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL array of structs from mappings of field name to expression."""
    structs = [
        ", ".join(f"{literal(field)}, {expr}" for field, expr in row.items())
        for row in rows
    ]
    return f"array({', '.join(f'named_struct({fields})' for fields in structs)})"


def _keyed_struct_array(key_column: str, variants: Variants) -> str:
    return struct_array(
        {key_column: literal(key), **fields} for key, fields in variants.items()
    )


def stack(
    df: DataFrame, key_column: str, variants: Variants, keep: Iterable[str] = ()
) -> DataFrame:
    """Explode each row into one row per variant, with the variant's key in ``key_column``."""
    return df.selectExpr(
        *map(quoted, keep), f"inline({_keyed_struct_array(key_column, variants)})"
    )


def aggregate_each(df: DataFrame, key_column: str, variants: Variants) -> DataFrame:
    """Compute every variant's aggregates in one pass, and return one row per variant."""
    return df.selectExpr(
        f"{_keyed_struct_array(key_column, variants)} as variants"
    ).selectExpr("inline(variants)")


def unpivot(
    df: DataFrame, columns: Iterable[str], dtype: str, keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into (``column_name``, ``value``) rows, casting values to ``dtype``."""
    return stack(
        df,
        "column_name",
        {name: {"value": f"cast({quoted(name)} as {dtype})"} for name in columns},
        keep,
    )


def finite_value_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the row count ``n`` for each finite ``value`` of each numeric column."""
    unpivoted_df = unpivot(df, columns, "double", keep={ROW_COUNT} & set(df.columns))
    return count_by(unpivoted_df.where(is_finite("value")), "column_name", "value")


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    """Group by ``columns`` and return the row count ``n``, weighted by ``ROW_COUNT`` if present."""
    return df.groupBy(*columns).agg(
        *aliased_columns(n=total(ROW_COUNT) if ROW_COUNT in df.columns else "count(1)")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def in_domain_order(
    summary_df: DataFrame, column: str, domain: Sequence[str]
) -> DataFrame:
    """Return one row per ``domain`` value, with its 1-based ``position``.

    Values missing from ``summary_df`` get nulls, and values outside the domain are dropped.
    """
    positions = {
        value: {"position": str(position)}
        for position, value in enumerate(domain, start=1)
    }
    domain_df = stack(
        summary_df.sparkSession.range(1, numPartitions=1), column, positions
    )
    return domain_df.join(
        summary_df.where(f"{quoted(column)} in ({literal_list(domain)})"),
        column,
        "left",
    )
