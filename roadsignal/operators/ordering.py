"""Ranks and running totals over a global sort order.

Spark processes each window partition in a single task. Tables that grow with the input are therefore
range-partitioned: window functions run within each range, and one summary row per range carries
values across range boundaries. Sort orders are given as SQL expressions such as ``"n desc"``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from roadsignal.functions.sql import column_map, aliased_columns, quoted
from roadsignal.runtime import materialize

ONE_TASK_ROWS = 200_000

_RANGE = "_range"


def window(by: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    partition_clause = f"partition by {', '.join(map(quoted, by))}" if by else ""
    return f"over ({partition_clause} order by {', '.join(order)} {frame})"


def sort_keys(order: Sequence[str]) -> list[Column]:
    return [
        (
            desc(F.expr(term.removesuffix(" desc")))
            if term.endswith(" desc")
            else F.expr(term)
        )
        for term in order
    ]


def rank_categories(
    summary_df: DataFrame,
    order: Sequence[str],
    name: str = "position",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers to a per-category summary. Use ``number_rows`` for unaggregated data."""
    return summary_df.selectExpr(
        "*", f"row_number() {window(by, order)} as {quoted(name)}"
    )


def top_k(
    df: DataFrame,
    order: Sequence[str],
    k: int,
    name: str = "position",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1. Each task shuffles only its local top ``k``."""
    return rank_categories(df, order, name, by).where(f"{quoted(name)} <= {k}")


@dataclass(frozen=True)
class OrderedRows:
    """Rows with a total ``order`` within each ``by`` group, partitioned into ranges of similar size."""

    ranged: DataFrame
    order: Sequence[str]
    by: Sequence[str]
    n_ranges: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        max_rows: float = math.inf,
    ) -> OrderedRows:
        """Range-partition ``df``. The sort order must have no ties, and the grouping columns must be non-null.

        ``max_rows`` is a known upper bound on group size. Partitioning is skipped if each group fits in one task.
        """
        if max_rows <= ONE_TASK_ROWS:
            return cls(df.selectExpr("*", f"0 as {_RANGE}"), order, by, 1)
        # Range boundaries are sampled, so materialize the partitioning before anything depends on it.
        partitioned_df = df.repartitionByRange(*by, *sort_keys(order))
        ranged_df = materialize(
            partitioned_df.selectExpr("*", f"spark_partition_id() as {_RANGE}")
        )
        return cls(ranged_df, order, by, ranged_df.rdd.getNumPartitions())

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(_RANGE)

    def where(self, condition: str) -> OrderedRows:
        return replace(self, ranged=self.ranged.where(condition))

    def running_totals(self, **exprs: str) -> OrderedRows:
        """Add a cumulative sum column for each named expression, including the current row."""
        cumulative_window = window(self._keys, self.order, "rows unbounded preceding")
        local_totals = {
            name: f"sum({expr}) {cumulative_window}" for name, expr in exprs.items()
        }
        if self.n_ranges <= 1:
            return self._extended(local_totals)
        preceding_window = window(
            self.by, [_RANGE], "rows between unbounded preceding and 1 preceding"
        )
        range_totals_df = self.ranged.groupBy(*self._keys).agg(
            *aliased_columns(**{name: f"sum({expr})" for name, expr in exprs.items()})
        )
        offset_fields = ", ".join(
            f"coalesce(sum({name}) {preceding_window}, 0) as {name}" for name in exprs
        )
        carry_df = range_totals_df.selectExpr(
            *self._keys, f"struct({offset_fields}) as _carry"
        )
        return self._extended(
            {
                name: f"{local_total} + _carry.{name}"
                for name, local_total in local_totals.items()
            },
            carry_df,
        )

    def with_next(self, name: str, value: str) -> OrderedRows:
        """Add the next row's ``value`` as column ``name``, which is null for the last row of each group."""
        lead_expr = f"lead(struct({value} as value))"
        range_window = window(self._keys, self.order)
        if self.n_ranges <= 1:
            return self._extended({name: f"({lead_expr} {range_window}).value"})
        first_rows_df = top_k(self.ranged, self.order, 1, "_place", self._keys)
        carry_df = first_rows_df.selectExpr(
            *self._keys, f"{lead_expr} {window(self.by, [_RANGE])} as _carry"
        )
        return self._extended(
            {name: f"coalesce({lead_expr} {range_window}, _carry).value"}, carry_df
        )

    @property
    def _keys(self) -> list[str]:
        return [*self.by, _RANGE]

    def _extended(
        self, columns: dict[str, str], carry_df: DataFrame | None = None
    ) -> OrderedRows:
        ranged_df = (
            self.ranged if carry_df is None else self.ranged.join(carry_df, self._keys)
        )
        return replace(
            self, ranged=ranged_df.withColumns(column_map(**columns)).drop("_carry")
        )


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    by: Sequence[str] = (),
    max_rows: float = math.inf,
) -> DataFrame:
    """Add 1-based row numbers within each group. Scales to groups of any size."""
    return OrderedRows.of(df, order, by, max_rows).running_totals(**{name: "1"}).rows
