"""Exact quantiles without a global sort or collecting all values on one node.

Spark's exact ``percentile`` holds every distinct value in a single task. Here a sketch first
brackets each target rank, and a second pass counts and sorts only the values inside the brackets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from roadsignal.functions.sql import (
    double,
    finite,
    literal_list,
    literal,
    aliased_columns,
    quoted,
)
from roadsignal.operators.ordering import OrderedRows
from roadsignal.operators.reshape import aggregate_each, finite_value_counts
from roadsignal.runtime import coalesce_for_sketching

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 2_000
# Bracket half-width, in multiples of the sketch's rank error. One covers the error itself, and the rest
# cover the two adjacent ranks as long as n >= accuracy. Columns with fewer values are ranked in full.
_MARGIN = 3


class Quantile(NamedTuple):
    """The two values adjacent to a quantile and the interpolation fraction between them."""

    below: float
    above: float
    fraction: float

    @property
    def value(self) -> float:
        return self.below + (self.above - self.below) * self.fraction

    def capped(self, cap: float) -> Quantile:
        """Return the quantile that results from clipping all values to at most ``cap``."""
        return Quantile(min(self.below, cap), min(self.above, cap), self.fraction)


def sketch_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
    more: Callable[[str], Mapping[str, str]] = lambda value: {},
) -> DataFrame:
    """Return the finite value count ``n`` and quantile ``estimates`` per ``column_name``.

    Estimates are accurate to within ``n / accuracy`` ranks. ``more`` maps a value expression to
    additional aggregates, which are computed in the same pass.
    """
    levels = f"array({literal_list(probabilities)})"
    aggregates = {
        name: {
            "n": f"count({value})",
            "estimates": f"percentile_approx({value}, {levels}, {accuracy})",
            **more(value),
        }
        for name, value in zip(columns, map(finite, columns))
    }
    return aggregate_each(coalesce_for_sketching(rows), "column_name", aggregates)


def bracket_levels(
    probabilities: Sequence[float], accuracy: int = SKETCH_ACCURACY
) -> list[float]:
    """Return the lower and upper probability to sketch for each requested quantile."""
    margin = _MARGIN / accuracy
    return [
        min(max(p + offset, 0.0), 1.0)
        for p in sorted(probabilities)
        for offset in (-margin, margin)
    ]


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
) -> dict[str, list[Quantile]]:
    """Compute linearly interpolated quantiles of each column's finite values, omitting columns that have none."""
    levels = bracket_levels(probabilities, accuracy)
    sketches = (
        sketch_quantiles(rows, columns, levels, accuracy).collect() if columns else []
    )
    return refine_quantiles(rows, sketches, probabilities, accuracy)


def refine_quantiles(
    rows: DataFrame,
    sketches: Sequence[Row],
    probabilities: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
) -> dict[str, list[Quantile]]:
    """Run the second pass of ``exact_quantiles``, using sketches computed at ``bracket_levels``."""
    sizes = {name: n for name, n, *_ in sketches if n}
    if not sizes:
        return {}
    brackets = {
        name: _exclusive_bounds(estimates) if n >= accuracy else []
        for name, n, estimates, *_ in sketches
    }
    clamped_df = rows.select(
        *aliased_columns(
            **{name: _snap_to_brackets(name, brackets[name]) for name in sizes}
        )
    )
    max_distinct = accuracy + 3 * _MARGIN / accuracy * len(probabilities) * max(
        sizes.values()
    )
    quantiles = quantiles_from_counts(
        finite_value_counts(clamped_df, sizes), sizes, probabilities, max_distinct
    )

    # A quantile on a bracket boundary means the sketch exceeded its error bound, so fall back to ranking all values.
    if any(
        {q.below, q.above} & {*bracket}
        for name in quantiles
        for q in quantiles[name]
        for bracket in brackets[name]
    ):
        return quantiles_from_counts(
            finite_value_counts(rows, sizes), sizes, probabilities
        )
    return quantiles


def _exclusive_bounds(estimates: Sequence[float]) -> list[tuple[float, float]]:
    """Return the tightest open interval containing each pair of low and high estimates."""
    pairs = zip(estimates[::2], estimates[1::2])
    return [
        (math.nextafter(low, -math.inf), math.nextafter(high, math.inf))
        for low, high in pairs
    ]


def _snap_to_brackets(name: str, brackets: Sequence[tuple[float, float]]) -> str:
    """Build SQL that clamps values outside all brackets to a boundary, preserving the ranks inside each bracket."""
    value = quoted(name)
    if not brackets:
        return value
    cases = [
        f"when {value} <= {double(high)} then greatest({value}, {double(low)})"
        for low, high in brackets
    ]
    return f"case when {finite(name)} is null then null {' '.join(cases)} else {double(brackets[-1][1])} end"


def quantiles_from_counts(
    counts_df: DataFrame,
    sizes: Mapping[str, int],
    probabilities: Sequence[float],
    max_distinct: float = math.inf,
) -> dict[str, list[Quantile]]:
    """Compute quantiles from ``finite_value_counts``, given each column's size and a bound on its cardinality."""
    positions = {
        name: [p * (n - 1) for p in probabilities] for name, n in sizes.items()
    }
    ranks = {
        name: sorted({*map(math.floor, col_positions), *map(math.ceil, col_positions)})
        for name, col_positions in positions.items()
    }
    rank_cases = " ".join(
        f"when {literal(name)} then array({literal_list(ranks[name])})"
        for name in ranks
    )
    covers_target_rank = f"exists(case column_name {rank_cases} end, place -> upto - n <= place and place < upto)"
    cumulative_counts = OrderedRows.of(
        counts_df, ["value"], ["column_name"], max_distinct
    ).running_totals(upto="n")
    # Safe to collect: at most two rows per column and probability.
    matches = cumulative_counts.rows.where(covers_target_rank).collect()

    def get_value_at_rank(name: str, rank: int) -> float:
        return next(
            row.value
            for row in matches
            if row.column_name == name and row.upto - row.n <= rank < row.upto
        )

    return {
        name: [
            Quantile(
                get_value_at_rank(name, math.floor(pos)),
                get_value_at_rank(name, math.ceil(pos)),
                pos % 1,
            )
            for pos in positions[name]
        ]
        for name in positions
    }
