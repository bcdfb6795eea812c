"""Helpers for building Spark SQL expression strings.

A SQL string reaches the JVM in one Py4J call, whereas ``Column`` arithmetic makes many calls per operator,
so wide reports would take longer to build than to run. Parameters called ``name`` take a column name; all
others take an expression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert expressions to columns aliased with the given names, for ``select`` and ``agg``."""
    return [
        expr(f"{expression} as {quoted(name)}")
        for name, expression in expressions.items()
    ]


def column_map(**expressions: str) -> dict[str, Column]:
    """Convert expressions to a name-to-column mapping, for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Return an exact double literal, or a typed null for ``None``."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def literal(value: str | int | float | None) -> str:
    if isinstance(value, str):
        # The dollar sign is escaped because Spark would substitute ${...} even inside a string.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return (
        "null"
        if value is None
        else double(value) if isinstance(value, float) else str(value)
    )


def literal_list(values: Iterable[str | int | float]) -> str:
    """Format values as comma-separated literals, for ``in (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def is_finite(value: str) -> str:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return f"abs({value}) < double('inf')"


def finite(name: str) -> str:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = f"double({quoted(name)})"
    return f"if({is_finite(value)}, {value}, null)"


def round_half_even(value: str, decimals: int) -> str:
    """Scale by a power of ten, round to the nearest integer (ties to even) and scale back."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals})"


def percent(numerator: str, denominator: str, decimals: int | None = None) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    value = f"(try_divide({numerator}, {denominator}) * 100)"
    return value if decimals is None else round_half_even(value, decimals)


def total(counts: str) -> str:
    """Sum the counts, returning 0 instead of null for empty input."""
    return f"coalesce(sum({counts}), 0)"


def group_total(value: str, partition_by: Iterable[str] = ()) -> str:
    """Return a window sum over each group of aggregated rows. Do not use on unaggregated rows."""
    keys = ", ".join(map(quoted, partition_by))
    return f"sum({value}) over ({'partition by ' if keys else ''}{keys})"


def array_mean(values: str) -> str:
    """Return the mean of an array. Elements are summed in order, so equal arrays always have equal means."""
    return (
        f"(aggregate({values}, 0D, (so_far, item) -> so_far + item) / size({values}))"
    )


def array_std(values: str) -> str:
    """Return the population standard deviation of an array."""
    squared_deviations = (
        f"transform({values}, entry -> pow(entry - {array_mean(values)}, 2))"
    )
    return f"sqrt({array_mean(squared_deviations)})"
