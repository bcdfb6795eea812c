"""Named cleaning steps, the standard preparation pipeline, and row-count auditing for any sequence of steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadsignal.functions.reports import is_duplicate, real_flag
from roadsignal.functions.sql import column_map, finite, literal, quoted
from roadsignal.operators.reshape import aggregate_each, count_by, stack, union_all
from roadsignal.operators.sieve import BloomFilter, digest_expr
from roadsignal.runtime import materialize_with_metrics, compute_num_partitions
from roadsignal.schema import CONFIRMED, FIRST_YEAR, KEY, LABEL

# A step is a (name, DataFrame transformation) pair.
Step = tuple[str, Callable[[DataFrame], DataFrame]]

# The names of the standard steps in the audit log.
DROP_DUPLICATES = "quitar_duplicados"
DROP_YEARS = "quitar_anio_ruido"
BUILD_TARGET = "construir_target"

# Target number of rows per task during deduplication.
COMPARED_PER_TASK = 500_000

_SURVIVED = "_steps_survived"


@dataclass(frozen=True)
class FilterStep:
    """A transformation that filters rows by a SQL condition. Auditing it requires no extra pass."""

    condition: str

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.where(self.condition)


@dataclass(frozen=True)
class DeriveStep:
    """A transformation that derives columns from row-level SQL expressions. Auditing it requires no extra pass."""

    columns: Mapping[str, str]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(column_map(**self.columns))


def drop_repeats(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate rows on ``columns`` (all columns by default). Can be used as a cleaning step.

    A first pass hashes only the folio (or ``columns``, if they exclude it) to find candidate duplicates.
    Only the candidate rows are shuffled and compared.
    """
    columns = list(columns or rows.columns)
    if rows.isStreaming:
        return rows.dropDuplicates(columns)
    digest = digest_expr([KEY] if KEY in columns else map(quoted, columns))
    counts_df = count_by(rows.selectExpr(f"{digest} as digest"), "digest")
    duplicate_digests = materialize_with_metrics(
        counts_df.where("n > 1"), most="coalesce(max(n), 0)"
    )
    candidates_df, unique_df = BloomFilter.of(duplicate_digests.rows, "digest").split(
        rows, digest
    )
    candidates_df = candidates_df.selectExpr("*", f"{digest} as _digest")
    # Skip repartitioning if a hot key would overload a task, so map-side aggregation reduces it first.
    if duplicate_digests.figures["most"] <= COMPARED_PER_TASK:
        candidates_df = candidates_df.repartition(
            compute_num_partitions(rows, COMPARED_PER_TASK), "_digest"
        )
    return unique_df.union(
        candidates_df.dropDuplicates(["_digest", *columns]).drop("_digest")
    )


def drop_duplicate_closures() -> Step:
    """Return a step that drops reports closed as duplicates, which do not show whether the incident was real."""
    return DROP_DUPLICATES, FilterStep(f"not {is_duplicate('codigo_cierre')}")


def drop_boundary_years(first_year: int = FIRST_YEAR) -> Step:
    """Return a step that drops reports dated before the first fully covered year."""
    return DROP_YEARS, FilterStep(f"anio >= {first_year}")


def build_target(positive_codes: Sequence[str] = (CONFIRMED,)) -> Step:
    return BUILD_TARGET, DeriveStep({LABEL: real_flag("codigo_cierre", positive_codes)})


def standard_steps() -> list[Step]:
    return [drop_duplicate_closures(), drop_boundary_years(), build_target()]


def preparation_filter() -> str:
    """Return a SQL predicate matching the raw reports that the standard steps keep. It never evaluates to null."""
    conditions = [
        f"({transform.condition})"
        for _, transform in standard_steps()
        if isinstance(transform, FilterStep)
    ]
    return f"coalesce({' and '.join(conditions)}, false)"


def null_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in double columns with null so that aggregations ignore them."""
    return rows.withColumns(
        column_map(
            **{name: finite(name) for name, dtype in rows.dtypes if dtype == "double"}
        )
    )


def prepare(reports_df: DataFrame, steps: Iterable[Step] | None = None) -> DataFrame:
    """Apply cleaning steps to raw reports, using the standard steps by default."""
    df = null_non_finite(reports_df)
    for _, transform in standard_steps() if steps is None else steps:
        df = df.transform(transform)
    return df


def audit(reports_df: DataFrame, steps: Iterable[Step] | None = None) -> DataFrame:
    """Return the row counts before and after each step of ``prepare``.

    For ``FilterStep`` and ``DeriveStep``, rows are flagged instead of dropped, so consecutive steps of these
    types are counted in one pass. The counts are regular aggregations, so they stay exact under task retries.
    """
    steps = standard_steps() if steps is None else list(steps)
    if not steps:
        raise ValueError("there is no step to audit")

    def count_remaining_rows(first_step: int, last_step: int) -> DataFrame:
        count_exprs = {
            n: {"n_rows": f"count_if({_SURVIVED} >= {n})"}
            for n in range(first_step, last_step + 1)
        }
        return aggregate_each(flagged_df, "n_steps", count_exprs)

    flagged_df, segment_start, count_dfs = (
        null_non_finite(reports_df).selectExpr("*", f"0 as {_SURVIVED}"),
        0,
        [],
    )
    for step_no, (_, transform) in enumerate(steps, start=1):
        is_retained = f"{_SURVIVED} = {step_no - 1}"
        if isinstance(transform, FilterStep):
            updates = {
                _SURVIVED: f"if({is_retained} and ({transform.condition}), {step_no}, {_SURVIVED})"
            }
        elif isinstance(transform, DeriveStep):
            updates = {
                name: f"if({is_retained}, {expr}, null)"
                for name, expr in transform.columns.items()
            }
            updates[_SURVIVED] = f"if({is_retained}, {step_no}, {_SURVIVED})"
        else:
            count_dfs.append(count_remaining_rows(segment_start, step_no - 1))
            flagged_df, segment_start, updates = (
                transform(flagged_df.where(is_retained).drop(_SURVIVED)),
                step_no,
                {_SURVIVED: str(step_no)},
            )
        flagged_df = flagged_df.withColumns(column_map(**updates))
    count_dfs.append(count_remaining_rows(segment_start, len(steps)))

    step_counts_df = union_all(count_dfs).selectExpr(
        "map_from_entries(collect_list(struct(n_steps, n_rows))) as sizes"
    )
    log_entries = {
        step_no: {
            "step": literal(name),
            "rows_before": f"sizes[{step_no - 1}]",
            "rows_after": f"sizes[{step_no}]",
        }
        for step_no, (name, _) in enumerate(steps, start=1)
    }
    return stack(step_counts_df, "step_no", log_entries)
