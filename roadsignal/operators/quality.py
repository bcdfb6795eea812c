"""Data quality reports: missing values, duplicates, cardinalities and validation rules."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from roadsignal.functions.reports import calendar_parts, time_band
from roadsignal.functions.sql import (
    literal_list,
    aliased_columns,
    percent,
    quoted,
    total,
)
from roadsignal.operators.ordering import rank_categories
from roadsignal.operators.reshape import (
    ROW_COUNT,
    aggregate_each,
    count_by,
    in_domain_order,
    unpivot,
    row_weight,
)
from roadsignal.runtime import coalesce_for_sketching, compute_num_partitions
from roadsignal.schema import CLOSURE_DESCRIPTIONS, INTAKE_FEATURES, FeatureSpec

# Maximum number of input values per task when counting distinct values.
VALUES_PER_TASK = 2_000_000


class Rule(NamedTuple):
    """A SQL predicate that must hold for every row where all of ``columns`` are non-null."""

    columns: Sequence[str]
    holds: str


def report_rules() -> dict[str, Rule]:
    """Return the value domain and calendar consistency rules for raw reports."""
    calendar_exprs = calendar_parts("fecha_creacion")
    valid_coordinates = "abs(latitud) <= 90 and abs(longitud) <= 180 and (latitud != 0 or longitud != 0)"
    return {
        "codigo_cierre": Rule(
            ["codigo_cierre"],
            f"codigo_cierre in ({literal_list(CLOSURE_DESCRIPTIONS)})",
        ),
        **{
            name: Rule([name, "fecha_creacion"], f"{name} = {calendar_exprs[name]}")
            for name in ("hora", "mes", "anio", "dia_semana")
        },
        "franja": Rule(["franja", "hora"], f"franja <=> {time_band('hora')}"),
        "tiempo_cierre_min": Rule(["tiempo_cierre_min"], "tiempo_cierre_min > 0"),
        "coordinates": Rule(["latitud", "longitud"], valid_coordinates),
    }


def check_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Count checked, failed and skipped rows per rule. Rows with a null in the rule's columns are skipped."""

    def build_rule_aggregates(rule: Rule) -> dict[str, str]:
        all_not_null = " and ".join(
            f"{quoted(name)} is not null" for name in rule.columns
        )
        return {
            "n_checked": f"count_if({all_not_null})",
            "n_failed": f"count_if({all_not_null} and not ({rule.holds}))",
            "n_skipped": f"count(1) - count_if({all_not_null})",
        }

    return aggregate_each(
        df,
        "check_name",
        {name: build_rule_aggregates(rule) for name, rule in rules.items()},
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Rank the columns that contain nulls by descending null count."""
    weight = row_weight(df)
    null_aggregates = {
        name: {
            "n_missing": f"sum(if({quoted(name)} is null, {weight}, 0))",
            "n": f"sum({weight})",
        }
        for name in df.columns
    }
    missing_df = aggregate_each(df, "column_name", null_aggregates).where(
        "n_missing > 0"
    )
    return rank_categories(missing_df, ["n_missing desc", "column_name"]).selectExpr(
        "position",
        "column_name",
        "n_missing",
        f"{percent('n_missing', 'n', 3)} as pct_missing",
    )


def count_duplicates(
    df: DataFrame, key: str, dataset_filters: Mapping[str, str]
) -> DataFrame:
    """Count duplicate rows and duplicate ``key`` values for each named filter, excluding first occurrences.

    Rows that share a key are compared by two 64-bit hashes to avoid shuffling their other columns.
    """
    hash_inputs = ", ".join(
        f"{column} is null, {column}" for column in map(quoted, df.columns)
    )
    group_exprs = {f"_hash_{i}": f"xxhash64({i}, {hash_inputs})" for i in (0, 1)}
    key_aggregates = {}
    metrics = {}
    for i, (name, predicate) in enumerate(dataset_filters.items()):
        group_exprs[f"_in_{i}"] = predicate
        key_aggregates |= {
            f"rows_{i}": f"sum(if(_in_{i}, _copies, null))",
            f"distinct_{i}": f"count_if(_in_{i})",
        }
        n_rows = total(f"rows_{i}")
        metrics[name] = {
            "n_rows": n_rows,
            "repeated_rows": f"{n_rows} - {total(f'distinct_{i}')}",
            f"repeated_{key}s": f"{n_rows} - count(rows_{i})",
        }
    distinct_df = df.groupBy(key, *aliased_columns(**group_exprs)).agg(
        *aliased_columns(_copies="count(1)")
    )
    return aggregate_each(
        distinct_df.groupBy(key).agg(*aliased_columns(**key_aggregates)),
        "dataset",
        metrics,
    )


def _kind(data_type: DataType) -> str:
    kinds = {StringType: "text", IntegralType: "integer", FractionalType: "float"}
    fallback = (
        "datetime"
        if data_type.typeName().startswith(("timestamp", "date"))
        else data_type.typeName()
    )
    return next(
        (kind for base_type, kind in kinds.items() if isinstance(data_type, base_type)),
        fallback,
    )


def _value_counts(df: DataFrame, slot_by_type: Mapping[DataType, str]) -> DataFrame:
    """Return the row count ``n`` per ``column_name`` and value, storing each value in its type's slot column.

    Counts are pre-aggregated per Arrow batch and merged in fixed-size partitions, so task memory stays bounded.
    """
    slot_by_column = {field.name: slot_by_type[field.dataType] for field in df.schema}

    def count_batch_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_types = dict(zip(slot_by_column.values(), batch.schema.types))
            for (name, target_slot), column in zip(
                slot_by_column.items(), batch.columns
            ):
                is_nested = pa.types.is_nested(column.type)
                values, counts = (
                    (column, pa.repeat(1, len(column)))
                    if is_nested
                    else column.value_counts().flatten()
                )
                arrays = {
                    slot: pa.nulls(len(values), dtype)
                    for slot, dtype in arrow_types.items()
                } | {target_slot: values}
                yield pa.record_batch(
                    {
                        "column_name": pa.repeat(name, len(values)),
                        ROW_COUNT: counts,
                        **arrays,
                    }
                )

    schema = StructType().add("column_name", "string").add(ROW_COUNT, "long")
    for dtype, slot in slot_by_type.items():
        schema.add(slot, dtype)
    keys = ["column_name", *slot_by_type.values()]
    n_partitions = compute_num_partitions(df, VALUES_PER_TASK / len(slot_by_column))
    batch_counts_df = df.mapInArrow(count_batch_values, schema).selectExpr(
        "*", f"pmod(hash({', '.join(keys)}), {n_partitions}) as share"
    )
    return count_by(
        batch_counts_df.repartitionById(n_partitions, "share"), "share", *keys
    )


def describe_columns(
    df: DataFrame, features: FeatureSpec = INTAKE_FEATURES
) -> DataFrame:
    """Profile each column's type, role, non-null count, exact cardinality and numeric range.

    Takes a single pass after an initial row count.
    """
    # All columns share one shuffle. Using one slot column per data type preserves the value types.
    dtypes = [field.dataType for field in df.schema]
    slot_by_type = {dtype: f"slot_{i}" for i, dtype in enumerate(dict.fromkeys(dtypes))}
    counts_df = _value_counts(df, slot_by_type)

    not_null = " or ".join(f"{slot} is not null" for slot in slot_by_type.values())
    numeric_exprs = [
        f"double({slot})"
        for dtype, slot in slot_by_type.items()
        if isinstance(dtype, NumericType)
    ]
    numeric_value = f"coalesce({', '.join([*numeric_exprs, 'double(null)'])})"
    count_exprs = {
        "n_rows": "sum(n)",
        "n_filled": f"sum(if({not_null}, n, 0))",
        "n_distinct": f"count_if({not_null})",
    }
    range_exprs = {
        "min_value": f"min({numeric_value})",
        "max_value": f"max({numeric_value})",
    }
    stats_df = counts_df.groupBy("column_name").agg(
        *aliased_columns(**count_exprs, **range_exprs)
    )
    return in_domain_order(stats_df, "column_name", df.columns).selectExpr(
        "position",
        "column_name",
        f"elt(position, {literal_list(map(_kind, dtypes))}) as kind",
        f"elt(position, {literal_list(map(features.role, df.columns))}) as role",
        *[f"coalesce({name}, 0) as {name}" for name in count_exprs],
        *range_exprs,
    )


def estimate_cardinalities(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return each column's non-null count and HyperLogLog distinct count estimate, shuffling only sketches.

    A sketch has ``2 ** precision`` registers. The default precision gives a standard error of 0.8 percent.
    """
    hashed_df = df.selectExpr(
        *[
            f"if({c} is null, null, xxhash64({c})) as {c}"
            for c in map(quoted, df.columns)
        ]
    )
    # Union the sketch with itself: only a merged sketch estimates purely from its registers, independent of row order.
    sketch = f"hll_sketch_agg(value, {precision})"
    aggregates = aliased_columns(
        n_filled="count(value)",
        approx_distinct=f"hll_sketch_estimate(hll_union({sketch}, {sketch}))",
    )
    stats_df = (
        unpivot(coalesce_for_sketching(hashed_df), df.columns, "long")
        .groupBy("column_name")
        .agg(*aggregates)
    )
    return (
        in_domain_order(stats_df, "column_name", df.columns).drop("position").fillna(0)
    )
