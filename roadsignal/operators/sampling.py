"""Exact-size samples, splits and folds that are independent of partitioning and row order.

Random values are hashes of a seed, a purpose and a row ID, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadsignal.functions.sql import (
    literal_list,
    literal,
    aliased_columns,
    quoted,
    total,
)
from roadsignal.operators.ordering import window
from roadsignal.operators.reshape import count_by
from roadsignal.operators.skew import replicate_rows
from roadsignal.runtime import MaterializedTable, materialize_with_metrics
from roadsignal.schema import KEY, LABEL, SEED

ROW_ID = "row_id"
TEST_SHARE = 0.2
MAX_BUCKETS = 2**18


def class_count_aggregates(weight: str = "1") -> dict[str, str]:
    """Return aggregate expressions that count the rows in class 0 and class 1."""
    return {
        f"class_{label}": total(f"if({LABEL} = {label}, {weight}, 0)")
        for label in (0, 1)
    }


def _collapse_duplicates(df: DataFrame, **aggregates: str) -> MaterializedTable:
    distinct_df = df.groupBy(*df.columns).agg(*aliased_columns(_copies="count(1)"))
    return materialize_with_metrics(
        distinct_df, most_copies="coalesce(max(_copies), 0)", **aggregates
    )


def expand_with_row_ids(
    materialized_df: DataFrame, weight: str, max_weight: int, keys: Sequence[str]
) -> DataFrame:
    """Expand each pre-aggregated row into ``weight`` rows, each with its own row ID."""
    row_id_expr = f"xxhash64({', '.join(map(quoted, keys))}, copy_no) as {ROW_ID}"
    return replicate_rows(materialized_df, weight, max_weight).selectExpr(
        f"* except ({weight}, copy_no)", row_id_expr
    )


def with_row_ids(df: DataFrame, key: str = KEY) -> DataFrame:
    """Add deterministic row IDs so that duplicate rows are sampled independently.

    The ID depends only on the key and copy number, so sampling is unaffected by which columns are selected.
    Rows that share a key are expected to be exact duplicates; any that differ tend to be sampled together.
    """
    if ROW_ID in df.columns:
        return df
    deduplicated = _collapse_duplicates(df)
    return expand_with_row_ids(
        deduplicated.rows, "_copies", deduplicated.figures["most_copies"], [key]
    )


def draw(purpose: str, seed: int) -> str:
    """Build SQL for a pseudorandom 64-bit value per row, independent across purposes and seeds."""
    return f"xxhash64({literal(purpose)}, {seed}L, {ROW_ID})"


def sample_exactly(
    df: DataFrame, size: int, seed: int = SEED, n_rows: int | None = None
) -> DataFrame:
    """Sample ``size`` rows (all, if there are fewer) uniformly without replacement.

    Pass ``n_rows``, if known, to avoid counting the input.
    """
    with_ids_df = with_row_ids(df)
    random_key = draw("sample", seed)
    n_rows = with_ids_df.count() if n_rows is None else n_rows
    # Select the rows with the smallest random keys. Prefilter to about twice the sample size before
    # sorting; the probability of keeping too few rows is below 1e-200.
    if (n_candidates := 2 * size + 1_000) < n_rows:
        with_ids_df = with_ids_df.where(
            f"{random_key} < {2**64 * n_candidates // n_rows - 2**63}L"
        )
    return with_ids_df.orderBy(expr(random_key), *df.columns).limit(size)


def class_sizes(df: DataFrame) -> list[int]:
    return list(df.agg(*aliased_columns(**class_count_aggregates())).first())


def balancing_weights(sizes: Sequence[int]) -> list[float]:
    """Compute class weights that give every non-empty class the same total weight, with a mean row weight of 1."""
    n_classes = sum(size > 0 for size in sizes)
    return [sum(sizes) / (n_classes * size) if size else 1.0 for size in sizes]


def with_balanced_weights(
    df: DataFrame, sizes: Sequence[int] | None = None
) -> DataFrame:
    """Add a class-balancing ``weight`` column, using precomputed class ``sizes`` if given."""
    weights = balancing_weights(sizes or class_sizes(df))
    return df.selectExpr("*", f"array({literal_list(weights)})[{LABEL}] as weight")


def apportion(sizes: Sequence[int], n_samples: int) -> list[int]:
    """Allocate ``n_samples`` across classes by the largest remainder method, breaking ties by lowest label."""
    allocations = [divmod(n_samples * size, max(sum(sizes), 1)) for size in sizes]
    n_remaining = n_samples - sum(quota for quota, _ in allocations)
    rounded_up_labels = sorted(
        range(len(sizes)), key=lambda label: -allocations[label][1]
    )[:n_remaining]
    return [
        quota + (label in rounded_up_labels)
        for label, (quota, _) in enumerate(allocations)
    ]


def held_out_sizes(
    sizes: Sequence[int], test_fraction: float = TEST_SHARE
) -> list[int]:
    """Return the holdout size per class. The total is ``test_fraction`` of all rows, rounded up."""
    return apportion(sizes, math.ceil(Fraction(str(test_fraction)) * sum(sizes)))


class Strata:
    """Labelled rows, materialized once with their class counts for stratified splits, samples and folds."""

    def __init__(self, df: DataFrame, seed: int = SEED, key: str = KEY):
        if ROW_ID in df.columns:
            materialized = materialize_with_metrics(
                df, n="count(1)", **class_count_aggregates()
            )
            self.rows = materialized.rows
        else:
            materialized = _collapse_duplicates(
                df, n=total("_copies"), **class_count_aggregates("_copies")
            )
            self.rows = expand_with_row_ids(
                materialized.rows, "_copies", materialized.figures["most_copies"], [key]
            )
        self.seed = seed
        self.sizes = [materialized.figures[name] for name in class_count_aggregates()]
        if sum(self.sizes) != materialized.figures["n"]:
            raise ValueError(f"{LABEL} must be 0 or 1 in every row")

    def split(
        self, test_fraction: float = TEST_SHARE, purpose: str = "split"
    ) -> DataFrame:
        """Assign each row a ``split_name`` of 'train' or 'test', stratified by class."""
        assigned_df = self._deal([held_out_sizes(self.sizes, test_fraction)], purpose)
        return assigned_df.selectExpr(
            "* except (_part)", "if(_part = 0, 'test', 'train') as split_name"
        )

    def sample(self, size: int) -> DataFrame:
        """Return a stratified sample of exactly ``size`` rows (all, if there are fewer)."""
        if size >= sum(self.sizes):
            return self.rows
        return (
            self._deal([apportion(self.sizes, size)], "stratified sample")
            .where("_part = 0")
            .drop("_part")
        )

    def folds(self, n_folds: int) -> DataFrame:
        """Assign each row a 0-based ``fold``. Within a class, fold sizes differ by at most one row."""
        if n_folds < 2:
            raise ValueError("there must be at least two folds")
        boundaries = [
            [size * i // n_folds for size in self.sizes] for i in range(1, n_folds)
        ]
        return self._deal(boundaries, "folds").withColumnRenamed("_part", "fold")

    def _deal(self, boundaries: Sequence[Sequence[int]], purpose: str) -> DataFrame:
        """Randomly split each class into parts numbered from 0. Each boundary holds one rank per class.

        To avoid a global sort, rows are hashed into about sqrt(n) buckets. Bucket counts determine the
        part of almost every row without shuffling it; only buckets that contain a boundary are ranked.
        """
        random_key = draw(purpose, self.seed)
        n_buckets = min(math.isqrt(sum(self.sizes)) + 1, MAX_BUCKETS)
        bucketed_df = self.rows.selectExpr(
            "*", f"pmod({random_key}, {n_buckets}) as _bucket"
        )
        labels, buckets, counts = (
            column.to_numpy()
            for column in count_by(bucketed_df, LABEL, "_bucket").toArrow()
        )
        bucket_starts = np.zeros((2, n_buckets + 1), dtype=np.int64)
        bucket_starts[labels, buckets + 1] = counts
        bucket_starts = bucket_starts.cumsum(axis=1)

        boundary_predicates, past_boundary_exprs = [], []
        for boundary in boundaries:
            bucket_ids = [
                int(starts.searchsorted(rank, side="right")) - 1
                for starts, rank in zip(bucket_starts, boundary)
            ]
            offsets = [
                rank - int(starts[bucket_id])
                for starts, rank, bucket_id in zip(bucket_starts, boundary, bucket_ids)
            ]
            bucket, offset = (
                f"array({literal_list(per_class)})[{LABEL}]"
                for per_class in (bucket_ids, offsets)
            )
            boundary_predicates.append(f"_bucket = {bucket}")
            past_boundary_exprs.append(
                f"int(_bucket > {bucket} or (_bucket = {bucket} and _place > {offset}))"
            )

        in_boundary_bucket = " or ".join(boundary_predicates)
        sort_keys = [random_key, *map(quoted, self.rows.columns)]
        unranked_df = bucketed_df.where(f"not ({in_boundary_bucket})").selectExpr(
            "*", "0 as _place"
        )
        ranked_df = bucketed_df.where(in_boundary_bucket).selectExpr(
            "*", f"row_number() {window([LABEL, '_bucket'], sort_keys)}"
        )
        return unranked_df.union(ranked_df).selectExpr(
            "* except (_bucket, _place)", f"{' + '.join(past_boundary_exprs)} as _part"
        )


def split_class_balance(split_df: DataFrame) -> DataFrame:
    """Return the row count and fraction of real incidents per split, plus an 'all' row for the total."""
    return (
        split_df.rollup("split_name")
        .agg(*aliased_columns(n="count(1)", real_share=f"avg({LABEL})"))
        .fillna("all", "split_name")
    )
