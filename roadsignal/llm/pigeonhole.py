"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m parts and assign thresholds of at least -1 that sum to ``distance - m + 1``. Any two
fingerprints within the distance are then within the threshold in at least one part. This holds for any such
allocation, so each fingerprint uses the one that minimizes its estimated candidates: it skips parts where its
value is frequent and probes a larger radius in the others. Estimates affect only the cost, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadsignal.functions.sql import aliased_columns
from roadsignal.llm import arrays
from roadsignal.llm.documents import partition_count
from roadsignal.runtime import MaterializedTable, materialize_with_metrics

MAX_BUCKET_ROWS = 8_000

_N_BITS = 64
_HISTOGRAM_BITS = 16
_CANDIDATES_PER_PROBE = (
    100  # Shuffling a probe costs about as much as verifying this many candidates.
)
_ROWS_PER_TASK = 1_000_000
_ENTRIES_SCHEMA = "part int, bucket long, fingerprint long, is_probe boolean"


def _mask(bits: Iterable[int]) -> np.int64:
    return np.uint64(sum(1 << int(bit) for bit in bits)).astype(np.int64)


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _n_probes(width: int, threshold: int) -> int:
    return sum(math.comb(width, n_flips) for n_flips in range(threshold + 1))


def _split_evenly(total: int, n: int) -> list[int]:
    return [(total + i) // n for i in reversed(range(n))]


def part_widths(n_fingerprints: int, distance: int) -> list[int]:
    """Return the lowest-cost part widths for random bits. Parts widen as the table grows to keep buckets small."""

    def estimate_cost(n_parts: int) -> float:
        parts = zip(
            _split_evenly(_N_BITS, n_parts), _split_evenly(distance + 1, n_parts)
        )
        return sum(
            _n_probes(w, budget - 1) * (_CANDIDATES_PER_PROBE + n_fingerprints / 2**w)
            for w, budget in parts
        )

    return _split_evenly(_N_BITS, min(range(1, distance + 2), key=estimate_cost))


def _count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair_counts = np.zeros((_N_BITS, _N_BITS))
    for batch in batches:
        bits = (
            batch["fingerprint"].to_numpy()[:, None] >> np.arange(_N_BITS) & 1
        ).astype(float)
        pair_counts += bits.T @ bits
    yield pa.record_batch(
        {"pair": np.arange(pair_counts.size), "n": pair_counts.ravel()}
    )


def correlated_parts(
    fingerprints: DataFrame, n_rows: int, widths: Sequence[int]
) -> list[list[int]]:
    """Greedily group correlated bits into parts of the given widths.

    Seed each part with the unassigned bit most correlated with the other unassigned bits, then repeatedly add
    the bit most correlated with the part.
    """
    pair_counts = (
        fingerprints.mapInArrow(_count_bit_pairs, "pair long, n double")
        .groupBy("pair")
        .sum("n")
        .toArrow()
    )
    joint_probs = (
        pair_counts.sort_by("pair")[1].to_numpy().reshape(_N_BITS, _N_BITS) / n_rows
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = (
        np.abs(covariance) / np.outer(stddev, stddev) * (1 - np.eye(_N_BITS))
    )
    unassigned, parts = list(range(_N_BITS)), []
    for width in widths:
        parts.append(part := [])
        for _ in range(width):
            part.append(
                unassigned.pop(
                    int(
                        abs_correlation[np.ix_(unassigned, part or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
    return parts


def _distance_distribution(frequencies: np.ndarray, distance: int) -> np.ndarray:
    """Convert a bit-pattern histogram to a table whose row d is the fraction exactly d bits from each pattern."""
    table = np.zeros((distance + 1, len(frequencies)), np.float32)
    patterns = np.arange(len(frequencies))
    table[0] = frequencies
    for bit in range(len(frequencies).bit_length() - 1):
        table[1:] += table[:-1, patterns ^ (1 << bit)]
    return table


def _convolve_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack(
        [(left[: d + 1] * right[d::-1]).sum(axis=0) for d in range(len(left))]
    )


def min_cost_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the valid thresholds with the lowest total cost, indexed by part and fingerprint.

    ``costs[p, t + 1]`` is the cost of threshold t in part p.
    """
    n_parts, n_steps, n_rows = costs.shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(n_steps)[:, None], costs[0].shape)
    ]
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_steps)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    thresholds = np.empty((n_parts, n_rows), np.int64)
    remaining_budget = np.full(n_rows, n_steps - 1)
    for part_idx in reversed(range(n_parts)):
        thresholds[part_idx] = (
            choices[part_idx][remaining_budget, np.arange(n_rows)] - 1
        )
        remaining_budget -= thresholds[part_idx] + 1
    return thresholds


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitioning with histograms over slices of each part. The plan's size does not depend on the data."""

    distance: int
    n_rows: int
    parts: list[list[int]]
    histograms: list[list[tuple[np.ndarray, np.ndarray]]]

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, n_rows: int, distance: int, widths: Sequence[int]
    ) -> SearchPlan:
        parts = correlated_parts(fingerprints, n_rows, widths)
        slices = [
            (part_idx, bits)
            for part_idx, part in enumerate(parts)
            for bits in np.array_split(part, math.ceil(len(part) / _HISTOGRAM_BITS))
        ]
        patterns_expr = f"posexplode(array({', '.join(f'fingerprint & {_mask(bits)}L' for _, bits in slices)}))"
        pattern_counts = (
            fingerprints.selectExpr(f"{patterns_expr} as (slice, pattern)")
            .groupBy("slice", "pattern")
            .count()
        )
        slice_ids, patterns, counts = (
            column.to_numpy() for column in pattern_counts.toArrow()
        )
        histograms = [[] for _ in parts]
        for i, (part_idx, bits) in enumerate(slices):
            frequencies = np.bincount(
                _extract_bits(patterns[slice_ids == i], bits),
                counts[slice_ids == i] / n_rows,
                1 << len(bits),
            )
            histograms[part_idx].append(
                (bits, _distance_distribution(frequencies, distance))
            )
        return cls(distance, n_rows, parts, histograms)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Choose each fingerprint's thresholds, estimating candidates as if a part's slices were independent."""
        costs = np.zeros((len(self.parts), self.distance + 2, len(fingerprints)))
        for cost, part, histograms in zip(costs, self.parts, self.histograms):
            distance_probs = reduce(
                _convolve_distances,
                [
                    table[:, _extract_bits(fingerprints, bits)]
                    for bits, table in histograms
                ],
            )
            probe_counts = np.array(
                [
                    _n_probes(len(part), threshold)
                    for threshold in range(self.distance + 1)
                ],
                float,
            )
            cost[1:] = (
                self.n_rows * distance_probs.cumsum(axis=0)
                + _CANDIDATES_PER_PROBE * probe_counts[:, None]
            )
        return min_cost_thresholds(costs)

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit an index entry per fingerprint and part, plus a probe for each value within that part's threshold."""

        def build_entries(
            part_idx: int, values: np.ndarray, fingerprints: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            buckets = arrays.mix64(
                arrays.mix64(values.view(np.uint64)) + np.uint64(part_idx)
            ).view(np.int64)
            columns = [
                np.full(len(values), part_idx, np.int32),
                buckets,
                fingerprints,
                np.full(len(values), is_probe),
            ]
            return pa.record_batch(
                columns, ["part", "bucket", "fingerprint", "is_probe"]
            )

        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for part_idx, (part, thresholds) in enumerate(
                zip(self.parts, self.thresholds(fingerprints))
            ):
                yield build_entries(
                    part_idx, fingerprints & _mask(part), fingerprints, False
                )
                for n_flips in range(thresholds.max() + 1):
                    flip_masks = np.array(
                        [_mask(bits) for bits in combinations(part, n_flips)], np.int64
                    )
                    queries = fingerprints[thresholds >= n_flips]
                    values = (queries & _mask(part))[:, None] ^ flip_masks
                    yield build_entries(
                        part_idx,
                        values.ravel(),
                        np.repeat(queries, len(flip_masks)),
                        True,
                    )


def _split_buckets(
    entries: MaterializedTable, max_rows: int, labels_expr: str
) -> MaterializedTable:
    """Replicate each entry of an oversized bucket into one sub-bucket per label.

    ``labels_expr`` is a SQL array expression and may reference the bucket size as ``n``.
    """
    oversized = materialize_with_metrics(
        entries.rows.groupBy("bucket")
        .agg(*aliased_columns(n="count(1)"))
        .where(f"n > {max_rows}")
    )
    if not oversized.n_rows:
        return entries
    bucket_expr = f"explode(if(n is null, array(bucket), transform({labels_expr}, label -> xxhash64(bucket, label)))) as bucket"
    joined = entries.rows.join(oversized.join_side(), "bucket", "left")
    return materialize_with_metrics(
        joined.selectExpr("part", bucket_expr, "fingerprint", "is_probe")
    )


def _split_skewed_buckets(
    entries: MaterializedTable, plan: SearchPlan, max_rows: int
) -> MaterializedTable:
    """Split skewed buckets by the pigeonhole principle on their remaining bits, then salt any still oversized."""
    n_slices = plan.distance + 1
    remaining_bits = [sorted(set(range(_N_BITS)) - set(part)) for part in plan.parts]
    masks = [
        f"array({', '.join(f'{_mask(bits[i::n_slices])}L' for i in range(n_slices))})"
        for bits in remaining_bits
    ]
    slices_expr = f"transform(array({', '.join(masks)})[part], (mask, i) -> array(i, fingerprint & mask))"
    if (sliced := _split_buckets(entries, max_rows, slices_expr)) is entries:
        return entries
    n_salts = f"ceil(n / {max_rows})"
    salt = f"pmod(xxhash64(fingerprint), {n_salts})"
    tiles_expr = f"transform(sequence(0L, {n_salts} - 1), other -> if(is_probe, array({salt}, other), array(other, {salt})))"
    return _split_buckets(sliced, max_rows, tiles_expr)


def _union_sets(parent: np.ndarray, edges: np.ndarray) -> None:
    while (edges := parent[edges][:, parent[edges[0]] != parent[edges[1]]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent[:] = grandparent


def _verify_candidates(entries: pa.Table, distance: int) -> pa.Table:
    """Compare each probe with its bucket's index entries and return a minimal set of edges connecting the matches."""
    buckets = entries["bucket"].to_numpy()
    is_probe = entries["is_probe"].to_numpy()
    values, nodes = np.unique(entries["fingerprint"].to_numpy(), return_inverse=True)
    order = np.lexsort([~is_probe, nodes, buckets])
    buckets = buckets[order]
    nodes = nodes[order]
    is_probe = is_probe[order]
    # Matches are found from both sides, so each probe only needs to check smaller fingerprints.
    indexed_nodes = nodes[~is_probe]
    index_offsets = arrays.lengths_to_offsets(~is_probe)
    bucket_offsets = arrays.run_offsets(buckets)
    candidate_starts = np.repeat(
        index_offsets[bucket_offsets[:-1]], np.diff(bucket_offsets)
    )[is_probe]
    probes = nodes[is_probe]
    n_candidates = index_offsets[:-1][is_probe] - candidate_starts
    parent = np.arange(len(values))
    for start, end in arrays.chunk_ranges(n_candidates, _ROWS_PER_TASK):
        counts = n_candidates[start:end]
        pairs = np.stack(
            [
                np.repeat(probes[start:end], counts),
                indexed_nodes[
                    arrays.concat_ranges(candidate_starts[start:end], counts)
                ],
            ]
        )
        hamming_distances = np.bitwise_count(
            (values[pairs[0]] ^ values[pairs[1]]).view(np.uint64)
        )
        _union_sets(parent, pairs[:, hamming_distances <= distance])
    is_linked = parent != np.arange(len(values))
    return pa.table({"a": values[is_linked], "b": values[parent[is_linked]]})


def hamming_links(
    fingerprints: MaterializedTable,
    distance: int,
    widths: Sequence[int] | None = None,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect near-duplicates among distinct ``fingerprint`` values.

    The edges form the same connected components as the graph of all pairs within Hamming distance ``distance``.
    ``widths`` gives the part sizes in bits, which must sum to 64, and defaults to ``part_widths``.
    """
    if not 0 <= distance < _N_BITS or (widths and sum(widths) != _N_BITS):
        raise ValueError(
            "the distance must lie from 0 to 63, and the parts must have 64 bits in all"
        )
    df = fingerprints.rows.select("fingerprint")
    n_rows = fingerprints.n_rows
    if not n_rows:
        return df.selectExpr("fingerprint as a", "fingerprint as b")
    df = df.coalesce(partition_count(df, n_rows, _ROWS_PER_TASK))
    plan = SearchPlan.fit(df, n_rows, distance, widths or part_widths(n_rows, distance))
    entries = _split_skewed_buckets(
        materialize_with_metrics(df.mapInArrow(plan.entries, _ENTRIES_SCHEMA)),
        plan,
        max_bucket_rows,
    )
    shards = entries.rows.selectExpr(
        "*",
        f"pmod(bucket, {partition_count(df, entries.n_rows, _ROWS_PER_TASK)}) as shard",
    )

    def verify_shard(shard: pa.Table) -> pa.Table:
        return _verify_candidates(shard, distance)

    return shards.groupBy("shard").applyInArrow(verify_shard, "a long, b long")
