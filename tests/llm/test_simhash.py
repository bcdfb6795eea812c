import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from roadsignal.llm import pigeonhole
from roadsignal.llm.simhash import drop_near_duplicates, near_duplicate_groups
from roadsignal.runtime import materialize_with_metrics
from tests.llm.corpus import WORD, to_multiset, edge_case_rows, generate_text, table


def simhash(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    fingerprint = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return fingerprint - (fingerprint >> 63 << 64)


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in product(fingerprints, fingerprints)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def create_fingerprint_table(spark, fingerprints):
    return materialize_with_metrics(
        spark.createDataFrame(
            pa.table({"fingerprint": pa.array(fingerprints, pa.int64())})
        )
    )


def make_near_duplicate_chain():
    words = generate_text(300, seed=20).split(" ")
    return [
        (
            100 + i,
            " ".join(["new"] * min(i, 1) + words[i:] + [f"w{j}" for j in range(i)]),
        )
        for i in range(40)
    ]


def test_groups_match_brute_force(spark, either_size):
    rows = edge_case_rows() + make_near_duplicate_chain()
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = connected_components(fingerprints, find_close_pairs(fingerprints, 3))
    min_doc_ids = {
        g: min(
            (i for i, v in doc_fingerprints if components[v] == g and i is not None),
            default=None,
        )
        for g in components.values()
    }
    expected = [
        (doc_id, value, min_doc_ids[components[value]])
        for doc_id, value in doc_fingerprints
    ]

    assert len(min_doc_ids) < len(fingerprints) - 10
    assert to_multiset(
        near_duplicate_groups(table(spark, rows)).collect()
    ) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(table(spark, rows))
    assert deduplicated_df.columns == table(spark, rows).columns
    assert to_multiset(
        (components[simhash(row.text)], row.doc_id) for row in deduplicated_df.collect()
    ) == to_multiset(min_doc_ids.items())


@pytest.mark.parametrize(
    ("distance", "widths", "max_bucket_rows"),
    [(3, None, 8), (3, [32, 32], 8000), (5, [22, 21, 21], 40), (0, None, 9)],
)
def test_hamming_links_preserve_components_across_part_widths_and_bucket_sizes(
    spark, distance, widths, max_bucket_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(30)]
    fingerprints = {
        c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
        for c in centres
        for _ in range(8)
    }
    fingerprints |= {centres[0] ^ rng.getrandbits(18) << 9 for _ in range(300)}
    fingerprints = [value - 2**63 for value in fingerprints]
    edges = pigeonhole.hamming_links(
        create_fingerprint_table(spark, fingerprints), distance, widths, max_bucket_rows
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_search_plan_groups_correlated_bits_and_skips_skewed_part(spark):
    rng = random.Random(1)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    fingerprints = [
        rng.getrandbits(63) & ~correlated_mask | correlated_mask * rng.randrange(2)
        for _ in range(20_000)
    ]
    plan = pigeonhole.SearchPlan.fit(
        create_fingerprint_table(spark, fingerprints).rows,
        len(fingerprints),
        3,
        [16] * 4,
    )
    thresholds = plan.thresholds(np.array(fingerprints))
    assert sorted(plan.parts[0]) == list(range(0, 64, 4))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_min_cost_thresholds_match_brute_force():
    costs = np.random.default_rng(0).random((3, 5, 50))
    valid_steps = [steps for steps in product(range(5), repeat=3) if sum(steps) == 4]
    expected = [
        min(valid_steps, key=lambda steps: costs[range(3), steps, row].sum())
        for row in range(50)
    ]
    assert (pigeonhole.min_cost_thresholds(costs).T + 1 == expected).all()


def test_part_count_decreases_for_large_tables():
    assert [
        len(pigeonhole.part_widths(n, 3)) for n in (10**5, 10**8, 10**10)
    ] == [4, 3, 2]


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_groups(table(spark, [])).collect()
        == drop_near_duplicates(table(spark, [])).collect()
        == []
    )
