import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadsignal.llm import arrays
from roadsignal.llm.collection_bwt import sorted_suffixes
from roadsignal.llm.fm_index import FmIndex
from roadsignal.llm.substring_dedup import remove_repeated_passages
from roadsignal.llm.suffix_dedup import remove_earlier_strings
from tests.llm.corpus import WORD, to_multiset, edge_case_rows, runs, table

MANY_SHARDS_AND_COMMON_ANCHORS = {
    "block_bytes": 9_000,
    "shard_bytes": 15_000,
    "common_anchor": 3,
}


def earlier_strings_by_brute_force(rows, window):
    first_rank = {}
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    for rank, data in sorted(ranked_docs):
        for i in range(len(data) - window + 1):
            first_rank.setdefault(data[i : i + window], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs):
        removed = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if first_rank[data[i : i + window]] < rank:
                removed[i : i + window] = b"\1" * window
        yield doc_id, len(data), sum(removed), runs(removed), bytes(
            byte for byte, flag in zip(data, removed) if not flag
        )


def repeated_passages_by_brute_force(rows, window):
    doc_words = [WORD.findall(text or "") for _, text in rows]
    counts = Counter(
        tuple(words[i : i + window])
        for words in doc_words
        for i in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, doc_words):
        removed = bytearray(len(words))
        for i in range(len(words) - window + 1):
            if counts[tuple(words[i : i + window])] > 1:
                removed[i : i + window] = b"\1" * window
        yield doc_id, len(words), sum(removed), runs(removed), " ".join(
            word for word, flag in zip(words, removed) if not flag
        )


OPERATORS = [
    pytest.param(
        remove_earlier_strings, earlier_strings_by_brute_force, 50, id="bytes"
    ),
    pytest.param(
        remove_repeated_passages, repeated_passages_by_brute_force, 35, id="words"
    ),
]


def collect_rows(result_df):
    return to_multiset(
        (*row[:3], tuple(map(tuple, row.spans)), row.kept)
        for row in result_df.collect()
    )


@pytest.mark.parametrize("layout", [{}, MANY_SHARDS_AND_COMMON_ANCHORS])
@pytest.mark.parametrize(("operator", "brute_force", "window"), OPERATORS)
def test_edge_case_rows_match_brute_force(spark, operator, brute_force, window, layout):
    assert collect_rows(
        operator(table(spark, edge_case_rows()), **layout)
    ) == to_multiset(brute_force(edge_case_rows(), window))


@pytest.mark.parametrize("window", [1, 14, 31, 300])
@pytest.mark.parametrize(("operator", "brute_force", "_"), OPERATORS)
def test_random_overlapping_duplicates_match_brute_force(
    spark, operator, brute_force, _, window
):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(400)))) for i in range(40)]
    rows += [(40 + i, text[i * 7 :]) for i, text in rows[:12]]
    assert collect_rows(operator(table(spark, rows), window)) == to_multiset(
        brute_force(rows, window)
    )


@pytest.mark.parametrize("window", [9, 35])
def test_detects_repeated_passages_with_short_periods(spark, window):
    def make_periodic_text(period, length):
        middle = (f"{period}-{length}-{i % period}" for i in range(length))
        return " ".join(
            [f"before-{period}-{length}", *middle, f"after-{period}-{length}"]
        )

    cases = [
        (period, window + period + extra)
        for period in range(1, 31)
        for extra in (-1, 0, 1, 5)
    ]
    rows = list(enumerate(make_periodic_text(*case) for case in cases))
    expected = to_multiset(repeated_passages_by_brute_force(rows, window))
    assert (
        collect_rows(remove_repeated_passages(table(spark, rows), window)) == expected
    )
    assert sum(n_removed > 0 for _, _, n_removed, _, _ in expected) == 90


@pytest.mark.parametrize("operator", [remove_earlier_strings, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(table(spark, [])).collect() == []


def test_passage_dedup_scans_documents_once(spark, small_data):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{small_data}/documents.parquet")
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab\0é", max_size=9), max_size=8), st.sampled_from([1, 6, 1000])
)
def test_column_wise_bwt_construction_sorts_all_suffixes(
    tmp_path_factory, texts, page_rows
):
    strings = [text.encode() for text in texts]
    temp_dir = tmp_path_factory.mktemp("suffixes")
    with sorted_suffixes(
        pa.array(strings, pa.binary()), 4, str(temp_dir), page_rows
    ) as index:
        symbols, lcp = (np.concatenate(field).tolist() for field in zip(*index.pages()))
        starts = index.locate(np.arange(len(symbols))).tolist()
    by_start = [
        (text[i:], text[i - 1] + 1 if i else 0)
        for text in strings
        for i in range(len(text))
    ]
    suffixes = [b""] * len(strings) + [
        by_start[start][0] for start in starts[len(strings) :]
    ]

    assert sorted(starts[len(strings) :]) == list(
        range(len(by_start))
    ) and suffixes == sorted(suffixes)
    assert symbols[len(strings) :] == [
        by_start[start][1] for start in starts[len(strings) :]
    ]
    assert lcp == [
        min(4, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert os.listdir(temp_dir) == []


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("abd", max_size=12), max_size=5),
    st.lists(st.text("abcde", max_size=12)),
    st.integers(1, 3),
)
def test_matching_statistics_match_brute_force(indexed_texts, query_texts, min_count):
    def as_symbols(texts):
        return np.array(
            [ord(c) - ord("a") for c in "".join(texts)], int
        ), arrays.lengths_to_offsets(list(map(len, texts)))

    counts = Counter(
        text[i:j]
        for text in indexed_texts
        for i in range(len(text))
        for j in range(i + 1, len(text) + 1)
    )
    expected = [
        sum(counts[text[i:j]] >= min_count for j in range(i + 1, len(text) + 1))
        for text in query_texts
        for i in range(len(text))
    ]
    actual = FmIndex(*as_symbols(indexed_texts)).matching_statistics(
        *as_symbols(query_texts), np.full(len(query_texts), min_count)
    )
    assert actual.tolist() == expected
