from collections import defaultdict

import pytest

from roadsignal.llm.line_dedup import remove_shared_lines
from roadsignal.llm.sorted_runs import SortedRuns
from tests.llm.corpus import to_multiset, edge_case_rows, table

FOOTER = "All rights reserved by nobody"


def dedup_lines_by_brute_force(rows):
    def normalize(line):
        return "".join(
            c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r")
        )

    ranks = [float("-inf") if doc_id is None else doc_id for doc_id, _ in rows]
    docs_by_line = defaultdict(set)
    for rank, (_, text) in zip(ranks, rows):
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(rank)
    canonical_doc_by_line = {
        k: max(docs)
        for k, docs in docs_by_line.items()
        if len(k) >= 20 and len(docs) >= 3
    }
    for rank, (doc_id, text) in zip(ranks, rows):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_by_line.get(normalize(line), rank) == rank
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def collect_rows(result):
    return to_multiset(
        result.select("doc_id", "text", "n_lines", "n_dropped").collect()
    )


def test_edge_cases_match_brute_force(spark, either_size):
    rows = edge_case_rows() + [
        (20, FOOTER),
        (21, f" {FOOTER.upper()}\r\nown\n{FOOTER}"),
        (22, f"{FOOTER}\n\n{FOOTER}\n"),
    ]
    rows += [
        (30 + i, f"{'é' * 19}\n{'ü' * 20}\n{'Ä' * 20 if i else 'ä' * 20}")
        for i in range(3)
    ]
    result = remove_shared_lines(table(spark, rows))
    assert collect_rows(result) == to_multiset(dedup_lines_by_brute_force(rows))
    assert result.columns == [*table(spark, rows).columns, "n_lines", "n_dropped"]
    assert spark.catalog.listTables() == []


def test_history_persists_counts_and_canonical_docs_across_calls(spark, tmp_path):
    def deduplicate_batch(*doc_ids):
        docs = table(spark, [(i, f"{i}\n{FOOTER}") for i in doc_ids])
        return collect_rows(
            remove_shared_lines(docs, n_batches=1, history_dir=str(tmp_path))
        )

    assert deduplicate_batch(1, 2) == to_multiset(
        [(1, f"1\n{FOOTER}", 2, 0), (2, f"2\n{FOOTER}", 2, 0)]
    )
    assert deduplicate_batch(3) == to_multiset([(3, "3", 2, 1)])


def test_sorted_runs_compact_by_level_and_recover_from_job_failure(spark, tmp_path):
    def add_batch(start):
        batch = spark.range(start, start + 4).selectExpr("id as key", "1L as n")
        return sorted(
            row.key for row in runs.add(batch, f"{tmp_path}/unseen").collect()
        )

    with SortedRuns(spark, str(tmp_path), ["key"], runs_per_level=2) as runs:
        new_keys = [add_batch(start) for start in (0, 2, 0, 4, 5)]
    assert new_keys == [[0, 1, 2, 3], [4, 5], [], [6, 7], [8]]
    with pytest.raises(ZeroDivisionError), SortedRuns(
        spark, str(tmp_path), ["key"], runs_per_level=2
    ) as runs:
        add_batch(100)
        raise ZeroDivisionError
    with SortedRuns(spark, str(tmp_path), ["key"]) as runs:
        assert sorted(run.level for run in runs.runs) == [0, 2]
        assert sorted(map(tuple, runs.totals().collect())) == list(
            enumerate([2, 2, 3, 3, 2, 3, 2, 2, 1])
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_shared_lines(table(spark, [])).collect() == []
