from hypothesis import given
from hypothesis import strategies as st

from roadsignal.llm import merkle
from roadsignal.llm.merkle import (
    build_tree,
    compare_trees,
    fingerprint_documents,
    locate_edits,
)
from tests.llm.corpus import edge_case_rows, generate_text, table

TEXTS = st.lists(
    st.sampled_from(["One. ", "Two! ", "é", "three", " ", "\n", "\n\n", "..."]),
    max_size=20,
).map("".join)


@given(TEXTS, TEXTS)
def test_applying_edits_reconstructs_target_text(source, target):
    edits = locate_edits(build_tree(source), build_tree(target))
    patched = source
    for start, end, target_start, target_end in reversed(edits):
        patched = patched[:start] + target[target_start:target_end] + patched[end:]
    assert patched == target
    assert (
        (build_tree(source)[:16] == build_tree(target)[:16])
        == (source == target)
        == (edits == [])
    )


def test_locate_edits_skips_identical_subtrees(monkeypatch):
    prefix = generate_text(10_000, seed=1) + ". "
    suffix = generate_text(10_000, seed=2)
    old_tree = build_tree(f"{prefix}Old words. {suffix}")
    new_tree = build_tree(f"{prefix}Quite new words. {suffix}")
    visited_nodes = []
    original_nodes_fn = merkle._nodes
    monkeypatch.setattr(
        merkle,
        "_nodes",
        lambda *args: visited_nodes.extend(nodes := original_nodes_fn(*args)) or nodes,
    )
    assert locate_edits(old_tree, new_tree) == [
        (len(prefix), len(prefix) + 11, len(prefix), len(prefix) + 17)
    ]
    assert len(visited_nodes) < len(old_tree) / 24 / 10


def test_edge_case_root_hashes_match_only_for_identical_texts(spark):
    docs = table(spark, edge_case_rows()).selectExpr(
        "*", "text || '\\nMore.' as longer", "string(null) as missing"
    )
    rows = fingerprint_documents(docs, ["longer", "missing"]).collect()
    assert len(rows) == len(edge_case_rows())
    assert len({(row.text, row.fingerprint) for row in rows}) == len(
        {text or "" for _, text in edge_case_rows()}
    )
    assert len({row.fingerprint for row in rows}) == len({row.text for row in rows})
    for row in rows:
        assert (
            row.tree == build_tree(row.text) and row.fingerprint == row.tree[:16].hex()
        )
        assert row.versions.missing.likeness == (row.text == "")
        assert (
            row.versions.longer.fingerprint == build_tree(row.longer or "")[:16].hex()
        )
    assert 0.99 < max(rows, key=lambda row: len(row.text)).versions.longer.likeness < 1


def test_compares_stored_trees_without_source_text(spark):
    pairs = [(build_tree("A. B."), build_tree("A. C.")), (None, build_tree(""))]
    trees = spark.createDataFrame(pairs, "old binary, new binary")
    assert [row[0] for row in trees.select(compare_trees("old", "new")).collect()] == [
        (0.6, [(3, 5, 3, 5)]),
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(table(spark, [])).collect() == []
