"""Fingerprint documents with Merkle trees: equal roots mean equal texts, and differing subtrees locate edits.

A text is split into sections, paragraphs and sentences, so even a single-paragraph text can share nodes with
its edited version. A paragraph includes its trailing line breaks. A section ends at a blank line or after a
paragraph selected by its hash (content-defined chunking), so an insertion does not shift other boundaries.

A tree is serialized as a binary value with one record per node, in pre-order. Each record holds the first 16
bytes of the node's SHA-256 hash, its length in code points, and the number of records in its subtree.
"""

from __future__ import annotations

import hashlib
import re
import struct
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from roadsignal.functions.sql import quoted
from roadsignal.llm.documents import pack_extra_columns, unpack_extra_columns

PARAGRAPHS_PER_SECTION = 8

_HASH_BYTES = 16
_RECORD_FORMAT = f"<{_HASH_BYTES}sII"
_RECORD_BYTES = struct.calcsize(_RECORD_FORMAT)
_PARAGRAPH = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE = re.compile(r"[^.!?。]*[.!?。]+\s*|[^.!?。]+")
_EDIT_FIELDS = ("start", "end", "other_start", "other_end")
_COMPARISON_SCHEMA = f"likeness: double, edits: array<struct<{', '.join(f'{name}: long' for name in _EDIT_FIELDS)}>>"
_COMPARISON_FIELDS = {
    "likeness": pa.float64(),
    "edits": pa.list_(pa.struct(dict.fromkeys(_EDIT_FIELDS, pa.int64()))),
}

# When building a tree, a node is (hash, text length, serialized subtree). When reading one, it is
# (hash, text start, text end, subtree start byte, subtree end byte).
_SerializedNode = tuple[bytes, int, bytes]
_ParsedNode = tuple[bytes, int, int, int, int]


def _build_leaf(sentence: str) -> _SerializedNode:
    digest = hashlib.sha256(b"\0" + sentence.encode()).digest()[:_HASH_BYTES]
    return digest, len(sentence), struct.pack(_RECORD_FORMAT, digest, len(sentence), 1)


def _build_parent(children: Sequence[_SerializedNode]) -> _SerializedNode:
    digests, lengths, records = zip(*children) if children else ((), (), ())
    digest = hashlib.sha256(b"\1" + b"".join(digests)).digest()[:_HASH_BYTES]
    descendants = b"".join(records)
    return (
        digest,
        sum(lengths),
        struct.pack(
            _RECORD_FORMAT, digest, sum(lengths), 1 + len(descendants) // _RECORD_BYTES
        )
        + descendants,
    )


def build_tree(text: str) -> bytes:
    sections = [[]]
    for paragraph in _PARAGRAPH.findall(text):
        node = _build_parent(list(map(_build_leaf, _SENTENCE.findall(paragraph))))
        sections[-1].append(node)
        if paragraph.endswith("\n\n") or node[0][0] % PARAGRAPHS_PER_SECTION == 0:
            sections.append([])
    return _build_parent([_build_parent(section) for section in sections if section])[2]


def _nodes(tree: bytes, start: int, place: int, stop: int) -> list[_ParsedNode]:
    """Parse the sibling nodes in ``tree[place:stop]``, whose text begins at offset ``start``."""
    siblings = []
    while place < stop:
        digest, length, n_records = struct.unpack_from(_RECORD_FORMAT, tree, place)
        siblings.append(
            (
                digest,
                start,
                start := start + length,
                place,
                place := place + n_records * _RECORD_BYTES,
            )
        )
    return siblings


def _read_children(tree: bytes, parents: Sequence[_ParsedNode]) -> list[_ParsedNode]:
    return [
        node
        for _, start, _, offset, stop in parents
        for node in _nodes(tree, start, offset + _RECORD_BYTES, stop)
    ]


def _align_nodes(
    left: Sequence[_ParsedNode], right: Sequence[_ParsedNode]
) -> list[tuple[int, int]]:
    """Pair the n-th occurrences of each hash and return the longest increasing subsequence of index pairs."""
    indices_by_hash = defaultdict(deque)
    for j, node in enumerate(right):
        indices_by_hash[node[0]].append(j)
    tails, chains = [], [None]
    for i, node in enumerate(left):
        if indices_by_hash[node[0]]:
            length = bisect_left(tails, j := indices_by_hash[node[0]].popleft())
            tails[length : length + 1], chains[length + 1 : length + 2] = [j], [
                ((i, j), chains[length])
            ]
    pairs, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        pairs.append(pair)
    return pairs[::-1]


def locate_edits(tree: bytes, other: bytes) -> list[tuple[int, int, int, int]]:
    """Return the changed spans of one text and their replacement spans in the other, skipping equal subtrees."""

    def find_matching_spans(
        left: list[_ParsedNode], right: list[_ParsedNode]
    ) -> list[tuple[int, int, int, int]]:
        matches, i, j = [], 0, 0
        for next_i, next_j in [*_align_nodes(left, right), (len(left), len(right))]:
            if i < next_i and j < next_j:
                matches += find_matching_spans(
                    _read_children(tree, left[i:next_i]),
                    _read_children(other, right[j:next_j]),
                )
            if next_i < len(left):
                matches.append((*left[next_i][1:3], *right[next_j][1:3]))
            i, j = next_i + 1, next_j + 1
        return matches

    (root,), (other_root,) = _nodes(tree, 0, 0, len(tree)), _nodes(
        other, 0, 0, len(other)
    )
    edits, prev_end, other_prev_end = [], 0, 0
    for start, end, other_start, other_end in [
        *find_matching_spans([root], [other_root]),
        (root[2], 0, other_root[2], 0),
    ]:
        if (prev_end, other_prev_end) != (start, other_start):
            edits.append((prev_end, start, other_prev_end, other_start))
        prev_end, other_prev_end = end, other_end
    return edits


def _compare_pair(tree: bytes | None, other: bytes | None) -> tuple[float, list] | None:
    if tree is None or other is None:
        return None
    edits = locate_edits(tree, other)
    n_chars = (
        struct.unpack_from(_RECORD_FORMAT, tree)[1]
        + struct.unpack_from(_RECORD_FORMAT, other)[1]
    )
    n_edited = sum(
        end - start + other_end - other_start
        for start, end, other_start, other_end in edits
    )
    return 1 - n_edited / max(n_chars, 1), edits


def compare_trees(tree: Column | str, other: Column | str) -> Column:
    """Diff two serialized trees, returning a struct of ``likeness`` and ``edits``, or null if either is null.

    Each edit replaces the code points in ``[start, end)`` with those in ``[other_start, other_end)``.
    ``likeness`` is the unedited fraction of both texts, so it is 1 only for identical texts. The original
    texts are not needed.
    """

    def compare(trees: pa.Array, other_trees: pa.Array) -> pa.Array:
        results = (
            _compare_pair(tree.as_py(), other.as_py())
            for tree, other in zip(trees, other_trees)
        )
        return pa.array(results, pa.struct(_COMPARISON_FIELDS))

    return arrow_udf(compare, f"struct<{_COMPARISON_SCHEMA}>")(tree, other)


def fingerprint_documents(docs: DataFrame, versions: Sequence[str] = ()) -> DataFrame:
    """Add each text's Merkle ``tree`` and ``fingerprint`` (the root hash in hex). Null texts count as empty.

    ``versions`` names additional text columns to compare against. If given, the output struct ``versions`` has
    a field for each, holding its ``fingerprint`` and the ``compare_trees`` result for ``text`` against it.
    Output columns replace input columns of the same name. No shuffle is required.
    """

    def fingerprint_row(
        text: pa.Scalar, *other_texts: pa.Scalar
    ) -> tuple[bytes, str, list]:
        tree, *other_trees = (
            build_tree(value.as_py() or "") for value in (text, *other_texts)
        )
        comparisons = [
            (other[:_HASH_BYTES].hex(), *_compare_pair(tree, other))
            for other in other_trees
        ]
        return tree, tree[:_HASH_BYTES].hex(), comparisons

    def fingerprint_batch(*columns: pa.Array) -> pa.Array:
        versions_type = pa.list_(
            pa.struct({"fingerprint": pa.string(), **_COMPARISON_FIELDS})
        )
        fields = {
            "tree": pa.binary(),
            "fingerprint": pa.string(),
            "versions": versions_type,
        }
        return pa.array(map(fingerprint_row, *columns), pa.struct(fields))

    schema = f"struct<tree: binary, fingerprint: string, versions: array<struct<fingerprint: string, {_COMPARISON_SCHEMA}>>>"
    version_columns = [make_valid_utf8(col("carried")[name]) for name in versions]
    df = pack_extra_columns(docs).withColumn(
        "found", arrow_udf(fingerprint_batch, schema)("text", *version_columns)
    )
    output_exprs = {"tree": "found.tree", "fingerprint": "found.fingerprint"}
    if versions:
        version_fields = ", ".join(
            f"found.versions[{i}] as {quoted(name)}" for i, name in enumerate(versions)
        )
        output_exprs["versions"] = f"struct({version_fields})"
    return unpack_extra_columns(df, docs, **output_exprs)
