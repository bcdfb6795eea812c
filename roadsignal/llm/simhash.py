"""Group near-duplicate documents by their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from roadsignal.functions.sql import aliased_columns
from roadsignal.llm.documents import (
    ROW_KEY,
    pack_extra_columns,
    unpack_extra_columns,
    texts,
)
from roadsignal.llm.pigeonhole import hamming_links
from roadsignal.operators.skew import join_back
from roadsignal.runtime import materialize, materialize_with_metrics
from roadsignal.spatial.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SHINGLE_SEED = 42
_FINGERPRINTS_SCHEMA = (
    "doc_id long, row_key struct<id: long, content: long>, fingerprint long"
)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = b"".join(
            _fingerprint(text.as_buffer().to_pybytes(), shingle_words)
            for text in batch["text"]
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(np.frombuffer(fingerprints, np.int64))
        )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each distinct fingerprint's group, and each group's representative row."""
    keyed_df = texts(docs).selectExpr("*", f"{ROW_KEY} as row_key")
    fingerprints = materialize(
        keyed_df.mapInArrow(
            partial(_fingerprint_batches, shingle_words=shingle_words),
            _FINGERPRINTS_SCHEMA,
        )
    )
    first_row_expr = "min(struct(doc_id is null as lacks_id, doc_id, row_key))"
    distinct = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(
            *aliased_columns(weight="count(1)", first=first_row_expr)
        )
    )
    components = (
        connected_components(hamming_links(distinct, max_distance))
        .join_side()
        .toDF("fingerprint", "leader")
    )
    members = distinct.rows.join(components, "fingerprint", "left")
    members = members.selectExpr(
        "fingerprint", "weight", "first", "coalesce(leader, fingerprint) as leader"
    )
    return (
        fingerprints,
        members,
        members.groupBy("leader").agg(
            *aliased_columns(n_members="count(1)", first="min(first)")
        ),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest ID in its group).

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lowercasing. Text shorter than ``shingle_words`` is a single shingle, and null or blank text
    has fingerprint 0.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    Fingerprints are deduplicated before the search, which finds every such pair. ``component_id`` is null only
    if every ID in the group is null.
    """
    fingerprints, members, groups = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    group_ids = groups.selectExpr("leader", "n_members", "first.doc_id as component_id")
    labelled_df = join_back(members, group_ids, ["leader"], "n_members").select(
        "fingerprint", "weight", "component_id"
    )
    return join_back(fingerprints, labelled_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest ID and preserving all columns."""
    retained_keys = materialize_with_metrics(
        _cluster_fingerprints(docs, shingle_words, max_distance)[2].select(
            "first.row_key"
        )
    )
    deduplicated_df = (
        pack_extra_columns(docs)
        .selectExpr("*", f"{ROW_KEY} as row_key")
        .dropDuplicates(["row_key"])
    )
    return unpack_extra_columns(
        deduplicated_df.join(retained_keys.join_side(), "row_key"), docs
    )
