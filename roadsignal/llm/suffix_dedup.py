"""Deduplicate long byte substrings, keeping each only in the first document that contains it."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from roadsignal.llm import arrays
from roadsignal.llm.collection_bwt import sorted_suffixes
from roadsignal.llm.repeats import Alphabet, Excerpts, anchors_at, remove_repeats
from roadsignal.runtime import get_shared_folder

MIN_BYTES = 50

_BYTES = Alphabet(
    bytes, partial(np.frombuffer, dtype=np.uint8), bytes, b"", rarely_repeated_length=28
)


def _find_earlier_duplicates(
    excerpts: Excerpts, min_bytes: int, scratch_dir: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the excerpt index and byte offset of each window that also occurs in an earlier document.

    Relies on identical windows being adjacent in sorted suffix order.
    """
    data, offsets = arrays.flatten_binary_column(excerpts.texts)
    anchors = anchors_at(data, offsets[:-1], min_bytes, _BYTES.reach(min_bytes))
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    # Excerpts are already deduplicated, so one with a unique anchor cannot match any other.
    candidates = np.flatnonzero(counts[inverse] > 1)
    candidate_texts = excerpts.texts.take(candidates)
    with sorted_suffixes(candidate_texts, min_bytes, scratch_dir) as index:
        matches_previous = np.concatenate(
            [page.common >= min_bytes for page in index.pages()]
        )
        suffix_ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        starts = index.locate(suffix_ranks)
    offsets = arrays.flatten_binary_column(candidate_texts)[1]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    docs = excerpts.first_docs[candidates[text_indices]]
    is_group_start = ~matches_previous[suffix_ranks]
    is_duplicate = (
        docs
        > np.minimum.reduceat(docs, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    return (
        candidates[text_indices[is_duplicate]],
        (starts - offsets[text_indices])[is_duplicate],
    )


def remove_earlier_strings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    scratch_dir: str | None = None,
    **layout: int,
) -> DataFrame:
    """Remove every byte covered by a window of ``min_bytes`` bytes that also occurs in a document with a smaller ID.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (byte offsets, end exclusive)
    and the ``kept`` bytes, which are binary because a span may split a multibyte character. Matches are computed
    on the original input and never cross document boundaries. Rows with the same ID are not deduplicated against
    each other, and null IDs sort last. Nothing is removed from texts that are null, empty or shorter than
    ``min_bytes``.

    Each shard runs an external suffix sort in ``scratch_dir``, which defaults to the session's shared folder and
    must be accessible to Arrow. ``layout`` forwards size options to ``remove_repeats``.
    """
    find_duplicates = partial(
        _find_earlier_duplicates,
        min_bytes=min_bytes,
        scratch_dir=scratch_dir or get_shared_folder(docs.sparkSession),
    )
    result = remove_repeats(
        docs, _BYTES, min_bytes, find_duplicates, within_documents=False, **layout
    )
    return result.selectExpr(
        "doc_id", "n_units as n_bytes", "n_removed", "spans", "kept"
    )
