"""Remove all occurrences of long word sequences that appear more than once in the corpus."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from roadsignal.llm.fm_index import FmIndex
from roadsignal.llm.repeats import Alphabet, Excerpts, remove_repeats

MIN_WORDS = 35


def _word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


_WORDS = Alphabet(bytes.split, _word_hashes, b" ".join, b" ", rarely_repeated_length=8)


def _find_duplicate_windows(
    excerpts: Excerpts, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the excerpt index and word offset of each duplicate window, using the shard's FM-index.

    An excerpt that occurs only once needs two matches, since it always matches itself.
    """
    words = pc.split_pattern(excerpts.texts, b" ")
    symbols = words.values.dictionary_encode().indices.to_numpy()
    offsets = words.offsets.to_numpy().astype(np.int64)
    match_lengths = FmIndex(symbols, offsets).matching_statistics(
        symbols, offsets, np.where(excerpts.recurs, 1, 2)
    )
    starts = np.flatnonzero(match_lengths >= min_words)
    excerpt_indices = np.searchsorted(offsets, starts, "right") - 1
    return excerpt_indices, starts - offsets[excerpt_indices]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, **layout: int
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs at another position.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` (zero-based word offsets, end
    exclusive) and the ``kept`` words, joined by single spaces. All occurrences are removed, including repeats
    within a document, so duplicate rows become empty regardless of their IDs. No words are removed from texts
    that are null, empty or shorter than ``min_words``. ``layout`` forwards size options to ``remove_repeats``.
    """
    find_duplicates = partial(_find_duplicate_windows, min_words=min_words)
    result = remove_repeats(
        docs, _WORDS, min_words, find_duplicates, within_documents=True, **layout
    )
    return result.selectExpr(
        "doc_id", "n_units as n_words", "n_removed", "spans", "string(kept) as kept"
    )
