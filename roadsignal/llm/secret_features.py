"""Tokenize texts and extract shape, context and document-level features for each token.

A token is a run of letters and digits, or any other single non-whitespace character. A *candidate* is a run
of tokens that could form one credential: contiguous letters, digits and ``+/_.-``.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

from roadsignal.llm import arrays

FEATURE_BITS = 18

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _FOREIGN, _JOINER, _SIGN = (
    1 << bit for bit in range(7)
)
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT | _FOREIGN
_CHAR_CLASS_MEMBERS = {
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _NOT_HEX: set(string.ascii_letters) - set(string.hexdigits),
    _FOREIGN: set(map(chr, range(128, 256))),
    _JOINER: "+/_.-",
    _SIGN: set(map(chr, range(128)))
    - set(string.ascii_letters + string.digits + string.whitespace + "+/_.-"),
}
_BYTE_CLASSES = np.array(
    [
        sum(bit for bit, members in _CHAR_CLASS_MEMBERS.items() if chr(b) in members)
        for b in range(256)
    ],
    np.uint8,
)
_SIZE_BUCKETS = np.searchsorted(
    [1, 2, 3, 5, 8, 12, 16, 20, 24, 32, 48], np.arange(49), "right"
).astype(np.uint32)
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_CASE_BITS = np.uint64(0x2020202020202020)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Tokens(NamedTuple):
    """Token byte positions, per-text token offsets, and one row of hashed feature indices per template."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    features: np.ndarray


def _size_bucket(sizes: np.ndarray) -> np.ndarray:
    return _SIZE_BUCKETS.take(sizes, mode="clip")


def _hash_features(templates: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    features = np.empty((len(templates), len(templates[0][0])), np.uint32)
    for template_idx, (feature, parts) in enumerate(zip(features, templates)):
        feature[:] = template_idx + 1
        for part in parts:
            feature *= _HASH_MULTIPLIER
            feature ^= feature >> 15
            feature += part
        feature *= _HASH_MULTIPLIER
    return features >> 32 - FEATURE_BITS


def extract_token_features(data: np.ndarray, text_offsets: np.ndarray) -> Tokens:
    """Tokenize the UTF-8 texts delimited by ``text_offsets``. Each text's features are independent of other texts."""
    classes = _BYTE_CLASSES.take(data)
    in_word = classes & _ALPHANUMERIC > 0
    is_non_whitespace = classes > 0
    continues_word = np.append(in_word & np.roll(in_word, 1), False)
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_non_whitespace & ~continues_word[:-1])
    ends = np.flatnonzero(is_non_whitespace & ~continues_word[1:]) + 1
    offsets = np.searchsorted(starts, text_offsets)
    lengths = ends - starts
    n_tokens = np.diff(offsets)

    def get_neighbour(values: np.ndarray, shift: int) -> np.ndarray:
        """Return the value ``shift`` positions from each token, or 0 beyond the text boundary."""
        shifted = np.roll(values, -shift)
        n_outside = np.minimum(n_tokens, abs(shift))
        shifted[
            arrays.concat_ranges(
                offsets[1:] - n_outside if shift > 0 else offsets[:-1], n_outside
            )
        ] = 0
        return shifted

    leading_bytes = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )[starts]
    word_hash = arrays.mix64(
        (leading_bytes | _CASE_BITS) & _PREFIX_MASKS.take(lengths, mode="clip")
    ).astype(np.uint32)
    prefix = (leading_bytes & _PREFIX_MASKS[:5].take(lengths, mode="clip")).astype(
        np.uint32
    )
    token_classes = np.bitwise_or.reduceat(classes, starts).astype(np.uint32)
    is_adjacent = (get_neighbour(ends, -1) == starts) & (starts > 0)
    shape = token_classes << 5 | _size_bucket(lengths) << 1 | is_adjacent

    is_candidate_start = ~is_adjacent | (
        (token_classes | get_neighbour(token_classes, -1)) & _SIGN > 0
    )
    candidate_starts = np.flatnonzero(is_candidate_start)
    candidate_idx = np.cumsum(is_candidate_start) - 1
    alnum_classes = classes & _ALPHANUMERIC
    transitions = np.flatnonzero(
        continues_word[:-1] & (alnum_classes != np.roll(alnum_classes, 1))
    )
    n_transitions = np.bincount(
        np.searchsorted(starts[candidate_starts], transitions, "right") - 1,
        minlength=len(candidate_starts),
    )
    candidate_classes = np.bitwise_or.reduceat(token_classes, candidate_starts) << 4
    candidate_shape = (
        candidate_classes | _size_bucket(np.add.reduceat(lengths, candidate_starts))
    ).take(candidate_idx)
    candidate_transitions = (candidate_classes | _size_bucket(n_transitions)).take(
        candidate_idx
    )

    # Treat the word before a candidate as its key name, skipping quotes, assignment operators and other symbols.
    is_word = token_classes & _ALPHANUMERIC > 0
    is_assignment = (prefix == ord("=")) | (prefix == ord(":"))
    key_name_hash = np.zeros_like(word_hash)
    is_assigned = np.zeros_like(is_word)
    for _ in range(4):
        key_name_hash = get_neighbour(np.where(is_word, word_hash, key_name_hash), -1)
        is_assigned = get_neighbour(~is_word & (is_assignment | is_assigned), -1)
    first_token_idx = candidate_starts.take(candidate_idx)
    key_name_hash = key_name_hash.take(first_token_idx)
    is_assigned = is_assigned.take(first_token_idx)

    n_assignments = np.diff(np.searchsorted(np.flatnonzero(is_assignment), offsets))
    doc_features = np.repeat(
        _size_bucket(100 * n_assignments // np.maximum(n_tokens, 1)) << 1
        | (n_tokens > 50),
        n_tokens,
    )

    next_shape = get_neighbour(shape, 1)
    templates = [
        (is_word, is_candidate_start),
        (shape,),
        (prefix,),
        (prefix.take(first_token_idx), candidate_shape & 15),
        (candidate_shape, is_candidate_start),
        (candidate_transitions, is_candidate_start),
        (get_neighbour(shape, -1), is_candidate_start),
        (next_shape, np.where(is_word, 0, prefix)),
        (get_neighbour(word_hash, -1),),
        (get_neighbour(word_hash, 1), next_shape & 1),
        (key_name_hash, is_assigned, is_word),
        (key_name_hash, candidate_shape >> 4 & _DIGIT),
        (doc_features, candidate_shape >> 4 & _DIGIT),
    ]
    return Tokens(starts, ends, offsets, _hash_features(templates))
