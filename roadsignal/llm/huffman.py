"""Canonical, length-limited Huffman codes over token ids."""

from __future__ import annotations

import numpy as np

# A code must fit in the 32-bit window that is read from its starting byte.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` by package-merge (Larmore and Hirschberg); 0 for unused ids."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, levels = np.zeros(0, np.int64), []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        self.width = int(lengths.max(initial=1))
        ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        n_entries = 1 << (self.width - lengths[ids].astype(np.int64))
        self.left_aligned = np.zeros(len(lengths), np.uint64)
        self.left_aligned[ids] = (np.cumsum(n_entries) - n_entries).astype(
            np.uint64
        ) << np.uint64(64 - self.width)
        # Decoding table indexed by the next ``width`` bits; each entry packs the id above a 5-bit code length.
        self.table = np.repeat((ids << 5 | lengths[ids]).astype(np.uint32), n_entries)

    def encode(self, ids: np.ndarray, stride: int) -> tuple[bytes, np.ndarray]:
        """Encode non-empty ``ids`` MSB first, returning the payload and the bit offset of every ``stride``-th code."""
        lengths = self.lengths.take(ids)
        codes = self.left_aligned.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code")
        bit_offsets = np.cumsum(lengths) - lengths
        # Codes are short, so one starts in every 32-bit word (except possibly the last) and spans at most two words.
        word_starts = np.flatnonzero(
            np.diff(bit_offsets.view(np.int64) >> 5, prepend=-1)
        )
        word_pairs = np.bitwise_or.reduceat(
            codes >> (bit_offsets & np.uint64(31)), word_starts
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> np.uint64(32)
        words[1:] |= word_pairs.astype(np.uint32)
        n_bytes = (int(bit_offsets[-1] + lengths[-1]) + 7) // 8
        return words.astype(">u4").tobytes()[:n_bytes], bit_offsets[::stride].astype(
            np.int64
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, stride: int, start: int, end: int
    ) -> np.ndarray:
        """Decode the ids at positions ``[start, end)``, vectorized across the blocks between checkpoints."""
        padded = payload + bytes(stride * MAX_CODE_BITS // 8 + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = checkpoints[start // stride : -(-end // stride)].copy()
        entries = np.empty((stride, len(bit_offsets)), np.uint32)
        for step in range(stride):
            lookahead = windows.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            entries[step] = self.table.take(
                lookahead >> np.uint32(32 - self.width), mode="clip"
            )
            bit_offsets += entries[step] & 31
        return (entries.T >> 5).ravel()[start % stride :][: end - start]
