"""An FM-index over integer sequences, with matching statistics by backward search (Ohlebusch, Gog and Kügel)."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class WaveletTree:
    """Stores a sequence as one packed bit vector per symbol bit, with the nodes of each level concatenated."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            words = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view("<u8")
            ones = np.bitwise_count(words)
            self.levels.append(
                (
                    words,
                    np.cumsum(ones, dtype=np.int32) - ones,
                    len(bits) - int(bits.sum()),
                )
            )
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of all smaller symbols plus equal symbols before each position."""
        for level, (words, ones_before, n_zeros) in enumerate(self.levels):
            word_index = positions >> 6
            mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
            ones = ones_before.take(word_index) + np.bitwise_count(
                words.take(word_index) & mask
            )
            positions = np.where(symbols >> level & 1, n_zeros + ones, positions - ones)
        return positions


def _build_suffix_array(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling. The text must end in a unique symbol."""
    levels = []
    base = int(ranks.max(initial=0)) + len(ranks) + 1
    while True:
        levels.append(ranks.astype(np.int32))
        distinct, ranks = np.unique(
            ranks * base + np.roll(ranks, -(1 << len(levels) - 1)), return_inverse=True
        )
        if len(distinct) == len(ranks):
            break
    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(ranks))
    lcp = np.zeros(len(suffix_array[1:]), np.int64)
    for level in reversed(range(len(levels))):
        lcp += (
            levels[level][suffix_array[:-1] + lcp]
            == levels[level][suffix_array[1:] + lcp]
        ) << level
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each positive value. The first value must be 0."""
    prev_indices = np.arange(len(values), dtype=np.int32) - 1
    unresolved = np.flatnonzero(values)
    while len(
        unresolved := unresolved[values[prev_indices[unresolved]] >= values[unresolved]]
    ):
        prev_indices[unresolved] = prev_indices[prev_indices[unresolved]]
    return np.where(values > 0, prev_indices, 0)


class FmIndex:
    """Counts substring occurrences in a set of sequences without storing the sequences or their suffix array."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        """Index the sequences delimited by ``offsets``. Symbols are small non-negative integers."""
        n_sequences = len(offsets) - 1
        text = np.insert(
            symbols.astype(np.int64) + n_sequences, offsets[1:], np.arange(n_sequences)
        )
        suffix_array, lcp = _build_suffix_array(text)
        self.n_rows = len(text)
        self.n_symbols = int(symbols.max(initial=-1)) + 1
        self.transform = WaveletTree(
            np.maximum(text[suffix_array - 1] - n_sequences + 1, 0).astype(np.int32)
        )
        self.common = np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
        self.wider_from = _previous_smaller(self.common)
        self.wider_to = self.n_rows - _previous_smaller(self.common[::-1])[::-1]

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position that occurs at least ``min_counts`` times.

        ``min_counts`` has one threshold per query sequence. All sequences are scanned right to left in lockstep.
        A match that cannot be extended by the next symbol falls back to its parent LCP interval and is retried.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        is_nonempty = np.diff(offsets) > 0
        position = offsets[1:][is_nonempty] - 1
        start = offsets[:-1][is_nonempty]
        min_counts = min_counts[is_nonempty]
        length = np.zeros(len(position), np.int64)
        interval = np.repeat([[0], [self.n_rows]], len(position), axis=1)
        while len(position):
            next_interval = self.transform.sorted_place(symbols[position] + 1, interval)
            can_extend = (next_interval[1] - next_interval[0] >= min_counts) & (
                symbols[position] < self.n_symbols
            )
            should_advance = can_extend | (length == 0)
            boundary = np.where(
                self.common[interval[0]] > self.common[interval[1]], *interval
            )
            interval = np.where(
                can_extend,
                next_interval,
                [self.wider_from[boundary], self.wider_to[boundary]],
            )
            match_lengths[position] = length = np.where(
                can_extend, length + 1, self.common[boundary]
            )
            position = position - should_advance
            if not (active := position >= start).all():
                position = position[active]
                start = start[active]
                min_counts = min_counts[active]
                length = length[active]
                interval = np.ascontiguousarray(interval[:, active])
        return match_lengths
