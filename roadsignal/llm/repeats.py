"""Remove duplicate windows from a corpus using shard-local indexes.

Sharding by document would miss duplicates across shards, so shards hold excerpts instead, partitioned so that
identical windows are always co-located. A window's *anchor* is the minimum hash of its sub-windows (its
minimizer), and an *excerpt* is a run of windows with the same anchor. The corpus is shuffled once into blocks
of documents, and each block is then processed in three passes:

1. Emit the block's anchors to find those that occur more than once in the corpus. Only their windows can be
   duplicates. The anchor of a run that may contain duplicates itself, such as periodic text, counts twice.
2. Send the excerpts with those anchors to the anchors' shards, whose indexes check every window.
3. Remove the duplicate windows from the block's documents.

Hashes are only used for routing; the indexes compare text, so the result is exact. A block sends each distinct
anchor and excerpt once, and the windows of a hot anchor are routed individually by content hash, so neither
copies nor boilerplate cause shard skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from roadsignal.llm import arrays
from roadsignal.llm.documents import partition_count, text_bytes, texts

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 8 << 20
COMMON_ANCHOR_THRESHOLD = 20_000

_MAX_EXCERPT_WINDOWS = 28
_HASH_BATCH_SIZE = 1 << 15
_UNIQUE, _SHARED, _COMMON = range(3)
_MAX_ID_SENTINEL = np.iinfo(np.int64).max

_ANCHORS_SCHEMA = "shard int, block int, first int, keys array<int>, log_counts binary"
_EXCERPTS_SCHEMA = "shard int, block int, first int, lengths binary, texts binary, first_docs binary, recurs binary"
_RESPONSES_SCHEMA = "block int, first int, answers binary"
_RESULT_SCHEMA = "doc_id long, n_units long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class Alphabet:
    """Defines how to split UTF-8 text into units, encode the units as integers, and join them back into text."""

    split: Callable[[bytes], Sequence]
    codes: Callable[[Sequence], np.ndarray]
    join: Callable[[Sequence], bytes]
    separator: bytes
    rarely_repeated_length: int

    def reach(self, window: int) -> int:
        """Return the number of sub-windows per window, which is also the maximum number of windows per excerpt."""
        return min(
            max(window - self.rarely_repeated_length + 1, 1), _MAX_EXCERPT_WINDOWS
        )


@dataclass(frozen=True)
class Excerpts:
    """Distinct texts, each with its minimum document id and a flag for whether it occurs more than once."""

    texts: pa.Array
    first_docs: np.ndarray
    recurs: np.ndarray

    @classmethod
    def merged(
        cls, texts: pa.Array, doc_ids: np.ndarray, recurs: np.ndarray
    ) -> tuple[Excerpts, np.ndarray]:
        """Deduplicate ``texts``, returning the distinct excerpts and the excerpt index of each input."""
        encoded = texts.dictionary_encode()
        excerpt_idx = encoded.indices.to_numpy()
        first_docs = np.full(len(encoded.dictionary), _MAX_ID_SENTINEL)
        np.minimum.at(first_docs, excerpt_idx, doc_ids)
        return (
            cls(
                encoded.dictionary, first_docs, np.bincount(excerpt_idx, 1 + recurs) > 1
            ),
            excerpt_idx,
        )


# Returns the windows to remove from each excerpt's first document, as excerpt indices and offsets.
ShardIndex = Callable[[Excerpts], tuple[np.ndarray, np.ndarray]]


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce every sliding window of ``width`` values, doubling the covered length in each iteration."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _anchor_changes(
    codes: np.ndarray, window: int, n_subwindows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the new anchor at each position."""
    factors = arrays.mix64(np.arange(1, window + 1, dtype=np.uint64)) | np.uint64(1)
    positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(codes) - window + 1, _HASH_BATCH_SIZE):
        batch = codes[start : start + _HASH_BATCH_SIZE + window - 1].astype(np.uint64)
        hashes = _sliding_reduce(
            batch,
            window - n_subwindows + 1,
            lambda left, right, length: left * factors[length] + right,
        )
        minimizers = _sliding_reduce(
            arrays.mix64(hashes),
            n_subwindows,
            lambda left, right, _: np.minimum(left, right),
        )
        changes = arrays.run_offsets(minimizers)[:-1]
        positions.append(start + changes)
        anchors.append(arrays.mix64(minimizers[changes]))
    return np.concatenate(positions), np.concatenate(anchors)


def anchors_at(
    codes: np.ndarray, starts: np.ndarray, window: int, n_subwindows: int
) -> np.ndarray:
    """Return the anchors of the windows at ``starts``."""
    changes, anchors = _anchor_changes(codes, window, n_subwindows)
    return anchors[np.searchsorted(changes, starts, "right") - 1]


def _may_have_duplicate_windows(
    codes: np.ndarray, starts: np.ndarray, n_windows: np.ndarray, window: int
) -> np.ndarray:
    """Flag runs where the units shared by all windows recur at a small shift, as they must if two windows are equal."""
    first = starts + n_windows - 1
    last = starts + window - 1
    is_candidate = np.zeros(len(starts), bool)
    probe_positions = (first, (first + last) // 2, last)
    for shift in range(1, n_windows.max(initial=0)):
        runs = np.flatnonzero(n_windows > shift)
        for positions in probe_positions:
            runs = runs[codes[positions[runs]] == codes[positions[runs] + shift]]
        is_candidate[runs] = True
    return is_candidate


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [
            compress(values[start:end].tobytes())
            for start, end in pairwise(offsets.tolist())
        ],
        pa.binary(),
    )


def _unpack_column(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    parts = list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))
    values = np.frombuffer(b"".join(parts), dtype)
    return values, arrays.lengths_to_offsets(list(map(len, parts))) // values.itemsize


def _build_responses(
    requests: pa.Table, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return requests.select(["block", "first"]).append_column(
        "answers", _packed(values, offsets)
    )


def _unpack_sorted_responses(responses: pa.Table, dtype) -> np.ndarray:
    return _unpack_column(responses.sort_by("first")["answers"], dtype)[0]


class _Block:
    """Documents split into runs of windows that share an anchor. Each pass rebuilds the same runs in the same order."""

    def __init__(self, docs: pa.Table, alphabet: Alphabet, window: int, n_shards: int):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.alphabet = alphabet
        self.window = window
        self.n_shards = n_shards
        self.number = docs["block"][0]
        self.doc_ids = docs["doc_id"]
        self.sortable_ids = docs["doc_id"].fill_null(_MAX_ID_SENTINEL).to_numpy()
        self.units = list(
            map(alphabet.split, docs["text"].cast(pa.large_binary()).to_pylist())
        )
        self.offsets = arrays.lengths_to_offsets(list(map(len, self.units)))

        self.codes = np.concatenate(list(map(alphabet.codes, self.units)))
        n_subwindows = alphabet.reach(window)
        changes, anchors = _anchor_changes(self.codes, window, n_subwindows)
        window_ends = np.maximum(self.offsets[1:] - window + 1, self.offsets[:-1])
        boundaries = np.sort(
            np.concatenate([changes, self.offsets, window_ends]), kind="stable"
        )
        doc_idx = np.searchsorted(self.offsets[:-1], boundaries[:-1], "right") - 1
        lengths = np.where(
            boundaries[:-1] < window_ends[doc_idx], np.diff(boundaries), 0
        )
        # Periodic text can keep the same anchor for more than ``n_subwindows`` windows, so split those runs.
        n_parts = -(-lengths // n_subwindows)
        run_idx = np.repeat(np.arange(len(lengths)), n_parts)
        part_offsets = arrays.concat_ranges(0, n_parts) * n_subwindows
        self.run_docs = doc_idx[run_idx]
        self.run_starts = boundaries[run_idx] + part_offsets
        self.run_windows = np.minimum(lengths[run_idx] - part_offsets, n_subwindows)
        self.run_anchors = anchors[
            np.searchsorted(changes, self.run_starts, "right") - 1
        ]

    def _shards(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.n_shards) >> np.uint64(32)
        ).astype(np.int32)

    def _messages(
        self, shards: np.ndarray, shard_offsets: np.ndarray, **payload: pa.Array
    ) -> pa.Table:
        first = shard_offsets[:-1].astype(np.int32)
        header = {
            "shard": shards[first],
            "block": pa.repeat(self.number, len(first)),
            "first": first,
        }
        return pa.table(header | payload)

    def report_anchors(self, within_documents: bool) -> pa.Table:
        may_repeat = within_documents and _may_have_duplicate_windows(
            self.codes, self.run_starts, self.run_windows, self.window
        )
        anchors, counts = np.unique(
            np.repeat(self.run_anchors, 1 + may_repeat), return_counts=True
        )
        shard_offsets = arrays.run_offsets(shards := self._shards(anchors))
        keys = arrays.list_column(anchors.astype(np.int32), shard_offsets)
        return self._messages(
            shards,
            shard_offsets,
            keys=keys,
            log_counts=_packed(np.log2(counts).astype(np.uint8), shard_offsets),
        )

    def _excerpts(self, anchor_types: np.ndarray):
        """Return the shared runs as (document, start, windows, excerpt), the distinct excerpts, and their shards."""
        anchor_types = anchor_types[np.unique(self.run_anchors, return_inverse=True)[1]]
        n_parts = np.where(
            anchor_types == _COMMON, self.run_windows, anchor_types == _SHARED
        )
        run_idx = np.repeat(np.arange(len(anchor_types)), n_parts)
        doc_idx = self.run_docs[run_idx]
        starts = arrays.concat_ranges(self.run_starts, n_parts)
        n_windows = np.where(
            anchor_types[run_idx] == _COMMON, 1, self.run_windows[run_idx]
        )

        local_starts = starts - self.offsets[doc_idx]
        join = self.alphabet.join
        units = self.units
        bounds = zip(
            doc_idx.tolist(),
            local_starts.tolist(),
            (local_starts + n_windows + self.window - 1).tolist(),
        )
        run_texts = pa.array(
            (join(units[doc][start:end]) for doc, start, end in bounds),
            pa.large_binary(),
        )
        excerpts, excerpt_idx = Excerpts.merged(
            run_texts, self.sortable_ids[doc_idx], np.zeros(len(run_idx), bool)
        )

        shard_keys = np.empty(len(excerpts.texts), np.uint64)
        shard_keys[excerpt_idx] = self.run_anchors[run_idx]
        hot_idx = np.unique(excerpt_idx[anchor_types[run_idx] == _COMMON])
        shard_keys[hot_idx] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, excerpts.texts.take(hot_idx).to_pylist()),
            np.uint64,
        )
        return (
            (doc_idx, starts, n_windows, excerpt_idx),
            excerpts,
            self._shards(shard_keys),
        )

    def send_excerpts(self, anchor_types: np.ndarray) -> pa.Table:
        _, excerpts, shards = self._excerpts(anchor_types)
        order = np.argsort(shards, kind="stable")
        shard_offsets = arrays.run_offsets(shards[order])
        data, offsets = arrays.flatten_binary_column(excerpts.texts.take(order))
        return self._messages(
            shards[order],
            shard_offsets,
            lengths=_packed(np.diff(offsets).astype(np.int32), shard_offsets),
            texts=_packed(data, offsets[shard_offsets]),
            first_docs=_packed(excerpts.first_docs[order], shard_offsets),
            recurs=_packed(excerpts.recurs[order], shard_offsets),
        )

    def _repeated_windows(
        self, anchor_types: np.ndarray, removal_masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and start of each window to remove, in ascending order."""
        (doc_idx, starts, n_windows, excerpt_idx), excerpts, shards = self._excerpts(
            anchor_types
        )
        masks = np.empty(len(shards), "<u4")
        masks[np.argsort(shards, kind="stable")] = removal_masks
        is_later = self.sortable_ids[doc_idx] > excerpts.first_docs[excerpt_idx]
        masks = (
            np.where(is_later, -1, masks[excerpt_idx].astype(np.int64))
            & ((1 << n_windows) - 1)
        ).astype("<u4")
        run_idx, offset = np.divmod(
            np.flatnonzero(np.unpackbits(masks.view(np.uint8), bitorder="little")), 32
        )
        return doc_idx[run_idx], starts[run_idx] + offset

    def cut_repeats(
        self, anchor_types: np.ndarray, removal_masks: np.ndarray
    ) -> pa.Table:
        doc_idx, starts = self._repeated_windows(anchor_types, removal_masks)
        first_windows = np.flatnonzero(
            (np.diff(doc_idx, prepend=-1) > 0)
            | (np.diff(starts, prepend=0) > self.window)
        )
        last_windows = np.append(first_windows, len(starts))[1:] - 1
        span_docs = doc_idx[first_windows]
        span_starts = starts[first_windows] - self.offsets[span_docs]
        span_ends = starts[last_windows] + self.window - self.offsets[span_docs]
        span_offsets = np.searchsorted(span_docs, np.arange(len(self.units) + 1))

        deduped_texts, join = [], self.alphabet.join
        for units, (first, last) in zip(self.units, pairwise(span_offsets.tolist())):
            gaps = zip(
                [0, *span_ends[first:last].tolist()],
                [*span_starts[first:last].tolist(), len(units)],
            )
            deduped_texts.append(
                self.alphabet.separator.join(join(units[a:b]) for a, b in gaps if a < b)
            )
        spans = arrays.list_column(
            pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"]),
            span_offsets,
        )
        columns = [
            self.doc_ids,
            np.diff(self.offsets),
            spans,
            pa.array(deduped_texts, pa.binary()),
        ]
        return pa.table(columns, ["doc_id", "n_units", "spans", "kept"])


def remove_repeats(
    docs: DataFrame,
    alphabet: Alphabet,
    window: int,
    index: ShardIndex,
    within_documents: bool,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    common_anchor: int = COMMON_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_units``, the maximal removed ``spans`` in units, ``n_removed`` and ``kept`` bytes per row.

    ``within_documents`` indicates whether ``index`` also detects duplicate windows within a single document.
    Each block holds about ``block_bytes`` of text, and each shard the shared excerpts from ``shard_bytes`` of text.
    Anchors with about ``common_anchor`` or more occurrences are hot keys. These three do not affect the result.
    """
    if window < 1:
        raise ValueError("a window must hold at least one unit")
    df = texts(docs)
    n_bytes = text_bytes(docs)
    n_blocks = partition_count(df, n_bytes, block_bytes)
    n_shards = partition_count(df, n_bytes, shard_bytes)

    def emit_anchors(block: pa.Table) -> pa.Table:
        return _Block(block, alphabet, window, n_shards).report_anchors(
            within_documents
        )

    def classify_anchors(requests: pa.Table) -> pa.Table:
        keys, offsets = arrays.flatten_list_column(requests["keys"])
        anchor_idx = pa.array(keys).dictionary_encode().indices.to_numpy()
        counts = np.bincount(
            anchor_idx, 2.0 ** _unpack_column(requests["log_counts"], np.uint8)[0]
        )
        anchor_types = np.select(
            [counts < 2, counts < common_anchor], [_UNIQUE, _SHARED], _COMMON
        )
        return _build_responses(
            requests, anchor_types.astype(np.uint8)[anchor_idx], offsets
        )

    def emit_excerpts(block: pa.Table, anchor_types: pa.Table) -> pa.Table:
        return _Block(block, alphabet, window, n_shards).send_excerpts(
            _unpack_sorted_responses(anchor_types, np.uint8)
        )

    def find_duplicates(requests: pa.Table) -> pa.Table:
        lengths, offsets = _unpack_column(requests["lengths"], np.int32)
        first_docs = _unpack_column(requests["first_docs"], np.int64)[0]
        excerpt_texts = arrays.binary_column(
            _unpack_column(requests["texts"], np.uint8)[0],
            arrays.lengths_to_offsets(lengths),
        )
        excerpts, excerpt_idx = Excerpts.merged(
            excerpt_texts, first_docs, _unpack_column(requests["recurs"], bool)[0]
        )
        duplicate_idx, window_offsets = index(excerpts)
        masks = np.zeros(len(excerpts.texts), np.int64)
        np.add.at(masks, duplicate_idx, 1 << window_offsets.astype(np.int64))
        masks = np.where(
            first_docs > excerpts.first_docs[excerpt_idx], -1, masks[excerpt_idx]
        )
        return _build_responses(requests, masks.astype(np.uint32), offsets)

    def remove_duplicates(block: pa.Table, responses: pa.Table) -> pa.Table:
        is_mask = responses["is_verdict"].to_numpy()
        anchor_types = responses.filter(~is_mask)
        removal_masks = responses.filter(is_mask)
        return _Block(block, alphabet, window, n_shards).cut_repeats(
            _unpack_sorted_responses(anchor_types, np.uint8),
            _unpack_sorted_responses(removal_masks, np.uint32),
        )

    def group_by_block():
        """Build an identical plan for each pass so Spark reuses the exchange and shuffles the texts only once."""
        return df.selectExpr(
            "*", f"int(pmod(xxhash64(doc_id, text), {n_blocks})) as block"
        ).groupBy("block")

    anchor_types_df = (
        group_by_block()
        .applyInArrow(emit_anchors, _ANCHORS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(classify_anchors, _RESPONSES_SCHEMA)
    )
    excerpts_df = (
        group_by_block()
        .cogroup(anchor_types_df.groupBy("block"))
        .applyInArrow(emit_excerpts, _EXCERPTS_SCHEMA)
    )
    removal_masks_df = excerpts_df.groupBy("shard").applyInArrow(
        find_duplicates, _RESPONSES_SCHEMA
    )
    responses_df = anchor_types_df.selectExpr("*", "false as is_verdict").union(
        removal_masks_df.selectExpr("*", "true")
    )
    result = (
        group_by_block()
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(remove_duplicates, _RESULT_SCHEMA)
    )
    return result.selectExpr(
        "*", "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) as n_removed"
    )
