"""Pack documents into fixed-length training sequences, splitting only those longer than a sequence."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadsignal.llm import arrays
from roadsignal.llm.tokens import BATCH_TEXT_BYTES, tokenize

SEQUENCE_TOKENS = 2048
MAX_OPEN_BINS = 1024
STREAM_DOCUMENTS = 8192

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"


class BestFit:
    """Online best-fit bin packing with at most ``max_open`` open bins (Csirik and Johnson).

    ``free_spaces`` is a bitmask where bit f is set if an open bin has exactly f free capacity, so a shift and
    the lowest set bit give the best-fitting bin for an item. If a new bin would exceed the limit, the fullest
    open bin is closed.
    """

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.free_spaces = self.n_open = self.n_bins = 0
        self.bins_with: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if self.free_spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self.n_open == self.max_open and length < self.capacity:
                self._take_tightest(0)
            bin_id, free_space = self.n_bins, self.capacity
            self.n_bins += 1
        if free_space > length:
            self.bins_with[free_space - length].append(bin_id)
            self.free_spaces |= 1 << free_space - length
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        candidate_mask = self.free_spaces >> length
        free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self.bins_with[free_space].pop()
        if not self.bins_with[free_space]:
            self.free_spaces ^= 1 << free_space
        self.n_open -= 1
        return bin_id, free_space


def _pack_batch(
    docs: pa.RecordBatch, id_type: np.dtype, packer: BestFit, stream_id: int
) -> pa.RecordBatch:
    ids, offsets = arrays.flatten_binary_column(docs["ids"], id_type)
    n_pieces = -(-np.diff(offsets) // packer.capacity)
    doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_idx = arrays.concat_ranges(0, n_pieces)
    boundaries = np.append(
        0, offsets[doc_idx + 1] - (n_pieces[doc_idx] - 1 - piece_idx) * packer.capacity
    )
    bin_ids, bin_offsets = np.array(
        list(map(packer.place, np.diff(boundaries).tolist()))
    ).T
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": boundaries[:-1] - offsets[doc_idx],
            "length": np.diff(boundaries),
            "sequence_id": (stream_id << 32) + bin_ids,
            "offset": bin_offsets,
            "ids": arrays.binary_column(ids.astype("<u4"), boundaries),
        }
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
    stream_documents: int = STREAM_DOCUMENTS,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    The output columns are ``doc_id``, ``piece``, ``start``, ``length``, ``sequence_id``, ``offset`` and ``ids``.
    ``start`` is the piece's position in its document, ``offset`` is its position in its sequence, and ``ids``
    holds little-endian unsigned 32-bit integers.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields only that token. A
    document longer than ``sequence_tokens`` is split into full-length pieces, with any remainder as the first
    piece. Every row is packed, including duplicates and rows with a null id.

    Documents are hash-partitioned into streams of about ``stream_documents``, each with its own ``open_bins``.
    A stream is processed in groups (``wave``) that roughly fill those bins. Each group is sorted longest piece
    first, so short pieces can fill the gaps while the bins are still open. The result does not depend on the
    order or partitioning of ``docs``.
    """
    if min(sequence_tokens, open_bins, stream_documents) < 1:
        raise ValueError("sequences, open bins and streams must have a positive size")
    tokens, id_type = tokenize(docs, tokenizer_path, end_id)
    n_docs = max(docs.count(), 1)
    n_streams = math.ceil(n_docs / stream_documents)
    n_waves = n_streams * math.ceil(n_docs / n_streams / (2 * open_bins))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream_id = packer = None
        # Spool the input: a task can deadlock if it writes bulk output while Spark is still sending on the same socket.
        for batch in arrays.spool_batches(
            arrays.split_batches_by_size(batches, "ids", BATCH_TEXT_BYTES)
        ):
            stream_ids = batch["stream"].to_numpy()
            for stream_id, first_row, n_rows in zip(
                *np.unique(stream_ids, return_index=True, return_counts=True)
            ):
                if stream_id != current_stream_id:
                    current_stream_id = stream_id
                    packer = BestFit(sequence_tokens, open_bins)
                yield _pack_batch(
                    batch.slice(first_row, n_rows), id_type, packer, stream_id
                )

    bucketed = tokens.selectExpr(
        "*", f"pmod(xxhash64(doc_id, ids), {n_waves}) as wave"
    ).selectExpr(
        "*",
        f"wave % {n_streams} as stream",
        f"pmod(-(length(ids) div {id_type.itemsize}), {sequence_tokens}) as space_left",
    )
    ordered = bucketed.repartition("stream").sortWithinPartitions(
        "stream", "wave", "space_left", "doc_id", "ids"
    )
    return ordered.mapInArrow(pack_partition, _PIECES_SCHEMA)
