"""Encode and decode texts with a SentencePiece model, using a Viterbi search that reuses common word prefixes.

The best path to a position in a word depends only on the preceding characters. Sorting a task's distinct
normalized words is equivalent to a depth-first trie traversal, so each word reuses the previous word's forward
pass for their common prefix and computes only its own suffix.

A unigram model selects the path with the highest total score. BPE scores only rank merges, so summing them
would produce id sequences that the model never saw. For BPE, one piece may follow another only if merging their
combined characters yields exactly those two pieces. Only one path meets that condition: the BPE segmentation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from roadsignal.llm import arrays
from roadsignal.llm.documents import pack_extra_columns, unpack_extra_columns
from roadsignal.llm.tokens import WordCache

WORD_MARK = "▁"

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER_SPEC, _TYPE = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_ID_TYPE = np.dtype("<i4")
_BATCH_TEXT_BYTES = 2 << 20
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 1_000_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a Protocol Buffers message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        offset += 1
        return (
            message[offset - 1]
            if message[offset - 1] < 128
            else message[offset - 1] - 128 + (read_varint() << 7)
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field_number, message[offset : (offset := offset + length)]


class Vocabulary:
    """Lookup tables and settings for encoding and decoding, loaded from a unigram or BPE model file."""

    def __init__(self, model_path: str):
        self.model = Path(model_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self.model)
        fields = list(_fields(self.model))
        model_type = dict(_fields(dict(fields).get(_TRAINER_SPEC, b""))).get(
            _TYPE, _UNIGRAM
        )
        piece_types = [
            dict(_fields(value)).get(_TYPE, _NORMAL)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        if model_type not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        self.is_bpe = model_type == _BPE
        self.unknown_id = processor.unk_id()
        self.marks_first_word = processor.normalize("a").startswith(WORD_MARK)
        self.ids = {}
        self.scores = {}
        self.byte_ids = {}
        self.surfaces = []
        for piece_id, piece_type in enumerate(piece_types):
            piece = processor.id_to_piece(piece_id)
            if piece_type == _NORMAL:
                self.ids[piece], self.scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
                self.surfaces.append(piece.replace(WORD_MARK, " ").encode())
            elif piece_type == _BYTE:
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
                self.surfaces.append(bytes([int(piece[1:-1], 16)]))
            else:
                self.surfaces.append(processor.decode([piece_id]).encode())


class Segmenter:
    """Per-task encoder that uses the model's normalizer to add word markers, then runs its own Viterbi search."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.normalize = SentencePieceProcessor(model_proto=vocabulary.model).normalize
        self.unknown_score = (
            min(vocabulary.scores.values(), default=0) - _UNKNOWN_PENALTY
        )
        # Index every suffix of every piece so the search for pieces ending at a position can stop early.
        self.endings = {
            piece[start:]: ()
            for piece in vocabulary.ids
            for start in range(1, len(piece))
        }
        for piece, piece_id in vocabulary.ids.items():
            self.endings[piece] = (
                piece,
                vocabulary.scores[piece],
                piece_id.to_bytes(4, "little"),
            )
        self.may_follow: dict[tuple[str, str], bool] = {}
        self.cache = WordCache(self.encode_words, _ID_TYPE)

        # Split before a word marker or non-letter ASCII character, unless a piece contains that byte pair.
        self.is_boundary = np.zeros((256, 256), bool)
        self.is_boundary[
            :, [WORD_MARK.encode()[0], *(b for b in range(128) if not chr(b).isalpha())]
        ] = True
        for left, right in {
            pair for piece in vocabulary.ids for pair in zip(piece, piece[1:])
        }:
            self.is_boundary[left.encode()[-1], right.encode()[0]] = False

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE segments ``left + right`` into exactly these pieces. ``left`` may be empty."""
        if len(self.may_follow) > _MAX_CACHED_PAIRS:
            self.may_follow.clear()
        symbols = list(left + right)
        get_score = self.vocabulary.scores.get
        while (
            scores := [
                get_score(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
        ) and max(scores) > -math.inf:
            merge_idx = scores.index(max(scores))
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return self.may_follow.setdefault(
            (left, right), symbols == ([left, right] if left else [right])
        )

    def _unknown(self, character: str) -> bytes:
        byte_ids = self.vocabulary.byte_ids
        ids = (
            [byte_ids[byte] for byte in character.encode()]
            if byte_ids
            else [self.vocabulary.unknown_id]
        )
        return np.array(ids, _ID_TYPE).tobytes()

    def _walk(self, sorted_words: list[str]) -> Iterator[bytes]:
        """Run the Viterbi search and yield each word's packed token ids.

        ``path[n]`` holds (best score, last piece, packed ids) for the first n characters of the current word.
        """
        lookup_suffix = self.endings.get
        lookup_pair = self.may_follow.get
        is_bpe = self.vocabulary.is_bpe
        path, prev_word = [(0.0, "", b"")], ""
        for word in sorted_words:
            prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                best, start = None, end - 1
                while (
                    start >= 0 and (entry := lookup_suffix(word[start:end])) is not None
                ):
                    if entry:
                        (piece, score, packed_id), (path_score, last_piece, ids) = (
                            entry,
                            path[start],
                        )
                        if not is_bpe:
                            if best is None or path_score + score >= best[0]:
                                best = (path_score + score, piece, ids + packed_id)
                        elif (is_valid := lookup_pair((last_piece, piece))) or (
                            is_valid is None and self._stay_apart(last_piece, piece)
                        ):
                            best = (path_score + score, piece, ids + packed_id)
                            break
                    start -= 1
                if best is None or not (is_bpe or lookup_suffix(word[end - 1])):
                    path_score, _, ids = path[-1]
                    if best is None or path_score + self.unknown_score > best[0]:
                        best = (
                            path_score + self.unknown_score,
                            word[end - 1],
                            ids + self._unknown(word[end - 1]),
                        )
                path.append(best)
            prev_word = word
            yield path[-1][2]

    def encode_words(self, words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words)
        encoded = pa.array(
            self._walk(words.take(order).to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        return encoded.take(pc.sort_indices(order))

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_binary_column(
            pa.array(
                [self.normalize(text) for text in texts.to_pylist()], pa.large_string()
            )
        )
        is_word_start = self.is_boundary.ravel()[
            np.roll(data, 1).astype(np.uint16) << 8 | data
        ]
        ids, offsets = self.cache.encode(data, offsets, is_word_start)
        if not self.vocabulary.byte_ids:
            # Without byte fallback, consecutive unknown characters collapse into a single id.
            repeats = np.flatnonzero(
                (ids == self.vocabulary.unknown_id) & (ids == np.roll(ids, 1))
            )
            repeats = np.setdiff1d(repeats, offsets)
            ids = np.delete(ids, repeats)
            offsets = offsets - np.searchsorted(repeats, offsets)
        return arrays.list_column(ids, offsets)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each text into an ``ids`` column, replacing any input column of that name. No shuffle is required.

    A null or empty text yields no ids. Out-of-vocabulary characters fall back to byte pieces if the model has
    them, and to the unknown id otherwise.
    """
    vocabulary = Vocabulary(model_path)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(vocabulary)
        for texts in batches:
            for start, end in arrays.chunk_ranges(
                pc.binary_length(texts).to_numpy(), _BATCH_TEXT_BYTES
            ):
                yield segmenter.encode(texts[start:end])

    return unpack_extra_columns(
        pack_extra_columns(docs).withColumn(
            "ids", arrow_udf(encode, "array<int>")("text")
        ),
        docs,
        ids="ids",
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any input column of that name.

    Null arrays, null ids and control ids produce no text, and out-of-vocabulary ids are treated as the unknown
    id. Text round-trips up to the model's normalization, which at least turns a literal word marker into a space.
    """
    vocabulary = Vocabulary(model_path)
    surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
    unknown_id = vocabulary.unknown_id
    dummy_prefix = b" " if vocabulary.marks_first_word else b""

    def decode_row(ids: pa.Array | None) -> str:
        token_ids = np.zeros(0, int) if ids is None else ids.drop_null().to_numpy()
        valid_ids = np.where(
            (token_ids >= 0) & (token_ids < len(surfaces)), token_ids, unknown_id
        )
        return (
            arrays.flatten_binary_column(surfaces.take(valid_ids))[0]
            .tobytes()
            .removeprefix(dummy_prefix)
            .decode(errors="replace")
        )

    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array((decode_row(ids.values) for ids in id_lists), pa.string())

    return df.withColumn("decoded", arrow_udf(decode, "string")("ids"))
