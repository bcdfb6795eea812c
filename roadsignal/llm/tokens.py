"""Encode text as token IDs with ``tokenizers``, caching the result for each distinct word."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from roadsignal.llm import arrays
from roadsignal.llm.documents import partition_count, text_bytes, texts

BATCH_TEXT_BYTES = 4 << 20

_MAX_CACHED_WORDS = 2_000_000
_MAX_CACHED_BYTES = 64 << 20
_TEXT_BYTES_PER_TASK = 160 << 20
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_PROBE_TEXT = "It's a  camelCase test, isn't it?\n\n Déjà vu.\xa0 ΟΔΟΣ 12.5,\t'll x \r\n\né ... 漢字 end, it.\n"

# Second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Cache token IDs per word. ``encode_words`` receives only cache misses and returns a binary column of IDs."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array], id_type: np.dtype):
        self.encode_words = encode_words
        self.id_type = id_type
        self._forget()

    def _forget(self) -> None:
        self.words = self.ids = pa.array([], pa.binary())

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and token offsets for the texts delimited by ``offsets``.

        ``is_word_start`` is a boolean mask with one entry per byte of ``data``.
        """
        if len(self.words) > _MAX_CACHED_WORDS or self.words.nbytes > _MAX_CACHED_BYTES:
            self._forget()
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.binary_column(data, boundaries).dictionary_encode()
        ids, word_offsets = arrays.flatten_binary_column(
            self._ids_of(words.dictionary).take(words.indices), self.id_type
        )
        # Arrow's allocator would otherwise retain the memory of the hash tables it just freed.
        pa.default_memory_pool().release_unused()
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token IDs of each word, encoding and caching any misses.

        The lookup builds its hash table from the input words, so the table does not grow with the cache.
        """
        input_indices = pc.index_in(self.words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        new_words = distinct_words.filter(is_new := cache_indices < 0)
        cache_indices[is_new] = len(self.words) + np.arange(len(new_words))
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = pa.concat_arrays(
            [self.ids, self.encode_words(new_words.cast(pa.string()))]
        )
        return self.ids.take(cache_indices)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark where word-based pre-tokenizers always split: before whitespace, and between a letter and a period or comma."""
    prev_byte = np.roll(data, 1)
    prev2_byte = np.roll(data, 2)
    is_start = ((data == ord(" ")) | (data == ord("\n"))) & (prev_byte > ord(" "))
    after_non_ascii = np.flatnonzero(is_start & (prev_byte >= 0x80))
    is_start[
        after_non_ascii[np.isin(prev2_byte[after_non_ascii], _WIDE_SPACE_BYTES)]
    ] = False
    return is_start | ((data == ord(".")) | (data == ord(","))) & (
        (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    )


def _normalized_char_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map the leading space and each Latin letter that does not split a word to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    prefix = "".join(pre_tokenize(" a"))
    parts_by_letter = {letter: pre_tokenize(f" a{letter}") for letter in _LATIN_LETTERS}
    return {" ": prefix[:-1]} | {
        letter: parts[0][len(prefix) :]
        for letter, parts in parts_by_letter.items()
        if len(parts) == 1
    }


class TextEncoder:
    """Encode texts with a word cache, falling back to full-text encoding if the two disagree on a probe text.

    Normalization and pre-tokenization dominate the tokenizer's runtime, so plain words go directly to its model.
    """

    def __init__(self, tokenizer_json: str, id_type: np.dtype):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.id_type = id_type
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spellings = _normalized_char_map(self.tokenizer)
        self.cache = WordCache(
            lambda words: self._packed(self._word_ids(words)), id_type
        )
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe_text = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        if self.encode(pa.array([probe_text]))[0].tolist() != self._text_ids(
            probe_text
        ):
            self.cache = None

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.cache is None:
            return arrays.flatten_binary_column(
                self._packed(map(self._text_ids, strings.to_pylist())), self.id_type
            )
        data, offsets = arrays.flatten_binary_column(strings)
        return self.cache.encode(data, offsets, _word_starts(data))

    def _text_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, words: pa.Array) -> Iterator[list[int]]:
        is_plain = re.compile(f" [a{''.join(self.spellings).strip()}]+").fullmatch
        tokenize_word = self.tokenizer.model.tokenize
        char_map = str.maketrans(self.spellings)
        for word in words.to_numpy(zero_copy_only=False).tolist():
            yield (
                [token.id for token in tokenize_word(word.translate(char_map))]
                if is_plain(word)
                else self._text_ids(word)
            )

    def _packed(self, id_lists: Iterable[list[int]]) -> pa.Array:
        values, offsets = array("I"), [0]
        for ids in id_lists:
            values.fromlist(ids)
            offsets.append(len(values))
        return arrays.binary_column(np.array(values, self.id_type), np.array(offsets))


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int
) -> tuple[DataFrame, np.dtype]:
    """Return a DataFrame of ``doc_id`` and binary ``ids``, and the little-endian dtype used to pack the IDs.

    The only special token added is ``end_id`` after each text, so null or empty text yields just that ID.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json, id_type)
        for batch in arrays.split_batches_by_size(batches, "text", BATCH_TEXT_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = arrays.binary_column(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_with_eos})

    # Coalesce small input splits because every task starts with an empty word cache.
    texts_df = texts(docs).coalesce(
        partition_count(docs, text_bytes(docs), _TEXT_BYTES_PER_TASK)
    )
    return texts_df.mapInArrow(encode_partition, "doc_id long, ids binary"), id_type
