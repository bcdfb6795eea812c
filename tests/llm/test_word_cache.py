import numpy as np
import pyarrow as pa
import pytest

from roadsignal.llm import arrays, tokens
from tests.llm.corpus import generate_text


@pytest.mark.parametrize("most_words", [10**6, 50])
def test_words_are_reencoded_only_after_cache_eviction(monkeypatch, most_words):
    monkeypatch.setattr(tokens, "_MAX_CACHED_WORDS", most_words)
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        return words.cast(pa.binary())

    cache = tokens.WordCache(encode_as_bytes, np.dtype(np.uint8))
    for texts in (
        [""],
        [generate_text(300, seed=1), "", "é"],
        [generate_text(300, seed=1)],
        [""],
        [generate_text(300, seed=2), " "],
    ):
        data, offsets = arrays.flatten_binary_column(pa.array(texts))
        ids, id_offsets = cache.encode(data, offsets, data == ord(" "))
        assert ids.tolist() == data.tolist() and id_offsets.tolist() == offsets.tolist()
    assert (len(cache_misses) == len(set(cache_misses))) == (
        most_words > len(cache_misses)
    )
