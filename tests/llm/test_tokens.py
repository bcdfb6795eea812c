import heapq
import random
from collections import defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from roadsignal.llm import tokens
from roadsignal.llm.huffman import HuffmanCode, code_lengths
from roadsignal.llm.packing import BestFit, pack_sequences
from roadsignal.llm.token_files import read_token_files, write_token_files
from roadsignal.llm.tokens import TextEncoder, tokenizer_file
from tests.llm.corpus import to_multiset, edge_case_rows, generate_text, table

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎   　́.,aZ1éİßǅµΣ漢🙂",
    " a",
    "'s",
    "<|endoftext|>",
]


def encode_with_reference_tokenizer(tokenizer_name, rows, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    ]


def unpack_token_ids(packed_ids):
    return tuple(np.frombuffer(packed_ids, "<u4").tolist())


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def encoder(request):
    return TextEncoder(Path(tokenizer_file(request.param)).read_text(), np.dtype("<u2"))


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.cache is not None
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_resets_when_full(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_CACHED_WORDS", 5)
    for text in (generate_text(40, seed=1), "just two"):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == encoder.tokenizer.encode(text).ids
        )
    assert len(encoder.cache.words) == 2


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    tokenizer.normalizer = normalizers.Prepend("start ")
    ids, _ = TextEncoder(tokenizer.to_str(), np.dtype("<u2")).encode(
        pa.array(["a few words"])
    )
    assert ids.tolist() == tokenizer.encode("a few words").ids


@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
@settings(deadline=None, max_examples=40)
def test_code_lengths_are_optimal_within_length_limit(counts, max_bits):
    valid_lengths = [
        bits
        for bits in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2**-b for b in bits) <= 1
    ]
    lengths = code_lengths(np.array([0, *counts]), max_bits).tolist()
    assert lengths[0] == 0 and tuple(lengths[1:]) in valid_lengths
    assert np.dot(lengths[1:], counts) == (np.array(valid_lengths) @ counts).min()


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 5_000, 300)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert code_lengths(counts, 24) @ counts == cost
    with pytest.raises(ValueError):
        code_lengths(counts, 8)


@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=200),
    st.integers(1, 20),
    st.data(),
)
@settings(deadline=None, max_examples=60)
def test_decodes_any_token_range_from_checkpoints(ids, stride, data):
    code = HuffmanCode(code_lengths(np.isin(np.arange(40), ids) << np.arange(40), 18))
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    assert (
        code.decode(*code.encode(np.array(ids), stride), stride, start, end).tolist()
        == ids[start:end]
    )


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    output_dir = str(tmp_path / "corpus")
    expected = encode_with_reference_tokenizer(WORD_BPE, edge_case_rows(), 1)
    write_token_files(
        table(spark, edge_case_rows()),
        output_dir,
        tokenizer_file(WORD_BPE),
        1,
        block_tokens=500,
        stride=16,
    )
    stored = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    assert to_multiset(
        (row.doc_id, unpack_token_ids(row.ids)) for row in stored
    ) == to_multiset(expected)
    assert [row.doc_id for row in stored] == sorted(
        (i for i, _ in expected), key=lambda i: (i is None, i or 0)
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    n_bytes = (
        spark.read.parquet(f"{output_dir}/blocks")
        .selectExpr("sum(length(payload))")
        .first()[0]
    )
    assert n_bytes < sum(row.n_tokens for row in stored)
    assert to_multiset(
        read_token_files(spark, output_dir, stored[3].start, stored[9].start).collect()
    ) == to_multiset(stored[3:9])


def test_empty_input_returns_no_tokens_or_packed_pieces(spark, tmp_path):
    write_token_files(
        table(spark, []), str(tmp_path / "corpus"), tokenizer_file(WORD_BPE), 1
    )
    assert read_token_files(spark, str(tmp_path / "corpus")).collect() == []
    assert pack_sequences(table(spark, []), tokenizer_file(BYTE_BPE), 0).collect() == []


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_packer_matches_bounded_best_fit_reference(lengths, max_open):
    packer, free_spaces = BestFit(12, max_open), []
    for length in lengths:
        free = min((space for space in free_spaces if space >= length), default=12)
        if free < 12:
            free_spaces.remove(free)
        elif length < 12 and len(free_spaces) == max_open:
            free_spaces.remove(min(free_spaces))
        free_spaces += [free - length] * (free > length)
        assert (
            packer.place(length)[1] == 12 - free
            and packer.n_open == len(free_spaces) <= max_open
        )


@pytest.mark.parametrize("layout", [{}, {"open_bins": 2, "stream_documents": 5}])
def test_packed_pieces_reconstruct_documents_and_are_contiguous(spark, layout):
    rows = edge_case_rows() + [(50 + n, " a" * n) for n in (126, 127, 128, 255)]
    pieces = pack_sequences(
        table(spark, rows), tokenizer_file(BYTE_BPE), 0, 128, **layout
    ).collect()
    expected = []
    for doc_id, ids in encode_with_reference_tokenizer(BYTE_BPE, rows, 0):
        boundaries = [0, *range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)]
        expected += [
            (doc_id, i, start, end - start, ids[start:end])
            for i, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert to_multiset(
        (*piece[:4], unpack_token_ids(piece.ids)) for piece in pieces
    ) == to_multiset(expected)

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 128


def test_packing_is_near_optimal_and_independent_of_row_order(spark):
    rng = random.Random(0)
    rows = [(i, " a" * int(rng.lognormvariate(6.3, 0.9))) for i in range(1500)]
    first, second = (
        pack_sequences(table(spark, r), tokenizer_file(BYTE_BPE), 0).collect()
        for r in (rows, rows[::-1])
    )
    assert to_multiset(first) == to_multiset(second)
    assert (
        len({piece.sequence_id for piece in first})
        <= 1.005 * sum(piece.length for piece in first) / 2048
    )


def test_packing_task_consumes_all_input_before_yielding(spark, monkeypatch):
    docs = table(spark, [(1, "a")])
    ids_df = spark.createDataFrame([], "doc_id long, ids binary")
    monkeypatch.setattr(
        "roadsignal.llm.packing.tokenize", lambda *_: (ids_df, np.dtype("<u2"))
    )
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, func, schema: func)
    pack_partition = pack_sequences(docs, tokenizer_file(BYTE_BPE), 0)

    input_batches = (
        pa.record_batch({"doc_id": [i], "ids": [bytes([i, 0]) * 3], "stream": [0]})
        for i in range(4)
    )
    output_batches = pack_partition(input_batches)
    first_batch = next(output_batches)
    assert next(input_batches, None) is None
    pieces = pa.Table.from_batches([first_batch, *output_batches]).to_pylist()
    assert [(piece["offset"], unpack_token_ids(piece["ids"])) for piece in pieces] == [
        (3 * i, (i,) * 3) for i in range(4)
    ]
