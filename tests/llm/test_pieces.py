from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from roadsignal.llm.pieces import Segmenter, Vocabulary, decode_pieces, encode_pieces
from roadsignal.llm.tokens import tokenizer_file
from tests.llm.corpus import to_multiset, edge_case_rows, table

MODEL = "piece_bpe_32k.model"
PARTS = [*" \n\t.,-=1aeé漢🙂𐍈▁", "    ", "the", "ing", "inter", "<s>", "<0x41>", "...."]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=25).map("".join) | st.text(max_size=12),
    max_size=5,
)


def write_model_with_algorithm(output_dir, model_type):
    """Copy the model with a different algorithm by appending a trainer field that overrides the original."""
    path = output_dir / "changed.model"
    path.write_bytes(
        Path(tokenizer_file(MODEL)).read_bytes() + bytes([0x12, 2, 0x18, model_type])
    )
    return str(path)


def load_encoders(path):
    return Segmenter(Vocabulary(path)), SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def bpe():
    return load_encoders(tokenizer_file(MODEL))


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    return load_encoders(
        write_model_with_algorithm(tmp_path_factory.mktemp("model"), 1)
    )


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_bpe_ids_match_sentencepiece(bpe, texts):
    segmenter, reference = bpe
    assert segmenter.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=200)
@given(words=st.lists(st.text("aeinrst", min_size=1, max_size=9), max_size=8))
def test_unigram_finds_highest_scoring_segmentation(unigram, words):
    segmenter, reference = unigram
    scores = segmenter.vocabulary.scores

    def get_best_score(text):
        prefixes = [text[:n] for n in range(1, len(text) + 1) if text[:n] in scores]
        return max(
            (
                scores[prefix] + get_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    for word, ids in zip(
        words, segmenter.encode(pa.array(words, pa.string())).to_pylist()
    ):
        assert reference.decode(ids) == word
        # With these scores SentencePiece itself can miss the optimal total, e.g. by 3 for "itaneaaaa".
        assert (
            sum(map(reference.get_score, ids))
            == get_best_score("▁" + word)
            >= sum(map(reference.get_score, reference.encode(word)))
        )


def test_rejects_unsupported_algorithms(tmp_path):
    with pytest.raises(ValueError):
        Vocabulary(write_model_with_algorithm(tmp_path, 3))


def test_edge_cases_match_sentencepiece_and_round_trip(spark, bpe):
    model_path = tokenizer_file(MODEL)
    result = decode_pieces(
        encode_pieces(table(spark, edge_case_rows()), model_path), model_path
    ).collect()
    expected = [
        (doc_id, tuple(bpe[1].encode(text or "")), text or "")
        for doc_id, text in edge_case_rows()
    ]
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.decoded) for row in result
    ) == to_multiset(expected)
    assert (
        decode_pieces(encode_pieces(table(spark, []), model_path), model_path).collect()
        == []
    )


def test_decodes_null_special_and_invalid_ids(spark, bpe):
    word_ids = bpe[1].encode("word")
    id_lists = [
        None,
        [],
        [1, *word_ids, None, 2],
        [*word_ids, -1],
        [*word_ids, 10**6],
        [3 + 0xC3],
    ]
    df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    decoded = [
        row.decoded for row in decode_pieces(df, tokenizer_file(MODEL)).collect()
    ]
    assert decoded == ["", "", "word", "word ⁇ ", "word ⁇ ", "�"]
