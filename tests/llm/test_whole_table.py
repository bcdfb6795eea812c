"""Compare queries with brute-force references on a full documents table, whose noisy data covers unanticipated edge cases."""

import hashlib
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from roadsignal.llm import queries
from roadsignal.llm.tokens import tokenizer_file
from tests.llm.corpus import to_multiset
from tests.llm.test_quality import BASE_COLUMNS, base_metrics_by_brute_force
from tests.llm.test_repeats import earlier_strings_by_brute_force
from tests.llm.test_simhash import find_close_pairs, connected_components, simhash
from tests.llm.test_tokens import BYTE_BPE, WORD_BPE, encode_with_reference_tokenizer


@pytest.fixture(scope="module")
def results(side_by_side, spark, medium_data):
    return side_by_side(lambda query: query(spark, medium_data).collect())


@pytest.fixture(scope="module")
def rows(medium_data):
    docs = pq.read_table(f"{medium_data}/documents.parquet").sort_by("doc_id")
    return list(zip(docs["doc_id"].to_pylist(), docs["text"].fill_null("").to_pylist()))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("query", [queries.simhash_groups])
def test_simhash_groups_match_brute_force(results, query, rows):
    doc_fingerprints = {doc_id: simhash(text) % 2**64 for doc_id, text in rows}
    fingerprints = set(doc_fingerprints.values())
    min_doc_ids = {}
    components = connected_components(fingerprints, find_close_pairs(fingerprints, 3))
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids.setdefault(components[value], doc_id))
        for doc_id, value in doc_fingerprints.items()
    ]
    assert to_multiset(results[query].result()) == to_multiset(expected)


@pytest.mark.parametrize("query", [queries.suffix_dedup])
def test_suffix_dedup_matches_brute_force(results, query, rows):
    expected = [
        (*fields, len(spans), sha256(retained_bytes))
        for *fields, spans, retained_bytes in earlier_strings_by_brute_force(rows, 50)
    ]
    assert to_multiset(results[query].result()) == to_multiset(expected)


@pytest.mark.parametrize("query", [queries.huffman_token_files])
def test_stored_tokens_match_reference_tokenizer(results, query, rows):
    docs = encode_with_reference_tokenizer(WORD_BPE, rows, 1)
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(ids))
        for (doc_id, ids), start in zip(docs, starts)
    ]
    assert to_multiset(results[query].result()) == to_multiset(expected)


@pytest.mark.parametrize("query", [queries.best_fit_packing])
def test_packed_pieces_match_reference_tokenizer(results, query, rows):
    expected = [
        (doc_id, piece_index, start, end - start, crc32(ids[start:end]))
        for doc_id, ids in encode_with_reference_tokenizer(BYTE_BPE, rows, 0)
        for piece_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -2048))])
        )
    ]
    assert to_multiset(row[:5] for row in results[query].result()) == to_multiset(
        expected
    )


@pytest.mark.parametrize("query", [queries.quality_rules])
def test_base_metrics_match_brute_force(results, query, rows):
    expected = [(doc_id, *base_metrics_by_brute_force(text)) for doc_id, text in rows]
    assert to_multiset(
        [row[name] for name in ("doc_id", *BASE_COLUMNS)]
        for row in results[query].result()
    ) == to_multiset(expected)


@pytest.mark.parametrize("query", [queries.sentencepiece_round_trip])
def test_sentencepiece_round_trip_matches_reference_tokenizer(results, query, rows):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    encoded = [(doc_id, tokenizer.encode(text)) for doc_id, text in rows]
    expected = [
        (doc_id, tuple(ids), sha256(tokenizer.decode(ids).encode()))
        for doc_id, ids in encoded
    ]
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.decoded_sha256)
        for row in results[query].result()
    ) == to_multiset(expected)
