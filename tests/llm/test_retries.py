"""Check that operator results are unchanged when the input is repartitioned and tasks fail once just before finishing."""

import pytest

from roadsignal.llm.line_dedup import remove_shared_lines
from roadsignal.llm.merkle import fingerprint_documents
from roadsignal.llm.packing import pack_sequences
from roadsignal.llm.pieces import encode_pieces
from roadsignal.llm.quality import quality_report
from roadsignal.llm.simhash import near_duplicate_groups
from roadsignal.llm.substring_dedup import remove_repeated_passages
from roadsignal.llm.suffix_dedup import remove_earlier_strings
from roadsignal.llm.token_files import read_token_files, write_token_files
from roadsignal.llm.tokens import tokenizer_file
from roadsignal.runtime import resolve_output_folder
from tests.llm.corpus import edge_case_rows, table
from tests.test_retries import inject_transient_failure


def through_token_files(docs):
    output_dir = resolve_output_folder(docs.sparkSession, None)
    write_token_files(docs, output_dir, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(docs.sparkSession, output_dir)


def packed(docs):
    return pack_sequences(
        docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, stream_documents=8
    )


def in_pieces(docs):
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def results(side_by_side, spark):
    docs = table(spark, edge_case_rows(), clashing=False)
    inputs = [docs, inject_transient_failure(docs)]
    return side_by_side(
        lambda query: [sorted(map(repr, query(df).collect())) for df in inputs]
    )


@pytest.mark.parametrize(
    "query",
    [
        remove_shared_lines,
        near_duplicate_groups,
        quality_report,
        through_token_files,
        remove_earlier_strings,
        remove_repeated_passages,
        packed,
        fingerprint_documents,
        in_pieces,
    ],
)
def test_task_retries_do_not_change_results(results, query):
    baseline, retried = results[query].result()
    assert len(baseline) >= len(edge_case_rows()) and retried == baseline
