"""Run each operator on the full ``documents`` table, summarizing large outputs as counts and digests for auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadsignal.llm.documents import read_documents
from roadsignal.llm.line_dedup import remove_shared_lines
from roadsignal.llm.packing import pack_sequences
from roadsignal.llm.pieces import decode_pieces, encode_pieces
from roadsignal.llm.quality import quality_report
from roadsignal.llm.simhash import near_duplicate_groups
from roadsignal.llm.substring_dedup import remove_repeated_passages
from roadsignal.llm.suffix_dedup import remove_earlier_strings
from roadsignal.llm.token_files import read_token_files, write_token_files
from roadsignal.llm.tokens import tokenizer_file
from roadsignal.runtime import resolve_output_folder


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "component_id",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when each 50-byte substring is kept only in the first document containing it."""
    result = remove_earlier_strings(read_documents(spark, data_dir))
    return result.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when lines shared by three or more documents are kept only in the latest one."""
    result = remove_shared_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return result.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) as kept_sha256"
    )


def huffman_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-coded token ids, then read it back to report each document's offset and checksum."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/token_files"
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    write_token_files(read_documents(spark, data_dir), output_path, tokenizer, end_id=1)
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) as ids_crc32"
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token training sequences."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    chunks = pack_sequences(read_documents(spark, data_dir), tokenizer, end_id=0)
    return chunks.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "sequence_id",
        "offset",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language reference, and ``kept`` flag."""
    return quality_report(
        read_documents(spark, data_dir).select("doc_id", "text", "lang")
    ).drop("lang")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when every 35-word passage occurring more than once in the corpus is dropped."""
    result = remove_repeated_passages(read_documents(spark, data_dir))
    return result.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) as kept_sha256"
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, a digest of the decoded text, and whether it matches the original."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    decoded_df = decode_pieces(
        encode_pieces(read_documents(spark, data_dir).select("doc_id", "text"), model),
        model,
    )
    return decoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) as n_tokens",
        "sha2(decoded, 256) as decoded_sha256",
        "decoded = text as round_trips",
    )
