"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Each stage's output is written to Parquet
and read back by the next, so at most the current stage is recomputed after an executor failure.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from roadsignal.llm.documents import DOCUMENT_COLUMNS, read_documents
from roadsignal.llm.line_dedup import remove_shared_lines
from roadsignal.llm.packing import pack_sequences
from roadsignal.llm.quality import evaluate_quality
from roadsignal.llm.secret_scan import scan_secrets
from roadsignal.llm.simhash import drop_near_duplicates
from roadsignal.llm.tokens import tokenizer_file
from roadsignal.runtime import resolve_output_folder
from roadsignal.session import build_session
from roadsignal.sources.tables import write_and_reload


def _with_text_column(df: DataFrame, column: str) -> DataFrame:
    return df.withColumns(
        {"text": col(column), "n_chars": length(column).cast("long")}
    ).select(*DOCUMENT_COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive, or atypical for their language."""
    return (
        evaluate_quality(docs.select(*DOCUMENT_COLUMNS))
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document. All rows are preserved, and null text becomes empty."""
    return _with_text_column(
        remove_shared_lines(docs.select(*DOCUMENT_COLUMNS)), "text"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. All texts without words form one group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. All rows are preserved, and null text becomes empty."""
    return _with_text_column(scan_secrets(docs.select(*DOCUMENT_COLUMNS)), "redacted")


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a training sequence."""
    packed_df = pack_sequences(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packed_df.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result under the stage's name.

    Columns outside the document schema are dropped, and an empty table produces an empty result.
    """
    docs = read_documents(spark, sf_dir)
    output_root = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder to store each stage's result in")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
