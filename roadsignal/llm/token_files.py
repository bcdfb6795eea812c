"""Write and read a tokenized corpus as Huffman-coded blocks.

A corpus is a folder of three Parquet tables, written in this order:

- ``code``: the canonical code length of each observed ``token``, derived from its corpus frequency.
- ``blocks``: one file per range of document IDs and one row per block of consecutive documents. Each block
  stores ``doc_ids``, their ``n_tokens``, the encoded ``payload``, and ``checkpoints`` (the bit offset of every
  ``stride``-th codeword). Given the code table, a block can be decoded independently from any checkpoint.
- ``files``: the token count of each file, used to compute global token offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadsignal.functions.sql import aliased_columns
from roadsignal.llm import arrays
from roadsignal.llm.documents import partition_count
from roadsignal.llm.huffman import HuffmanCode, code_lengths
from roadsignal.llm.tokens import tokenize
from roadsignal.runtime import scratch_folder
from roadsignal.sources.files import archive_existing_output
from roadsignal.sources.tables import write_table

MAX_CODE_BITS = 20
BLOCK_TOKENS = 1 << 18
CHECKPOINT_STRIDE = 256
FILE_TOKENS = 1 << 24

_ROW_GROUP_BYTES = 8 << 20
_BLOCKS_SCHEMA = (
    "file int, start long, length long, doc_ids array<long>, n_tokens array<long>, "
    "stride int, checkpoints array<long>, payload binary"
)


def _write(df: DataFrame, path: str, compression: str) -> DataFrame:
    """Write to Parquet and reload. Rows are wide, so row groups are kept small enough to fit in reader memory."""
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    df.write.options(**options).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _as_array(df: DataFrame) -> np.ndarray:
    """Collect (index, value) rows into a dense array indexed by token ID or file number."""
    indices, values = (column.to_numpy() for column in df.toArrow())
    dense = np.zeros(indices.max(initial=0) + 1, np.int64)
    dense[indices] = values
    return dense


def _count_tokens(tokens_df: DataFrame, id_type: np.dtype) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in arrays.split_batches_by_size(batches, "ids", _ROW_GROUP_BYTES):
            counts = np.bincount(
                arrays.flatten_binary_column(batch["ids"], id_type)[0],
                minlength=len(totals),
            )
            totals = counts + np.pad(totals, (0, len(counts) - len(totals)))
        yield pa.record_batch(
            {"token": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    return _as_array(
        tokens_df.select("ids")
        .mapInArrow(count_partition, "token long, n long")
        .groupBy("token")
        .sum("n")
    )


def _write_encoded_blocks(
    tokens_df: DataFrame,
    id_type: np.dtype,
    folder: str,
    max_bits: int,
    block_tokens: int,
    stride: int,
    file_tokens: int,
) -> None:
    spark = tokens_df.sparkSession
    counts = _count_tokens(tokens_df, id_type)
    lengths = code_lengths(counts, max_bits)
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, start = HuffmanCode(lengths), 0
        for block in arrays.split_batches_by_size(
            batches, "ids", block_tokens * id_type.itemsize
        ):
            ids, offsets = arrays.flatten_binary_column(block["ids"], id_type)
            payload, checkpoints = codec.encode(ids, stride)
            header = [
                block["file"][0].as_py(),
                start,
                len(ids),
                block["doc_id"].to_pylist(),
                np.diff(offsets),
            ]
            yield pa.record_batch(
                [[value] for value in (*header, stride, checkpoints, payload)],
                schema=schema,
            )
            start += len(ids)

    archive_existing_output(spark, folder)
    code_table = pa.table(
        {
            "token": np.flatnonzero(lengths),
            "bits": lengths[lengths > 0].astype(np.int32),
        }
    )
    write_table(spark.createDataFrame(code_table), f"{folder}/code")
    sort_key = asc_nulls_last("doc_id")
    partitioned_df = tokens_df.repartitionByRange(
        partition_count(tokens_df, int(counts.sum()), file_tokens), sort_key
    )
    sorted_df = partitioned_df.sortWithinPartitions(sort_key, "ids").selectExpr(
        "*", "spark_partition_id() as file"
    )
    blocks = _write(
        sorted_df.mapInArrow(encode_partition, _BLOCKS_SCHEMA),
        f"{folder}/blocks",
        "none",
    )
    write_table(
        blocks.groupBy("file").agg(*aliased_columns(n_tokens="sum(length)")),
        f"{folder}/files",
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = MAX_CODE_BITS,
    block_tokens: int = BLOCK_TOKENS,
    stride: int = CHECKPOINT_STRIDE,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize ``docs``, append ``end_id`` to each, and write the token IDs to ``folder`` sorted by ``doc_id``.

    Null or empty text yields only ``end_id``. Null document IDs sort last, and ties are broken by the packed
    token IDs. Documents are never split across blocks, so a very long document produces an oversized block.
    Any existing corpus in ``folder`` is archived rather than deleted.
    """
    tokens_df, id_type = tokenize(docs, tokenizer_path, end_id)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        staged_df = _write(tokens_df, f"{scratch_dir}/tokens", "zstd")
        _write_encoded_blocks(
            staged_df, id_type, folder, max_code_bits, block_tokens, stride, file_tokens
        )


def read_token_files(
    spark: SparkSession, folder: str, first_token: int = 0, end_token: int = 2**62
) -> DataFrame:
    """Return each stored document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. Only documents starting in
    ``[first_token, end_token)`` are decoded, which lets a training job resume or read a single shard.
    """
    lengths = _as_array(spark.read.parquet(f"{folder}/code"))
    file_offsets = arrays.lengths_to_offsets(
        _as_array(spark.read.parquet(f"{folder}/files"))
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(lengths)
        for block in (row for batch in batches for row in batch.to_struct_array()):
            block_offset = file_offsets[block["file"].as_py()] + block["start"].as_py()
            offsets = arrays.lengths_to_offsets(block["n_tokens"].values.to_numpy())
            first_doc, end_doc = np.searchsorted(
                block_offset + offsets[:-1], [first_token, end_token]
            )
            if first_doc < end_doc:
                offsets = offsets[first_doc : end_doc + 1]
                checkpoints = block["checkpoints"].values.to_numpy()
                ids = codec.decode(
                    block["payload"].as_py(),
                    checkpoints,
                    block["stride"].as_py(),
                    *offsets[[0, -1]],
                )
                metadata = [
                    block["doc_ids"].values[first_doc:end_doc],
                    block_offset + offsets[:-1],
                    np.diff(offsets),
                ]
                packed_ids = arrays.binary_column(
                    ids.astype("<u4"), offsets - offsets[0]
                )
                yield pa.record_batch(
                    [*metadata, packed_ids], ["doc_id", "start", "n_tokens", "ids"]
                )

    first_file, last_file = (
        np.searchsorted(file_offsets, [first_token, end_token], "right") - 1
    )
    blocks = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{folder}/blocks")
        .where(f"file between {first_file} and {last_file}")
    )
    return blocks.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
