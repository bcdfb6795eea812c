"""Helpers for the documents table, and the text and word definitions shared by all operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from roadsignal.functions.sql import literal, quoted, total

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Null becomes the empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
TEXT = "make_valid_utf8(coalesce(string(text), ''))"
WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")

# Non-null join key that identifies a row even if its id is null or shared with a different text.
ROW_KEY = (
    "struct(coalesce(doc_id, 0L) as id, xxhash64(doc_id is null, text) as content)"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and the expressions in ``extra_exprs``."""
    return docs.selectExpr("bigint(doc_id) as doc_id", f"{TEXT} as text", *extra_exprs)


def pack_extra_columns(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Apply ``texts``, packing all columns but ``text`` into the ``carried`` struct to avoid name collisions."""
    struct_fields = ", ".join(
        quoted(name) for name in docs.columns if name.lower() != "text"
    )
    return texts(docs, f"struct({struct_fields}) as carried", *extra_exprs)


def unpack_extra_columns(
    packed_df: DataFrame, docs: DataFrame, **result_exprs: str
) -> DataFrame:
    """Undo ``pack_extra_columns``: select the columns of ``docs``, then ``result_exprs``.

    Result expressions replace existing columns of the same name.
    """
    retained = [name for name in docs.columns if name.lower() not in result_exprs]
    columns = [
        (
            "text"
            if name.lower() == "text"
            else f"carried.{quoted(name)} as {quoted(name)}"
        )
        for name in retained
    ]
    return packed_df.selectExpr(
        *columns, *(f"{value} as {name}" for name, value in result_exprs.items())
    )


def let_expr(body: str, **bindings: str) -> str:
    """Build a SQL expression that evaluates each binding exactly once. Bindings may reference earlier ones.

    Spark's per-row overhead doubles with each additional binding, so use another ``select`` for more than a few.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def text_bytes(docs: DataFrame) -> int:
    return docs.selectExpr(total("octet_length(text)")).first()[0]


def partition_count(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to stay within ``partition_size``, with at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / partition_size),
    )
