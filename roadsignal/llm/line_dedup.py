"""Deduplicate lines shared by many documents, keeping them only in the newest document."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from roadsignal.functions.sql import literal_list, aliased_columns
from roadsignal.llm import arrays
from roadsignal.llm.documents import (
    ROW_KEY,
    pack_extra_columns,
    let_expr,
    unpack_extra_columns,
    texts,
)
from roadsignal.llm.sorted_runs import SortedRuns
from roadsignal.operators.skew import join_back
from roadsignal.runtime import (
    coalesce_for_sketching,
    materialize_with_metrics,
    scratch_folder,
)
from roadsignal.sources.tables import write_and_reload

MIN_KEY_CHARS = 20
MIN_DOCUMENTS = 3
N_BATCHES = 4

_HASH_COLUMNS = ["high", "low"]
_OLDEST = -(2**63)
_LINES_SCHEMA = "row_key struct<id: long, content: long>, doc long, high long, low long, numbers array<int>"


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Emit the 128-bit hash and line numbers per document and distinct line key of at least ``min_chars``."""
    for batch in arrays.split_batches_by_size(batches, "text", 8 << 20):
        row_indices, hashes, line_numbers = [], [], []
        for row_idx, text in enumerate(
            batch["text"].cast(pa.large_binary()).to_pylist()
        ):
            lines_by_hash = defaultdict(list)
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                if len(key.decode()) >= min_chars:
                    lines_by_hash[xxhash.xxh3_128_digest(key)].append(line_number)
            row_indices += [row_idx] * len(lines_by_hash)
            hashes += lines_by_hash.keys()
            line_numbers += lines_by_hash.values()
        high, low = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
        doc_keys = batch.select(["row_key", "doc"]).take(
            pa.array(row_indices, pa.int32())
        )
        columns = [
            *doc_keys.columns,
            high,
            low,
            pa.array(line_numbers, pa.list_(pa.int32())),
        ]
        yield pa.record_batch(columns, ["row_key", "doc", *_HASH_COLUMNS, "numbers"])


def _batch_number(docs: DataFrame, n_batches: int) -> str:
    """Build a SQL expression that range-partitions document ids into batches of similar size, newest first.

    The approximate boundaries do not affect the deduplication result.
    """
    quantiles = literal_list(i / n_batches for i in range(1, n_batches + 1))
    bounds = (
        coalesce_for_sketching(docs)
        .selectExpr(f"percentile_approx(bigint(doc_id), array({quantiles}))")
        .first()[0]
    )
    return " + ".join(
        ["0", *(f"int(doc <= {bound}L)" for bound in (bounds or [])[:-1])]
    )


def _aggregate_line_keys(
    lines: DataFrame, n_batches: int, runs_dir: str, scratch_dir: str
) -> DataFrame:
    """Return each key's document count (``weight``) and the id of the document that retains it (``keeper``).

    ``keeper`` is null for keys already recorded by an earlier call.
    """
    partial_stats = []
    with SortedRuns(lines.sparkSession, runs_dir, _HASH_COLUMNS) as runs:
        for batch_idx in range(n_batches):
            grouped = lines.where(f"batch = {batch_idx}").groupBy(*_HASH_COLUMNS)
            key_stats = grouped.agg(
                *aliased_columns(n="count(distinct doc)", keeper="max(doc)")
            )
            partial_stats.append(
                runs.add(key_stats, f"{scratch_dir}/unseen-{batch_idx}").selectExpr(
                    *_HASH_COLUMNS, "0L as n", "keeper"
                )
            )
        partial_stats.append(runs.totals().selectExpr("*", "null"))
    return (
        reduce(DataFrame.union, partial_stats)
        .groupBy(*_HASH_COLUMNS)
        .agg(*aliased_columns(weight="sum(n)", keeper="max(keeper)"))
    )


def remove_shared_lines(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    n_batches: int = N_BATCHES,
    history_dir: str | None = None,
) -> DataFrame:
    """Remove shared lines from ``text`` and add ``n_lines`` (the original line count) and ``n_dropped``.

    A line's key is the line with surrounding ASCII whitespace stripped and A-Z lowercased. A key of at least
    ``min_chars`` characters that appears in at least ``min_documents`` documents is kept only in the document
    with the largest id. Rows with the same id count as one document, and a null id sorts lowest. A null or
    empty text counts as one empty line. Output columns replace input columns of the same name.

    Documents are processed in batches, newest first, and anti-joined against sorted runs of the key hashes
    seen so far, so any unmatched key has its newest document in the current batch. If ``history_dir`` is set,
    the runs are persisted, and documents from earlier calls count toward the threshold and keep their lines.
    This is not idempotent: add each document to a given history only once.
    """
    keyed = texts(docs).selectExpr(
        f"{ROW_KEY} as row_key", f"coalesce(doc_id, {_OLDEST}L) as doc", "text"
    )
    hashed = keyed.mapInArrow(partial(_hash_lines, min_chars=min_chars), _LINES_SCHEMA)
    batched = hashed.selectExpr("*", f"{_batch_number(docs, n_batches)} as batch")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        lines = write_and_reload(
            batched, f"{scratch_dir}/lines", partition_by=["batch"]
        )
        key_stats = _aggregate_line_keys(
            lines, n_batches, history_dir or f"{scratch_dir}/runs", scratch_dir
        )
        shared_keys = key_stats.where(f"weight >= {min_documents}").selectExpr(
            "*", "true as is_shared"
        )
        duplicates = join_back(lines, shared_keys, _HASH_COLUMNS).where(
            "is_shared and not doc <=> keeper"
        )
        lines_to_drop = materialize_with_metrics(
            duplicates.groupBy("row_key").agg(
                *aliased_columns(dropped="flatten(collect_set(numbers))")
            )
        )

    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    deduped_text_expr = let_expr(
        f"array_join({kept_lines_expr}, '\\n')", lines="split(text, '\\n')"
    )
    df = (
        pack_extra_columns(docs)
        .selectExpr("*", f"{ROW_KEY} as row_key")
        .join(lines_to_drop.join_side(), "row_key", "left")
    )
    df = df.selectExpr(
        "carried",
        "dropped",
        "size(split(text, '\\n')) as n_lines",
        f"if(dropped is null, text, {deduped_text_expr}) as text",
    )
    return unpack_extra_columns(
        df,
        docs,
        n_lines="bigint(n_lines)",
        n_dropped="if(dropped is null, 0L, size(dropped))",
    )
