"""Joins and row replication that stay parallel when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from roadsignal.functions.sql import quoted, total
from roadsignal.runtime import (
    MaterializedTable,
    materialize_with_metrics,
    get_shuffle_partitions,
)

MAX_HOT_KEYS = 20_000
COPIES_PER_CHUNK = 20_000


def join_back(
    rows: DataFrame,
    per_key: DataFrame | MaterializedTable,
    keys: Sequence[str],
    weight: str = "weight",
) -> DataFrame:
    """Left-join per-key results back onto their source rows.

    ``weight`` is the column of ``per_key`` that holds each key's row count. A small ``per_key`` is
    broadcast. Otherwise each hot key is salted in proportion to its weight.
    """
    keys = list(keys)
    lookup = (
        per_key
        if isinstance(per_key, MaterializedTable)
        else materialize_with_metrics(per_key)
    )
    if lookup.is_small:
        return rows.join(broadcast(lookup.rows.drop(weight)), keys, "left")

    max_salts = min(4 * get_shuffle_partitions(rows), MAX_HOT_KEYS)
    rows_per_salt = lookup.rows.selectExpr(total(weight)).first()[0] // max_salts + 1
    salted_df = lookup.rows.selectExpr(
        "*", f"ceil({weight} / {rows_per_salt}) as _salts"
    ).drop(weight)
    # Fewer than max_salts keys can exceed rows_per_salt, which bounds the broadcast size.
    hot_keys_df = broadcast(salted_df.where("_salts > 1").select(*keys, "_salts"))
    # Null join keys never match, but without salting they would all be shuffled to one partition.
    n_salts = f"if({quoted(keys[0])} is null, {max_salts}, coalesce(_salts, 1))"
    return (
        rows.join(hot_keys_df, keys, "left")
        .selectExpr("* except (_salts)", f"spark_partition_id() % {n_salts} as _salt")
        .join(
            salted_df.selectExpr("*", "explode(sequence(0L, _salts - 1)) as _salt"),
            [*keys, "_salt"],
            "left",
        )
        .drop("_salt", "_salts")
    )


def replicate_rows(
    materialized_df: DataFrame,
    count_column: str,
    max_copies: int,
    chunk: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Replicate each row ``count_column`` times, adding a 1-based ``copy_no``.

    Counts must be between 1 and ``max_copies``. The first ``chunk`` copies are generated without a
    shuffle; the remaining chunks are repartitioned across the cluster.
    """
    chunks_df = materialized_df.selectExpr("*", "1L as _first")
    if max_copies > chunk:
        overflow_df = materialized_df.where(f"{count_column} > {chunk}")
        overflow_df = overflow_df.selectExpr(
            "*", f"explode(sequence({chunk + 1}L, {count_column}, {chunk})) as _first"
        )
        chunks_df = chunks_df.union(
            overflow_df.repartition(
                get_shuffle_partitions(materialized_df), "_first", count_column
            )
        )
    copy_no_expr = f"explode(sequence(_first, least(_first + {chunk - 1}, {count_column}))) as copy_no"
    return chunks_df.selectExpr("* except (_first)", copy_no_expr)
