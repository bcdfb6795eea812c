"""Shared storage, reliable checkpointing and size-aware broadcast joins."""

from __future__ import annotations

import json
import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from roadsignal.functions.sql import aliased_columns, quoted, total
from roadsignal.sources.files import (
    is_on_local_disk,
    delete_checkpoint,
    temporary_folder,
)

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
RESULTS_FOLDER_SETTING = "spark.roadsignal.results.dir"
CONCURRENT_JOBS = 6
MAX_SKETCH_TASKS = 4_000

_temporary_checkpoints: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_checkpoints", default=None
)
_verified_folders: set[str] = set()


def _validate_shared_folder(spark: SparkSession, folder: str) -> None:
    """Verify that a ``file:`` path is a shared mount by writing from many tasks and reading the output back."""
    if folder not in _verified_folders and is_on_local_disk(spark, folder):
        n_tasks = 2 * spark.sparkContext.defaultParallelism
        with temporary_folder(spark, folder) as probe_folder:
            spark.range(n_tasks, numPartitions=n_tasks).write.parquet(
                f"{probe_folder}/rows"
            )
            if (
                spark.read.schema("id long").parquet(f"{probe_folder}/rows").count()
                != n_tasks
            ):
                raise RuntimeError(
                    f"{SHARED_FOLDER_SETTING} names {folder}, which is local to each machine"
                )
    _verified_folders.add(folder)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        folder = folder or tempfile.mkdtemp(prefix="roadsignal-")
    elif folder:
        _validate_shared_folder(spark, folder)
    else:
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a shared folder for intermediate tables that is deleted when the ``with`` block exits."""
    return temporary_folder(spark, f"{get_shared_folder(spark)}/scratch")


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return ``output_folder`` if given, otherwise a unique path under the session's results folder."""
    if output_folder:
        return output_folder
    results_folder = (
        spark.conf.get(RESULTS_FOLDER_SETTING, None)
        or f"{get_shared_folder(spark)}/results"
    )
    return f"{results_folder}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (checkpoints := _temporary_checkpoints.get()) is not None:
        checkpoints.append(checkpointed_df)
    return checkpointed_df


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """Delete the checkpoints materialized inside the block on exit. Results must be written before then."""
    token = _temporary_checkpoints.set(checkpoints := [])
    try:
        yield
    finally:
        _temporary_checkpoints.reset(token)
        for checkpointed_df in checkpoints:
            delete_checkpoint(checkpointed_df)


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the session's broadcast join threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return n_bytes <= int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame and the metrics collected while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.rows.sparkSession, self.n_bytes)

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, otherwise a sort-merge join hint."""
        return self.rows.hint("broadcast" if self.is_small else "merge")

    def part(self, subset_df: DataFrame, n_rows: int) -> MaterializedTable:
        """Wrap a subset with a known row count, estimating its size by assuming uniform row width."""
        return MaterializedTable(
            subset_df, n_rows, self.n_bytes * n_rows // max(self.n_rows, 1), {}
        )


def materialize_with_metrics(df: DataFrame, **aggregates: str) -> MaterializedTable:
    """Materialize ``df``, collecting its size and the given SQL aggregates in the same pass.

    The metrics come from the job's final stage, where Spark counts a retried task only once.
    """
    variable_width_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    size_exprs = [str(8 * (len(df.columns) + 1))] + [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in df.schema
        if isinstance(field.dataType, variable_width_types)
    ]
    # Read the metrics from the query execution: an Observation waits for a listener event that a
    # busy application may drop, and it leaves the session unserializable for MLlib models.
    observed_df = df.observe(
        "figures",
        *aliased_columns(
            n_rows="count(1)", n_bytes=total(" + ".join(size_exprs)), **aggregates
        ),
    )
    checkpointed_df = materialize(observed_df)
    metrics = json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("figures").json()
    )
    return MaterializedTable(
        checkpointed_df, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE from coalescing small but costly tasks."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(df: DataFrame, rows_per_task: float) -> int:
    """Return enough partitions to stay within ``rows_per_task``, and at least one per core. Triggers a count."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / rows_per_task),
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Ensure a materialized DataFrame has at least one partition per core before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count without a shuffle, since a single task merges all per-partition sketches."""
    return df.coalesce(MAX_SKETCH_TASKS)


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
