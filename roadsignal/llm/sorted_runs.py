"""An append-only key set stored as tiered sorted runs, as in an LSM tree.

A run is a Parquet table, bucketed and sorted by key. All runs use the same bucketing, so Spark can
sort-merge join them without a shuffle. Each batch adds a run at level 0, and a full level is compacted
into a single run at the next level. Read and write amplification are therefore logarithmic in the
number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadsignal.functions.sql import literal, aliased_columns
from roadsignal.sources.files import list_child_names, is_complete
from roadsignal.sources.tables import (
    create_local_dataframe,
    write_and_reload,
    write_table,
)

RUNS_PER_LEVEL = 3


class Run(NamedTuple):
    name: str
    level: int


class SortedRuns:
    """Store counts ``n`` by long-typed ``keys`` in a folder. Use as a context manager, with one writer at a time.

    The run manifest is committed only when the ``with`` block exits without an error, so a failed job leaves
    the committed state unchanged. Compacted runs are removed from the manifest but remain on disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        runs_per_level: int = RUNS_PER_LEVEL,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must have room for two runs")
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.runs_per_level = runs_per_level
        self.runs: list[Run] = []
        self.n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._columns = ", ".join(f"{name} long" for name in (*keys, "n"))
        self._tables: dict[str, str] = {}
        versions = sorted(
            name
            for name in list_child_names(spark, folder)
            if name.startswith("version-")
        )
        self._next_version = f"{folder}/version-{len(versions):09d}"
        if latest := next(
            (
                name
                for name in reversed(versions)
                if is_complete(spark, f"{folder}/{name}")
            ),
            None,
        ):
            for name, level, self.n_buckets in spark.read.parquet(
                f"{folder}/{latest}"
            ).collect():
                self.runs.append(Run(name, level))

    def __enter__(self) -> SortedRuns:
        return self

    def __exit__(self, exc_type, *_) -> None:
        for table in self._tables.values():
            self.spark.sql(f"drop table if exists {table}")
        if exc_type is None:
            schema = StructType.fromDDL("name string, level int, n_buckets int")
            manifest_df = create_local_dataframe(
                self.spark, [(*run, self.n_buckets) for run in self.runs], schema
            )
            write_table(manifest_df, self._next_version)

    def add(self, batch_df: DataFrame, new_keys_path: str) -> DataFrame:
        """Add a batch of distinct keys and their counts ``n``, then write and return the rows with new keys."""
        batch_run = self._write(batch_df, level=0)
        new_keys_df = self._read(batch_run)
        for run in self.runs:
            new_keys_df = new_keys_df.join(
                self._read(run).hint("merge"), self.keys, "left_anti"
            )
        new_keys_df = write_and_reload(new_keys_df, new_keys_path)

        self.runs.append(batch_run)
        while (
            len(
                level_runs := [
                    run for run in self.runs if run.level == self.runs[-1].level
                ]
            )
            >= self.runs_per_level
        ):
            compacted_run = self._write(
                self._summed(level_runs), level_runs[0].level + 1
            )
            self.runs = [run for run in self.runs if run not in level_runs] + [
                compacted_run
            ]
        return new_keys_df

    def totals(self) -> DataFrame:
        """Return the total ``n`` per key across all batches. Requires at least one batch."""
        return self._summed(self.runs)

    def _summed(self, runs: Sequence[Run]) -> DataFrame:
        """Sum ``n`` by key across ``runs``.

        Reads the files directly because Spark 4.1 can omit the shuffle after a union of bucketed tables.
        """
        df = self.spark.read.schema(self._columns).parquet(
            *(f"{self.folder}/{run.name}" for run in runs)
        )
        return df.groupBy(*self.keys).agg(*aliased_columns(n="sum(n)"))

    def _write(self, df: DataFrame, level: int) -> Run:
        run = Run(f"run_{uuid.uuid4().hex}", level)
        self._tables[run.name] = run.name
        writer = df.repartition(self.n_buckets, *self.keys).write.bucketBy(
            self.n_buckets, *self.keys
        )
        writer.sortBy(*self.keys).saveAsTable(
            run.name, format="parquet", path=f"{self.folder}/{run.name}"
        )
        return run

    def _read(self, run: Run) -> DataFrame:
        """Read a run as an external table, since Spark only gets bucketing metadata from the catalog."""
        if run.name not in self._tables:
            table = self._tables.setdefault(run.name, f"run_{uuid.uuid4().hex}")
            keys = ", ".join(self.keys)
            self.spark.sql(
                f"create table {table} ({self._columns}) using parquet "
                f"clustered by ({keys}) sorted by ({keys}) into {self.n_buckets} buckets "
                f"location {literal(f'{self.folder}/{run.name}')}"
            )
        return self.spark.table(self._tables[run.name])
