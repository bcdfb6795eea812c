"""Upserts and deletes on plain Parquet."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from roadsignal.sources.files import list_child_names, is_complete
from roadsignal.sources.tables import create_local_dataframe, write_table

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"
_FOLDER_NAME_PATTERN = re.compile(r"(\d{12})-(changes|snapshot)")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus versioned change sets.

    Applying changes writes only those changes, and every ``max_change_sets`` change sets are compacted
    into a new snapshot. A folder is visible only once committed and is then immutable, so an
    interrupted writer loses no data and readers never see a partial write. Folders older than the
    latest snapshot are no longer read and may be expired. Keys must not be null.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    max_change_sets: int = 16

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if the table has never been written."""
        folders = self._live_folders()
        return int(folders[0].split("-")[0]) if folders else None

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with subsequent change sets."""
        folders = [f"{self.path}/{name}" for name in self._live_folders()]
        if folders and folders[-1].endswith("snapshot"):
            snapshot_df = self.spark.read.schema(self.schema).parquet(folders.pop())
        else:
            snapshot_df = create_local_dataframe(self.spark, [], self.schema)
        if not folders:
            return snapshot_df
        change_schema = (
            StructType(list(self.schema))
            .add(DELETED_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "long")
        )
        changes_df = self.spark.read.schema(change_schema).parquet(*folders)
        if len(folders) > 1:
            latest_change = max_by(struct(*change_schema.names), _VERSION_COLUMN).alias(
                "newest"
            )
            changes_df = (
                changes_df.groupBy(*self.key).agg(latest_change).select("newest.*")
            )
        unchanged_df = snapshot_df.join(changes_df, list(self.key), "left_anti").select(
            *self.schema.names
        )
        return unchanged_df.union(
            changes_df.where(~col(DELETED_COLUMN)).select(*self.schema.names)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as a new snapshot."""
        self._write(df.select(*self.schema.names), self._next_version(), "snapshot")

    def apply(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Upsert one row per key, deleting keys whose optional ``DELETED_COLUMN`` flag is true.

        Streaming queries pass their batch ID as ``version``, which makes replays idempotent.
        """
        next_version = self._next_version()
        version = next_version if version is None else version
        if version < next_version:
            # Consume the replayed batch anyway: a streaming query commits its state only as the batch is read.
            changes_df.write.format("noop").mode("append").save()
            return
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in changes_df.columns else lit(False)
        )
        version_column = lit(version).cast("long").alias(_VERSION_COLUMN)
        self._write(
            changes_df.select(
                *self.schema.names, is_deleted.alias(DELETED_COLUMN), version_column
            ),
            version,
            "changes",
        )
        if len(self._live_folders()) > self.max_change_sets:
            self._write(self.read(), version, "snapshot")

    def _next_version(self) -> int:
        version = self.version()
        return 0 if version is None else version + 1

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        write_table(df, f"{self.path}/{version:012d}-{kind}")

    def _live_folders(self) -> list[str]:
        """Return committed folders, newest first, back to and including the latest snapshot."""
        folders = []
        for name in sorted(list_child_names(self.spark, self.path), reverse=True):
            if _FOLDER_NAME_PATTERN.fullmatch(name) and is_complete(
                self.spark, f"{self.path}/{name}"
            ):
                folders.append(name)
                if name.endswith("snapshot"):
                    break
        return folders
