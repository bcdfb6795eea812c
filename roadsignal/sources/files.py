"""Folder operations using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

# Spark's readers skip folders whose name starts with an underscore.
REPLACED_FOLDER = "_replaced"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def archive_existing_output(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` into the sibling ``_replaced`` folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    archive_name = f"{hadoop_path.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    _, archive_path = _resolve_path(
        spark,
        f"{hadoop_path.getParent().toString() or '.'}/{REPLACED_FOLDER}/{archive_name}",
    )
    if not (
        fs.mkdirs(archive_path.getParent()) and fs.rename(hadoop_path, archive_path)
    ):
        raise OSError(f"could not set the earlier {path} aside")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed write."""
    fs, marker = _resolve_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker)


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, marker = _resolve_path(spark, f"{folder}/_SUCCESS")
    fs.createNewFile(marker)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    return _resolve_path(spark, path)[0].getUri().getScheme() == "file"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it recursively on exit."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def delete_checkpoint(checkpointed_df: DataFrame) -> None:
    """Delete the files of a DataFrame returned directly by ``checkpoint()``. It cannot be read afterwards."""
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_file.isDefined():
        fs, hadoop_path = _resolve_path(
            checkpointed_df.sparkSession, checkpoint_file.get()
        )
        fs.delete(hadoop_path, True)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()
