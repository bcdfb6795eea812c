"""Streaming Parquet sources, and sinks that write each micro-batch exactly once."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadsignal.runtime import temporary_checkpoints
from roadsignal.schema import KEY, TABLE_SCHEMAS
from roadsignal.sources.files import list_child_names
from roadsignal.sources.tables import (
    SchemaError,
    conform_to_schema,
    read_stored,
    create_local_dataframe,
    write_table,
)

MAX_BYTES_PER_BATCH = 64 * 2**30

# Reports can arrive arbitrarily late, so there is no watermark and state is unbounded. Keep it on
# disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Arbitrary per-type values that never occur in a feed. The reader fills them in when a file lacks a column.
_MISSING_COLUMN_SENTINELS = {
    "string": "'absent-5f0c9e1b7a'",
    "int": "-2147410593",
    "bigint": "-9223372036854410593L",
    "double": "-1.7410593E308D",
    "timestamp_ntz": "timestamp_ntz'0001-01-01 04:10:59.300007'",
}
_MISSING_COLUMN_MESSAGE = "a file of the feed lacks the column "

_start_lock = threading.Lock()


def read_feed(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream with its declared schema and a bounded micro-batch size.

    The feed's schema is validated up front. If an individual file is missing a column, the stream fails
    when that column is read instead of silently returning nulls.
    """
    # File streams require a directory or a glob. Using a glob also supports single-file tables.
    path_glob = (
        re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir)) + f"/{{{table_name}.parquet}}"
    )
    try:
        conform_to_schema(spark.read.parquet(path_glob), TABLE_SCHEMAS[table_name])
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    schema, validation_exprs = StructType(), []
    for field in TABLE_SCHEMAS[table_name]:
        column = field.name
        sentinel = _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        schema.add(column, field.dataType, metadata={"EXISTS_DEFAULT": sentinel})
        validation_exprs.append(
            f"if({column} = {sentinel}, raise_error('{_MISSING_COLUMN_MESSAGE}{column}'), {column}) as {column}"
        )
    # The default maxFileAge skips files that are more than a week older than the newest file.
    reader = spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")
    return reader.schema(schema).parquet(path_glob).selectExpr(*validation_exprs)


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate a stream of reports by folio, no matter how late a duplicate arrives."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[KEY]), batch[KEY]))

    # Streaming dropDuplicates has no map-side combine, so every row of a hot folio would go to a
    # single task. Deduplicate each Arrow batch before the shuffle to limit that skew.
    return reports.mapInArrow(deduplicate_batches, reports.schema).dropDuplicates([KEY])


def has_started(spark: SparkSession, job_dir: str) -> bool:
    """Return whether ``job_dir`` has a checkpoint. Once it does, the job's dependencies must not change."""
    return "checkpoint" in list_child_names(spark, job_dir)


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table partitioned by batch ID, so replaying a batch is idempotent."""

    spark: SparkSession
    path: str
    schema: StructType

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            batch_df.select(*self.schema.names), f"{self.path}/batch_id={batch_id}"
        )

    def read(self) -> DataFrame:
        if not list_child_names(self.spark, self.path):
            return create_local_dataframe(self.spark, [], self.schema)
        return read_stored(self.spark, self.path, self.schema)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch writer, and a reader for its output table.

    The checkpoint is stored in ``folder``, so a job recreated with the same folder resumes from it.
    """

    stream: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    folder: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the stream with a trigger such as ``processingTime="1 minute"``."""

        def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_checkpoints():
                self.write_batch(batch_df, batch_id)

        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            write_batch_with_cleanup
        )
        writer = writer.trigger(**trigger) if trigger else writer
        conf = self.stream.sparkSession.conf
        # A query copies the session config on start. Don't override values the user has set.
        with _start_lock:
            missing_keys = [key for key in STATE_SETTINGS if key not in conf.getAll]
            try:
                for key in missing_keys:
                    conf.set(key, STATE_SETTINGS[key])
                return writer.start(checkpointLocation=f"{self.folder}/checkpoint")
            finally:
                for key in missing_keys:
                    conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the output table."""
        try:
            self.start(availableNow=True).awaitTermination()
        except StreamingQueryException as error:
            if error_match := re.search(
                rf"USER_RAISED_EXCEPTION\] ({_MISSING_COLUMN_MESSAGE}\w+)", str(error)
            ):
                raise SchemaError(error_match[1]) from error
            raise
        return self.read()
