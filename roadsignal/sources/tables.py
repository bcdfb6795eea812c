"""Parquet table readers and writers with schema validation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadsignal.functions.sql import quoted
from roadsignal.runtime import run_concurrently
from roadsignal.schema import INCOMING_SCHEMA, TABLE_SCHEMAS
from roadsignal.sources.files import archive_existing_output

# A task writes to up to this many table partitions concurrently before it falls back to sorting its rows.
MAX_CONCURRENT_WRITERS = 8
CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class SchemaError(ValueError):
    """Raised when a column is missing, unknown or of the wrong type."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate and select the schema's columns in declared order and case. As in Spark, matching is case-insensitive."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df if df.columns == schema.names else df.select(*schema.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the file or folder ``<data_dir>/<name>.parquet`` and validate its schema."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_SCHEMAS[name]
    )


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by this library. The schema preserves the types and order of partition columns."""
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*map(quoted, schema.names))
    )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers on the session unless already configured. Spark has no per-write option."""
    if spark.conf.get(CONCURRENT_WRITERS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(CONCURRENT_WRITERS_SETTING, MAX_CONCURRENT_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(CONCURRENT_WRITERS_SETTING)


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Archive any existing output, then write ``df`` as Parquet with a ``_SUCCESS`` marker."""
    archive_existing_output(df.sparkSession, path)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    partition_columns = list(partition_by)
    with (
        _concurrent_output_writers(df.sparkSession)
        if partition_columns
        else nullcontext()
    ):
        writer.parquet(path, partitionBy=partition_columns or None)


def write_and_reload(
    df: DataFrame, path: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Write ``df`` with ``write_table`` and read it back."""
    write_table(df, path, partition_by)
    return read_stored(df.sparkSession, path, df.schema)


def write_and_reload_all(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build independent tables concurrently, writing each to ``<folder>/<name>`` and reading it back."""

    def build_and_write(name: str) -> DataFrame:
        return write_and_reload(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, [partial(build_and_write, name) for name in builders]
            ),
        )
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def from_records(
    spark: SparkSession,
    records: Iterable[Mapping[str, Any]],
    schema: StructType = INCOMING_SCHEMA,
) -> DataFrame:
    """Create a typed DataFrame from report dictionaries. Missing fields become null."""
    reports = [
        {name.lower(): value for name, value in record.items()} for record in records
    ]
    if unknown_fields := sorted(
        {name for report in reports for name in report} - set(schema.names)
    ):
        raise SchemaError(f"unknown fields: {unknown_fields}")
    return create_local_dataframe(
        spark,
        [[report.get(name) for name in schema.names] for report in reports],
        schema,
    )
