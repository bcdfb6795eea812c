"""Loaders for the input DataFrames shared by most analyses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadsignal.functions.geo import CITY_PROJECTION, Projection
from roadsignal.operators.cleaning import prepare
from roadsignal.operators.metrics import with_outcomes
from roadsignal.schema import PREPARED_SCHEMA
from roadsignal.sources.tables import conform_to_schema, read_stored, read_table


@dataclass(frozen=True)
class WithPrepared:
    """Reference to an existing prepared table. Pass it as any job's ``data_dir`` to skip rerunning preparation."""

    data_dir: str
    prepared_path: str

    def __str__(self) -> str:
        return self.data_dir


def load_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_reports")


def load_prepared_reports(
    spark: SparkSession, data_dir: str | WithPrepared
) -> DataFrame:
    if not isinstance(data_dir, WithPrepared):
        return prepare(load_raw_reports(spark, data_dir))
    prepared = read_stored(spark, data_dir.prepared_path, PREPARED_SCHEMA)
    # An empty partitioned table has no data files, so its schema cannot be validated.
    if prepared.inputFiles():
        conform_to_schema(spark.read.parquet(data_dir.prepared_path), PREPARED_SCHEMA)
    return prepared


def load_projected_reports(
    spark: SparkSession, data_dir: str, origin: Projection = CITY_PROJECTION
) -> DataFrame:
    """Load prepared reports with projected ``x_m`` and ``y_m`` columns, which are null if coordinates are missing."""
    return origin.with_metres(load_prepared_reports(spark, data_dir))


def load_scored_reports(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Load valid model scores joined to the label and requested columns of the matching prepared report."""
    return with_outcomes(
        read_table(spark, data_dir, "model_scores"),
        load_prepared_reports(spark, data_dir),
        columns,
    )
