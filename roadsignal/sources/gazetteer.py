"""Geocoded places stored as JSON files, each containing one array of flat records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from roadsignal.functions.sql import total
from roadsignal.schema import GAZETTEER_SCHEMA
from roadsignal.sources.files import archive_existing_output

BYTES_PER_FILE = 16 * 2**20


def write_places(
    places_df: DataFrame, folder: str, bytes_per_file: int = BYTES_PER_FILE
) -> None:
    """Write places as JSON arrays. The files are not splittable, so they are kept small."""
    records_df = places_df.select(
        to_json(struct(*GAZETTEER_SCHEMA.names), {"ignoreNullFields": "false"}).alias(
            "record"
        )
    )
    n_files = (
        records_df.selectExpr(total("octet_length(record)")).first()[0]
        // bytes_per_file
        + 1
    )
    arrays_df = (
        records_df.groupBy(pmod(xxhash64("record"), lit(n_files)))
        .agg(array_join(collect_list("record"), ",\n  ").alias("records"))
        .select(concat(lit("[\n  "), "records", lit("\n]")))
    )
    archive_existing_output(places_df.sparkSession, folder)
    arrays_df.write.option("maxRecordsPerFile", 1).text(folder)


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON array files, failing on malformed input. A missing ``place_id`` defaults to a hash of the record."""
    places_df = spark.read.schema(GAZETTEER_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST", encoding="UTF-8"
    )
    return places_df.withColumn(
        "place_id", coalesce("place_id", xxhash64(*GAZETTEER_SCHEMA.names))
    )
