"""Jobs that ingest raw exports, build the prepared table, and run audits and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from roadsignal.functions.geo import CITY_PROJECTION
from roadsignal.functions.sql import aliased_columns
from roadsignal.operators import cleaning, quality
from roadsignal.plans.inputs import load_raw_reports
from roadsignal.runtime import run_concurrently, resolve_output_folder
from roadsignal.schema import KEY, PREPARED_SCHEMA, REPORTS_SCHEMA
from roadsignal.sources import export, gazetteer
from roadsignal.sources.keyed_table import DELETED_COLUMN, KeyedTable
from roadsignal.sources.tables import conform_to_schema, read_table, write_and_reload


def _read_export_lines(
    spark: SparkSession, data_dir: str, export_path: str | None
) -> DataFrame:
    """Read CSV lines from ``export_path`` if given, otherwise from the ``export_lines`` table in ``data_dir``."""
    return (
        export.read_export_files(spark, export_path)
        if export_path
        else read_table(spark, data_dir, "export_lines")
    )


def ingest(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid export lines to ``reports`` and invalid ones to ``quarantine``, and return the reports."""
    parsed = export.parse_lines(lines)
    reports, _ = run_concurrently(
        lines.sparkSession,
        [
            lambda: write_and_reload(
                export.accepted_reports(parsed).drop("line_id"), f"{output_dir}/reports"
            ),
            lambda: write_and_reload(
                export.rejected_lines(parsed), f"{output_dir}/quarantine"
            ),
        ],
    )
    return reports


def write_prepared(
    reports: DataFrame, output_dir: str, steps: Sequence[cleaning.Step] | None = None
) -> DataFrame:
    """Write the ``prepared`` table, partitioned by year, and its per-step ``audit`` log; return the written table."""
    reports = conform_to_schema(reports, REPORTS_SCHEMA)
    prepared = cleaning.prepare(reports, steps)
    written_df, audit_rows = run_concurrently(
        reports.sparkSession,
        [
            lambda: write_and_reload(
                prepared,
                f"{output_dir}/prepared",
                partition_by={"anio"} & set(prepared.columns),
            ),
            lambda: write_and_reload(
                cleaning.audit(reports, steps), f"{output_dir}/audit"
            ).collect(),
        ],
    )
    n_written = written_df.count()
    n_expected = max(audit_rows).rows_after
    if n_written != n_expected:
        raise RuntimeError(
            f"{n_written} prepared rows were stored but {n_expected} were logged"
        )
    return written_df


def open_refreshable_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a prepared table keyed by folio, where ``origin`` is each row's change status since the initial load."""
    return KeyedTable(
        spark, path, StructType(list(PREPARED_SCHEMA)).add("origin", "string"), [KEY]
    )


def merge_export(table: KeyedTable, lines: DataFrame) -> None:
    """Merge the latest valid line per folio: upsert it if it passes the preparation filter, otherwise delete the folio."""
    reports = export.accepted_reports(export.parse_lines(lines))
    latest_reports = (
        reports.groupBy(KEY)
        .agg(*aliased_columns(last="max_by(struct(*), line_id)"))
        .select("last.*")
    )
    existing_keys = table.read().selectExpr(
        KEY, "if(origin = 'inserted', origin, 'updated') as origin"
    )
    table.apply(
        cleaning.prepare(latest_reports, [cleaning.build_target()])
        .selectExpr("*", f"not {cleaning.preparation_filter()} as {DELETED_COLUMN}")
        .join(existing_keys, KEY, "left")
        .where(f"origin is not null or not {DELETED_COLUMN}")
        .fillna("inserted", "origin")
    )


def ingest_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """Load the raw CSV export as typed reports, quarantining invalid lines."""
    return ingest(
        _read_export_lines(spark, data_dir, export_path),
        resolve_output_folder(spark, output_dir),
    )


def export_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """Write and return the rejected export lines, each with the first validation rule it fails."""
    parsed = export.parse_lines(_read_export_lines(spark, data_dir, export_path))
    return write_and_reload(
        export.rejected_lines(parsed),
        f"{resolve_output_folder(spark, output_dir)}/quarantine",
    )


def strict_steps() -> list[cleaning.Step]:
    """Return the standard steps plus two that deduplicate rows and drop reports without coordinates."""
    has_coordinates = "latitud is not null and longitud is not null and (latitud != 0 or longitud != 0)"
    return [
        ("drop_repeats", cleaning.drop_repeats),
        cleaning.drop_boundary_years(),
        cleaning.drop_duplicate_closures(),
        ("drop_unlocated", cleaning.FilterStep(has_coordinates)),
        cleaning.build_target(),
    ]


def prepare_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: Sequence[cleaning.Step] | None = None,
) -> DataFrame:
    """Write the prepared table. The default steps drop duplicate closures and boundary years and add a binary target."""
    return write_prepared(
        load_raw_reports(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        steps,
    )


def prepare_with_user_steps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prepared table using a custom step that normalizes closure codes, followed by the strict steps."""
    normalized_code = (
        f"translate(trim(codigo_cierre), '{ascii_lowercase}', '{ascii_uppercase}')"
    )
    normalize_step = (
        "tidy_codes",
        cleaning.DeriveStep(
            {"original_code": "codigo_cierre", "codigo_cierre": normalized_code}
        ),
    )
    return prepare_reports(
        spark, data_dir, output_dir, [normalize_step, *strict_steps()]
    )


def merge_export_into_prepared(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """Merge a newer export into the prepared table, creating the table on the first run."""
    table = open_refreshable_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_reports"
    )
    if table.version() is None:
        initial_reports = cleaning.drop_repeats(
            cleaning.prepare(load_raw_reports(spark, data_dir)), [KEY]
        )
        table.replace(initial_reports.withColumn("origin", lit("kept")))
    merge_export(table, _read_export_lines(spark, data_dir, export_path))
    return table.read()


def preparation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows before and after each step of the standard preparation."""
    return cleaning.audit(load_raw_reports(spark, data_dir))


def custom_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the strict preparation steps, which also deduplicate rows and drop reports without coordinates."""
    return cleaning.audit(load_raw_reports(spark, data_dir), strict_steps())


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw reports against their value domains and their calendar columns against the creation time."""
    return quality.check_rules(
        cleaning.null_non_finite(load_raw_reports(spark, data_dir)),
        quality.report_rules(),
    )


def load_gazetteer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_path: str | None = None,
) -> DataFrame:
    """Load places from JSON array files into a table with coordinates projected to metres.

    If ``json_path`` is omitted, the gazetteer in ``data_dir`` is first exported to JSON and used as the input.
    """
    folder = resolve_output_folder(spark, output_dir)
    if json_path is None:
        json_path = f"{folder}/places_json"
        gazetteer.write_places(read_table(spark, data_dir, "gazetteer"), json_path)
    return write_and_reload(
        CITY_PROJECTION.with_metres(
            gazetteer.read_places(spark, json_path), "lat", "lon"
        ),
        f"{folder}/places",
    )
