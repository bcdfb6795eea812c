"""Tests for parsing, ingesting and merging the raw CSV export. All lines, including malformed ones, are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest

from roadsignal.plans import preparation
from roadsignal.sources import export
from roadsignal.sources.keyed_table import KeyedTable
from tests.compare import assert_same_rows, get_executed_plan
from tests.samples import append_table_file, make_report, table

VALID_RECORD = {
    "folio": "r1",
    "fecha_creacion": "2023-03-12 01:30:00",
    "fecha_cierre": "2023-03-12 03:00:30",
    "codigo_cierre": "A",
    "latitud": "19.4",
    "longitud": "-99",
}


def make_csv_line(**overrides) -> str:
    return ",".join(
        {**VALID_RECORD, **overrides}.get(name, "")
        for name in export.EXPORT_SCHEMA.names
    )


def parse(spark, lines):
    rows = [(line_id, "export.csv", line) for line_id, line in enumerate(lines)]
    return export.parse_lines(
        table(spark, rows, "line_id long, file_name string, line_text string")
    )


def test_invalid_lines_get_first_matching_rejection_reason(spark):
    expected_reasons = {
        make_csv_line(): None,
        make_csv_line(fecha_cierre="", latitud='""', codigo_cierre="?"): None,
        make_csv_line(fecha_creacion='"2024-02-29 23:59:59"', latitud='"-0.5"'): None,
        "": "fields",
        make_csv_line() + ",": "fields",
        make_csv_line()[:30]: "fields",
        make_csv_line(folio='r"1'): "fields",
        make_csv_line(folio='"r1" '): "fields",
        make_csv_line(folio='"r1'): "fields",
        make_csv_line(folio='""', fecha_creacion="never"): "folio",
        make_csv_line(fecha_creacion=""): "time",
        make_csv_line(fecha_creacion="2023-02-29 10:00:00", latitud="north"): "time",
        make_csv_line(fecha_creacion="2023-3-12 01:30:00"): "time",
        make_csv_line(fecha_creacion="2023-03-12T01:30:00"): "time",
        make_csv_line(fecha_cierre="2023-03-12 24:00:00"): "time",
        make_csv_line(fecha_cierre="2023-03-12 23:59:60"): "time",
        make_csv_line(fecha_cierre="2023-03-12 10:00:00 "): "time",
        **{
            make_csv_line(latitud=text): "coordinate"
            for text in ("1e3", "NaN", "+19", " 19.4", "19.", ".5", "١٩", "19\n")
        },
    }
    parsed_df = parse(spark, [export.HEADER, *expected_reasons])
    assert dict(parsed_df.select("line_text", "reason").collect()) == expected_reasons
    assert (
        get_executed_plan(export.accepted_reports(parsed_df)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_arbitrary_text_round_trips_through_csv_quoting(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(" ,\"\\#\tñ😀a'\r\n\x00\ufeff\uffff", k=rng.randrange(6)))
        for _ in range(3_000)
    ]
    texts.append('long, "quoted" ' * 5_000)
    lines = []
    for i, text in enumerate(texts):
        fields = {
            **VALID_RECORD,
            "folio": text + "x",
            "incidente_c4": text,
            "clas_con_f_alarma": text,
        }
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=(csv.QUOTE_ALL, csv.QUOTE_MINIMAL)[i % 2])
        writer.writerow([fields.get(name, "") for name in export.EXPORT_SCHEMA.names])
        lines.append(buffer.getvalue().removesuffix("\r\n"))

    accepted_df = export.accepted_reports(parse(spark, lines))
    expected = [
        (i, text + "x", text or None, text or None) for i, text in enumerate(texts)
    ]
    assert_same_rows(
        accepted_df.select("line_id", "folio", "incidente_c4", "clas_con_f_alarma"),
        expected,
    )


def test_derived_columns_use_wall_clock_time(spark):
    lines = [
        make_csv_line(),
        make_csv_line(fecha_creacion="2023-03-12 02:30:00", codigo_cierre="a"),
        make_csv_line(fecha_creacion="2023-12-31 18:00:00"),
    ]
    reports_df = export.accepted_reports(parse(spark, lines)).orderBy("line_id")
    assert reports_df.select(
        "hora", "dia_semana", "franja", "cierre_desc", "tiempo_cierre_min"
    ).collect() == [
        (1, "Domingo", "Madrugada", "Afirmativo", 90.5),
        (2, "Domingo", "Madrugada", None, 30.5),
        (18, "Domingo", "Noche", "Afirmativo", None),
    ]
    assert reports_df.first().fecha_creacion == datetime(2023, 3, 12, 1, 30)


@pytest.fixture
def export_files(tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    first_file_lines = [
        make_csv_line(folio="revised", codigo_cierre="D"),
        make_csv_line(folio="withdrawn"),
        "",
        make_csv_line(folio="never kept", codigo_cierre="D"),
    ]
    second_file_lines = [
        make_csv_line(folio="revised", codigo_cierre=""),
        make_csv_line(folio="withdrawn", fecha_creacion="2021-12-31 10:00:00"),
        make_csv_line(folio="new"),
        make_csv_line(folio="untouched", latitud="unreadable"),
    ]
    for name, lines in {"a.csv": first_file_lines, "b.csv": second_file_lines}.items():
        (export_dir / name).write_text("\n".join([export.HEADER, *lines]) + "\n")
    return str(export_dir)


def test_csv_ingestion_loads_valid_lines_and_quarantines_invalid_lines(
    spark, export_files, tmp_path
):
    reports_df = preparation.ingest_csv_export(spark, "", str(tmp_path), export_files)
    assert reports_df.count() == 6
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").drop("line_text")
    assert_same_rows(
        quarantine_df, [(4, "a.csv", "fields"), (10, "b.csv", "coordinate")]
    )


def test_merge_recovers_from_failure_and_is_idempotent(
    spark, export_files, tmp_path, monkeypatch
):
    folios = ["revised", "withdrawn", "untouched", "untouched"]
    data_dir = append_table_file(
        tmp_path / "data", "incident_reports", [make_report(folio) for folio in folios]
    )

    def run_merge():
        return preparation.merge_export_into_prepared(
            spark, data_dir, str(tmp_path), export_files
        )

    original_apply = KeyedTable.apply
    failing_predicate = "raise_error('power cut') is null"
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(
            KeyedTable,
            "apply",
            lambda self, df: original_apply(self, df.where(failing_predicate)),
        )
        run_merge()

    expected = [
        ("revised", None, 0, "updated"),
        ("untouched", "RADIO", 1, "kept"),
        ("new", None, 1, "inserted"),
    ]
    merged_df = run_merge()
    assert_same_rows(
        merged_df.select("folio", "tipo_entrada", "is_real", "origin"), expected
    )
    assert_same_rows(run_merge(), merged_df)
