import math
from datetime import datetime

import pytest

from roadsignal.operators import cleaning, quality
from roadsignal.plans import exploration, preparation
from roadsignal.schema import REPORTS_SCHEMA, FeatureSpec
from roadsignal.sources.tables import (
    SchemaError,
    conform_to_schema,
    from_records,
    read_table,
)
from tests.compare import assert_same_rows, connect, get_executed_plan
from tests.samples import append_table_file, make_report, table

CLOSURES = [
    ("A", 2022),
    ("D", 2022),
    ("F", 2021),
    ("I", 2023),
    (None, 2024),
    ("d", 2999),
    ("D ", 2022),
    ("A", None),
]


@pytest.fixture
def data_dir(tmp_path):
    rows = [
        make_report(f"r{i}", codigo_cierre=code, anio=year, latitud=math.nan)
        for i, (code, year) in enumerate(CLOSURES)
    ]
    return append_table_file(tmp_path / "data", "incident_reports", [*rows, rows[0]])


def test_preparation_keeps_duplicate_rows_and_invalid_codes_and_overwrites_output(
    spark, data_dir, tmp_path
):
    preparation.prepare_reports(spark, data_dir, str(tmp_path))
    prepared_df = preparation.prepare_reports(spark, data_dir, str(tmp_path))

    expected = [("r0", 1), ("r0", 1), ("r3", 0), ("r4", 0), ("r5", 0), ("r6", 0)]
    assert_same_rows(
        prepared_df.select("folio", "is_real", "latitud"),
        [(*row, None) for row in expected],
    )
    assert_same_rows(cleaning.prepare(prepared_df), prepared_df)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/audit"),
        [
            (1, "quitar_duplicados", 9, 8),
            (2, "quitar_anio_ruido", 8, 6),
            (3, "construir_target", 6, 6),
        ],
    )


def test_audit_counts_match_applied_row_counts_for_mixed_steps(spark):
    input_df = table(spark, [(0,), (2,), (2,), (5,), (None,)], "n int")
    steps = [
        ("nonzero", cleaning.FilterStep("n != 0")),
        ("it's a ${ratio}", cleaning.DeriveStep({"ratio": "10 div n"})),
        ("twice", lambda df: df.union(df)),
        ("large", cleaning.FilterStep("ratio > 2")),
        ("once", lambda df: df.distinct()),
    ]
    row_counts = [cleaning.prepare(input_df, steps[:n]).count() for n in range(6)]

    assert row_counts == [5, 3, 3, 6, 4, 1]
    expected = [
        (i + 1, name, row_counts[i], row_counts[i + 1])
        for i, (name, _) in enumerate(steps)
    ]
    assert_same_rows(cleaning.audit(input_df, steps), expected)


def test_standard_audit_scans_two_columns_once(spark, data_dir):
    plan = get_executed_plan(preparation.preparation_audit(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<codigo_cierre:string,anio:int>" in plan


def test_preparation_filters_are_pushed_down(spark, data_dir):
    scan_details = get_executed_plan(
        exploration.rate_by_channel(spark, data_dir)
    ).split("PushedFilters")[1]
    assert "GreaterThanOrEqual(anio,2022)" in scan_details
    assert "struct<codigo_cierre:string,anio:int,tipo_entrada:string>" in scan_details


def test_missing_and_mistyped_columns_raise_schema_error(spark, data_dir, tmp_path):
    reports_df = read_table(spark, data_dir, "incident_reports")
    with pytest.raises(SchemaError, match="anio should be int but is missing"):
        preparation.write_prepared(reports_df.drop("anio"), str(tmp_path))
    with pytest.raises(SchemaError, match="hora should be int but is string"):
        conform_to_schema(
            reports_df.withColumn("hora", reports_df.hora.cast("string")),
            REPORTS_SCHEMA,
        )
    assert (
        conform_to_schema(
            reports_df.withColumnRenamed("anio", "ANIO"), REPORTS_SCHEMA
        ).columns
        == REPORTS_SCHEMA.names
    )


def test_from_records_creates_typed_dataframe(spark):
    (row,) = from_records(
        spark,
        [{"HORA": 8, "latitud": 19, "fecha_creacion": datetime(2023, 3, 12, 2, 30)}],
    ).collect()
    assert (row.hora, row.latitud, row.fecha_creacion, row.franja) == (
        8,
        19.0,
        datetime(2023, 3, 12, 2, 30),
        None,
    )
    with pytest.raises(SchemaError, match="weather"):
        from_records(spark, [{"weather": "rain"}])


def test_validation_counts_failed_and_skipped_rows_separately(spark, tmp_path):
    rows = [
        make_report("sound"),
        make_report(
            "wrong",
            hora=24,
            codigo_cierre="a",
            latitud=0,
            longitud=0,
            tiempo_cierre_min=0,
            dia_semana="Lunes",
        ),
        make_report(
            "gaps",
            fecha_creacion=None,
            latitud=math.inf,
            longitud=500.0,
            tiempo_cierre_min=math.nan,
        ),
    ]
    checks_df = preparation.validate_reports(
        spark, append_table_file(tmp_path, "incident_reports", rows)
    )
    assert {name: tuple(counts) for name, *counts in checks_df.collect()} == {
        "codigo_cierre": (3, 1, 0),
        "hora": (2, 1, 1),
        "mes": (2, 0, 1),
        "anio": (2, 0, 1),
        "dia_semana": (2, 1, 1),
        "franja": (3, 1, 0),
        "tiempo_cierre_min": (2, 1, 1),
        "coordinates": (2, 1, 1),
    }


def test_count_duplicates_uses_null_safe_and_nan_safe_equality(spark):
    df = table(
        spark,
        [("a", None)] * 3 + [("a", 1.0)] + [("b", math.nan)] * 2,
        "folio string, x double",
    )
    counts_df = quality.count_duplicates(
        df, "folio", {"all": "true", "filled": "x is not null", "none": "false"}
    )
    assert_same_rows(
        counts_df, [("all", 6, 3, 4), ("filled", 3, 1, 1), ("none", 0, 0, 0)]
    )


def test_estimated_cardinalities_are_within_tolerance_and_ignore_duplicates(
    spark, medium_data
):
    estimates = {
        row.column_name: row
        for row in exploration.approx_cardinality(spark, medium_data).collect()
    }
    reports_pdf = connect(medium_data).execute("FROM incident_reports").df()
    for name in REPORTS_SCHEMA.names:
        assert estimates[name].n_filled == reports_pdf[name].count()
        assert estimates[name].approx_distinct == pytest.approx(
            reports_pdf[name].nunique(), rel=0.05, abs=1
        )

    folios_df = read_table(spark, medium_data, "incident_reports").select("folio")
    result_df = quality.estimate_cardinalities(
        folios_df.union(folios_df).repartition(3).selectExpr("*", "int(null) as blank")
    )
    assert_same_rows(
        result_df,
        [
            ("folio", 2 * len(reports_pdf), estimates["folio"].approx_distinct),
            ("blank", 0, 0),
        ],
    )


def test_post_closure_columns_require_explicit_opt_in():
    for column in ("tiempo_cierre_min", "CODIGO_CIERRE", "is_real"):
        with pytest.raises(ValueError, match="after closure"):
            FeatureSpec(numeric=(column,), categorical=())
    FeatureSpec(("tiempo_cierre_min",), (), allow_post_closure=("tiempo_cierre_min",))
