"""Parsing of the raw CSV export: one record per line, with malformed lines quarantined rather than dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampNTZType

from roadsignal.functions.reports import (
    calendar_parts,
    closure_description,
    minutes_to_close,
)
from roadsignal.functions.sql import literal
from roadsignal.operators.ordering import number_rows
from roadsignal.operators.reshape import struct_array
from roadsignal.runtime import materialize
from roadsignal.schema import EXPORT_LINES_SCHEMA, REPORTS_SCHEMA

EXPORT_SCHEMA = (
    StructType()
    .add("folio", "string")
    .add("fecha_creacion", "timestamp_ntz")
    .add("fecha_cierre", "timestamp_ntz")
    .add("codigo_cierre", "string")
    .add("latitud", "double")
    .add("longitud", "double")
    .add("tipo_incidente_c4", "string")
    .add("incidente_c4", "string")
    .add("tipo_entrada", "string")
    .add("alcaldia_catalogo", "string")
    .add("clas_con_f_alarma", "string")
)
HEADER = ",".join(EXPORT_SCHEMA.names)

# Spark's CSV reader accepts stray quotes and drops lines with some control characters, and its casts
# accept padding and partial timestamps, so the format is validated with regexes. Possessive quantifiers
# keep matching linear and avoid stack overflows for fields of any length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EXPORT_SCHEMA) - 1}}}\z"
)
_TYPE_PATTERNS = {
    TimestampNTZType(): r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
    DoubleType(): r"\A-?\d++(?:\.\d++)?\z",
}


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as text lines, numbered by file path and position within the file."""
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() as read_no",
        "value as line_text",
    )
    numbered_df = number_rows(
        materialize(lines_df), ["file_path", "file_block_start", "read_no"], "line_id"
    )
    return numbered_df.select(*EXPORT_LINES_SCHEMA.names)


def _cast_field_sql(field: StructField) -> str:
    text_expr = f"text.{field.name}"
    pattern = _TYPE_PATTERNS.get(field.dataType)
    if pattern is None:
        return text_expr
    return f"if({text_expr} rlike {literal(pattern)}, try_cast({text_expr} as {field.dataType.simpleString()}), null)"


def _unquote_sql(expr: str) -> str:
    return f"""nullif(if({expr} like '"%', replace(substr({expr}, 2, length({expr}) - 2), '""', '"'), {expr}), '')"""


def _parse_failed_sql(name: str) -> str:
    return f"(text.{name} is not null and {name} is null)"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-header lines into typed columns, with a rejection ``reason`` that is null for valid lines."""
    fields_expr = f"""case
        when not contains(line_text, '"') then split(line_text, ',')
        when line_text rlike {literal(_LINE_PATTERN)} then regexp_extract_all(line_text || ',', {literal(f"({_FIELD_PATTERN}),")})
        end"""
    text_exprs = {
        name: _unquote_sql(f"get(fields, {index})")
        for index, name in enumerate(EXPORT_SCHEMA.names)
    }
    reason_expr = f"""case
        when fields is null or size(fields) != {len(EXPORT_SCHEMA)} then 'fields'
        when folio is null then 'folio'
        when fecha_creacion is null or {_parse_failed_sql("fecha_cierre")} then 'time'
        when {_parse_failed_sql("latitud")} or {_parse_failed_sql("longitud")} then 'coordinate' end"""
    # Generators block predicate pushdown, so each step is evaluated once per line, not once per reference.
    return (
        lines_df.where(f"line_text != {literal(HEADER)}")
        .selectExpr("*", f"explode(array({fields_expr})) as fields")
        .selectExpr("*", f"explode({struct_array([text_exprs])}) as text")
        .selectExpr(
            "*",
            f"inline({struct_array([{field.name: _cast_field_sql(field) for field in EXPORT_SCHEMA}])})",
        )
        .selectExpr("* except (fields, text)", f"{reason_expr} as reason")
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("reason is not null").select(
        *EXPORT_LINES_SCHEMA.names, "reason"
    )


def accepted_reports(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as reports, with their ``line_id`` and derived columns."""
    derived_exprs = {
        **calendar_parts("fecha_creacion"),
        "cierre_desc": closure_description("codigo_cierre"),
        "tiempo_cierre_min": minutes_to_close("fecha_creacion", "fecha_cierre"),
    }
    columns = [
        f"{derived_exprs.get(name, name)} as {name}" for name in REPORTS_SCHEMA.names
    ]
    return parsed_df.where("reason is null").selectExpr("line_id", *columns)
