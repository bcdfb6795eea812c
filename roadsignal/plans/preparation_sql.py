"""The preparation queries in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

from roadsignal.plans.inputs_sql import (
    BANDS,
    FINITE_REPORTS_CTE,
    PREPARED_CTE,
    WEEKDAYS,
    projection_sql,
)
from roadsignal.sources.export import HEADER

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'


def _parse_timestamp_sql(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} AND year({parsed}) > 0 THEN {parsed} END"


def _parse_coordinate_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?') THEN try_cast({text} AS DOUBLE) END"


_EXPORT_CTE = f"""split AS (
    SELECT *, regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),){{11}}') AS well_formed,
        [nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            FOR raw IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] AS f
    FROM export_lines WHERE line_text <> '{HEADER}'),
typed AS (
    SELECT *, {_parse_timestamp_sql("f[2]")} AS created, {_parse_timestamp_sql("f[3]")} AS closed,
        {_parse_coordinate_sql("f[5]")} AS lat, {_parse_coordinate_sql("f[6]")} AS lon
    FROM split),
judged AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'fields'
        WHEN f[1] IS NULL THEN 'folio'
        WHEN created IS NULL OR (f[3] IS NOT NULL AND closed IS NULL) THEN 'time'
        WHEN (f[5] IS NOT NULL AND lat IS NULL) OR (f[6] IS NOT NULL AND lon IS NULL) THEN 'coordinate'
        END AS reason
    FROM typed),
accepted AS (
    SELECT line_id, f[1] AS folio, created AS fecha_creacion, f[4] AS codigo_cierre,
        CASE f[4] WHEN 'A' THEN 'Afirmativo' WHEN 'D' THEN 'Duplicado'
            WHEN 'F' THEN 'Falso' WHEN 'I' THEN 'Informativo' END AS cierre_desc,
        hour(created)::INT AS hora, month(created)::INT AS mes, year(created)::INT AS anio,
        lat AS latitud, lon AS longitud, f[7] AS tipo_incidente_c4, f[8] AS incidente_c4,
        f[9] AS tipo_entrada, f[10] AS alcaldia_catalogo, {WEEKDAYS}[isodow(created)] AS dia_semana,
        {BANDS}[hour(created) // 6 + 1] AS franja, f[11] AS clas_con_f_alarma,
        CASE WHEN closed > created THEN date_diff('second', created, closed) / 60 END AS tiempo_cierre_min
    FROM judged WHERE reason IS NULL)"""

INGESTED_REPORTS = f"WITH {_EXPORT_CTE} SELECT * EXCLUDE (line_id) FROM accepted"

QUARANTINED_LINES = f"WITH {_EXPORT_CTE} SELECT line_id, file_name, line_text, reason FROM judged WHERE reason IS NOT NULL"

PREPARED_REPORTS = f"WITH {PREPARED_CTE} SELECT * FROM prepared"

STRICTLY_PREPARED_REPORTS = f"""
WITH {FINITE_REPORTS_CTE},
tidied AS (
    SELECT DISTINCT * REPLACE (
        translate(trim(codigo_cierre, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS codigo_cierre),
        codigo_cierre AS original_code
    FROM finite_reports)
SELECT *, (codigo_cierre IS NOT DISTINCT FROM 'A')::TINYINT AS is_real FROM tidied
WHERE anio >= 2022 AND codigo_cierre IS DISTINCT FROM 'D' AND abs(latitud) + abs(longitud) > 0
"""

MERGED_REPORTS = f"""
WITH {PREPARED_CTE}, {_EXPORT_CTE},
latest AS (SELECT * EXCLUDE (line_id) FROM accepted QUALIFY line_id = max(line_id) OVER (PARTITION BY folio))
SELECT DISTINCT *, 'kept' AS origin FROM prepared WHERE folio NOT IN (SELECT folio FROM latest)
UNION ALL
SELECT *, (codigo_cierre IS NOT DISTINCT FROM 'A')::TINYINT,
    CASE WHEN folio IN (SELECT folio FROM prepared) THEN 'updated' ELSE 'inserted' END
FROM latest WHERE anio >= 2022 AND codigo_cierre IS DISTINCT FROM 'D'
"""


def _audit_sql(steps: dict[str, str]) -> str:
    """Build a query that counts rows before and after each step, where each step is a SELECT from ``{previous}``."""
    ctes = [
        f"s{step_no} AS ({query.format(previous=f's{step_no - 1}')})"
        for step_no, query in enumerate(steps.values(), start=1)
    ]
    count_queries = [
        f"SELECT {step_no} AS step_no, '{name}' AS step, (SELECT count(*) FROM s{step_no - 1}) AS rows_before, "
        f"(SELECT count(*) FROM s{step_no}) AS rows_after"
        for step_no, name in enumerate(steps, start=1)
    ]
    return f"WITH {FINITE_REPORTS_CTE}, s0 AS (FROM finite_reports), {', '.join(ctes)} {' UNION ALL '.join(count_queries)}"


PREPARATION_AUDIT = _audit_sql(
    {
        "quitar_duplicados": "FROM {previous} WHERE codigo_cierre IS DISTINCT FROM 'D'",
        "quitar_anio_ruido": "FROM {previous} WHERE anio >= 2022",
        "construir_target": "FROM {previous}",
    }
)

CUSTOM_STEP_AUDIT = _audit_sql(
    {
        "drop_repeats": "SELECT DISTINCT * FROM {previous}",
        "quitar_anio_ruido": "FROM {previous} WHERE anio >= 2022",
        "quitar_duplicados": "FROM {previous} WHERE codigo_cierre IS DISTINCT FROM 'D'",
        "drop_unlocated": "FROM {previous} WHERE abs(latitud) + abs(longitud) > 0",
        "construir_target": "FROM {previous}",
    }
)

RULE_CHECKS = f"""
WITH {FINITE_REPORTS_CTE},
verdicts AS (
    SELECT codigo_cierre IN ('A', 'D', 'F', 'I') AS codigo_cierre,
        r.hora = hour(fecha_creacion) AS hora,
        mes = month(fecha_creacion) AS mes,
        anio = year(fecha_creacion) AS anio,
        dia_semana = {WEEKDAYS}[isodow(fecha_creacion)] AS dia_semana,
        CASE WHEN r.hora IS NULL OR franja IS NULL THEN NULL
            WHEN r.hora BETWEEN 0 AND 23 THEN franja = {BANDS}[r.hora // 6 + 1] ELSE false END AS franja,
        tiempo_cierre_min > 0 AS tiempo_cierre_min,
        CASE WHEN latitud IS NOT NULL AND longitud IS NOT NULL
            THEN abs(latitud) <= 90 AND abs(longitud) <= 180 AND (latitud <> 0 OR longitud <> 0) END AS coordinates
    FROM finite_reports r)
SELECT check_name, count(holds) AS n_checked, count(*) FILTER (NOT holds) AS n_failed,
    count(*) - count(holds) AS n_skipped
FROM verdicts UNPIVOT INCLUDE NULLS (holds FOR check_name IN (COLUMNS(*))) GROUP BY check_name
"""

PLACES_IN_METRES = f"SELECT *, {projection_sql('lat', 'lon')} FROM gazetteer"
