"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from roadsignal.plans.hotspots_sql import PROFILES_CTE, labelled
from roadsignal.plans.inputs_sql import (
    PREPARED_CTE,
    SCORED_CTE,
    SQUARED_DISTANCE,
    projection_sql,
    percent_sql,
)

MONTHLY_CHANNEL_RATES = f"""
WITH {PREPARED_CTE}
SELECT anio, mes, tipo_entrada, count(*) AS n, sum(is_real)::BIGINT AS n_real, {percent_sql("n_real", "n", 1)} AS pct_real
FROM prepared WHERE mes IS NOT NULL AND tipo_entrada IS NOT NULL GROUP BY anio, mes, tipo_entrada
"""

DAILY_VOLUME = """
SELECT fecha_creacion::DATE AS report_day, tipo_entrada, count(DISTINCT folio) AS n,
    max(received_at) AS last_received_at
FROM incoming_reports WHERE fecha_creacion IS NOT NULL AND tipo_entrada IS NOT NULL GROUP BY ALL
"""

REPORT_OUTCOMES = """
WITH latest AS (
    FROM closure_events
    QUALIFY row_number() OVER (PARTITION BY folio ORDER BY fecha_cierre DESC NULLS LAST, event_id DESC) = 1)
SELECT folio, event_id, codigo_cierre,
    CASE WHEN event_id IS NULL THEN 'open' WHEN codigo_cierre = 'D' THEN 'duplicate' ELSE 'labelled' END AS status,
    CASE WHEN status = 'labelled' THEN (codigo_cierre IS NOT DISTINCT FROM 'A')::TINYINT END AS is_real,
    CASE WHEN fecha_cierre > fecha_creacion THEN epoch(fecha_cierre - fecha_creacion) / 60 END AS tiempo_cierre_min
FROM (SELECT DISTINCT folio, fecha_creacion FROM incoming_reports) LEFT JOIN latest USING (folio)
"""

MONTHLY_MODEL_QUALITY = f"""
WITH {SCORED_CTE}
SELECT model_name, anio, mes,
    count(*) FILTER (is_real = 1 AND prediction = 1) AS tp, count(*) FILTER (is_real = 0 AND prediction = 1) AS fp,
    count(*) FILTER (is_real = 1 AND prediction = 0) AS fn, count(*) FILTER (is_real = 0 AND prediction = 0) AS tn,
    avg((is_real = prediction)::INT) AS accuracy
FROM scored WHERE mes IS NOT NULL GROUP BY model_name, anio, mes
"""

HOTSPOT_FLAGS = f"""{labelled()}, {PROFILES_CTE},
arrivals AS (SELECT DISTINCT folio, {projection_sql("latitud", "longitud")} FROM incoming_reports),
inside AS (
    SELECT a.folio, min(b.cluster_id) AS id
    FROM arrivals a, (SELECT DISTINCT x_m, y_m, cluster_id FROM labelled WHERE role = 'core') b
    WHERE {SQUARED_DISTANCE} <= 150 * 150 GROUP BY a.folio)
SELECT folio, CASE WHEN x_m IS NOT NULL THEN coalesce(id, -1) END AS cluster_id,
    CASE WHEN x_m IS NOT NULL THEN id IS NOT NULL END AS in_hotspot, pct_real AS hotspot_pct_real
FROM arrivals LEFT JOIN inside USING (folio) LEFT JOIN profiles ON profiles.cluster_id = id
"""
