"""The exploratory queries in DuckDB SQL."""

from roadsignal.plans.exploration import KEY_CATEGORIES, NUMERIC_COLUMNS
from roadsignal.plans.inputs_sql import (
    BANDS,
    PREPARED_CTE,
    WEEKDAYS,
    union_sql,
    percent_sql,
)
from roadsignal.schema import INTAKE_FEATURES, REPORTS_SCHEMA

_COLUMN_STATS = """
SELECT {no} AS position, '{name}' AS column_name, typeof(any_value({name})) AS type, count(*) AS n_rows,
    count({name}) AS n_filled, count(DISTINCT {name}) AS n_distinct,
    min({name})::VARCHAR AS low, max({name})::VARCHAR AS high
FROM prepared"""

DATA_DICTIONARY = f"""
WITH {PREPARED_CTE}
SELECT position, column_name,
    CASE type WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'float' WHEN 'TIMESTAMP' THEN 'datetime'
        ELSE 'integer' END AS kind,
    CASE WHEN column_name = 'folio' THEN 'id' WHEN column_name = 'is_real' THEN 'target'
        WHEN column_name IN ('clas_con_f_alarma', 'tiempo_cierre_min') THEN 'leakage'
        WHEN column_name IN ('fecha_creacion', 'codigo_cierre', 'cierre_desc') THEN 'excluded'
        ELSE 'feature' END AS role,
    n_rows, n_filled, n_distinct,
    CASE WHEN kind IN ('integer', 'float') THEN low::DOUBLE END AS min_value,
    CASE WHEN kind IN ('integer', 'float') THEN high::DOUBLE END AS max_value
FROM ({union_sql(_COLUMN_STATS, [*REPORTS_SCHEMA.names, "is_real"])})
"""

CLOSURE_CODE_MIX = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, codigo_cierre NULLS LAST)::INT AS position, codigo_cierre,
    count(*) AS n, {percent_sql("count(*)", "sum(count(*)) OVER ()", 2)} AS pct
FROM incident_reports GROUP BY codigo_cierre
"""

_BALANCE = """
SELECT '{name}' AS definition, count(*) FILTER (is_real = 1) AS n_real, count(*) FILTER (is_real = 0) AS n_other,
    avg(is_real) AS real_share
FROM {name}"""

TARGET_BALANCES = f"""
WITH {PREPARED_CTE}, standard AS (FROM prepared),
duplicates_real AS (SELECT coalesce(codigo_cierre IN ('A', 'D'), false)::INT AS is_real FROM incident_reports)
{union_sql(_BALANCE, ["standard", "duplicates_real"])}
"""

CLASS_BALANCE = f"""
WITH {PREPARED_CTE}
SELECT is_real, count(*) AS n, count(*) / (SELECT count(*) FROM prepared) AS share,
    (SELECT sum(is_real) / nullif(sum(1 - is_real), 0) FROM prepared) AS real_to_other
FROM prepared GROUP BY is_real
"""

_NULL_COUNT = "SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing, count(*) AS n FROM prepared"

MISSING_VALUES = f"""
WITH {PREPARED_CTE}
SELECT row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS position, column_name, n_missing,
    {percent_sql("n_missing", "n", 3)} AS pct_missing
FROM ({union_sql(_NULL_COUNT, REPORTS_SCHEMA.names)}) WHERE n_missing > 0
"""

_DUPLICATE_COUNTS = """
SELECT '{name}' AS dataset, count(*) AS n_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
    count(*) - count(DISTINCT folio) AS repeated_folios
FROM {name}"""

REPEATED_ROWS = f"""
WITH raw AS (FROM incident_reports), closures AS (FROM closure_events),
prepared AS (FROM raw WHERE anio >= 2022 AND codigo_cierre IS DISTINCT FROM 'D')
{union_sql(_DUPLICATE_COUNTS, ["raw", "prepared", "closures"])}
"""

_TOP_VALUES = """
SELECT '{name}' AS column_name, row_number() OVER (ORDER BY count(*) DESC, {name} NULLS LAST)::INT AS position,
    {name} AS category, count(*) AS n, count({name}) OVER () AS n_distinct
FROM prepared GROUP BY {name} QUALIFY position <= 12"""

TOP_CATEGORY_VALUES = f"WITH {PREPARED_CTE} {union_sql(_TOP_VALUES, KEY_CATEGORIES)}"

_SUMMARY = """
SELECT '{name}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value,
    CASE WHEN min(v) < max(v) THEN avg(d * d * d) / pow(avg(d * d), 1.5) END AS skewness,
    CASE WHEN min(v) < max(v) THEN avg(d * d * d * d) / pow(avg(d * d), 2) - 3 END AS kurtosis
FROM (SELECT {name}::DOUBLE AS v, {name} - avg({name}) OVER () AS d FROM prepared)"""

NUMERIC_SUMMARY = f"WITH {PREPARED_CTE} {union_sql(_SUMMARY, NUMERIC_COLUMNS)}"

_CLOSING_TIMES_CTE = f"""{PREPARED_CTE},
closing AS (
    SELECT folio, tiempo_cierre_min AS v, quantile_cont(v, 0.25) OVER () AS q1, quantile_cont(v, 0.75) OVER () AS q3,
        q3 + 1.5 * (q3 - q1) AS fence, least(v, 1.2 * fence) AS clipped
    FROM prepared WHERE tiempo_cierre_min IS NOT NULL)"""

CLOSING_TIME_OUTLIERS = f"""
WITH {_CLOSING_TIMES_CTE}
SELECT count(*) AS n, max(c.q1) AS q1, max(c.q3) AS q3, max(c.q3 - c.q1) AS iqr, max(fence) AS upper_fence,
    count(*) FILTER (v > fence) AS n_outliers, avg((v > fence)::INT) * 100 AS pct_outliers
FROM closing c
"""

CLIPPED_CLOSING_TIMES = f"WITH {_CLOSING_TIMES_CTE} SELECT folio, v AS tiempo_cierre_min, clipped AS clipped_min FROM closing"

CLOSING_TIME_BOXPLOT = f"""
WITH {_CLOSING_TIMES_CTE},
variants AS (
    SELECT variant, CASE variant WHEN 'raw' THEN v ELSE clipped END AS v
    FROM (VALUES ('raw'), ('clipped')) t(variant) LEFT JOIN closing ON true),
boxes AS (
    SELECT variant, count(v) AS n, min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM variants GROUP BY variant),
whiskers AS (
    SELECT boxes.*, least(min(v) FILTER (v >= q1 - 1.5 * (q3 - q1)), min(q1)) AS whisker_low,
        greatest(max(v) FILTER (v <= q3 + 1.5 * (q3 - q1)), max(q3)) AS whisker_high
    FROM boxes JOIN variants USING (variant) GROUP BY ALL)
SELECT whiskers.*, count(*) FILTER (v < whisker_low) AS n_below, count(*) FILTER (v > whisker_high) AS n_above
FROM whiskers JOIN variants USING (variant) GROUP BY ALL
"""

HOUR_HISTOGRAM = f"""
WITH {PREPARED_CTE},
span AS (
    SELECT (min(hora) = max(hora))::INT / 2 AS pad, min(hora) - pad AS low, max(hora) + pad AS high,
        avg(hora) AS mean_hour, quantile_cont(hora::DOUBLE, 0.5) AS median_hour
    FROM prepared HAVING count(hora) > 0),
bins AS (
    SELECT i::INT AS bin_no, low + (high - low) * (i - 1) / 24 AS bin_low, low + (high - low) * i / 24 AS bin_high,
        mean_hour, median_hour
    FROM span, range(1, 25) t(i))
SELECT bin_no, bin_low, bin_high,
    (SELECT count(*) FROM prepared WHERE hora >= bin_low AND (hora < bin_high OR bin_no = 24)) AS n,
    mean_hour, median_hour
FROM bins
"""

_VALUE_COUNTS = "SELECT '{name}' AS dimension, {name} AS category, count(*) AS n FROM prepared GROUP BY ALL"

ORDERED_DISTRIBUTION = f"""
WITH {PREPARED_CTE},
listed AS (
    SELECT 'franja' AS dimension, i::INT AS position, {BANDS}[i] AS category FROM range(1, 5) t(i)
    UNION ALL SELECT 'dia_semana', i::INT, {WEEKDAYS}[i] FROM range(1, 8) t(i)),
counts AS ({union_sql(_VALUE_COUNTS, ["franja", "dia_semana"])})
SELECT * FROM listed LEFT JOIN counts USING (dimension, category)
"""

_PCT_REAL = percent_sql("sum(is_real)", "count(*)", 1)

RATE_BY_CHANNEL = f"""
WITH {PREPARED_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, tipo_entrada)::INT AS position, tipo_entrada, count(*) AS n,
    {percent_sql("count(*)", "(SELECT count(*) FROM prepared)", 2)} AS pct_volume, {_PCT_REAL} AS pct_real,
    (SELECT {_PCT_REAL} FROM prepared) AS global_pct_real, count(*) >= 100 AS enough_support
FROM prepared WHERE tipo_entrada IS NOT NULL GROUP BY tipo_entrada
"""

RATE_BY_BOROUGH = f"""
WITH {PREPARED_CTE}
SELECT row_number() OVER (ORDER BY pct_real DESC, alcaldia_catalogo)::INT AS position, *
FROM (SELECT alcaldia_catalogo, count(*) AS n, {_PCT_REAL} AS pct_real
    FROM prepared WHERE alcaldia_catalogo IS NOT NULL GROUP BY alcaldia_catalogo)
"""

RATE_BY_TIME_BAND = f"""
WITH {PREPARED_CTE},
rates AS (
    SELECT franja, count(*) AS n, {percent_sql("count(*)", "(SELECT count(*) FROM prepared)", 1)} AS pct_volume,
        {_PCT_REAL} AS pct_real
    FROM prepared GROUP BY franja)
SELECT * FROM (SELECT i::INT AS position, {BANDS}[i] AS franja FROM range(1, 5) t(i)) LEFT JOIN rates USING (franja)
"""


def _contingency_table_sql(column_a: str, column_b: str) -> str:
    """Build the SQL for the contingency table of two prepared columns, including zero-count cells."""
    return f"""
    WITH pairs AS (SELECT {column_a} AS a, {column_b} AS b FROM prepared WHERE {column_a} IS NOT NULL AND {column_b} IS NOT NULL)
    SELECT a, b, a_total, coalesce(observed, 0) AS o, a_total * b_total / (SELECT count(*) FROM pairs) AS e
    FROM (SELECT a, count(*) AS a_total FROM pairs GROUP BY a)
    CROSS JOIN (SELECT b, count(*) AS b_total FROM pairs GROUP BY b)
    LEFT JOIN (SELECT a, b, count(*) AS observed FROM pairs GROUP BY a, b) USING (a, b)"""


def _chi_square_sql(column_a: str, column_b: str) -> str:
    return f"""
    WITH cells AS ({_contingency_table_sql(column_a, column_b)})
    SELECT coalesce(sum(o), 0)::BIGINT AS n, count(DISTINCT a) AS r, count(DISTINCT b) AS c,
        greatest(r - 1, 0) * greatest(c - 1, 0) AS dof,
        CASE dof WHEN 0 THEN 0 WHEN 1 THEN sum(pow(greatest(abs(o - e) - 0.5, 0), 2) / e)
            ELSE sum(pow(o - e, 2) / e) END AS chi2,
        CASE WHEN dof > 0 THEN sqrt(chi2 / n / (least(r, c) - 1)) END AS cramers_v
    FROM cells"""


BOROUGH_CHANNEL_COUNTS = f"""
WITH {PREPARED_CTE}
SELECT a AS alcaldia_catalogo, b AS tipo_entrada, o AS n, e AS expected
FROM ({_contingency_table_sql("alcaldia_catalogo", "tipo_entrada")})
"""

CHANNEL_MIX = f"""
WITH {PREPARED_CTE},
shares AS (SELECT *, o / a_total * 100 AS pct FROM ({_contingency_table_sql("alcaldia_catalogo", "tipo_entrada")})),
kept AS (
    SELECT b, row_number() OVER (ORDER BY sum(pct ORDER BY pct) DESC, b)::INT AS channel_position
    FROM shares WHERE b <> 'LLAMADA DEL 911' GROUP BY b QUALIFY channel_position <= 5)
SELECT dense_rank() OVER (ORDER BY a_total DESC, a)::INT AS borough_position, a AS alcaldia_catalogo,
    channel_position, b AS tipo_entrada, pct
FROM shares JOIN kept USING (b)
"""

CHANNEL_TIME_PROFILE = f"""
WITH {PREPARED_CTE}
SELECT tipo_entrada, count(*) AS n,
    avg((franja = 'Madrugada')::INT) * 100 AS pct_madrugada, avg((franja = 'Mañana')::INT) * 100 AS pct_manana,
    avg((franja = 'Tarde')::INT) * 100 AS pct_tarde, avg((franja = 'Noche')::INT) * 100 AS pct_noche
FROM prepared WHERE tipo_entrada IS NOT NULL AND list_contains({BANDS}, franja)
GROUP BY tipo_entrada HAVING count(*) >= 100
"""

_NUMBERED_VALUES = "SELECT row_no, '{name}' AS name, {name}::DOUBLE AS v FROM numbered"

SPEARMAN_MATRIX = f"""
WITH {PREPARED_CTE},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM prepared),
long AS ({union_sql(_NUMBERED_VALUES, [*NUMERIC_COLUMNS, "is_real"])}),
ranks AS (
    SELECT a.name AS column_a, b.name AS column_b,
        rank() OVER (PARTITION BY a.name, b.name ORDER BY a.v)
            + count(*) OVER (PARTITION BY a.name, b.name, a.v) / 2 AS x,
        rank() OVER (PARTITION BY a.name, b.name ORDER BY b.v)
            + count(*) OVER (PARTITION BY a.name, b.name, b.v) / 2 AS y
    FROM long a JOIN long b USING (row_no) WHERE a.v IS NOT NULL AND b.v IS NOT NULL),
names AS (SELECT unnest({[*NUMERIC_COLUMNS, "is_real"]}))
SELECT column_a, column_b, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rho
FROM names a(column_a) JOIN names b(column_b) ON true LEFT JOIN ranks USING (column_a, column_b)
GROUP BY column_a, column_b
"""

_ASSOCIATION = f"""
SELECT '{{name}}' AS column_name, n, r AS n_values, chi2, cramers_v, min_real_share, max_real_share
FROM ({_chi_square_sql("{name}", "is_real")}),
    (SELECT min(share) AS min_real_share, max(share) AS max_real_share
    FROM (SELECT avg(is_real) AS share FROM prepared GROUP BY {{name}} HAVING count({{name}}) >= 100))"""

FEATURE_TARGET_ASSOCIATION = f"""
WITH {PREPARED_CTE}
{union_sql(_ASSOCIATION, [*INTAKE_FEATURES.categorical, "clas_con_f_alarma"])}
"""

EXPLORATION_HEADLINES = f"""
WITH {PREPARED_CTE}
SELECT (SELECT count(*) FROM incident_reports) AS raw_rows, count(*) AS prepared_rows, avg(is_real) AS real_share,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prepared)) AS repeated_rows,
    count(*) - count(alcaldia_catalogo) AS no_borough, quantile_cont(tiempo_cierre_min, 0.5) AS closing_median,
    (SELECT n_outliers FROM ({CLOSING_TIME_OUTLIERS})) AS closing_outliers,
    (SELECT tipo_entrada FROM ({RATE_BY_CHANNEL}) WHERE position = 1) AS top_channel,
    (SELECT cramers_v FROM ({_chi_square_sql("alcaldia_catalogo", "tipo_entrada")})) AS cramers_v,
    (SELECT rho FROM ({SPEARMAN_MATRIX}) WHERE column_a = 'tiempo_cierre_min' AND column_b = 'is_real') AS closing_rho
FROM prepared
"""
