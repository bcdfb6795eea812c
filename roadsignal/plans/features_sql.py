"""The feature queries in DuckDB SQL."""

from roadsignal.plans.inputs_sql import PREPARED_CTE, union_sql
from roadsignal.schema import INTAKE_FEATURES

_NUMERIC = INTAKE_FEATURES.numeric
_CATEGORICAL = INTAKE_FEATURES.categorical


def _format_columns(template: str, columns, separator: str = ", ") -> str:
    return separator.join(template.format(name=name) for name in columns)


_NUMERIC_STATS = """quantile_cont({name}::DOUBLE, 0.5) AS {name}_median, favg({name}) AS {name}_mean,
    CASE WHEN min({name}) = max({name}) THEN 1 ELSE stddev_pop({name}) END AS {name}_std"""

_CATEGORICAL_STATS = """
    (SELECT {name} FROM prepared GROUP BY {name} ORDER BY count({name}) DESC, {name} LIMIT 1) AS {name}_mode,
    list(DISTINCT {name} ORDER BY {name} NULLS LAST) AS {name}_seen,
    [v FOR v IN {name}_seen IF v IS NOT NULL] AS {name}_known"""

_NEW_REPORTS_CTE = f"""{PREPARED_CTE},
learned AS (SELECT {_format_columns(_NUMERIC_STATS, _NUMERIC)}, {_format_columns(_CATEGORICAL_STATS, _CATEGORICAL)} FROM prepared),
new_reports AS (
    SELECT * REPLACE ({_format_columns("CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS {name}", _NUMERIC)})
    FROM incoming_reports, learned)"""

MODELLING_TABLE = f"""
WITH {PREPARED_CTE}
SELECT folio, {_format_columns("{name}::DOUBLE AS {name}", _NUMERIC)}, {", ".join(_CATEGORICAL)}, is_real FROM prepared
"""

# Compute each class's row count (m) and the number of its rows allocated to the test set.
CLASS_QUOTAS_CTE = f"""{PREPARED_CTE},
classes AS (
    SELECT is_real, count(*) AS m, sum(count(*)) OVER () AS n, (n + 4) // 5 AS places FROM prepared GROUP BY is_real),
quotas AS (
    SELECT is_real, m, places * m // n
        + (row_number() OVER (ORDER BY places * m % n DESC, is_real)
            <= places - sum(places * m // n) OVER ())::INT AS test
    FROM classes)"""

SPLIT_BALANCE = f"""
WITH {CLASS_QUOTAS_CTE}
SELECT split_name, sum(size)::BIGINT AS n, sum(size * is_real) / sum(size) AS real_share
FROM (SELECT is_real, unnest(['train', 'test', 'all']) AS split_name, unnest([m - test, test, m]) AS size FROM quotas)
GROUP BY split_name HAVING sum(size) > 0
"""

BALANCED_WEIGHTS = f"""
WITH {PREPARED_CTE}
SELECT folio, is_real,
    count(*) OVER () / (count(DISTINCT is_real) OVER () * count(*) OVER (PARTITION BY is_real)) AS weight
FROM prepared
"""

IMPUTED_FEATURES = f"""
WITH {_NEW_REPORTS_CTE}
SELECT folio, {_format_columns("coalesce({name}, {name}_median) AS {name}", _NUMERIC)},
    {_format_columns("coalesce({name}, {name}_mode) AS {name}", _CATEGORICAL)}
FROM new_reports
"""

_ONE_HOT_INDEX = """
SELECT folio, '{name}' AS feature, len({name}_known)::INT AS width,
    (list_position({name}_known, coalesce({name}, {name}_mode)) - 1)::INT AS slot
FROM new_reports"""

INDICATOR_SLOTS = f"WITH {_NEW_REPORTS_CTE} {union_sql(_ONE_HOT_INDEX, _CATEGORICAL)}"

STANDARDIZED_FEATURES = f"""
WITH {_NEW_REPORTS_CTE}
SELECT folio, {_format_columns("({name} - {name}_mean) / {name}_std AS {name}_z", _NUMERIC)} FROM new_reports
"""

FEATURE_VECTORS = f"""
WITH {_NEW_REPORTS_CTE}
SELECT folio,
    {_format_columns("[(v = coalesce({name}, {name}_mode))::DOUBLE FOR v IN {name}_known]", _CATEGORICAL, " || ")}
        || [{_format_columns("coalesce({name}, {name}_median)", _NUMERIC)}] AS forest_vector,
    [{_format_columns("(coalesce({name}, {name}_median) - {name}_mean) / {name}_std", _NUMERIC)}]
        || {_format_columns("[(v IS NOT DISTINCT FROM {name})::DOUBLE FOR v IN {name}_seen]", _CATEGORICAL, " || ")}
        AS network_vector
FROM new_reports
"""
