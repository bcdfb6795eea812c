"""The feature drift report in DuckDB SQL."""

from roadsignal.plans.inputs_sql import PREPARED_CTE, union_sql
from roadsignal.schema import INTAKE_FEATURES


def _drift_sql(value_expr: str, distance_expr: str, is_unseen: str) -> str:
    return f"""
    WITH sides AS (
        SELECT {value_expr} AS v, 1 AS o, 0 AS n FROM prepared UNION ALL SELECT {value_expr}, 0, 1 FROM arrived),
    counts AS (SELECT v, sum(o) AS o, sum(n) AS n FROM sides WHERE v IS NOT NULL GROUP BY v),
    steps AS (SELECT *, o / nullif(sum(o) OVER (), 0) - n / nullif(sum(n) OVER (), 0) AS step FROM counts),
    gaps AS (SELECT *, sum(step) OVER (ORDER BY v) AS gap FROM steps)
    SELECT '{{name}}' AS feature, coalesce(sum(o), 0)::BIGINT AS n_old, coalesce(sum(n), 0)::BIGINT AS n_new,
        (SELECT avg((v IS NULL)::INT) FROM sides WHERE o = 1) AS null_share_old,
        (SELECT avg((v IS NULL)::INT) FROM sides WHERE n = 1) AS null_share_new,
        {distance_expr} AS drift, (SELECT coalesce(sum(n), 0)::BIGINT FROM counts WHERE {is_unseen}) AS n_unseen
    FROM gaps"""


_OUT_OF_RANGE = """coalesce(v NOT BETWEEN (SELECT min(v) FROM counts WHERE o > 0)
    AND (SELECT max(v) FROM counts WHERE o > 0), true)"""

FEATURE_DRIFT = f"""
WITH {PREPARED_CTE}, arrived AS (SELECT DISTINCT ON (folio) * FROM incoming_reports)
{union_sql(_drift_sql("CASE WHEN isfinite({name}) THEN {name} END", "max(abs(gap))", _OUT_OF_RANGE), INTAKE_FEATURES.numeric)}
UNION ALL {union_sql(_drift_sql("{name}", "sum(abs(step)) / 2", "o = 0"), INTAKE_FEATURES.categorical)}
"""
