"""DuckDB CTEs and helpers shared by the other ``*_sql`` modules."""


def round_sql(expr: str, decimals: int) -> str:
    return f"round_even(({expr}) * {10**decimals}, 0) / {10**decimals}"


def percent_sql(numerator: str, denominator: str, decimals: int) -> str:
    return round_sql(
        f"({numerator})::DOUBLE / nullif({denominator}, 0) * 100", decimals
    )


def union_sql(template: str, names) -> str:
    """Build a UNION ALL of one SELECT per name, filling in the template's ``{name}`` placeholder."""
    return "\nUNION ALL\n".join(
        f"({template.format(name=name, no=index)})"
        for index, name in enumerate(names, start=1)
    )


def projection_sql(lat: str, lon: str) -> str:
    has_coordinates = f"isfinite({lat}) AND isfinite({lon})"
    return f"""CASE WHEN {has_coordinates} THEN ({lon} + 99.13) * 111320 * cos(radians(19.36)) END AS x_m,
        CASE WHEN {has_coordinates} THEN ({lat} - 19.36) * 110540 END AS y_m"""


FINITE_REPORTS_CTE = """finite_reports AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(latitud) THEN latitud END AS latitud,
        CASE WHEN isfinite(longitud) THEN longitud END AS longitud,
        CASE WHEN isfinite(tiempo_cierre_min) THEN tiempo_cierre_min END AS tiempo_cierre_min)
    FROM incident_reports)"""

PREPARED_CTE = f"""{FINITE_REPORTS_CTE},
prepared AS (
    SELECT *, (codigo_cierre IS NOT DISTINCT FROM 'A')::TINYINT AS is_real
    FROM finite_reports WHERE anio >= 2022 AND codigo_cierre IS DISTINCT FROM 'D')"""

SCORED_CTE = f"""{PREPARED_CTE},
scored AS (
    SELECT * FROM model_scores
    JOIN (SELECT DISTINCT folio, is_real, tipo_entrada, anio, mes FROM prepared) USING (folio)
    WHERE isfinite(p_real) AND prediction IN (0, 1))"""

POSITIONS_CTE = f"""{PREPARED_CTE},
projected AS (SELECT *, {projection_sql("latitud", "longitud")} FROM prepared),
positions AS MATERIALIZED (
    SELECT x_m, y_m, count(*) AS weight, min(folio) AS first_folio
    FROM projected WHERE x_m IS NOT NULL GROUP BY x_m, y_m)"""

PLACES_CTE = f"""places AS (SELECT place_id, road, {projection_sql("lat", "lon")} FROM gazetteer)"""

# Squared Euclidean distance between rows of the tables aliased a and b.
SQUARED_DISTANCE = (
    "((a.x_m - b.x_m) * (a.x_m - b.x_m) + (a.y_m - b.y_m) * (a.y_m - b.y_m))"
)

BANDS = "['Madrugada', 'Mañana', 'Tarde', 'Noche']"
WEEKDAYS = "['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo']"
