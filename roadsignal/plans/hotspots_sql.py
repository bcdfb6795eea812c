"""Brute-force hotspot queries in DuckDB SQL, suitable for small tables only."""

from roadsignal.plans.inputs_sql import (
    PLACES_CTE,
    POSITIONS_CTE,
    SQUARED_DISTANCE,
    projection_sql,
    percent_sql,
)


def labelled(radius: int = 150, min_reports: int = 200) -> str:
    """Build a WITH clause whose ``labelled`` CTE holds the prepared reports with their cluster ID and role.

    Uses label propagation: each core point with no lower-folio core neighbour propagates its folio, and each takes the minimum.
    """
    return f"""
WITH RECURSIVE {POSITIONS_CTE},
pairs AS MATERIALIZED (
    SELECT a.first_folio AS here, b.first_folio AS there, b.weight
    FROM positions a JOIN positions b ON b.x_m BETWEEN a.x_m - {radius + 1} AND a.x_m + {radius + 1}
    WHERE {SQUARED_DISTANCE} <= {radius * radius}),
cores AS MATERIALIZED (SELECT here FROM pairs GROUP BY here HAVING sum(weight) >= {min_reports}),
links AS MATERIALIZED (SELECT here, there FROM pairs WHERE here IN (FROM cores) AND there IN (FROM cores)),
spread(here, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION SELECT there, origin FROM spread JOIN links USING (here) WHERE origin < there),
core_labels AS (SELECT here AS there, dense_rank() OVER (ORDER BY min(origin)) - 1 AS id FROM spread GROUP BY here),
position_labels AS (
    SELECT here AS first_folio, coalesce(min(id), -1) AS cluster_id,
        CASE WHEN sum(weight) >= {min_reports} THEN 'core' WHEN count(id) > 0 THEN 'border' ELSE 'noise' END AS role
    FROM pairs LEFT JOIN core_labels USING (there) GROUP BY here),
labelled AS MATERIALIZED (
    SELECT projected.*, cluster_id, role
    FROM projected LEFT JOIN (FROM positions JOIN position_labels USING (first_folio)) USING (x_m, y_m)),
members AS (FROM labelled WHERE cluster_id >= 0)"""


def _mode_sql(column: str) -> str:
    return f"""(SELECT {column} FROM members WHERE cluster_id = m.cluster_id
        GROUP BY {column} ORDER BY count({column}) DESC, {column} LIMIT 1)"""


PROFILES_CTE = f"""profiles AS (
    SELECT cluster_id, count(*) AS n, avg(latitud) AS centroid_lat, avg(longitud) AS centroid_lon,
        {percent_sql("sum(is_real)", "count(*)", 1)} AS pct_real, {_mode_sql("alcaldia_catalogo")} AS borough,
        {_mode_sql("incidente_c4")} AS dominant_incident, {_mode_sql("franja")} AS peak_band
    FROM members m GROUP BY cluster_id)"""

_SHAPES_CTE = """axes AS (
    SELECT cluster_id, var_pop(x_m) AS xx, covar_pop(x_m, y_m) AS xy, var_pop(y_m) AS yy,
        (xx + yy + sqrt((xx - yy) * (xx - yy) + 4 * xy * xy)) / 2 AS var1, xx + yy - var1 AS var2,
        atan2(2 * xy, xx - yy) / 2 AS angle
    FROM members GROUP BY cluster_id),
shapes AS (
    SELECT cluster_id, count(*) AS n, max(CASE WHEN var2 >= 0.000001 THEN sqrt(var1 / var2) END) AS elongation,
        max(x_m * cos(angle) + y_m * sin(angle)) - min(x_m * cos(angle) + y_m * sin(angle)) AS length_m,
        CASE WHEN length_m >= 1000 AND coalesce(elongation >= 3, true) THEN 'corredor' ELSE 'crucero/zona' END AS shape
    FROM members JOIN axes USING (cluster_id) GROUP BY cluster_id)"""

_NAMES_CTE = f"""{PROFILES_CTE}, {PLACES_CTE},
matches AS (
    SELECT cluster_id, place_id, road, sqrt({SQUARED_DISTANCE}) AS distance_m
    FROM (SELECT cluster_id, {projection_sql("centroid_lat", "centroid_lon")} FROM profiles) a, places b
    WHERE distance_m <= 1000 QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY distance_m, place_id) = 1),
named AS (
    SELECT *, CASE WHEN place_id IS NULL THEN 'Zona densa (' || coalesce(borough, '?') || ')'
        ELSE coalesce(road, printf('%s (%.3f, %.3f)', coalesce(borough, '?'), centroid_lat, centroid_lon))
        END AS hotspot_name
    FROM profiles LEFT JOIN matches USING (cluster_id))"""

DBSCAN_LABELS = f"{labelled()} SELECT folio, cluster_id, role FROM labelled"

DENSITY_SWEEP = " UNION ALL ".join(f"""({labelled(radius, min_reports)}
    SELECT {radius} AS radius_m, {min_reports} AS min_reports,
        (SELECT count(DISTINCT cluster_id) FROM members) AS n_clusters, count(*) FILTER (role = 'core') AS n_core,
        count(*) FILTER (role = 'border') AS n_border, count(*) FILTER (role = 'noise') AS n_noise,
        (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM members GROUP BY cluster_id)) AS largest_cluster
    FROM labelled)""" for radius, min_reports in ((150, 200), (100, 100), (50, 50)))

CLUSTER_SUMMARY = f"""{labelled()}
SELECT count(x_m) AS n_points, count(*) - count(x_m) AS n_unlocated,
    count(DISTINCT nullif(cluster_id, -1)) AS n_clusters, count(*) FILTER (role <> 'noise') AS n_clustered,
    count(*) FILTER (role = 'noise') AS n_noise,
    {percent_sql("n_clustered", "n_points", 1)} AS pct_clustered, {percent_sql("n_noise", "n_points", 1)} AS pct_noise
FROM labelled
"""

CLUSTER_PROFILES = f"{labelled()}, {PROFILES_CTE} FROM profiles"

CLUSTER_SHAPES = f"{labelled()}, {_SHAPES_CTE} FROM shapes"

HOTSPOT_NAMES = f"{labelled()}, {_NAMES_CTE} SELECT cluster_id, place_id, distance_m, hotspot_name FROM named"

TOP_HOTSPOTS = f"""{labelled()}, {_NAMES_CTE}, {_SHAPES_CTE}
SELECT row_number() OVER (ORDER BY n DESC, cluster_id)::INT AS position, cluster_id, hotspot_name, n, pct_real,
    centroid_lat, centroid_lon, borough, dominant_incident, peak_band, shape
FROM named JOIN shapes USING (cluster_id, n) QUALIFY position <= 12
"""

MAP_POINTS = f"""{labelled()}, {_NAMES_CTE}
SELECT folio, latitud, longitud, cluster_id, cluster_id = -1 AS is_noise,
    hotspot_name, dominant_incident, borough, pct_real
FROM labelled LEFT JOIN named USING (cluster_id) WHERE x_m IS NOT NULL
"""

CLUSTER_RATE_SPREAD = f"""{labelled()},
rates AS (SELECT sum(is_real) / count(*) * 100 AS pct FROM members GROUP BY cluster_id HAVING count(*) >= 200),
overall AS (SELECT sum(is_real) / count(*) * 100 FROM labelled)
SELECT count(*) AS n_clusters, (FROM overall) AS global_pct, min(pct) AS min_pct, median(pct) AS median_pct,
    max(pct) AS max_pct, count(*) FILTER (pct > (FROM overall)) AS n_above,
    count(*) FILTER (pct < (FROM overall)) AS n_below
FROM rates
"""

CLUSTER_VS_NOISE = f"""{labelled()}
SELECT area, count(folio) AS n, count(*) FILTER (is_real = 1) AS n_real, {percent_sql("n_real", "n", 1)} AS pct_real
FROM (VALUES ('cluster', true), ('noise', false)) t(area, inside) LEFT JOIN labelled ON inside = (cluster_id >= 0)
GROUP BY area
"""
