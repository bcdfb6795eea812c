"""Brute-force neighbour queries in DuckDB SQL, suitable for small tables only."""

from roadsignal.plans.inputs_sql import (
    PLACES_CTE,
    POSITIONS_CTE,
    SQUARED_DISTANCE,
    round_sql,
)

PROJECTED_COORDINATES = f"""
WITH {POSITIONS_CTE}
SELECT folio, x_m, y_m, {round_sql("y_m / 110540 + 19.36", 9)} AS lat_back,
    {round_sql("x_m / (111320 * cos(radians(19.36))) - 99.13", 9)} AS lon_back
FROM projected
"""

RADIUS_NEIGHBOR_COUNTS = f"""
WITH {POSITIONS_CTE},
counts AS (
    SELECT a.x_m, a.y_m, sum(b.weight)::BIGINT AS n_neighbors, count(*) AS n_positions
    FROM positions a JOIN positions b ON b.x_m BETWEEN a.x_m - 151 AND a.x_m + 151
    WHERE {SQUARED_DISTANCE} <= 150 * 150 GROUP BY a.x_m, a.y_m)
SELECT folio, n_neighbors, n_positions, n_neighbors >= 200 AS is_core FROM projected JOIN counts USING (x_m, y_m)
"""

NEAREST_PLACE = f"""
WITH {POSITIONS_CTE}, {PLACES_CTE},
nearest AS (
    SELECT a.x_m, a.y_m, place_id, road, sqrt({SQUARED_DISTANCE}) AS distance_m
    FROM positions a, places b WHERE distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY a.x_m, a.y_m ORDER BY distance_m, place_id) = 1)
SELECT folio, place_id, road, distance_m FROM projected LEFT JOIN nearest USING (x_m, y_m)
"""

_K_DISTANCES_CTE = f"""{POSITIONS_CTE},
per_position AS (
    SELECT a.x_m, a.y_m, sqrt(min({SQUARED_DISTANCE}, 200)[200]) AS k_distance_m
    FROM positions a, projected b WHERE b.x_m IS NOT NULL GROUP BY a.x_m, a.y_m),
k_distances AS (SELECT folio, k_distance_m FROM projected JOIN per_position USING (x_m, y_m))"""

K_DISTANCE_CURVE = f"""
WITH {_K_DISTANCES_CTE}
SELECT row_number() OVER (ORDER BY k_distance_m) AS position, k_distance_m
FROM k_distances WHERE k_distance_m IS NOT NULL
"""

DENSE_SHARE = f"""
WITH {_K_DISTANCES_CTE}
SELECT radius_m, count(folio) AS n_points, count(*) FILTER (k_distance_m <= radius_m) AS n_dense,
    n_dense / nullif(n_points, 0) AS dense_share
FROM (VALUES (50), (100), (150), (200), (300)) r(radius_m) LEFT JOIN k_distances ON true GROUP BY radius_m
"""
