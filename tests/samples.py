"""Helpers for building small synthetic test tables."""

from __future__ import annotations

import math
import uuid
from datetime import datetime
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadsignal.schema import TABLE_SCHEMAS
from roadsignal.sources.tables import create_local_dataframe

DEFAULT_REPORT = {
    "fecha_creacion": datetime(2023, 6, 16, 14, 5),
    "received_at": datetime(2023, 6, 16, 14, 6),
    "codigo_cierre": "A",
    "cierre_desc": "Afirmativo",
    "hora": 14,
    "mes": 6,
    "anio": 2023,
    "latitud": 19.4,
    "longitud": -99.1,
    "tipo_incidente_c4": "Percance",
    "incidente_c4": "Colisión leve",
    "tipo_entrada": "RADIO",
    "alcaldia_catalogo": "Lomazul",
    "dia_semana": "Viernes",
    "franja": "Tarde",
    "clas_con_f_alarma": "AUXILIO VIAL",
    "tiempo_cierre_min": 180.0,
}


def make_report(folio: str, **overrides) -> dict:
    return {"folio": folio, **DEFAULT_REPORT, **overrides}


def table(spark, rows, schema: str):
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def append_table_file(
    data_dir: Path, table_name: str, rows: list[dict] | pa.Table
) -> str:
    """Append one Parquet file to a table under ``data_dir`` and return ``data_dir`` as a string."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it atomically so a running stream never reads a partial file.
    pq.write_table(rows, table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def make_edge_case_points(seed: int = 0) -> np.ndarray:
    """Generate points in metres: duplicates, dense and linear clusters, a grid with tied distances, noise and outliers."""
    rng = np.random.default_rng(seed)
    point_groups = [
        np.tile([[310.0, -45.0]], (250, 1)),
        rng.normal([0, 0], 12, (200, 2)),
        np.stack([rng.uniform(7_900, 8_500, 120), rng.normal(100, 4, 120)], axis=1),
        np.array(
            [[x, y] for x in range(-900, -700, 25) for y in range(0, 150, 25)],
            dtype=float,
        ),
        rng.uniform(-1_000, 1_000, (150, 2)),
        np.array([[1.04e7, -2.1e6], [1.04e7, -2.1e6], [-3e5, 9e4], [4e15, 4e15]]),
    ]
    return rng.permutation(np.concatenate(point_groups))


def create_points_df(spark, points: np.ndarray, unlocated: int = 0):
    """Create a DataFrame whose folios sort in point index order, appending ``unlocated`` rows with null coordinates."""
    coordinates = [*points.tolist(), *[(None, None)] * unlocated]
    rows = [(f"{i:05d}", x, y) for i, (x, y) in enumerate(coordinates)]
    return table(spark, rows, "folio string, x_m double, y_m double")


_EDGE_CASE_VALUES = {
    pa.string(): [None, "", " ", "a", "ñ'\"\\", "😀", "\uffee"],
    pa.int32(): [None, -1, 99, 3_000],
    pa.float64(): [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -7.5, 1_000.0],
    pa.timestamp("us"): [
        None,
        datetime(2023, 3, 12, 2, 30),
        datetime(1500, 1, 1),
        datetime(2024, 5, 1, 0, 0, 0, 1),
    ],
}
_NON_NULL_COLUMNS = {
    "folio",
    "received_at",
    "model_name",
    "file_name",
    "line_text",
    "lat",
    "lon",
}


def copy_with_edge_cases(source_dir: str, target_dir: Path) -> str:
    """Copy a data directory, injecting edge-case values and key skew (one folio accounts for a third of the rows)."""
    for table_name, schema in TABLE_SCHEMAS.items():
        rows, arrow_schema = pq.read_table(
            f"{source_dir}/{table_name}.parquet"
        ).to_pylist(), to_arrow_schema(schema)
        for row in rows:
            # Seed by key so duplicate rows stay identical.
            rng = Random(row[schema.names[0]])
            for field in arrow_schema:
                if (
                    field.type in _EDGE_CASE_VALUES
                    and field.name not in _NON_NULL_COLUMNS
                    and rng.random() < 0.02
                ):
                    row[field.name] = rng.choice(_EDGE_CASE_VALUES[field.type])
        hot_key_row = next(
            row
            for row in rows[len(rows) // 2 :]
            if row.get("codigo_cierre", "A") == "A"
        )
        if table_name == "model_scores":
            rows += [
                {**row, "score_id": -1 - row["score_id"], "folio": hot_key_row["folio"]}
                for row in rows[::2]
            ]
        elif "folio" in hot_key_row:
            rows += [hot_key_row] * (len(rows) // 2)
        append_table_file(target_dir, table_name, rows[::2])
        append_table_file(target_dir, table_name, rows[1::2])
    return str(target_dir)
