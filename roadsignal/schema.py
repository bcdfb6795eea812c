"""Declared schemas, value domains and column roles of the report tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

SEED = 42
KEY = "folio"
LABEL = "is_real"

REPORTS_SCHEMA = (
    StructType()
    .add("folio", "string")
    .add("fecha_creacion", "timestamp_ntz")
    .add("codigo_cierre", "string")
    .add("cierre_desc", "string")
    .add("hora", "integer")
    .add("mes", "integer")
    .add("anio", "integer")
    .add("latitud", "double")
    .add("longitud", "double")
    .add("tipo_incidente_c4", "string")
    .add("incidente_c4", "string")
    .add("tipo_entrada", "string")
    .add("alcaldia_catalogo", "string")
    .add("dia_semana", "string")
    .add("franja", "string")
    .add("clas_con_f_alarma", "string")
    .add("tiempo_cierre_min", "double")
)

PREPARED_SCHEMA = StructType(list(REPORTS_SCHEMA)).add(LABEL, "byte")

INCOMING_SCHEMA = (
    StructType()
    .add("folio", "string")
    .add("received_at", "timestamp_ntz")
    .add("fecha_creacion", "timestamp_ntz")
    .add("hora", "integer")
    .add("mes", "integer")
    .add("anio", "integer")
    .add("latitud", "double")
    .add("longitud", "double")
    .add("tipo_incidente_c4", "string")
    .add("incidente_c4", "string")
    .add("tipo_entrada", "string")
    .add("alcaldia_catalogo", "string")
    .add("dia_semana", "string")
    .add("franja", "string")
)

CLOSURES_SCHEMA = (
    StructType()
    .add("event_id", "long")
    .add("folio", "string")
    .add("received_at", "timestamp_ntz")
    .add("fecha_cierre", "timestamp_ntz")
    .add("codigo_cierre", "string")
    .add("clas_con_f_alarma", "string")
)

SCORES_SCHEMA = (
    StructType()
    .add("score_id", "long")
    .add("folio", "string")
    .add("model_name", "string")
    .add("p_real", "double")
    .add("prediction", "integer")
)

EXPORT_LINES_SCHEMA = (
    StructType()
    .add("line_id", "long")
    .add("file_name", "string")
    .add("line_text", "string")
)

GAZETTEER_SCHEMA = (
    StructType()
    .add("place_id", "long")
    .add("lat", "double")
    .add("lon", "double")
    .add("alcaldia", "string")
    .add("road", "string")
    .add("suburb", "string")
    .add("vialidad", "string")
    .add("display_name", "string")
)

TABLE_SCHEMAS = {
    "incident_reports": REPORTS_SCHEMA,
    "incoming_reports": INCOMING_SCHEMA,
    "closure_events": CLOSURES_SCHEMA,
    "model_scores": SCORES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
}

# Closure codes and their descriptions.
CONFIRMED = "A"
DUPLICATE = "D"
CLOSURE_DESCRIPTIONS = {
    CONFIRMED: "Afirmativo",
    DUPLICATE: "Duplicado",
    "F": "Falso",
    "I": "Informativo",
}

# Weekday names starting on Monday, and time bands with their inclusive hour ranges.
WEEKDAYS = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")
TIME_BANDS = {
    "Madrugada": (0, 5),
    "Mañana": (6, 11),
    "Tarde": (12, 17),
    "Noche": (18, 23),
}

# The first year with complete data, and the dominant intake channel.
FIRST_YEAR = 2022
EMERGENCY_LINE = "LLAMADA DEL 911"

# Columns known only after closure: those that leak the target and those that record it directly.
LEAKAGE_COLUMNS = ("clas_con_f_alarma", "tiempo_cierre_min")
OUTCOME_COLUMNS = ("codigo_cierre", "cierre_desc", LABEL)


@dataclass(frozen=True)
class FeatureSpec:
    """The feature columns of a model.

    To prevent target leakage, post-closure columns are rejected unless listed in ``allow_post_closure``.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    allow_post_closure: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        forbidden_columns = {*LEAKAGE_COLUMNS, *OUTCOME_COLUMNS} - set(
            self.allow_post_closure
        )
        leaking_columns = [
            name for name in self.columns if name.lower() in forbidden_columns
        ]
        if leaking_columns:
            raise ValueError(
                f"known only after closure, so not usable as features: {leaking_columns}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    def role(self, column: str) -> str:
        """Return the role of a prepared table column: id, target, feature, leakage or excluded."""
        if column == KEY:
            return "id"
        if column == LABEL:
            return "target"
        if column in self.columns:
            return "feature"
        return "leakage" if column in LEAKAGE_COLUMNS else "excluded"


# Features available when a report is received.
INTAKE_FEATURES = FeatureSpec(
    numeric=("hora", "mes", "anio", "latitud", "longitud"),
    categorical=(
        "tipo_incidente_c4",
        "incidente_c4",
        "tipo_entrada",
        "alcaldia_catalogo",
        "dia_semana",
        "franja",
    ),
)
