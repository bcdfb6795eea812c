"""SQL expressions for a report's calendar, closure and label columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from roadsignal.functions.sql import literal_list, literal
from roadsignal.schema import (
    CLOSURE_DESCRIPTIONS,
    CONFIRMED,
    DUPLICATE,
    TIME_BANDS,
    WEEKDAYS,
)

# Class labels and probability precision displayed to dispatchers.
REAL_TEXT = "REAL"
OTHER_TEXT = "falso/inform."
DISPLAY_DECIMALS = 3


def time_band(hour: str, bands: Mapping[str, tuple[int, int]] = TIME_BANDS) -> str:
    """Map an hour to its time band, or null if it is outside all bands."""
    cases = [
        f"when {hour} between {first} and {last} then {literal(name)}"
        for name, (first, last) in bands.items()
    ]
    return f"case {' '.join(cases)} end"


def calendar_parts(timestamp: str) -> dict[str, str]:
    """Derive a report's calendar columns from its local creation timestamp."""
    return {
        "hora": f"hour({timestamp})",
        "mes": f"month({timestamp})",
        "anio": f"year({timestamp})",
        "dia_semana": f"array({literal_list(WEEKDAYS)})[weekday({timestamp})]",
        "franja": time_band(f"hour({timestamp})"),
    }


def minutes_to_close(created_at: str, closed_at: str) -> str:
    """Return the wall-clock minutes from creation to closure, or null if not positive."""
    return f"if({closed_at} > {created_at}, double(cast({closed_at} - {created_at} as decimal(20, 6))) / 60, null)"


def closure_description(code: str) -> str:
    """Map a closure code to its description, or null if the code is unknown."""
    cases = [
        f"when {literal(known_code)} then {literal(text)}"
        for known_code, text in CLOSURE_DESCRIPTIONS.items()
    ]
    return f"case {code} {' '.join(cases)} end"


def is_duplicate(code: str) -> str:
    """Check whether a report was closed as a duplicate. A null code evaluates to false."""
    return f"({code} <=> {literal(DUPLICATE)})"


def real_flag(code: str, real_codes: Sequence[str] = (CONFIRMED,)) -> str:
    """Return 1 if the code is in ``real_codes``, otherwise 0 (including for a null code)."""
    return f"if({code} in ({literal_list(real_codes)}), 1Y, 0Y)"


def class_text(prediction: str) -> str:
    return f"if({prediction} = 1, {literal(REAL_TEXT)}, {literal(OTHER_TEXT)})"
