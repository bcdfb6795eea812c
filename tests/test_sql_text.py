"""Values learned from the data are embedded as SQL literals, so they must round-trip exactly."""

import math
import random

from roadsignal.functions.reports import time_band
from roadsignal.functions.sql import (
    double,
    round_half_even,
    literal_list,
    aliased_columns,
)


def evaluate(spark, expression: str):
    return (
        spark.range(1)
        .select(*aliased_columns(**{"odd `name`.": expression}))
        .first()["odd `name`."]
    )


def test_string_literals_round_trip(spark):
    # Synthetic SQL injection fragments and special characters.
    fragments = [
        *"\\'\"`$%_?;\n\r\x00\x1añ😀",
        "${env:HOME}",
        "--",
        "/*",
        ":name",
        "u0041",
        "U0001F600",
        "101",
        "n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(2_000)]
    assert evaluate(spark, f"array({literal_list(texts)})") == texts


def test_double_literals_round_trip_exactly(spark):
    values = [
        0.1,
        -19.361185,
        5e-324,
        1.7976931348623157e308,
        1e22,
        math.nextafter(1, 2),
        -math.inf,
        None,
    ]
    assert evaluate(spark, f"array({', '.join(map(double, values))})") == values


def test_round_half_even_scales_before_rounding(spark):
    rounded_sql = ", ".join(
        round_half_even(double(value), 2) for value in (0.125, 1.015, 2.675)
    )
    assert evaluate(spark, f"array({rounded_sql})") == [0.12, 1.01, 2.68]


def test_time_band_accepts_custom_ranges(spark):
    band_sql = time_band("hour", {"day": (7, 19), "late": (20, 23)})
    assert evaluate(spark, f"transform(array(6, 7, 19, 20), hour -> {band_sql})") == [
        None,
        "day",
        "day",
        "late",
    ]
