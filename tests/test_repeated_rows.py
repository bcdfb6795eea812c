"""Deduplication tests using synthetic rows with long filler text."""

import math

import pytest

from roadsignal.operators import cleaning, sieve
from roadsignal.plans.preparation import strict_steps
from tests.compare import assert_same_rows, get_shuffle_bytes
from tests.samples import table

SCHEMA = "folio string, x double, note string"


def test_shuffles_only_duplicate_candidates(spark):
    rows = [(str(i), 1.0, "z" * 1_000) for i in range(1_000)]
    deduplicated_df = dict(strict_steps())["drop_repeats"](
        table(spark, rows + rows[:10], SCHEMA)
    )
    assert_same_rows(deduplicated_df, rows)
    assert 0 < get_shuffle_bytes(deduplicated_df) < 100_000


@pytest.mark.parametrize("per_task", [2, 1_000])
def test_deduplication_is_exact_with_saturated_prefilter(spark, monkeypatch, per_task):
    monkeypatch.setattr(cleaning, "COMPARED_PER_TASK", per_task)
    monkeypatch.setattr(sieve, "_WORD_BITS", 1)
    edge_cases = [
        (None, None, None),
        (None, 1.0, None),
        ("a", math.nan, ""),
        ("a", math.nan, None),
        ("b", 0.0, ""),
    ]
    df = table(
        spark, edge_cases * 3 + [(str(i % 150), 1.0, "") for i in range(200)], SCHEMA
    )
    assert_same_rows(cleaning.drop_repeats(df), df.distinct())
    assert_same_rows(
        cleaning.drop_repeats(df, ["folio"]).select("folio"),
        df.select("folio").distinct(),
    )
