"""Small test cases with hand-computed results, covering ties, null channels and the minimum support threshold."""

import pytest

from roadsignal.operators import association, categories, metrics
from roadsignal.plans import features
from roadsignal.spatial import clusters
from tests.compare import assert_same_rows
from tests.samples import append_table_file, make_report, table

PREDICTIONS_SCHEMA = "model_name string, channel string, is_real int, prediction int"


def create_df_from_counts(spark, counts, schema):
    return table(spark, [row for row, n in counts.items() for _ in range(n)], schema)


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        ("m", 0, 0.1),
        ("m", 1, 0.3),
        ("m", 0, 0.45),
        ("m", 0, 0.5),
        ("m", 1, 0.6),
        ("m", 1, 0.9),
    ]
    return table(spark, rows, "model_name string, is_real int, p_real double")


def test_top_value_shares_rank_by_summed_percentage_and_break_ties_by_name(spark):
    counts = {
        ("big", "911"): 4,
        ("big", "z"): 2,
        ("big", "b"): 2,
        ("big", None): 9,
        (None, "z"): 5,
    }
    counts |= {("small", "911"): 1, ("small", "c"): 1}
    shares_df = association.top_value_shares(
        create_df_from_counts(spark, counts, "place string, via string"),
        "place",
        "via",
        2,
        ["911"],
    )
    expected = [
        (1, "big", 1, "c", 0),
        (1, "big", 2, "b", 25),
        (2, "small", 1, "c", 50),
        (2, "small", 2, "b", 0),
    ]
    assert sorted(shares_df.collect()) == expected


def test_share_profile_requires_100_rows_in_listed_bands(spark):
    counts = {
        ("a", "am"): 75,
        ("a", "pm"): 25,
        ("b", "am"): 99,
        ("b", "AM"): 1,
        ("b", None): 1,
        (None, "am"): 100,
    }
    df = create_df_from_counts(spark, counts, "channel string, band string")
    assert categories.share_profile(
        df, "channel", "band", {"am": "am", "pm": "pm"}
    ).collect() == [("a", 100, 75, 25)]


def test_screening_reports_maximum_association_for_perfect_predictor(spark):
    counts = {
        ("x", "same", 1): 100,
        ("y", "same", 0): 99,
        ("z", "same", 0): 1,
        (None, "same", 1): 50,
    }
    df = create_df_from_counts(spark, counts, "leak string, flat string, is_real int")
    expected = [
        ("leak", 200, 3, 200.0, 1.0, 1.0, 1.0),
        ("flat", 250, 1, 0.0, None, 0.6, 0.6),
    ]
    assert_same_rows(association.screen_against_label(df, ["leak", "flat"]), expected)


def test_rate_spread_compares_large_clusters_with_overall_rate(spark):
    rows = [
        (0, 60, 10),
        (0, 40, 10),
        (1, 100, 50),
        (2, 200, 120),
        (3, 100, 90),
        (4, 99, 0),
    ]
    outcomes_df = table(
        spark,
        [*rows, (-1, 191, 110), (None, 10, 10)],
        "cluster_id long, weight long, n_real long",
    )
    assert_same_rows(
        clusters.compute_rate_spread(outcomes_df, 100),
        [(4, 50.0, 20.0, 55.0, 90.0, 2, 1)],
    )


def test_error_rates_require_100_rows_and_non_null_channel(spark):
    counts = {
        ("m", "b", 1, 0): 10,
        ("m", "b", 1, 1): 90,
        ("m", "a", 0, 1): 20,
        ("m", "a", 0, 0): 180,
    }
    counts |= {("m", "few", 1, 0): 99, ("m", None, 1, 0): 100}
    rates_df = metrics.error_rates(
        create_df_from_counts(spark, counts, PREDICTIONS_SCHEMA), "channel"
    )
    assert_same_rows(
        rates_df, [("m", 1, "a", 200, 20, 10.0), ("m", 2, "b", 100, 10, 10.0)]
    )


def test_false_negatives_with_null_channel_count_only_in_total(spark):
    counts = {
        ("m", channel, 1, 0): n
        for channel, n in {"c": 3, "b": 2, "a": 2, None: 9}.items()
    }
    false_negatives_df = metrics.top_false_negatives(
        create_df_from_counts(
            spark, counts | {("m", "b", 0, 1): 50}, PREDICTIONS_SCHEMA
        ),
        "channel",
        k=2,
    )
    assert_same_rows(false_negatives_df, [("m", 1, "c", 3, 16), ("m", 2, "a", 2, 16)])


def test_min_cost_thresholds_break_ties_by_lowest_threshold(scores):
    expected = [
        ("m", 1, 50, 1, 0, 1 / 6),
        ("m", 2, 10, 0, 2, 2 / 6),
        ("m", 5, 10, 0, 2, 2 / 6),
    ]
    assert_same_rows(metrics.min_cost_thresholds(scores, [1, 2, 5]), expected)


def test_abstention_band_includes_upper_bound_and_excludes_lower_bound(scores):
    expected = [
        ("m", 0, 0, 0.0, 5 / 6, 1, 0),
        ("m", 10, 3, 0.5, 2 / 3, 1, 0),
        ("m", 40, 5, 5 / 6, 1.0, 0, 0),
    ]
    assert_same_rows(metrics.abstention_bands(scores, [0, 10, 40]), expected)


def test_tuning_sample_is_capped_at_80000_rows(spark, tmp_path):
    reports = [
        make_report(f"r{i}", codigo_cierre="F" if i % 4 else "A")
        for i in range(110_000)
    ]
    sample = features.tuning_sample(
        spark, append_table_file(tmp_path, "incident_reports", reports)
    ).toPandas()
    assert (len(sample), sample.folio.nunique(), (sample.is_real == 1).sum()) == (
        80_000,
        80_000,
        20_000,
    )
