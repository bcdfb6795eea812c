import math

import numpy as np
import pytest

from roadsignal.operators import categories, distributions, quantiles
from roadsignal.operators.quantiles import exact_quantiles
from roadsignal.plans import exploration
from roadsignal.plans.inputs import load_prepared_reports
from tests.compare import assert_same_rows
from tests.samples import table


def create_single_column_df(spark, *values):
    return table(spark, [(value,) for value in values], "x double")


def test_quantiles_are_exact_with_low_accuracy_sketch(spark, either_size):
    rng = np.random.default_rng(0)
    data = {
        "smooth": rng.lognormal(size=3_001),
        "tied": np.where(rng.random(3_001) < 0.4, 7.0, rng.integers(20, size=3_001)),
        "gaps": np.where(rng.random(3_001) < 0.99, math.nan, rng.normal(size=3_001)),
        "infinite": np.full(3_001, math.inf),
    }
    df = table(
        spark,
        np.stack(list(data.values()), axis=1).tolist(),
        ", ".join(f"{name} double" for name in data),
    )
    probabilities = [0.0, 0.25, 0.26, 0.5, 0.999, 1.0]

    quantiles_by_column = exact_quantiles(
        df.repartition(5), list(data), probabilities, accuracy=100
    )

    assert set(quantiles_by_column) == {"smooth", "tied", "gaps"}
    for name, actual in quantiles_by_column.items():
        expected = np.nanquantile(data[name], probabilities)
        assert [quantile.value for quantile in actual] == pytest.approx(
            expected, rel=1e-12
        )


def test_quantiles_are_exact_with_incorrect_sketch(spark, monkeypatch):
    original_sketch = quantiles.sketch_quantiles
    monkeypatch.setattr(
        quantiles,
        "sketch_quantiles",
        lambda df, *args: original_sketch(df.selectExpr("-x as x"), *args),
    )
    (median,) = exact_quantiles(
        create_single_column_df(spark, *range(500)), ["x"], [0.5], accuracy=100
    )["x"]
    assert median.value == 249.5


def test_summarize_handles_varying_constant_single_value_and_empty_columns(spark):
    rows = [
        (1, 0.1, 5, None),
        (2, 0.1, None, None),
        (4, 0.1, None, None),
        (10, None, None, math.nan),
        (None,) * 4,
    ]
    summary_df = distributions.summarize(
        table(spark, rows, "a int, b double, c int, d double"), list("abcd")
    )
    assert_same_rows(
        summary_df,
        [
            ("a", 4, 4.25, 4.03112887, 1, 1.75, 3, 5.5, 10, 0.84832068, -0.92923077),
            ("b", 3, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1, None, None),
            ("c", 1, 5, None, 5, 5, 5, 5, 5, None, None),
            ("d", 0, *[None] * 9),
        ],
    )


def test_only_upper_outliers_are_counted_and_clipped(spark):
    df = create_single_column_df(spark, -100, 1, 2, 3, 100, None, math.inf)
    assert distributions.upper_outliers(df, "x").collect() == [(5, 1, 3, 2, 6, 1, 20)]
    assert sorted(row.y for row in distributions.clip_tail(df, "x", "y").collect()) == [
        -100,
        1,
        2,
        3,
        1.2 * 6,
    ]


def test_clipping_can_change_box_plot_upper_quartile(spark):
    box_plots_df = distributions.box_plots(
        create_single_column_df(spark, 0, 0, 0, 100), "x"
    )
    expected = [
        ("raw", 4, 0, 0, 0, 25, 100, 0, 25, 0, 1),
        ("clipped", 4, 0, 0, 0, 18.75, 75, 0, 18.75, 0, 1),
    ]
    assert_same_rows(box_plots_df, expected)


@pytest.mark.parametrize("values", [range(24), [0, 3, 3, 6, 12], [7, 7]])
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(list(values), bins=24)
    summary_stats = float(np.mean(values)), float(np.median(values))
    expected = [
        (i + 1, edges[i], edges[i + 1], count, *summary_stats)
        for i, count in enumerate(counts)
    ]
    assert_same_rows(
        distributions.histogram(create_single_column_df(spark, *values, None), "x", 24),
        expected,
    )


def test_approx_quartiles_are_within_rank_error_tolerance(spark, medium_data):
    reports = (
        load_prepared_reports(spark, medium_data)
        .select(*exploration.NUMERIC_COLUMNS)
        .toArrow()
    )
    for name, n, *quartiles, upper_fence in exploration.approx_quartiles(
        spark, medium_data
    ).collect():
        values = reports[name].drop_null().to_numpy()
        assert n == len(values) and upper_fence == quartiles[2] + 1.5 * (
            quartiles[2] - quartiles[0]
        )
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (p + 0.001) * n + 1
            assert (values <= estimate).sum() >= (p - 0.001) * n - 1


def test_rates_round_half_to_even_and_include_null_categories_in_total(spark):
    rows = [("radio", 1)] + [("radio", 0)] * 15 + [(None, 1)] * 16
    rates_df = categories.rate_by(
        table(spark, rows, "channel string, is_real tinyint"), "channel"
    )
    assert rates_df.collect() == [("radio", 16, 50.0, 6.2, 53.1)]


def test_ties_are_ordered_by_code_point_with_nulls_last(spark):
    df = table(
        spark,
        [(v, None) for v in ["é", "z", "Z", None, "😀", "\uffee"]],
        "v string, blank string",
    )
    ranked_rows = sorted(categories.value_counts(df, "v").collect())
    assert [row.v for row in ranked_rows] == ["Z", "z", "é", "\uffee", "😀", None]
    assert categories.modes(df, ["v", "blank"]).collect() == [("Z", None)]
    assert_same_rows(
        categories.top_values(df, ["v", "blank"], k=1),
        [("v", 1, "Z", 1, 5), ("blank", 1, None, 6, 0)],
    )
