import math

import numpy as np
import pandas as pd
import pytest

from roadsignal.operators import association
from roadsignal.plans import exploration
from tests.compare import assert_same_rows
from tests.samples import table


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([[10, 20, 30], [30, 20, 10]], (120, 20, 2, 4.539993e-5, 0.408248)),
        ([[10, 20], [30, 40]], (100, 0.446429, 1, 0.504036, 0.066815)),
        ([[5, 0], [0, 5]], (10, 6.4, 1, 0.011412, 0.8)),
        ([[4, 0, 0], [0, 4, 0], [0, 0, 4]], (12, 24, 4, 7.987476e-5, 1)),
        ([[3, 4, 5]], (12, 0, 0, 1, None)),
        ([], (0, 0, 0, 1, None)),
    ],
)
def test_independence_test_on_known_contingency_tables(spark, counts, expected):
    pairs = [
        (str(a), str(b))
        for a, row in enumerate(counts)
        for b, n in enumerate(row)
        for _ in range(n)
    ]
    df = table(spark, [*pairs, (None, "0"), ("0", None)], "a string, b string")
    approx_expected = [
        None if value is None else pytest.approx(value, rel=1e-5) for value in expected
    ]
    assert list(association.independence_test(df, "a", "b").first()) == approx_expected


@pytest.mark.parametrize(
    ("statistic", "dof"),
    [(0.5, 1), (7.8, 3), (18.3, 10), (150.0, 121), (3_000.0, 2_500)],
)
def test_chi_square_tail_matches_integrated_density(statistic, dof):
    x = np.linspace(statistic, statistic + 600, 2_000_001)
    density = np.exp((dof / 2 - 1) * np.log(x / 2) - x / 2 - math.lgamma(dof / 2)) / 2
    assert association.chi_square_tail(statistic, dof) == pytest.approx(
        np.trapezoid(density, x), rel=1e-6, abs=0
    )
    assert association.chi_square_tail(statistic + 20_000, dof) == 0


def test_borough_channel_independence_matches_contingency_table(spark, small_data):
    cells = exploration.borough_channel_counts(spark, small_data).toPandas()
    result = exploration.borough_channel_independence(spark, small_data).first()
    assert result.chi2 == pytest.approx(
        ((cells.n - cells.expected) ** 2 / cells.expected).sum()
    )
    assert result.dof == (cells.alcaldia_catalogo.nunique() - 1) * (
        cells.tipo_entrada.nunique() - 1
    )


def test_rank_correlations_match_pandas_with_missing_values_and_ties(
    spark, either_size
):
    rng = np.random.default_rng(0)
    base = rng.normal(size=300)
    pdf = pd.DataFrame(
        {
            "smooth": np.where(rng.random(300) < 0.2, math.nan, np.exp(base)),
            "hot": np.where(rng.random(300) < 0.4, 0.0, base + rng.normal(size=300)),
            "coarse": np.where(base > 1, math.nan, np.rint(-base)),
            "constant": 1.0,
        }
    )
    df = table(
        spark, pdf.to_numpy().tolist(), ", ".join(f"{name} double" for name in pdf)
    )
    rho = (
        pdf.corr(method="spearman")
        .astype(object)
        .where(lambda matrix: matrix.notna(), None)
    )
    expected = [
        (a, b, (pdf[a].notna() & pdf[b].notna()).sum(), rho[a][b])
        for a in pdf
        for b in pdf
    ]
    assert_same_rows(association.rank_correlations(df, list(pdf)), expected)
