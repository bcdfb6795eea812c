import numpy as np
import pandas as pd

from roadsignal.operators.ordering import OrderedRows, top_k
from roadsignal.operators.skew import join_back, replicate_rows
from tests.compare import assert_same_rows, get_executed_plan
from tests.samples import table


def get_max_partition_size(df) -> int:
    return (
        df.selectExpr("spark_partition_id() as part")
        .toPandas()
        .part.value_counts()
        .max()
    )


def test_running_totals_and_lead_values_cross_range_partition_boundaries(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    groups = rng.choice(list("aaaaabc"), 400)
    pdf = pd.DataFrame(
        {"g": groups, "v": rng.permutation(400), "n": rng.integers(9, size=400)}
    )
    df = table(spark, pdf.to_numpy().tolist(), "g string, v long, n long")

    ordered = OrderedRows.of(df, ["v desc"], by=["g"])
    result = (
        ordered.running_totals(upto="n")
        .with_next("next", "nullif(n, 0)")
        .where("n > 2")
        .running_totals(no="1")
    )

    pdf = pdf.sort_values("v", ascending=False)
    pdf["upto"], pdf["next"] = pdf.groupby("g").n.cumsum(), pdf.groupby("g").n.shift(
        -1, fill_value=0
    )
    expected_pdf = pdf[pdf.n > 2].assign(
        no=lambda filtered_pdf: filtered_pdf.groupby("g").cumcount() + 1
    )
    assert ordered.n_ranges == 8 and get_max_partition_size(ordered.rows) < 100
    assert_same_rows(
        result.rows.fillna(0).select(*expected_pdf.columns),
        expected_pdf.to_numpy().tolist(),
    )


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 as g")
    top_k_df = top_k(df, ["id desc"], 2, by=["g"])
    assert_same_rows(top_k_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "Partial" in get_executed_plan(top_k_df)


def test_join_back_distributes_hot_and_null_keys_across_partitions(spark, as_if_large):
    skewed_key_expr = "case id % 3 when 0 then -1 when 1 then id end"
    df = spark.range(0, 6_000, numPartitions=16).selectExpr(
        "id", f"{skewed_key_expr} as key"
    )
    key_counts_df = (
        df.where("key is not null")
        .groupBy("key")
        .count()
        .selectExpr("*", "key * 2 as twice")
    )
    joined_df = join_back(df, key_counts_df, ["key"], weight="count")

    assert_same_rows(joined_df.select("id", "twice"), df.selectExpr("id", "key * 2"))
    assert get_max_partition_size(joined_df) < 2_000


def test_replicate_rows_distributes_skewed_row_across_partitions(spark):
    df = table(
        spark, [("once", 1), ("full", 100), ("heavy", 5_001)], "name string, times long"
    )
    replicated_df = replicate_rows(df, "times", 5_001, chunk=100)
    assert_same_rows(
        replicated_df,
        [
            (name, n_copies, i + 1)
            for name, n_copies in df.collect()
            for i in range(n_copies)
        ],
    )
    assert get_max_partition_size(replicated_df) < 2_000
