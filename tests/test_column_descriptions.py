import re

from roadsignal.operators import quality
from tests.compare import assert_same_rows, get_executed_plan


def test_describe_columns_repartitions_by_table_size_before_aggregating(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "VALUES_PER_TASK", 50, raising=False)
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    n_rows = 10 * n_tasks
    signed_zero_expr = "double(if(id % 2 = 0, '0.0', '-0.0')) as zero"
    df = spark.range(n_rows).selectExpr(
        "id",
        "nullif(id % 2, 0) as odd",
        "'a' as text",
        signed_zero_expr,
        "array(id % 3) list",
    )
    profile_df = quality.describe_columns(df).select(
        "column_name", "n_filled", "n_distinct"
    )

    pre_shuffle_plan = get_executed_plan(profile_df).rpartition("Exchange")[2]
    assert "Aggregate" not in pre_shuffle_plan and re.match(
        rf".*\b{n_tasks}\)", pre_shuffle_plan
    )
    expected = [
        ("id", n_rows, n_rows),
        ("odd", n_rows // 2, 1),
        ("text", n_rows, 1),
        ("zero", n_rows, 1),
    ]
    assert_same_rows(profile_df, [*expected, ("list", n_rows, 3)])
