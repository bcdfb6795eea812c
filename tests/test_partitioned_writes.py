import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, udf

from roadsignal.sources.tables import write_and_reload
from tests.compare import assert_same_rows


@pytest.mark.parametrize("n_years", [3, 20])
def test_partitioned_write_uses_concurrent_writers_and_restores_session_config(
    spark, tmp_path, n_years
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    has_concurrent_writers = udf(
        lambda _: int(TaskContext.get().getLocalProperty(config_key) or 0) > 3,
        "boolean",
    )
    df = spark.range(60, numPartitions=1).select(
        "id", has_concurrent_writers("id").alias("side_by_side")
    )
    reloaded_df = write_and_reload(
        df.withColumn("anio", col("id") % n_years),
        f"{tmp_path}/table",
        partition_by=["anio"],
    )
    assert_same_rows(reloaded_df, [(i, True, i % n_years) for i in range(60)])
    assert spark.conf.get(config_key, None) is None
