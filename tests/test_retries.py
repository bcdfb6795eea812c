"""Check that results are unchanged when tasks fail after emitting their output and are retried."""

from pyspark import TaskContext

from roadsignal.operators import cleaning
from roadsignal.operators.ordering import number_rows
from roadsignal.operators.sampling import Strata
from roadsignal.plans.inputs import load_prepared_reports, load_raw_reports
from roadsignal.runtime import materialize_with_metrics
from tests.compare import assert_same_rows


def inject_transient_failure(df):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost executor")

    return df.repartition(3).mapInArrow(fail_on_first_attempt, df.schema)


def test_metrics_count_each_row_once(spark):
    materialized = materialize_with_metrics(
        inject_transient_failure(spark.range(50_000)), total="sum(id)"
    )
    assert (materialized.n_rows, materialized.rows.count(), materialized.figures) == (
        50_000,
        50_000,
        {"total": sum(range(50_000))},
    )


def test_audit_counts_each_row_once(spark, small_data):
    reports = load_raw_reports(spark, small_data)
    assert_same_rows(
        cleaning.audit(inject_transient_failure(reports)), cleaning.audit(reports)
    )


def test_split_and_row_numbers_are_stable_across_retries(
    spark, small_data, as_if_large
):
    def split_and_number_rows(df):
        return number_rows(Strata(df).split(), ["row_id"], "no")

    df = load_prepared_reports(spark, small_data).select("folio", "is_real")
    assert_same_rows(
        split_and_number_rows(inject_transient_failure(df)), split_and_number_rows(df)
    )
