from collections import Counter

import pytest

from roadsignal.operators.sampling import (
    Strata,
    apportion,
    held_out_sizes,
    sample_exactly,
    with_balanced_weights,
)
from roadsignal.plans import exploration, features
from roadsignal.plans.inputs import load_prepared_reports
from tests.compare import assert_same_rows
from tests.samples import table

SCHEMA = "folio string, is_real tinyint"
# Duplicates of a single report make up a third of these rows.
ROWS = [(f"r{i}", int(i % 7 < 3)) for i in range(701)] + [("copied", 1)] * 350


def count_by_columns(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def test_allocation_uses_largest_remainder_with_ties_to_class_zero():
    assert apportion([5, 5], 3) == [2, 1]
    assert apportion([3, 7], 3) == [1, 2]
    assert apportion([0, 0], 0) == [0, 0]
    assert held_out_sizes([5, 10]) == [1, 2]
    assert sum(held_out_sizes([4 * 10**17, 6 * 10**17 + 1])) == 2 * 10**17 + 1


def test_split_is_exact_and_independent_of_row_order_and_partitioning(spark):
    split = Strata(table(spark, ROWS, SCHEMA)).split()
    sizes = count_by_columns(split, "is_real", "split_name")
    assert sizes == {
        (0, "test"): 80,
        (0, "train"): 320,
        (1, "test"): 131,
        (1, "train"): 520,
    }
    assert 40 < count_by_columns(split, "folio", "split_name")["copied", "test"] < 100

    assert_same_rows(
        Strata(table(spark, ROWS[::-1], SCHEMA).repartition(7)).split(), split
    )
    assert set(Strata(table(spark, ROWS, SCHEMA), seed=1).split().collect()) != set(
        split.collect()
    )


@pytest.mark.parametrize(
    "rows", [ROWS, [("only", 1)], [("a", 0), ("b", 0)], []], ids=len
)
def test_folds_differ_by_at_most_one_row_per_class(spark, rows):
    folds = Strata(table(spark, rows, SCHEMA)).folds(3)
    sizes = count_by_columns(folds, "is_real", "fold")
    assert count_by_columns(folds, "folio", "is_real") == Counter(rows)
    for label in (0, 1):
        assert (
            max(sizes[label, fold] for fold in range(3))
            - min(sizes[label, fold] for fold in range(3))
            <= 1
        )


def test_sample_sizes_are_exact_when_distinct_rows_share_a_key(spark):
    df = table(spark, [("same", i % 2, i) for i in range(100)], f"{SCHEMA}, detail int")
    assert count_by_columns(Strata(df).sample(31), "is_real") == {(0,): 16, (1,): 15}


def test_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="0 or 1"):
        Strata(table(spark, [("a", 1), ("b", None)], SCHEMA))


def test_duplicates_are_sampled_proportionally(spark):
    sample_counts = count_by_columns(
        sample_exactly(table(spark, ROWS, SCHEMA), 300), "folio", "is_real"
    )
    assert sample_counts.total() == 300 and sample_counts <= Counter(ROWS)
    assert 70 < sample_counts["copied", 1] < 130


def test_single_class_has_weight_one(spark):
    assert count_by_columns(
        with_balanced_weights(table(spark, [("a", 1), ("b", 1)], SCHEMA)), "weight"
    ) == {(1.0,): 2}


def test_scatter_sample_is_representative_subset_of_reports(spark, medium_data):
    sample = exploration.scatter_sample(spark, medium_data)
    sample_counts = count_by_columns(sample, *sample.columns)
    report_counts = count_by_columns(
        load_prepared_reports(spark, medium_data), *sample.columns
    )
    assert sample_counts.total() == 8_000 and sample_counts <= report_counts
    for predicate in (lambda row: row[3] == 1, lambda row: "/2022" in row[0]):
        sample_rate, overall_rate = (
            sum(map(predicate, counts.elements())) / counts.total()
            for counts in (sample_counts, report_counts)
        )
        assert sample_rate == pytest.approx(overall_rate, abs=0.03)


def test_tuning_sample_contains_only_training_rows(spark, small_data, tmp_path):
    split = features.stratified_split(spark, small_data, str(tmp_path))
    assert_same_rows(
        features.tuning_sample(spark, small_data),
        split.where("split_name = 'train'").drop("split_name"),
    )
    assert_same_rows(
        features.stratified_folds(spark, small_data).drop("fold"),
        split.drop("split_name"),
    )
    assert spark.read.parquet(f"{tmp_path}/split_balance").count() == 3
