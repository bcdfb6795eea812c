"""Check that jobs computing many statistics scan the reports a bounded number of times."""

import pytest

from roadsignal.plans import exploration, features, inputs


@pytest.mark.parametrize(
    ("job", "most_scans"),
    [
        (exploration.exploration_report, 8),
        (features.assemble_features, 4),
        (exploration.spearman_matrix, 2),
        (exploration.numeric_summary, 2),
    ],
)
def test_report_scan_count_is_within_limit(
    spark, small_data, monkeypatch, job, most_scans
):
    reports = inputs.load_raw_reports(spark, small_data)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        inputs, "read_table", lambda *_: reports.mapInArrow(count_rows, reports.schema)
    )
    job(spark, small_data).collect()
    assert 1 <= rows_read.value / reports.count() <= most_scans
