import duckdb
import pytest

import corpus_pipeline
from roadsignal.llm import queries, queries_sql
from roadsignal.llm.documents import DOCUMENT_COLUMNS
from tests.llm.corpus import to_multiset, edge_case_rows, generate_text, table


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, queries_sql.DEDUPLICATED_LINES),
        (queries.substring_dedup, queries_sql.DEDUPLICATED_PASSAGES),
    ],
    ids=["lines", "passages"],
)
def test_queries_match_reference_sql(spark, medium_data, query, sql):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
    expected = connection.sql(sql)
    result = query(spark, medium_data)
    assert result.columns == expected.columns and to_multiset(
        result.collect()
    ) == to_multiset(expected.fetchall())


def run_pipeline(spark, data_dir, rows):
    table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    output_rows = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [tuple(df.columns) for df in stage_dfs] == [DOCUMENT_COLUMNS] * 4
    return [{row.doc_id: row for row in df.collect()} for df in stage_dfs], output_rows


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = "kalo the mine of sura and tevo."
    article = generate_text(3_000, seed=50).replace("\n", " ")
    rows = [
        (100 + i, f"{generate_text(150, seed=100 + i)}\n{footer}") for i in range(20)
    ]
    # The uppercase text and the password are synthetic test data.
    rows += [
        (200, generate_text(150, seed=1).upper()),
        (201, f"{generate_text(150, seed=51)} password=hunter2222"),
    ]
    rows += [(202, article), (203, article + " kalo")]
    (filtered, line_deduped, doc_deduped, redacted), output_rows = run_pipeline(
        spark, tmp_path, edge_case_rows() + rows
    )

    assert {1, 2, 12, 200}.isdisjoint(filtered) and {
        *range(100, 120),
        201,
        202,
        203,
    } <= filtered.keys()
    assert [i for i in range(100, 120) if footer in line_deduped[i].text] == [
        119
    ] and line_deduped.keys() == filtered.keys()
    assert 203 not in doc_deduped and {*range(100, 120), 202} <= doc_deduped.keys()
    assert (
        redacted[201].text.endswith("password=[SECRET]")
        and redacted[202] == doc_deduped[202]
    )
    assert all(row.n_chars == len(row.text) for row in redacted.values())
    assert {row.doc_id for row in output_rows} == redacted.keys() == doc_deduped.keys()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_unfiltered_edge_cases(spark, tmp_path, stage):
    assert {1, 4, 13, None} <= {
        row.doc_id
        for row in stage(spark, table(spark, edge_case_rows()), str(tmp_path)).collect()
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == ([{}] * 4, [])
