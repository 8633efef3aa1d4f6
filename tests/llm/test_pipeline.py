from collections import Counter

import pytest

import corpus_pipeline
from stayscope.llm import queries
from stayscope.llm.__main__ import main
from stayscope.llm.frames import stage_to_parquet


def test_cli_runs_query(spark, small_dir, tmp_path):
    main(["rule_verdicts", "--data-dir", small_dir, "--output", f"{tmp_path}/verdicts"])
    assert spark.read.parquet(f"{tmp_path}/verdicts").filter("kept").count() > 100


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:-1])
def test_intermediate_stages_handle_edge_case_rows(spark, corpus_dir, name, stage):
    result = stage(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert result.columns == corpus_pipeline.DOCUMENT_COLUMNS and result.collect()


def test_stage_results_propagate_to_final_output(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_to_parquet(stage(spark, docs, corpus_dir), name)
        results.append(docs.collect())
    identified, deduplicated, redacted, mixed = (
        Counter(r.doc_id for r in rows) for rows in results[:4]
    )

    assert set(range(90)) <= set(identified) and set(identified).isdisjoint(
        range(100, 104)
    )
    assert identified - deduplicated == {1: 1, 200: 1} and deduplicated == redacted
    (changed_row,) = set(results[2]) - set(results[1])
    assert changed_row.text.endswith(" [EMAIL]") and changed_row.n_chars == len(
        changed_row.text
    )
    assert set(results[3]) < set(results[2]) and max(mixed.values()) > 1
    assert Counter(row.doc_id for row in results[4] if row.piece == 0) == mixed
