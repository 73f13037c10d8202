"""End-to-end tests that each pipeline stage's output propagates to the token files."""

import pytest

import corpus_pipeline
from tests.comparing import rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_corpus
from tests.rows import make_df


def write_data_folder(spark, directory, rows):
    make_edge_case_corpus(spark, rows).write.parquet(
        str(directory / "documents.parquet")
    )
    benchmark_df = make_df(
        spark, [(1, "text under the same")], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(directory / "benchmark.parquet"))
    return str(directory)


@pytest.fixture
def outputs(monkeypatch):
    """Capture the DataFrame stored by each pipeline stage, keyed by name."""
    stage_outputs = {}
    original_store = corpus_pipeline.store
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df, name: stage_outputs.setdefault(name, original_store(df, name)),
    )
    return stage_outputs


def test_edge_case_rows_at_each_stage(spark, tmp_path, odd, outputs):
    result = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, EDGE_CASE_ROWS)
    )
    *stage_dfs, _ = outputs.values()
    assert all(df.columns == odd.columns for df in stage_dfs)
    language_filtered, deduplicated, decontaminated, mixed = (
        sorted(EDGE_CASE_ROWS.index(row[:4]) for row in rows_of(df)) for df in stage_dfs
    )
    assert language_filtered == [0, 0, 2, 3, 7, 9, 10]
    assert deduplicated == [0, 2, 7, 9, 10]
    assert decontaminated == [0, 7, 9, 10]
    assert mixed == [0, 0, 0, 7, 7, 7, 9, 9, 9, 10]
    ordered_doc_ids = [row.doc_id for row in result.orderBy("start").collect()]
    assert ordered_doc_ids == [-7, -7, -7, 1, 1, 1, 2**40, None, None, None]


def test_empty_input(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
