"""Test benchmark contamination detection against reference SQL, and contamination removal."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotledger.llm import decontamination, queries, sql
from lotledger.llm.corpus import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    connect_duckdb_with_tables,
    pad_rows,
    with_clashing_columns,
)
from tests.planning import get_physical_plan
from tests.rows import make_df


def make_benchmark_df(spark, *items):
    return with_clashing_columns(make_df(spark, items, "item_id long, text string"))


def assert_contamination_matches_sql(documents, benchmark_df, **options):
    actual_df = decontamination.find_contamination(documents, benchmark_df, **options)
    digest = F.sha2(F.array_join("items", ","), 256)
    expected = connect_duckdb_with_tables(
        documents=documents, benchmark=benchmark_df
    ).sql(sql.BENCHMARK_CONTAMINATION)
    actual_df = actual_df.select(
        "doc_id", "n_words", "n_hit", F.size("items"), digest, "contaminated"
    )
    assert_same_rows(actual_df, expected.fetchall())


@pytest.mark.parametrize("pass_bytes", [decontamination.PASS_BYTES, 300])
def test_overlapping_windows_of_varying_widths(spark, pass_bytes):
    rng = random.Random(4)

    def generate_text(length):
        return "".join(rng.choice("aAé") + rng.choice(" -_\n") for _ in range(length))

    benchmark_df = make_benchmark_df(
        spark, *[(n % 14, generate_text(n + 6)) for n in range(16)]
    )
    documents = make_corpus(
        spark, [generate_text(rng.randrange(120)) for _ in range(80)]
    )
    assert_contamination_matches_sql(documents, benchmark_df, pass_bytes=pass_bytes)


def test_edge_case_rows_and_benchmark_items(spark, odd):
    items = [
        (None, "LAZY, dog"),
        (1, None),
        (2, "?!"),
        (10, "word4 word9"),
        (10, "word4 word9"),
    ]
    assert_contamination_matches_sql(
        odd, make_benchmark_df(spark, *items, (9, "word9"), (3, "dog the"))
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    documents = make_corpus(spark, ["answer" + " x" * 19, "answer" + " x" * 20])
    clean_df = decontamination.drop_contaminated(
        documents, make_benchmark_df(spark, (1, "answer"))
    )
    assert [row.doc_id for row in clean_df.collect()] == [1]
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)


def test_removes_spans_and_preserves_other_columns(spark, odd):
    benchmark_df = make_benchmark_df(spark, (1, "straßen weht"), (2, "kühler"))
    clean_df = decontamination.remove_benchmark_spans(odd, benchmark_df)
    german_row = (None, "Über den  ein  Wind.", "de", "Äther")
    assert clean_df.columns == odd.columns
    assert_same_rows(
        clean_df,
        pad_rows(german_row if row[3] == "Äther" else row for row in EDGE_CASE_ROWS),
    )


def test_empty_tables(spark, odd, nothing):
    assert_same_rows(
        decontamination.drop_contaminated(odd, make_benchmark_df(spark)),
        pad_rows(EDGE_CASE_ROWS),
    )
    assert (
        rows_of(
            decontamination.drop_contaminated(
                nothing, make_benchmark_df(spark, (1, "a"))
            )
        )
        == []
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    index = decontamination.BenchmarkWindowIndex(
        pa.table({"item_id": ["1"], "text": ["a b"]}), 13
    )
    monkeypatch.setattr(
        index, "_sliding_hashes", lambda _: [(2, np.repeat(index.hashes, 3))]
    )
    starts, _ = index.find(np.array([1, 0, 1, -1]))
    assert starts.tolist() == [1]


def test_benchmark_contamination_query_matches_sql(spark, usual_dir, documents):
    connection = connect_duckdb_with_tables(
        documents=documents, benchmark=read_table(spark, usual_dir, "benchmark")
    )
    result = queries.benchmark_contamination(spark, usual_dir)
    assert_matches_sql(result, connection, sql.BENCHMARK_CONTAMINATION)
