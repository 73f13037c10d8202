"""Test exact deduplication with the digest index across incremental loads and reruns."""

import pytest

from lotledger.llm import queries, sql
from lotledger.llm.exact_dedup import DigestIndex, compute_document_digests
from lotledger.operators import joins
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    connect_duckdb_with_tables,
    make_edge_case_corpus,
    pad_rows,
)
from tests.planning import get_physical_plan
from tests.rows import make_df


def load(spark, *rows):
    return make_df(spark, rows, "doc_id long, text string")


def test_edge_case_rows_and_salted_hot_key(spark, tmp_path, configure):
    configure({joins.ROWS_PER_SALT_SETTING: "10"})
    duplicates = [
        (n or None, "a b" + " " * (n % 3 == 0), None, None) for n in range(100)
    ]
    documents = make_edge_case_corpus(spark, [*EDGE_CASE_ROWS, *duplicates])
    index = DigestIndex(spark, str(tmp_path))
    digests = compute_document_digests(documents)
    index.append(digests)
    connection = connect_duckdb_with_tables(documents=documents)
    assert_matches_sql(index.resolve(digests), connection, sql.EXACT_DUPLICATES)


def test_retained_rows_are_unchanged(spark, tmp_path, odd, nothing):
    index = DigestIndex(spark, str(tmp_path / "it's 100% odd"))
    assert rows_of(index.deduplicate(nothing)) == []
    expected = [EDGE_CASE_ROWS[i] for i in (0, 2, 3, 6, 7, 9, 10, 11)]
    assert_same_rows(index.deduplicate(odd), pad_rows(expected))
    assert [path.name for path in tmp_path.iterdir()] == ["it's 100% odd"]


def test_earlier_load_takes_precedence_and_reload_is_idempotent(spark, tmp_path):
    DigestIndex(spark, str(tmp_path), buckets=4).deduplicate(load(spark, (5, "old")))
    second_batch = load(spark, (1, "o l d"), (2, "new"), (3, "ne w"))
    for _ in range(2):
        index = DigestIndex(spark, str(tmp_path))
        assert rows_of(index.deduplicate(second_batch)) == [(3, "ne w")]
        assert index.read().count() == 2
    resolved_df = index.resolve(compute_document_digests(second_batch)).drop(
        "text_sha256"
    )
    assert_same_rows(resolved_df, [(1, 5, 1, False), (2, 3, 2, False), (3, 3, 2, True)])
    with pytest.raises(ValueError, match="buckets 4"):
        DigestIndex(spark, str(tmp_path), buckets=8)


def test_anti_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    digests = compute_document_digests(load(spark, (1, "a")))
    index.append(digests)
    join_plan, _, index_plan = get_physical_plan(index.unseen(digests)).rpartition(
        "+- Sort ["
    )
    assert (
        "SortMergeJoin" in join_plan
        and "LeftAnti" in join_plan
        and "Python" not in join_plan
    )
    assert "Bucketed: true" in index_plan and "Exchange" not in index_plan


def test_exact_duplicates_query_matches_sql(spark, usual_dir, documents):
    result = queries.exact_duplicates(spark, usual_dir)
    assert_matches_sql(
        result, connect_duckdb_with_tables(documents=documents), sql.EXACT_DUPLICATES
    )
