"""Test weighted target sizes and per-source document resampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotledger.llm import mixing, queries
from lotledger.operators import joins
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, pad_rows, tokenize_words
from tests.planning import get_physical_plan
from tests.rows import make_df


def reference_targets(sizes):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def make_sizes_df(spark, rows):
    return make_df(spark, rows, "doc_id long, source string, size long")


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"B": 1000, "a": 1, "b": 150, "é": 0, "😀": 700, "￮": 90, None: 400}
    sizes_df = make_sizes_df(spark, [(0, *entry) for entry in sizes.items()])
    rates = mixing.compute_sampling_rates(sizes_df, (1, 2, 3), F.col("size"))
    assert_same_rows(rates.select("source", "target"), reference_targets(sizes).items())
    assert rates.agg(F.min("rate"), F.max("rate")).first() == (0, 3)


def test_resamples_skewed_source_with_and_without_broadcast(spark, configure):
    sizes_df = make_sizes_df(
        spark, [(n, ["hot", "hot", None, "unwanted"][n % 4], 1) for n in range(8000)]
    )
    rates = mixing.compute_sampling_rates(sizes_df, {"hot": 7, None: 1}, F.col("size"))
    sampled_rows = rows_of(mixing.resample_documents(sizes_df, rates))
    source_counts = Counter(source for _, source, _ in sampled_rows)
    assert source_counts == pytest.approx({"hot": 7000, None: 1000}, abs=100)
    assert {(row[1], n) for row, n in Counter(sampled_rows).items()} == {
        ("hot", 1),
        ("hot", 2),
        (None, 1),
    }

    configure({joins.BROADCAST_SETTING: "-1", joins.ROWS_PER_SALT_SETTING: "500"})
    assert_same_rows(
        mixing.resample_documents(sizes_df.repartition(5), rates), sampled_rows
    )
    assert Counter(
        rows_of(mixing.resample_documents(sizes_df, rates, seed=1))
    ) != Counter(sampled_rows)


def test_preserves_edge_case_rows_without_python_udfs(odd):
    mixed_df = mixing.mix_sources(odd, (1,), budget_share=3)
    assert mixed_df.columns == odd.columns and "Python" not in get_physical_plan(
        mixed_df
    )
    assert_same_rows(
        mixed_df, 3 * pad_rows(row for row in EDGE_CASE_ROWS if row[3] is not None)
    )


def test_empty_input_and_invalid_weights(nothing):
    assert rows_of(mixing.mix_sources(nothing, (1, 2, 3))) == []
    with pytest.raises(ValueError, match="weight"):
        mixing.mix_sources(nothing, {"web": -1})


def test_source_mix_query_matches_reference(spark, usual_dir, documents):
    rows = [
        (row.doc_id, row.source, len(tokenize_words(row.text)))
        for row in documents.collect()
    ]
    sizes = sum((Counter({source: size}) for _, source, size in rows), Counter())
    targets = reference_targets(sizes)
    result = queries.source_mix(spark, usual_dir).collect()
    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, source, size in rows
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for row in result:
        assert row.taken % row.size == 0
        assert abs(row.taken / row.size - row.target / row.source_size) < 1
