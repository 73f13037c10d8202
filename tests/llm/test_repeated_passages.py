"""Test repeated passage removal with the suffix index against brute-force window counting."""

import hashlib
import random
from collections import Counter

import pytest

from lotledger.llm import queries
from lotledger.llm.buckets import BUCKET_ORDERING_CONF
from lotledger.llm.repeated_passages import remove_repeated_passages, strip_repeats
from lotledger.llm.suffix_index import SuffixIndex
from tests.comparing import assert_same_rows, rows_of
from tests.faults import stopped_at
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.planning import get_physical_plan


def brute_force(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[n : n + length] for text in texts for n in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        spans = []
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
        boundaries = [0, *sum(spans, ()), len(text)]
        clean_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield row[0], len(text), spans, clean_text


def assert_matches_brute_force(result, rows, length):
    actual = [
        (doc_id, size, rows_of(spans), bytes(clean_text))
        for doc_id, size, spans, clean_text in result.collect()
    ]
    assert_same_rows(actual, brute_force(rows, length))


def generate_overlapping_texts(count, length):
    """Generate texts sharing excerpts near the minimum match length, plus self-repeating texts."""
    rng = random.Random(5)
    source = "".join(rng.choices("ab\x00é", k=40 * length))

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * length)]

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randrange(4))) for _ in range(count)
    ]
    passage = "".join(rng.choices("xyz", k=length))
    return [
        *texts,
        "q" * length,
        "r" * (length + 1),
        "st" * 5 * length,
        f"<{passage}|{passage}>",
    ]


@pytest.mark.parametrize("length", [5, 48])
def test_matches_within_and_across_batches(spark, length):
    texts = generate_overlapping_texts(60, length)
    result = remove_repeated_passages(make_corpus(spark, texts), length, batches=3)
    assert_matches_brute_force(result, list(enumerate(texts)), length)


def test_splits_oversized_groups_for_passage_in_many_contexts(spark, tmp_path):
    rng = random.Random(6)
    passage = "".join(rng.choices("cdefgh", k=36))
    texts = [
        "".join([*rng.choices("ab", k=30), passage, *rng.choices("ab", k=30)])
        for _ in range(150)
    ]
    documents = make_corpus(spark, texts)
    index = SuffixIndex(spark, str(tmp_path), 48)
    index.add(documents)
    assert_matches_brute_force(
        strip_repeats(documents, index, group_rows=2), rows_of(documents), 48
    )


def test_levels_merge_in_powers_of_two_and_recover_from_failure(
    spark, tmp_path, configure
):
    documents = make_corpus(spark, generate_overlapping_texts(40, 32))
    batches = [documents.filter(f"doc_id % 5 = {n}") for n in range(5)]
    index = SuffixIndex(spark, str(tmp_path), 32, buckets=2)
    level_sizes = []
    for batch_id, batch in enumerate(batches):
        if batch_id == 3:
            with stopped_at(SuffixIndex, "_merge"):
                index.add(batch)
            index = SuffixIndex(spark, str(tmp_path))
        index.add(batch)
        level_sizes.append(list(index.levels()))
    assert level_sizes == [[1], [2], [1, 2], [4], [1, 4]]
    assert_matches_brute_force(strip_repeats(documents, index), rows_of(documents), 32)

    configure(BUCKET_ORDERING_CONF)
    plan = get_physical_plan(index.merge_scan(*index.levels().values()))
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
    with pytest.raises(ValueError, match="length 32"):
        SuffixIndex(spark, str(tmp_path), 400)


def test_edge_case_rows(odd):
    assert_matches_brute_force(
        remove_repeated_passages(odd, 20, batches=1), EDGE_CASE_ROWS, 20
    )


def test_empty_input(nothing):
    assert rows_of(remove_repeated_passages(nothing, batches=2)) == []


def test_repeated_passages_query_matches_brute_force(spark, usual_dir, documents):
    expected = [
        (
            doc_id,
            size,
            size - len(clean_text),
            len(spans),
            hashlib.sha256(clean_text).hexdigest(),
        )
        for doc_id, size, spans, clean_text in brute_force(rows_of(documents), 400)
    ]
    assert any(0 < removed_bytes < size for _, size, removed_bytes, *_ in expected)
    assert_same_rows(queries.repeated_passages(spark, usual_dir), expected)
