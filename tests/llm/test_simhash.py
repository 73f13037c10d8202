"""Test fuzzy key recall and SimHash near-duplicate groups against all-pairs comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lotledger.llm import golay, queries, simhash
from lotledger.llm.corpus import filter_by_row_keys, row_key
from lotledger.llm.execution import store
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, pad_rows, tokenize_words
from tests.planning import get_physical_plan
from tests.rows import make_df


def plain_fingerprint(text):
    words = tokenize_words(text)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def pairs_within_distance(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def expected_groups(rows):
    doc_fingerprints = [(row[0], plain_fingerprint(row[1])) for row in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(fingerprints, pairs_within_distance(fingerprints))
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, f"{fp:016x}", min(member_ids, default=None)


@pytest.mark.parametrize(
    "start", [0, 2**64 - 1, 0x0123456789ABCDEF, 0xD1B54A32D192ED03]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(start):
    bits = [1 << n for n in range(64)]
    flip_masks = [
        sum(flipped_bits)
        for size in range(4)
        for flipped_bits in combinations(bits, size)
    ]
    fingerprints = np.array([start ^ mask for mask in flip_masks], np.uint64).view(
        np.int64
    )
    keys, row_indices = golay.generate_fuzzy_keys(fingerprints)
    assert len(np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        flip_masks
    )


def test_unrelated_fingerprints_rarely_share_a_key():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    keys, row_indices = golay.generate_fuzzy_keys(fingerprints)
    assert len(keys) / len(fingerprints) == pytest.approx(
        golay.MEAN_KEYS_PER_FINGERPRINT, abs=2
    )
    order = np.lexsort([row_indices, keys])
    collisions = np.flatnonzero(np.diff(keys[order]) == 0)
    candidate_pairs = set(
        zip(row_indices[order[collisions]], row_indices[order[collisions + 1]])
    )
    assert len(candidate_pairs) / math.comb(len(fingerprints), 2) == pytest.approx(
        3e-7, rel=0.3
    )


@pytest.mark.parametrize(
    "distance, stripe_rows", [(3, simhash.STRIPE_ROWS), (3, 8), (1, 8)]
)
def test_dense_fingerprint_components_match_reference(spark, distance, stripe_rows):
    rng = random.Random(8)
    variable_bits = [-(2**63), *(1 << n for n in range(0, 63, 2))]
    fingerprints = {
        sum(rng.sample(variable_bits, rng.randrange(1, 7))) for _ in range(400)
    }
    fingerprints_df = make_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, distance, stripe_rows
    ).collect()
    expected = reference_components(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )
    assert (
        5 < len(set(expected.values())) < len(fingerprints)
        and reference_components(fingerprints, edges) == expected
    )


def test_fingerprints_with_short_texts_and_tied_bit_counts(spark):
    texts = ["One", "one  two", "a b c", "a b c d", "a a a a a b"]
    rows = simhash.with_fingerprints(make_corpus(spark, texts)).collect()
    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )


def test_edge_case_rows(odd):
    rows = simhash.find_near_duplicate_groups(odd).collect()
    hex_rows = [
        (doc_id, f"{fp % 2**64:016x}", group_id) for doc_id, fp, group_id in rows
    ]
    assert_same_rows(hex_rows, expected_groups(EDGE_CASE_ROWS))
    expected = [EDGE_CASE_ROWS[i] for i in (0, 2, 4, 7, 9, 10, 11)]
    assert_same_rows(simhash.drop_near_duplicates(odd), pad_rows(expected))


def test_filter_by_row_keys_shuffles_documents_once(documents):
    keys_df = store(documents.select(row_key().alias("key")), "keys")
    documents_plan, _, _ = get_physical_plan(
        filter_by_row_keys(documents, keys_df)
    ).partition("FileScan")
    assert documents_plan.count("Exchange") == 1


def test_empty_input_and_unsupported_distance(nothing):
    assert rows_of(simhash.find_near_duplicate_groups(nothing)) == []
    with pytest.raises(ValueError, match="distances"):
        simhash.build_fingerprint_edges(nothing, 4)


def test_near_duplicates_query_matches_reference(spark, usual_dir, documents):
    assert_same_rows(
        queries.near_duplicates(spark, usual_dir), expected_groups(rows_of(documents))
    )
