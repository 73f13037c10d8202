"""Test the array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm import buffers
from tests.llm.corpora import tokenize_words

TEXTS = st.lists(st.none() | st.text("aB \n\x0bé\x00", max_size=12), max_size=8)


@given(TEXTS, st.integers(0, 3))
@settings(deadline=None)
def test_splits_words_in_sliced_array(texts, offset):
    words = buffers.split_lowercase_words(pa.array(texts, pa.string())[offset:])
    actual = buffers.build_list_array(
        words.values.cast(pa.string()), words.offsets
    ).to_pylist()
    assert actual == [tokenize_words(text) for text in texts[offset:]]


@given(TEXTS, st.integers(1, 30))
@settings(deadline=None)
def test_chunks_cover_every_row_once(texts, chunk_bytes):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in buffers.iter_chunk_slices(
            pa.array(texts, pa.string()), chunk_bytes
        )
    ]
    assert sum(chunks, []) == texts and all(chunks)


def test_chunks_of_empty_texts_respect_row_limit():
    slices = buffers.iter_chunk_slices(pa.array([""] * (buffers.CHUNK_ROWS + 1)))
    assert [chunk_slice.stop - chunk_slice.start for chunk_slice in slices] == [
        buffers.CHUNK_ROWS,
        1,
    ]


@given(
    st.lists(
        st.integers(0, 2**64 - 1) | st.integers(0, 9) | st.integers(2**63, 2**63 + 9)
    )
)
@settings(deadline=None)
def test_sort_with_indices_matches_stable_argsort(values):
    sorted_values, indices = buffers.sort_with_indices(np.array(values, np.uint64))
    assert list(zip(sorted_values.tolist(), indices)) == sorted(
        zip(values, range(len(values)))
    )


def test_runs_end_at_segment_boundaries():
    mask = buffers.ranges_to_mask(6, np.array([0, 1, 5]), np.array([2, 4, 6]))
    runs = buffers.find_true_runs(mask, np.array([0, 3, 3, 6]))
    assert [array.tolist() for array in runs] == [[0, 3, 5], [3, 4, 6], [0, 1, 1, 3]]


def test_cache_computes_only_misses_and_evicts_when_full():
    misses = []
    cache = buffers.WordCache(max_bytes=300)

    def double_words(words):
        misses.extend(words)
        return [word * 2 for word in words]

    for words in ([b"a", b"", b"a"], [b"", b"c"], [b"a"]):
        assert cache.apply(double_words, pa.array(words)).to_pylist() == [
            word * 2 for word in words
        ]
    assert misses == [b"a", b"", b"c", b"a"]
