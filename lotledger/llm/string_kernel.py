"""Gap-weighted subsequence kernel for word similarity.

Two words match where they contain the same three characters in order, not necessarily adjacent;
each skipped character lowers the match's weight (Lodhi et al., "Text classification using string
kernels", JMLR 2002). An insertion or substitution thus leaves most of a word's matches intact.
Words are padded with boundary markers, and the kernel is normalised and raised to a power.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np

from lotledger.llm.buffers import (
    find_equal_run_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
)

GAP_DECAY = 0.75
MAX_GAPS = 2
DEGREE = 2

# Offsets of each subsequence pattern's second and third characters, relative to the first.
_PATTERNS = list(combinations(range(1, MAX_GAPS + 3), 2))
_CHARACTER_BITS = 21
_WORDS_PER_BATCH = 256
_POSTINGS_PER_BATCH = 1_000_000


class LandmarkKernel:
    """Evaluates the kernel between input words and a fixed list of landmark words."""

    def __init__(self, landmarks: Sequence[bytes]):
        self.landmarks = landmarks
        self.size = len(landmarks)
        subsequences, self._holders, self._weights = _extract_features(landmarks)
        self._offsets = find_equal_run_offsets(subsequences)
        self._subsequences = subsequences[self._offsets[:-1]]

    def __call__(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the kernel matrix of words by landmarks, with values from 0 to 1."""
        matrix = np.empty((len(words), self.size), np.float32)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch_slice = slice(start, start + _WORDS_PER_BATCH)
            matrix[batch_slice] = self._cosines(words[batch_slice]) ** DEGREE
        return matrix

    def _cosines(self, words: Sequence[bytes]) -> np.ndarray:
        subsequences, word_indices, weights = _extract_features(words)
        starts = self._offsets[np.searchsorted(self._subsequences, subsequences)]
        counts = (
            self._offsets[np.searchsorted(self._subsequences, subsequences, "right")]
            - starts
        )
        similarities = np.zeros(len(words) * self.size)
        for batch in np.array_split(
            np.flatnonzero(counts), counts.sum() // _POSTINGS_PER_BATCH + 1
        ):
            postings = concat_ranges(starts[batch], counts[batch])
            flat_indices = (
                np.repeat(word_indices[batch] * self.size, counts[batch])
                + self._holders[postings]
            )
            products = (
                np.repeat(weights[batch], counts[batch]) * self._weights[postings]
            )
            similarities += np.bincount(flat_indices, products, len(similarities))
        return similarities.reshape(len(words), self.size)


def _extract_features(
    words: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised vectors as (subsequence, word index, weight), sorted by subsequence."""
    padded_words = [f"^{word.decode(errors='replace')}$" for word in words]
    code_points = np.frombuffer(
        "".join(padded_words).encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    offsets = lengths_to_offsets(list(map(len, padded_words)))
    word_indices = offsets_to_segment_ids(offsets)
    second_offsets, third_offsets = np.transpose(_PATTERNS)
    remaining_chars = offsets[1:][word_indices] - np.arange(len(word_indices))
    starts, pattern_indices = np.nonzero(third_offsets < remaining_chars[:, None])

    subsequences = code_points[starts]
    for char_offsets in (second_offsets, third_offsets):
        subsequences = (
            subsequences << _CHARACTER_BITS
            | code_points[starts + char_offsets[pattern_indices]]
        )
    order = np.argsort(subsequences, kind="stable")
    subsequences = subsequences[order]
    word_indices = word_indices[starts[order]]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (subsequences[1:] != subsequences[:-1]) | (
        word_indices[1:] != word_indices[:-1]
    )
    run_offsets = np.flatnonzero(is_boundary)
    weights = reduce_segments(
        (GAP_DECAY ** (third_offsets - 2))[pattern_indices[order]], run_offsets
    )
    subsequences = subsequences[run_offsets[:-1]]
    word_indices = word_indices[run_offsets[:-1]]
    return (
        subsequences,
        word_indices,
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )
