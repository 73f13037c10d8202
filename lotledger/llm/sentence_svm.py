"""A support vector machine for sentences, using a string kernel with the Nystroem approximation.

The kernel between two sentences is the sum of the kernel between their words (see
``string_kernel``). The landmarks are single words, so a sentence's margin is a sum over its words,
and each distinct word has to be evaluated only once.
"""

from dataclasses import dataclass, field
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotledger.llm.buffers import (
    CHUNK_ROWS,
    WHITESPACE,
    WordCache,
    find_equal_run_offsets,
    is_in_byte_set,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary_array,
    concat_ranges,
    reduce_segments,
    find_true_runs,
    unpack_binary_array,
)
from lotledger.llm.string_kernel import LandmarkKernel

_IGNORED_CHARS = WHITESPACE + punctuation.encode()
_WORD_BYTES = 96
_MAX_NEWTON_STEPS = 50


class Sentences(NamedTuple):
    """A flat word array, with sentence offsets into the words and text offsets into sentences."""

    words: pa.Array
    offsets: np.ndarray
    text_offsets: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of lower-case words without punctuation.

    Consecutive single letters ("w o r d") are merged into one word. A sentence ends at a line break
    or at a word ending in ``.``, ``!`` or ``?``. A long run without whitespace is split into
    several words, which bounds the time and memory per word.
    """
    data, offsets = unpack_binary_array(pc.utf8_lower(texts))
    starts, ends, _ = find_true_runs(~is_in_byte_set(data, WHITESPACE), offsets)
    words_per_run = (ends - starts - 1) // _WORD_BYTES + 1
    starts = np.repeat(starts, words_per_run) + _WORD_BYTES * concat_ranges(
        np.zeros_like(words_per_run), words_per_run
    )
    ends = np.minimum(np.repeat(ends, words_per_run), starts + _WORD_BYTES)
    first_word_indices = np.searchsorted(starts, offsets)
    keep_mask = ~is_in_byte_set(data, _IGNORED_CHARS)
    lengths = reduce_segments(keep_mask, np.append(starts, len(data)), dtype=np.int64)

    is_word_start, is_sentence_start = np.ones((2, len(starts) + 1), bool)
    is_word_start[1:-1] = (lengths[1:] > 1) | (lengths[:-1] > 1)
    gap_starts = ends[:-1]
    is_sentence_start[1:-1] = is_in_byte_set(
        data[gap_starts - 1], b".!?"
    ) | is_in_byte_set(data[gap_starts], b"\r\n")
    is_word_start[first_word_indices] = is_sentence_start[first_word_indices] = True
    return Sentences(
        pack_binary_array(data[keep_mask], lengths_to_offsets(lengths)[is_word_start]),
        np.flatnonzero(is_sentence_start[is_word_start]),
        np.searchsorted(
            np.flatnonzero(is_sentence_start & is_word_start), first_word_indices
        ),
    )


@dataclass(frozen=True)
class SentenceSvm:
    """A fitted SVM whose margin is ``bias`` plus each word's kernel row times ``weights``."""

    kernel: LandmarkKernel
    weights: np.ndarray
    bias: float
    cache: WordCache = field(default_factory=WordCache)

    def margins(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return each sentence's margin: about -1 or less if clean, about 1 or more if toxic."""
        word_scores, _ = unpack_binary_array(
            self.cache.apply(self._respond, words), np.float64
        )
        return self.bias + reduce_segments(word_scores, offsets)

    def _respond(self, words: list[bytes]) -> list[bytes]:
        return (self.kernel(words) * self.weights).sum(axis=1).view("V8").tolist()


def fit_svm(
    kernel: LandmarkKernel,
    words: pa.Array,
    offsets: np.ndarray,
    is_toxic: np.ndarray,
    cost: float,
) -> SentenceSvm:
    """Fit an SVM to labelled sentences with squared hinge loss, in the landmark feature space."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel(kernel.landmarks).astype(np.float64)
    )
    keep_mask = eigenvalues > 1e-6
    whitening = eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])
    features = _compute_sentence_kernel(kernel, words, offsets) @ whitening.astype(
        np.float32
    )
    features = np.pad(features, [(0, 0), (0, 1)], constant_values=1)
    solution = _minimise_squared_hinge(
        features, np.where(is_toxic, 1, -1).astype(np.float32), cost
    )
    return SentenceSvm(kernel, whitening @ solution[:-1], float(solution[-1]))


def _compute_sentence_kernel(
    kernel: LandmarkKernel, words: pa.Array, offsets: np.ndarray
) -> np.ndarray:
    """Compute the kernel matrix with one row per sentence and one column per landmark."""
    encoded = words.dictionary_encode()
    word_kernel = kernel(encoded.dictionary.to_pylist())
    word_ids = encoded.indices.to_numpy()
    sentence_ids = offsets_to_segment_ids(offsets)
    matrix = np.zeros((len(offsets) - 1, word_kernel.shape[1]), np.float32)
    for start in range(0, len(word_ids), CHUNK_ROWS):
        chunk_slice = slice(start, start + CHUNK_ROWS)
        run_offsets = find_equal_run_offsets(sentence_ids[chunk_slice])
        matrix[sentence_ids[chunk_slice][run_offsets[:-1]]] += reduce_segments(
            word_kernel[word_ids[chunk_slice]], run_offsets
        )
    return matrix


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Run Newton's method, stepping towards the ridge regression fit of rows inside the margin."""

    def objective(weights: np.ndarray) -> float:
        slack = np.maximum(1 - labels * (features @ weights), 0)
        return float(weights @ weights + cost * slack @ slack)

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(_MAX_NEWTON_STEPS):
        violates_margin = labels * (features @ weights) < 1
        support_vectors = features[violates_margin]
        hessian = (
            support_vectors.T @ support_vectors
            + np.eye(len(weights), dtype=np.float32) / cost
        )
        step = (
            np.linalg.solve(hessian, support_vectors.T @ labels[violates_margin])
            - weights
        )
        candidate_weights = min(
            (weights + step / 2**halvings for halvings in range(5)), key=objective
        )
        if objective(candidate_weights) >= 0.999 * objective(weights):
            break
        weights = candidate_weights
    return weights
