"""Build and traverse the part of a weighted backoff automaton reachable from a block of documents.

A block is a sequence of token IDs in which each document is followed by ``END_TOKEN``. That token
is also the history of the next document's first word, so no n-gram extends back past it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lotledger.llm.buffers import extend_hashes, sort_with_indices

END_TOKEN = 0

_ROOT_STATE = 0
_LANE_TOKENS = 16


@dataclass(frozen=True)
class Smoothing:
    """Interpolated smoothing with weights that depend on the count of the history.

    P(w | h) = t c(hw) / c(h) + (1 - t) P(w | h without its first word), with interpolation weight
    t = ``max_trust`` c(h) / (c(h) + ``prior_count``). Unigrams, including one entry for all unknown
    words, use additive smoothing with ``added_count``. Every history's probabilities sum to 1.
    """

    added_count: float = 0.1
    prior_count: float = 10.0
    max_trust: float = 0.6


class Ngrams(NamedTuple):
    """A block's distinct n-grams of one order, sorted by history and word."""

    keys: np.ndarray  # 64-bit hashes, stable across blocks
    words: np.ndarray
    histories: np.ndarray  # index of the (n-1)-gram without the last word
    suffixes: np.ndarray  # index of the (n-1)-gram without the first word
    at: np.ndarray  # index of the n-gram ending at each token, or -1


def iter_ngrams_by_order(
    tokens: np.ndarray, word_hashes: np.ndarray, max_order: int
) -> Iterator[Ngrams]:
    """Yield the n-grams of a block for each order from 1 to ``max_order``."""
    word_bits = len(word_hashes).bit_length()
    zeros = np.zeros(len(word_hashes), np.int64)
    ngrams = Ngrams(word_hashes, np.arange(len(word_hashes)), zeros, zeros, tokens)
    yield ngrams
    for order in range(2, max_order + 1):
        history_ids = np.roll(
            ngrams.at if order == 2 else np.where(tokens == END_TOKEN, -1, ngrams.at), 1
        )
        codes, end_positions = sort_with_indices(
            np.left_shift(history_ids + 1, word_bits, dtype=np.int64) | tokens
        )
        first_valid = np.searchsorted(codes, 1 << word_bits)
        codes = codes[first_valid:]
        end_positions = end_positions[first_valid:]
        is_new = np.diff(codes, prepend=0) > 0
        ngram_ids = np.full(len(tokens), -1, np.int32)
        ngram_ids[end_positions] = np.cumsum(is_new, dtype=np.int32) - 1
        unique_indices = np.flatnonzero(is_new)
        codes = codes[unique_indices]
        suffixes = ngrams.at[end_positions[unique_indices]]
        histories = (codes >> word_bits) - 1
        words = codes & ((1 << word_bits) - 1)
        hashes = extend_hashes(ngrams.keys[histories], word_hashes[words])
        ngrams = Ngrams(hashes, words, histories, suffixes, ngram_ids)
        yield ngrams


class BackoffAutomaton:
    """An n-gram language model represented as a weighted automaton with failure arcs.

    States are histories, arcs are observed n-grams, and a failure arc drops a history's first word.
    State 0 is the empty history, which has an arc for every word. The remaining states are the
    n-grams below the highest order, numbered by increasing order. Weights are base-10 logarithms.
    """

    def __init__(
        self,
        ngrams: Sequence[Ngrams],
        counts: Sequence[np.ndarray],
        word_probabilities: np.ndarray,
        smoothing: Smoothing,
    ):
        self.order = len(ngrams)
        self.alphabet = len(word_probabilities)
        state_offsets = np.cumsum([0, 1, *(len(level.keys) for level in ngrams)])
        start_state = state_offsets[1] + END_TOKEN if self.order > 1 else _ROOT_STATE
        arcs, failure_arcs = [], [([_ROOT_STATE], [0.0])]
        probabilities = word_probabilities
        observed = slice(None)
        for history_len, (level, level_counts) in enumerate(zip(ngrams, counts)):
            if history_len:
                scale = smoothing.max_trust / (
                    counts[history_len - 1] + smoothing.prior_count
                )
                backoff = 1 - scale * counts[history_len - 1]
                backoff_states = (
                    state_offsets[history_len - 1] + ngrams[history_len - 1].suffixes
                )
                failure_arcs.append((backoff_states, np.log10(backoff)))
                lower_order_term = (
                    backoff[level.histories] * probabilities[level.suffixes]
                )
                probabilities = scale[level.histories] * level_counts + lower_order_term
                observed = np.flatnonzero(level_counts > 0)
            if history_len + 1 < self.order:
                targets = state_offsets[history_len + 1] + np.arange(len(level_counts))
            else:
                targets = state_offsets[history_len] + level.suffixes
            targets[level.words == END_TOKEN] = start_state
            codes = (
                state_offsets[history_len] + level.histories
            ) * self.alphabet + level.words
            arcs.append(
                (codes[observed], targets[observed], np.log10(probabilities[observed]))
            )
        self.arcs, self.targets, self.weights = map(np.concatenate, zip(*arcs))
        self.failure_targets, self.failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, following failure arcs as needed."""
        # Look up arcs in sorted order for better cache locality.
        codes, lanes = sort_with_indices(states * self.alphabet + words)
        arc_indices = np.searchsorted(self.arcs[:-1], codes)
        targets = np.empty_like(states)
        weights = np.empty(len(states))
        targets[lanes], weights[lanes] = (
            self.targets[arc_indices],
            self.weights[arc_indices],
        )
        unmatched = lanes[self.arcs[arc_indices] != codes]
        if len(unmatched):
            targets[unmatched], suffix_weights = self.step(
                self.failure_targets[states[unmatched]], words[unmatched]
            )
            weights[unmatched] = (
                self.failure_weights[states[unmatched]] + suffix_weights
            )
        return targets, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, given the preceding tokens.

        The sequence is split into lanes for vectorized processing. A state depends only on the last
        ``order - 1`` tokens, so each lane first consumes those to reach its exact starting state.
        """
        history_len = self.order - 1
        padded = np.pad(
            tokens,
            (history_len, -len(tokens) % _LANE_TOKENS),
            constant_values=END_TOKEN,
        )
        lane_offsets = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_offsets), _ROOT_STATE)
        weights = np.empty((history_len + _LANE_TOKENS, len(lane_offsets)))
        for position in range(len(weights)):
            states, weights[position] = self.step(
                states, padded[lane_offsets + position]
            )
        return weights[history_len:].T.ravel()[: len(tokens)]
