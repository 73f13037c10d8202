"""Suffix sampling and comparison for finding repeated byte strings.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the position
near its start where the next few bytes have the smallest hash. Anchors depend only on content, so
equal windows have equal suffixes at their anchors, and a suffix array of just the anchors finds
every repeat. A *stretch* is a run of consecutive windows that share an anchor.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lotledger.llm.buffers import find_equal_run_offsets, concat_ranges, find_true_runs

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Stretches(NamedTuple):
    """Parallel arrays of each stretch's text index, anchor, and first and last window positions."""

    owners: np.ndarray
    anchors: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "Stretches":
        return self._make(column[indexer] for column in self)


def encode_stretches(first_starts: np.ndarray, last_starts: np.ndarray) -> np.ndarray:
    """Pack each stretch's first and last window positions in its document into one int64."""
    return first_starts.astype(np.int64) << 32 | last_starts


def decode_stretches(stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the first and last window positions packed by ``encode_stretches``."""
    return stretches >> 32, stretches & 0xFFFFFFFF


def find_stretches(
    data: np.ndarray, offsets: np.ndarray, window: int, depth: int
) -> Stretches:
    """Group each text's windows by anchor. The ``depth`` bytes at an anchor fit in its window."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    # View the eight bytes at each position as little-endian; at most depth may affect the hash.
    hashes = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    hashes = hashes << np.uint64(8 * max(8 - depth, 0))
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes &= ~_LOW_32_BITS_MASK
    hashes |= np.arange(len(data), dtype=np.uint64)

    num_covered = 1
    num_candidates = window - depth + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered = num_covered + step

    minimizers = hashes[starts]
    run_offsets = find_equal_run_offsets(minimizers)
    anchors = (minimizers[run_offsets[:-1]] & _LOW_32_BITS_MASK).astype(np.int64)
    text_indices = np.searchsorted(offsets, anchors, "right") - 1
    return Stretches(
        text_indices, anchors, starts[run_offsets[:-1]], starts[run_offsets[1:] - 1]
    )


def find_unique_windows(
    data: np.ndarray, offsets: np.ndarray, anchor_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return runs of windows unique to one stretch as (stretch index, first window, last window).

    Each text holds the bytes of one stretch, with its anchor at ``anchor_offsets``. The anchors are
    sorted once by the bytes after and once by the bytes before them. Two windows are equal if and
    only if their anchors have a sufficient longest common prefix (LCP) in both orders.
    """
    window_counts = np.diff(offsets) - window + 1
    padded_windows = sliding_window_view(np.pad(data, window), window)
    anchors = offsets[:-1] + anchor_offsets
    right_ranks, right_lcp = _sort_rows(padded_windows[anchors + window])
    left_ranks, left_lcp = _sort_rows(
        np.ascontiguousarray(padded_windows[anchors, ::-1])
    )

    max_windows = int(window_counts.max())
    is_unique = np.zeros((len(anchor_offsets), max_windows), bool)
    for left_length in range(anchor_offsets.max() + 1):
        rows = np.flatnonzero(
            (left_length <= anchor_offsets)
            & (anchor_offsets - left_length < window_counts)
        )
        left_groups = np.cumsum(left_lcp < left_length)[left_ranks[rows]]
        right_groups = np.cumsum(right_lcp < window - left_length)[right_ranks[rows]]
        _, group_ids, group_sizes = np.unique(
            left_groups << 32 | right_groups, return_inverse=True, return_counts=True
        )
        is_unique[rows, anchor_offsets[rows] - left_length] = (
            group_sizes[group_ids] == 1
        )
    starts, ends, _ = find_true_runs(
        is_unique.ravel(), np.arange(len(anchor_offsets) + 1) * max_windows
    )
    return starts // max_windows, starts % max_windows, (ends - 1) % max_windows


def _sort_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's lexicographic rank and the LCP array of the sorted rows."""
    order = np.argsort(rows.view(f"V{rows.shape[1]}").ravel())
    sorted_rows = rows[order]
    mismatches = sorted_rows[1:] != sorted_rows[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
    return np.argsort(order), np.concatenate([[0], lcp])
