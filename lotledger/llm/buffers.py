"""NumPy views of Arrow columns for vectorized text processing.

A text column is stored as one byte array plus *offsets*: text ``i`` is
``data[offsets[i]:offsets[i + 1]]``. Words per text and other ragged arrays use the same layout.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\x0b\x0c\r"
# Keep chunks small enough for their intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024
CHUNK_ROWS = 4096

TextArray = pa.Array | pa.ChunkedArray


def unpack_binary_array(
    values: TextArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's data and offsets in ``dtype`` units; nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data``; the inverse of ``unpack_binary_array``."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_segments(
    values: np.ndarray,
    offsets: np.ndarray,
    operation: np.ufunc = np.add,
    dtype: type | None = None,
) -> np.ndarray:
    """Reduce each segment with ``operation`` (sum by default); empty segments yield zero."""
    non_empty = np.diff(offsets) > 0
    result = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    result[non_empty] = operation.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the half-open ranges, which may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-segment offsets of maximal true runs within segments."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def find_equal_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit integers, returning ascending values and original indices.

    Packing each index into the low bits and sorting is several times faster than ``argsort``.
    If both do not fit, the values' low bits are dropped, and a cheap second sort over the nearly
    sorted values corrects the order.
    """
    index_bits = len(values).bit_length()
    overflow_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 63, 0)
    packed = (values >> overflow_bits).view(np.int64) << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    if not overflow_bits:
        return (packed >> index_bits).view(values.dtype), order
    nearly_sorted = values[order]
    refined_order = np.argsort(nearly_sorted, kind="stable")
    return nearly_sorted[refined_order], order[refined_order]


def iter_chunk_slices(
    texts: TextArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield evenly sized row slices of about ``chunk_bytes`` and at most ``CHUNK_ROWS`` rows."""
    _, offsets = unpack_binary_array(texts)
    split_points = np.linspace(
        0, offsets[-1], offsets[-1] // chunk_bytes + 1, endpoint=False
    )
    for start, stop in pairwise([*np.searchsorted(offsets, split_points), len(texts)]):
        for chunk_start in range(start, stop, CHUNK_ROWS):
            yield slice(chunk_start, min(chunk_start + CHUNK_ROWS, int(stop)))


class Words(NamedTuple):
    """Tokenized texts: word bytes, start and end byte positions, and per-text word offsets."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes that are in ``byte_set``."""
    table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def split_lowercase_words(texts: TextArray, separators: bytes = WHITESPACE) -> Words:
    """Lowercase ASCII letters and split on the given ASCII separators."""
    data, offsets = unpack_binary_array(texts)
    is_word_byte = ~is_in_byte_set(data, separators)
    starts, ends, word_offsets = find_true_runs(is_word_byte, offsets)
    word_bytes = np.frombuffer(
        data.tobytes().lower().translate(None, separators), np.uint8
    )
    return Words(
        pack_binary_array(word_bytes, lengths_to_offsets(ends - starts)),
        starts,
        ends,
        word_offsets,
    )


def xxh64(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each binary value."""
    digests = map(
        xxhash.xxh64_intdigest, values.to_numpy(zero_copy_only=False), repeat(seed)
    )
    return np.fromiter(digests, np.uint64, len(values))


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Mix one more item into each 64-bit sequence hash."""
    mixed = (hashes * np.uint64(0x9E3779B97F4A7C15) + items) * np.uint64(
        0xBF58476D1CE4E5B9
    )
    return mixed ^ (mixed >> np.uint64(31))


class WordCache:
    """Memoizes an expensive word-to-bytes function; cleared once it exceeds ``max_bytes``."""

    _BYTES_PER_ENTRY = 120

    def __init__(self, max_bytes: int = 150 * 1024**2):
        self._max_bytes = max_bytes
        self.clear()

    def clear(self) -> None:
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def apply(
        self, compute: Callable[[list[bytes]], list[bytes]], words: pa.Array
    ) -> pa.Array:
        """Return the result for each word, calling ``compute`` only on cache misses."""
        if self._bytes > self._max_bytes:
            self.clear()
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = np.fromiter(
            map(self._known.get, unique_words), object, len(unique_words)
        )
        miss_indices = np.flatnonzero(np.equal(results, None))
        for start in range(0, len(miss_indices), CHUNK_ROWS):
            chunk_indices = miss_indices[start : start + CHUNK_ROWS]
            new_words = unique_words[chunk_indices].tolist()
            computed = compute(new_words)
            results[chunk_indices] = np.array(computed, object)
            self._known.update(zip(new_words, computed))
            self._bytes += (
                sum(map(len, new_words + computed))
                + len(new_words) * self._BYTES_PER_ENTRY
            )
        return pa.array(results, pa.large_binary()).take(encoded.indices)
