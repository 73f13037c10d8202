"""Utilities for the byte spans reported by passage removal operators."""

import numpy as np
import pyarrow as pa

from lotledger.llm.buffers import (
    ranges_to_mask,
    build_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary_array,
    reduce_segments,
    unpack_binary_array,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def positions_to_spans(
    starts: np.ndarray,
    ends: np.ndarray,
    span_offsets: np.ndarray,
    text_offsets: np.ndarray,
) -> pa.Array:
    """Convert positions in a chunk's concatenated bytes to half-open spans within each text."""
    base_offsets = text_offsets[offsets_to_segment_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return build_list_array(spans, span_offsets)


def spans_to_positions(
    spans: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``positions_to_spans``, treating null lists as empty."""
    base_offsets = np.repeat(
        text_offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = spans.flatten().flatten()
    return starts.to_numpy() + base_offsets, ends.to_numpy() + base_offsets


def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the bytes of each text with its spans removed."""
    data, offsets = unpack_binary_array(texts)
    keep_mask = ~ranges_to_mask(len(data), *spans_to_positions(spans, offsets))
    lengths = reduce_segments(keep_mask, offsets, dtype=np.int64)
    return pack_binary_array(data[keep_mask], lengths_to_offsets(lengths))
