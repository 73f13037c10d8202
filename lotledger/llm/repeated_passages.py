"""Exact substring deduplication: remove every long repeated byte string using a ``SuffixIndex``.

The index resolves most of a corpus: a stretch (a run of consecutive windows) whose suffix matches
no other contains only unique windows. Matches are then extended byte by byte in both directions,
among the stretches that share a suffix. Windows not found unique in either step are removed.
Matches are decided by comparing bytes, never by hash.

Identical stretches are aggregated into one row before the shuffle. If a suffix still has too many
distinct contexts for one task, its stretches are split into shorter ones. Those have a longer
*core*, the bytes that all their windows share, and so fall into smaller groups.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.buffers import (
    ranges_to_mask,
    lengths_to_offsets,
    pack_binary_array,
    concat_ranges,
    find_true_runs,
    unpack_binary_array,
)
from lotledger.llm.corpus import row_key
from lotledger.llm.execution import (
    Columns,
    compute_num_groups,
    map_chunks,
    map_groups,
    store,
)
from lotledger.llm.spans import SPANS_TYPE, remove_spans, positions_to_spans
from lotledger.llm.suffix_index import MIN_LENGTH, STRETCHES_PER_BATCH, SuffixIndex
from lotledger.llm.suffixes import (
    decode_stretches,
    encode_stretches,
    find_stretches,
    find_unique_windows,
)
from lotledger.operators.joins import LookupTable
from lotledger.session import scratch_folder

# Maximum number of distinct stretches with the same core to compare at once.
GROUP_ROWS = 2000

_PARTS_PER_CUT = 7
_KEY_FIELD = "key struct<doc_id: bigint, text_hash: bigint>"
_RESULT_SCHEMA = f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"


def remove_repeated_passages(
    documents: DataFrame, min_length: int = MIN_LENGTH, batches: int = 4
) -> DataFrame:
    """Index the corpus in batches in the shared scratch folder, then apply ``strip_repeats``."""
    spark = documents.sparkSession
    index = SuffixIndex(spark, scratch_folder(spark, "suffix-index"), min_length)
    for batch_id in range(batches):
        index.add(
            documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id)
        )
    return strip_repeats(documents, index)


def strip_repeats(
    documents: DataFrame, index: SuffixIndex, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Remove every UTF-8 byte covered by a repeated substring of ``index.min_length`` bytes.

    ``documents`` must be all the rows added to the index. Every occurrence is removed, including
    the first, even if they overlap or are in the same document or in duplicate rows. Each output
    row has ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes; a span boundary
    may fall inside a multi-byte character. Null texts are treated as empty, other columns are
    ignored, and empty input returns no rows.
    """
    texts_df = documents.select(row_key().alias("key"), "text")
    unique_stretches_df = store(index.unique_stretches(), "unique-stretches")
    matched_df = map_chunks(
        texts_df.join(unique_stretches_df.hint("merge"), "key", "left"),
        partial(_emit_matched_stretches, index.min_length, index.depth),
        "passage binary, lead int, copies long, doc_id long, text_hash long, first long",
    )
    unique_windows_df = unique_stretches_df
    for new_windows_df in _extend_matches(
        matched_df, index.min_length, index.depth, group_rows
    ):
        unique_windows_df = unique_windows_df.union(
            new_windows_df.select("key", F.array("stretch"))
        )
    unique_windows_df = unique_windows_df.groupBy("key").agg(
        F.flatten(F.collect_list("stretches")).alias("stretches")
    )
    return map_chunks(
        texts_df.join(
            store(unique_windows_df, "unique-windows").hint("merge"), "key", "left"
        ),
        partial(_strip_chunk_repeats, index.min_length),
        _RESULT_SCHEMA,
    )


def _extend_matches(
    stretches_df: DataFrame, window: int, core_bytes: int, group_rows: int
) -> Iterator[DataFrame]:
    """Yield the unique windows (``key``, ``stretch``) of matched stretches, skewed cores last."""
    while True:
        # The location is only used when there is a single copy, where min() returns its own values.
        location_aggs = [
            F.min(name).alias(name) for name in ("doc_id", "text_hash", "first")
        ]
        total_copies = F.sum("copies").alias("copies")
        distinct_df = stretches_df.groupBy("passage", "lead").agg(
            total_copies, *location_aggs
        )
        core_hash = F.xxhash64(F.substring("passage", F.col("lead") + 1, core_bytes))
        distinct_df = store(
            distinct_df.withColumn("core", core_hash), "matched-stretches"
        )
        core_counts_df = distinct_df.groupBy("core").count()
        skewed_cores = LookupTable(
            core_counts_df.filter(F.col("count") > group_rows).select("core"), ["core"]
        )
        is_last_pass = core_bytes == window or skewed_cores.table.isEmpty()

        to_compare_df = (
            distinct_df
            if is_last_pass
            else skewed_cores.join(distinct_df, "left_anti", ["doc_id", "first"])
        )
        num_groups = compute_num_groups(
            distinct_df.sparkSession, distinct_df.count(), 4 * GROUP_ROWS
        )
        grouped_df = to_compare_df.withColumn(
            "group", F.pmod("core", F.lit(num_groups))
        )
        yield map_groups(
            grouped_df,
            "group",
            partial(_compare_stretches, window),
            f"{_KEY_FIELD}, stretch long",
        )
        if is_last_pass:
            return
        windows_per_split = (window - core_bytes) // _PARTS_PER_CUT + 1
        stretches_df = _split_stretches(
            skewed_cores.join(distinct_df, "left_semi", ["doc_id", "first"]),
            window,
            windows_per_split,
        )
        core_bytes = window - windows_per_split + 1


def _split_stretches(
    stretches_df: DataFrame, window: int, windows_per_split: int
) -> DataFrame:
    """Split stretches at fixed intervals, aligned to the core so duplicates split identically."""
    lead = F.col("lead")
    last_window = F.length("passage") - window
    steps = F.sequence(
        F.floor((lead - last_window) / windows_per_split),
        F.floor(lead / windows_per_split),
    )
    core_start = lead - F.col("step").cast("int") * windows_per_split
    split_first = F.greatest(core_start - windows_per_split + 1, F.lit(0))
    split_last = F.least(core_start, last_window)
    return stretches_df.withColumn("step", F.explode(steps)).select(
        F.substring(
            "passage", split_first + 1, split_last - split_first + window
        ).alias("passage"),
        (core_start - split_first).alias("lead"),
        "copies",
        "doc_id",
        "text_hash",
        (F.col("first") + split_first).alias("first"),
    )


def _get_stretch_bounds(
    chunk: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk-relative first and last window positions of the ``stretches`` column."""
    text_starts = np.repeat(
        offsets[:-1], chunk["stretches"].value_lengths().fill_null(0).to_numpy()
    )
    first_windows, last_windows = decode_stretches(
        chunk["stretches"].flatten().to_numpy()
    )
    return first_windows + text_starts, last_windows + text_starts


def _emit_matched_stretches(
    window: int, depth: int, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    data, offsets = unpack_binary_array(chunk["text"])
    stretches = find_stretches(data, offsets, window, depth)
    matched = stretches.select(
        ~np.isin(stretches.firsts, _get_stretch_bounds(chunk, offsets)[0])
    )
    batch_size = STRETCHES_PER_BATCH // 4
    for start in range(0, len(matched.owners), batch_size):
        row_indices, anchors, first_windows, last_windows = matched.select(
            slice(start, start + batch_size)
        )
        lengths = last_windows - first_windows + window
        yield (
            pack_binary_array(
                data[concat_ranges(first_windows, lengths)], lengths_to_offsets(lengths)
            ),
            anchors - first_windows,
            np.ones(len(row_indices), np.int64),
            *chunk["key"].take(row_indices).flatten(),
            first_windows - offsets[row_indices],
        )


def _compare_stretches(window: int, group: pa.Table) -> Columns:
    data, offsets = unpack_binary_array(group["passage"])
    row_indices, first_windows, last_windows = find_unique_windows(
        data, offsets, group["lead"].to_numpy(), window
    )
    is_single_copy = group["copies"].to_numpy()[row_indices] == 1
    passage_starts = group["first"].to_numpy()[row_indices]
    keys = group.select(["doc_id", "text_hash"]).to_struct_array().combine_chunks()
    return (
        keys.take(row_indices[is_single_copy]),
        encode_stretches(passage_starts + first_windows, passage_starts + last_windows)[
            is_single_copy
        ],
    )


def _strip_chunk_repeats(window: int, chunk: pa.RecordBatch) -> Iterator[Columns]:
    data, offsets = unpack_binary_array(chunk["text"])
    first_windows, last_windows = _get_stretch_bounds(chunk, offsets)
    # No window can start in the last ``window - 1`` bytes of a text.
    tail_starts = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    is_unique_or_tail = ranges_to_mask(
        len(data),
        np.append(first_windows, tail_starts),
        np.append(last_windows + 1, offsets[1:]),
    )
    starts, ends, _ = find_true_runs(~is_unique_or_tail, offsets)
    spans = positions_to_spans(
        *find_true_runs(ranges_to_mask(len(data), starts, ends + window - 1), offsets),
        offsets,
    )
    yield chunk["key"].field("doc_id"), np.diff(offsets), spans, remove_spans(
        chunk["text"], spans
    )
