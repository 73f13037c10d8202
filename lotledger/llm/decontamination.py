"""Detect and remove benchmark contamination in training documents.

Hashes of the benchmark's word windows (n-grams) are broadcast. Tasks look up each document's
sliding windows and verify every hash match word by word. Documents are not shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
An item shorter than the window size forms a single window; an item with no words matches nothing.
Items that share an ``item_id`` count as one, and a null id is reported as the empty string.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.buffers import (
    ranges_to_mask,
    build_list_array,
    split_lowercase_words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    find_true_runs,
    unpack_binary_array,
)
from lotledger.llm.execution import (
    Columns,
    with_computed_columns,
    broadcast_value,
    store,
    sum_column,
)
from lotledger.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    positions_to_spans,
    spans_to_positions,
)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# Benchmark text per pass, giving a broadcast of about 150 MB. Larger benchmarks take more passes.
PASS_BYTES = 16 * 1024**2

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_CHUNK_BYTES = 2 * 1024**2


class BenchmarkWindowIndex:
    """Inverted index from distinct word windows, keyed by hash, to the items containing them."""

    def __init__(self, items: pa.Table, window_words: int):
        words = split_lowercase_words(items["text"], _SEPARATORS)
        encoded = words.values.dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()

        item_lengths = np.diff(words.offsets)
        widths = np.minimum(item_lengths, window_words)
        windows_per_item = np.where(widths > 0, item_lengths - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], windows_per_item)
        item_indices = offsets_to_segment_ids(lengths_to_offsets(windows_per_item))
        self.sizes = set(widths[item_indices].tolist())
        window_ids = self._index(starts, widths[item_indices])

        postings = np.unique(window_ids * len(items) + item_indices)
        self.holders = postings % max(len(items), 1)
        self.holder_offsets = np.searchsorted(
            postings, np.arange(len(self.hashes) + 1) * len(items)
        )
        # Hash-prefix prefilter: one cheap lookup rejects nearly all windows of a clean document.
        self.shift = np.uint64(60 - len(self.hashes).bit_length())
        self.occupied = np.zeros(1 << (64 - int(self.shift)), bool)
        self.occupied[self.hashes >> self.shift] = True

    def _index(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Assign window ids by hash, retrying with a new seed until there are no collisions."""
        for self.seed in count():
            hashes = np.zeros(len(starts), np.uint64)
            for width, sliding_hashes in self._sliding_hashes(self.words):
                hashes[widths == width] = sliding_hashes[starts[widths == width]]
            self.hashes, first_indices, window_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            self.starts, self.widths = starts[first_indices], widths[first_indices]
            if self._verify(self.words, starts, widths, window_ids).all():
                return window_ids

    def _sliding_hashes(self, word_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed width with the hashes of all sliding windows of that width."""
        multiplier = np.uint64(0x9E3779B97F4A7C15 + 2 * self.seed)
        values = word_ids.astype(np.uint64)
        hashes = np.full(len(word_ids) + 1, multiplier)
        for width in range(1, max(self.sizes, default=0) + 1):
            hashes = (hashes[:-1] ^ values[width - 1 :]) * multiplier
            if width in self.sizes:
                yield width, hashes

    def _verify(
        self,
        word_ids: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
        window_ids: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidates at ``starts`` that exactly match the given windows."""
        is_match = widths == self.widths[window_ids]
        for offset in range(widths.max(initial=0)):
            active = np.flatnonzero(is_match & (offset < widths))
            expected = self.words[self.starts[window_ids[active]] + offset]
            is_match[active] = word_ids[starts[active] + offset] == expected
        return is_match

    def find(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and window id of each match in a sequence of vocabulary indices."""
        matches = [np.empty((2, 0), np.int64)]
        for width, hashes in self._sliding_hashes(word_ids):
            starts = np.flatnonzero(
                self.occupied[(hashes >> self.shift).view(np.int64)]
            )
            window_ids = np.searchsorted(self.hashes, hashes[starts]).clip(
                max=len(self.hashes) - 1
            )
            hits = np.stack([starts, window_ids])[
                :, self.hashes[window_ids] == hashes[starts]
            ]
            widths = np.full(hits.shape[1], width)
            matches.append(hits[:, self._verify(word_ids, hits[0], widths, hits[1])])
        starts, window_ids = np.concatenate(matches, axis=1)
        return starts, window_ids

    def scan(self, texts: pa.Array, previous_spans: pa.Array) -> Columns:
        """Return each text's word count, matched word count, matched spans and matched item ids.

        The matched word count and spans include ``previous_spans``.
        """
        _, offsets = unpack_binary_array(texts)
        words = split_lowercase_words(texts, _SEPARATORS)
        word_ids = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        starts, window_ids = self.find(word_ids)
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        ends = starts + self.widths[window_ids]
        within_text = ends <= words.offsets[text_indices + 1]

        is_hit = ranges_to_mask(len(word_ids), starts[within_text], ends[within_text])
        previous_positions = spans_to_positions(previous_spans, offsets)
        is_hit |= ranges_to_mask(
            len(word_ids), *np.searchsorted(words.starts, previous_positions)
        )
        run_starts, run_ends, span_offsets = find_true_runs(is_hit, words.offsets)
        return (
            np.diff(words.offsets),
            reduce_segments(is_hit, words.offsets, dtype=np.int64),
            positions_to_spans(
                words.starts[run_starts],
                words.ends[run_ends - 1],
                span_offsets,
                offsets,
            ),
            self._items(text_indices[within_text], window_ids[within_text], len(texts)),
        )

    def _items(
        self, text_indices: np.ndarray, window_ids: np.ndarray, num_texts: int
    ) -> pa.Array:
        text_indices, window_ids = np.unique(
            np.stack([text_indices, window_ids]), axis=1
        )
        counts = self.holder_offsets[window_ids + 1] - self.holder_offsets[window_ids]
        item_indices = self.holders[
            concat_ranges(self.holder_offsets[window_ids], counts)
        ]
        pairs = np.unique(np.repeat(text_indices, counts) << 32 | item_indices)
        offsets = np.searchsorted(pairs, np.arange(num_texts + 1) << 32)
        return build_list_array(self.item_ids.take(pairs & 0xFFFFFFFF), offsets)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words`` (total words), ``n_hit`` (words covered by a benchmark window), ``spans``
    (their byte ranges), ``items`` (sorted matching ids, as strings) and ``contaminated`` (true if
    there are hits and they reach ``min_hit_percent`` of the words). A null text has no words.
    All rows are returned, and existing columns with these names are replaced.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    ).distinct()
    num_passes = (
        sum_column(items, F.octet_length(F.concat("item_id", "text"))) // pass_bytes + 1
    )
    assigned_pass = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes))

    annotated = documents.withColumns(
        {"spans": F.array().cast(SPANS_TYPE), "items": F.array().cast("array<string>")}
    )
    for pass_index in range(num_passes):
        pass_items = items.filter(
            F.col("text").isNotNull() & (assigned_pass == pass_index)
        ).toArrow()
        window_index = BenchmarkWindowIndex(pass_items, window_words)
        annotated = _scan(
            store(annotated, "contamination") if pass_index else annotated, window_index
        )
    n_hit = F.col("n_hit")
    return annotated.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving the others unchanged."""
    nested = documents.select("text", F.struct("*").alias("row"))
    annotated = find_contamination(nested, benchmark, **options)
    return annotated.filter(~F.col("contaminated")).select("row.*")


def remove_benchmark_spans(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove every benchmark match from ``text``, keeping all rows. A null text stays null."""
    nested = documents.select("text", F.struct("*").alias("row"))
    annotated = find_contamination(nested, benchmark, **options)
    cleaned = with_computed_columns(
        annotated,
        ["text", "spans"],
        lambda *columns: [remove_spans(*columns)],
        "rest binary",
    )
    cleaned_text = F.when(F.col("text").isNotNull(), F.col("rest").cast("string"))
    return cleaned.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _scan(documents: DataFrame, window_index: BenchmarkWindowIndex) -> DataFrame:
    """Scan the documents once, merging matches into the spans and items of previous passes."""
    broadcast_index = broadcast_value(documents.sparkSession, window_index)

    def scan_chunk(
        texts: pa.Array, spans: pa.Array, previous_items: pa.Array
    ) -> Columns:
        *counts_and_spans, items = broadcast_index.value.scan(texts, spans)
        items_struct = pa.StructArray.from_arrays(
            [previous_items, items], ["old", "new"]
        )
        return *counts_and_spans, items_struct

    schema = (
        f"n_words long, n_hit long, spans {SPANS_TYPE}, "
        "items struct<old: array<string>, new: array<string>>"
    )
    scanned = with_computed_columns(
        documents, ["text", "spans", "items"], scan_chunk, schema, _CHUNK_BYTES
    )
    return scanned.withColumn(
        "items", F.sort_array(F.array_union("items.old", "items.new"))
    )
