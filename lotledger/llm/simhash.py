"""Near-duplicate detection by SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints are deduplicated first, so many copies of a document cost no more than one. Distinct
fingerprints are joined on their fuzzy keys (see ``golay``) and verified by Hamming distance. Hot
keys are split into tiles that go to different tasks, and each task emits only a spanning forest of
the edges it found. Duplicate groups are the connected components of those edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm import golay
from lotledger.llm.buffers import (
    build_list_array,
    split_lowercase_words,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    xxh64,
)
from lotledger.llm.corpus import filter_by_row_keys, row_key
from lotledger.llm.execution import (
    Columns,
    with_computed_columns,
    compute_num_groups,
    map_batches,
    map_groups,
    store,
)
from lotledger.operators.components import connected_components
from lotledger.operators.joins import lookup_join, salted_join

SHINGLE_WORDS = 3
HASH_SEED = 42
# Approximate number of fingerprints per stripe. Each tile compares two stripes of one key.
STRIPE_ROWS = 1000

_KEYS_PER_GROUP = 200_000


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bits set in over half of the shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle; a null text or one with no words hashes to 0.
    """
    return with_computed_columns(
        documents,
        ["text"],
        lambda texts: [_compute_simhash(texts, shingle_words)],
        "fingerprint long",
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest non-null id reachable through fingerprints that differ in at
    most ``max_distance`` bits. Null and empty texts all have fingerprint 0, so they share a group,
    as do duplicate rows. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _build_fingerprint_table(documents, shingle_words)
    representatives = store(
        _find_group_representatives(fingerprints, max_distance), "simhash-groups"
    )
    return salted_join(
        fingerprints, representatives, ["fingerprint"], salt_by=["key"]
    ).select("key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` (nulls last) in each group, unchanged."""
    representatives = _find_group_representatives(
        _build_fingerprint_table(documents, shingle_words), max_distance
    )
    return filter_by_row_keys(
        documents, representatives.select(F.col("keeper").alias("key")).distinct()
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = golay.MAX_DISTANCE,
    stripe_rows: int = STRIPE_ROWS,
) -> DataFrame:
    """Return edges (``node``, ``other``) between ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` bits would.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The keys cover distances from 0 to {golay.MAX_DISTANCE} bits."
        )
    keyed = map_batches(
        distinct_fingerprints.select("fingerprint"),
        _emit_keys,
        "key long, fingerprint long",
    )
    hot_keys = keyed.groupBy("key").count().filter(F.col("count") > stripe_rows)
    num_stripes = F.coalesce(F.ceil(F.col("count") / stripe_rows), F.lit(1))
    striped = lookup_join(
        keyed, hot_keys, ["key"], "left", salt_by=["fingerprint"]
    ).select(
        "key",
        "fingerprint",
        F.pmod(F.xxhash64("fingerprint"), num_stripes).alias("own"),
        F.explode(F.sequence(F.lit(0), num_stripes - 1)).alias("partner"),
    )
    tile_id = F.xxhash64("key", F.least("own", "partner"), F.greatest("own", "partner"))
    num_groups = compute_num_groups(
        distinct_fingerprints.sparkSession,
        distinct_fingerprints.count() * golay.MEAN_KEYS_PER_FINGERPRINT,
        _KEYS_PER_GROUP,
    )
    tiles = striped.select(
        "fingerprint",
        tile_id.alias("tile"),
        F.pmod(tile_id, F.lit(num_groups)).alias("group"),
    )
    return map_groups(
        tiles, "group", partial(_link_tiles, max_distance), "node long, other long"
    )


def _build_fingerprint_table(documents: DataFrame, shingle_words: int) -> DataFrame:
    keyed = documents.select(row_key().alias("key"), "text")
    return store(with_fingerprints(keyed, shingle_words).drop("text"), "fingerprints")


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``keeper``, the key of its group's first document."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "simhashes",
    )
    labels = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    )
    labels = labels.withColumnRenamed("node", "fingerprint")
    labelled = distinct_fingerprints.join(labels, "fingerprint", "left")
    labelled = store(labelled, "simhash-labels")

    connected = labelled.filter(F.col("component").isNotNull())
    representatives = connected.groupBy("component").agg(F.min("first").alias("first"))
    grouped = lookup_join(
        connected.drop("first"), representatives, ["component"], salt_by=["fingerprint"]
    )
    singletons = labelled.filter(F.col("component").isNull())
    return singletons.unionByName(grouped).select(
        "fingerprint", F.col("first.key").alias("keeper")
    )


def _compute_simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_lowercase_words(texts)
    word_counts = np.diff(words.offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(widths > 0, word_counts - widths + 1, 0)
    widths = np.repeat(widths, shingle_counts)
    tokens = words.values.take(
        concat_ranges(concat_ranges(words.offsets[:-1], shingle_counts), widths)
    )
    shingles = pc.binary_join(
        build_list_array(tokens, lengths_to_offsets(widths)),
        pa.scalar(b" ", tokens.type),
    )
    hashes = xxh64(shingles, HASH_SEED).view(np.int64)

    offsets = lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        votes = reduce_segments(hashes >> bit & 1, offsets)
        fingerprints |= (2 * votes > shingle_counts).astype(np.int64) << bit
    return fingerprints


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, row_indices = golay.generate_fuzzy_keys(fingerprints)
        yield keys, fingerprints[row_indices]


def _link_tiles(max_distance: int, group: pa.Table) -> Columns:
    """Self-join each tile and return each non-root fingerprint with its union-find root."""
    order = np.argsort(group["tile"].to_numpy())
    tiles = group["tile"].to_numpy()[order]
    fingerprints = group["fingerprint"].to_numpy()[order]
    distinct_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct_fingerprints))
    rows = np.arange(len(tiles))
    for offset in count(1):
        rows = rows[rows + offset < len(tiles)]
        rows = rows[tiles[rows] == tiles[rows + offset]]
        if not len(rows):
            break
        distances = np.bitwise_count(
            (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
        )
        matched_rows = rows[distances <= max_distance]
        roots = _union_trees(roots, nodes[matched_rows], nodes[matched_rows + offset])
    has_parent = roots != np.arange(len(roots))
    return distinct_fingerprints[has_parent], distinct_fingerprints[roots[has_parent]]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's union-find trees. Paths are fully compressed on input and output."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
