"""A log-structured index of suffix arrays over a growing corpus.

Each batch of documents gets a sparse suffix array (see ``suffixes``): its anchored suffixes,
truncated to a quarter of the minimum repeat length, in lexicographically sorted buckets. Equal
suffixes are deduplicated into one entry, so no passage becomes a hot key. The new array is
merge-joined with each existing level to find matches. Levels with the same number of batches are
then merged, like carries in a binary counter: n batches need at most log2(n) + 1 levels, which also
bounds how often each entry is rewritten. All levels share the same bucketing, so neither scans nor
merges need a shuffle or sort.
"""

import uuid
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.buckets import (
    BUCKET_ORDERING_CONF,
    BucketLayout,
    get_or_init_bucket_count,
    get_or_init_setting,
)
from lotledger.llm.buffers import pack_binary_array, unpack_binary_array
from lotledger.llm.corpus import row_key
from lotledger.llm.execution import Columns, map_chunks
from lotledger.llm.suffixes import encode_stretches, find_stretches
from lotledger.session import session_settings
from lotledger.sources.filesystem import Location

MIN_LENGTH = 400
# A periodic text has up to one stretch per byte, so tasks emit them in batches.
STRETCHES_PER_BATCH = 20_000

_LOCATION_FIELDS = ("doc_id", "text_hash", "stretch")
_LOCATION_TYPE = "struct<doc_id: bigint, text_hash: bigint, stretch: bigint>"


class SuffixIndex:
    """An index stored at ``path`` for finding repeats of at least ``min_length`` bytes.

    Each entry has a ``suffix`` and the location (``place``) of its stretch, which is null if the
    suffix is duplicated within its level. A batch is committed only once its marker is written, so
    an interrupted batch can simply be added again. Levels superseded by a merge are deleted only if
    this instance wrote them. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_length: int | None = None,
        buckets: int | None = None,
    ):
        if min_length is not None and min_length < 1:
            raise ValueError("The minimum length must be 1 or more.")
        self._spark = spark
        self._folder = Location(spark, path)
        self._written: set[str] = set()
        self.min_length = get_or_init_setting(
            self._folder, "length", min_length, MIN_LENGTH
        )
        self.depth = max(self.min_length // 4, 1)
        self._layout = BucketLayout(
            f"suffix binary, place {_LOCATION_TYPE}",
            "suffix",
            get_or_init_bucket_count(spark, self._folder, buckets),
        )

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, in order."""
        return sorted(
            str(marker).rpartition("_done-")[2]
            for marker in self._folder.glob("_done-*")
        )

    def levels(self) -> dict[int, str]:
        """Map each level's size in batches to its directory name, smallest first."""
        batches, levels = self.batches(), {}
        while batches:
            size = len(batches) & -len(batches)
            levels[size] = f"level-{batches[-1]}-{size}"
            del batches[-size:]
        return levels

    def add(self, documents: DataFrame) -> None:
        """Index a batch, and record which of its suffixes match earlier ones."""
        levels = self.levels()
        batch_id = f"{len(self.batches()) + 1:09d}-{uuid.uuid4().hex}"
        size, new_level = 1, f"level-{batch_id}-1"
        self._write(self._suffix_array(documents), new_level)

        if levels:
            scans = [self.merge_scan(new_level, level) for level in levels.values()]
            with session_settings(self._spark, BUCKET_ORDERING_CONF):
                reduce(DataFrame.union, scans).write.parquet(
                    str(self._folder / f"matches-{batch_id}")
                )

        superseded_levels = []
        while size in levels:
            superseded_levels += [new_level, levels[size]]
            merged = self._merge(new_level, levels[size])
            size *= 2
            new_level = f"level-{batch_id}-{size}"
            self._write(merged, new_level)

        (self._folder / f"_done-{batch_id}").touch()
        for level in self._written.intersection(superseded_levels):
            (self._folder / level).remove()

    def merge_scan(self, left_level: str, right_level: str) -> DataFrame:
        """Return the non-null locations (``place``) of suffixes present in both levels."""
        joined = self._side_by_side(left_level, right_level, "inner")
        return joined.select(F.explode(F.array("one", "other")).alias("place")).dropna()

    def unique_stretches(self) -> DataFrame:
        """Return, per document ``key``, the ``stretches`` whose suffix is unique in the index."""
        match_paths = [
            str(self._folder / f"matches-{batch_id}") for batch_id in self.batches()[1:]
        ]
        matched = self._spark.read.schema(f"place {_LOCATION_TYPE}").parquet(
            *match_paths
        )
        locations = matched.select("place", F.lit(True).alias("matched"))
        for level in self.levels().values():
            locations = locations.union(
                self._read(level).select("place", F.lit(False)).dropna()
            )
        key = F.struct("place.doc_id", "place.text_hash")
        stretch = F.col("place.stretch")
        return locations.groupBy(key.alias("key")).agg(
            F.array_except(
                F.collect_list(stretch),
                F.collect_list(F.when(F.col("matched"), stretch)),
            ).alias("stretches")
        )

    def _suffix_array(self, documents: DataFrame) -> DataFrame:
        suffixes = map_chunks(
            documents.select(row_key().alias("key"), "text"),
            partial(_emit_anchored_suffixes, self.min_length, self.depth),
            "suffix binary, doc_id long, text_hash long, stretch long",
        )
        location = F.struct(*[F.min(name).alias(name) for name in _LOCATION_FIELDS])
        entries = suffixes.groupBy("suffix").agg(
            F.when(F.count("*") == 1, location).alias("place")
        )
        return entries.repartition(self._layout.buckets, "suffix")

    def _merge(self, left_level: str, right_level: str) -> DataFrame:
        is_unmatched = F.col("in_one").isNull() | F.col("in_other").isNull()
        return self._side_by_side(left_level, right_level, "full").select(
            "suffix", F.when(is_unmatched, F.coalesce("one", "other")).alias("place")
        )

    def _side_by_side(self, left_level: str, right_level: str, how: str) -> DataFrame:
        left, right = (
            self._read(level).toDF("suffix", side).withColumn(f"in_{side}", F.lit(True))
            for level, side in ((left_level, "one"), (right_level, "other"))
        )
        return left.join(right, "suffix", how)

    def _read(self, level: str) -> DataFrame:
        return self._layout.read(self._spark, str(self._folder / level))

    def _write(self, entries: DataFrame, level: str) -> None:
        self._layout.append(entries, str(self._folder / level))
        self._written.add(level)


def _emit_anchored_suffixes(
    window: int, depth: int, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    data, offsets = unpack_binary_array(chunk["text"])
    stretches = find_stretches(data, offsets, window, depth)
    for start in range(0, len(stretches.owners), STRETCHES_PER_BATCH):
        text_indices, anchors, first_starts, last_starts = stretches.select(
            slice(start, start + STRETCHES_PER_BATCH)
        )
        suffixes = sliding_window_view(data, depth)[anchors]
        yield (
            pack_binary_array(suffixes.ravel(), np.arange(len(anchors) + 1) * depth),
            *chunk["key"].take(text_indices).flatten(),
            encode_stretches(
                first_starts - offsets[text_indices],
                last_starts - offsets[text_indices],
            ),
        )
