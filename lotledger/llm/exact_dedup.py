"""Exact deduplication against a persistent digest index, using only DataFrame operations.

The index holds one row per distinct text, bucketed and sorted by SHA-256. Each load shuffles only
its own digests, runs a sort-merge anti-join against the index, and appends the new digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.buckets import BucketLayout, get_or_init_bucket_count
from lotledger.llm.corpus import filter_by_row_keys, row_key
from lotledger.llm.execution import store
from lotledger.operators.joins import salted_join
from lotledger.sources.filesystem import Location

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_INDEX_SCHEMA = "digest binary, keeper struct<doc_id: bigint, text_hash: bigint>"


def compute_document_digests(documents: DataFrame) -> DataFrame:
    """Compute each document's ``key``, ``digest``, ``length`` in code points and unique ``serial``.

    The digest ignores ASCII whitespace, and a null text is treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    digests = documents.select(
        row_key().alias("key"),
        F.unhex(F.sha2(F.regexp_replace(text, _WHITESPACE_PATTERN, ""), 256)).alias(
            "digest"
        ),
        F.length(text).alias("length"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return store(digests, "digests")


class DigestIndex:
    """Persistent index at ``path`` that maps each text digest to its canonical document.

    Earlier loads take precedence. Within a load, the longest original text is preferred, then the
    smallest ``doc_id`` (nulls last); one copy of duplicate rows is kept. Loads are idempotent, so
    they can be retried after an interruption. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        buckets = get_or_init_bucket_count(spark, Location(spark, path), buckets)
        self._spark = spark
        self._path = f"{path}/digests"
        self._layout = BucketLayout(_INDEX_SCHEMA, "digest", buckets)

    def read(self) -> DataFrame:
        """Read each indexed ``digest`` and its canonical document's key, ``keeper``."""
        return self._layout.read(self._spark, self._path)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the entries that appending this ``compute_document_digests`` output would add."""
        candidates = digests.groupBy("digest").agg(
            _best_row_agg()["key"].alias("keeper")
        )
        repartitioned = candidates.repartition(self._layout.buckets, "digest")
        return repartitioned.join(self.read(), "digest", "left_anti")

    def append(self, digests: DataFrame) -> None:
        """Append the digests from ``compute_document_digests`` that are not yet indexed."""
        self._layout.append(self.unseen(digests), self._path)

    def resolve(self, digests: DataFrame) -> DataFrame:
        """Return the deduplication result for each row of already appended ``digests``.

        Columns are doc_id, keep_id, group_size (within ``digests``), kept and text_sha256.
        """
        groups = digests.groupBy("digest").agg(
            F.count("*").alias("group_size"), _best_row_agg()
        )
        canonical_serial = F.when(
            F.col("best.key") == F.col("keeper"), F.col("best.serial")
        )
        groups = (
            groups.join(self.read(), "digest")
            .withColumn("stays", canonical_serial)
            .drop("best")
        )
        joined = salted_join(
            digests, store(groups, "digest-groups"), ["digest"], salt_by=["serial"]
        )
        return joined.select(
            "key.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            F.col("serial").eqNullSafe(F.col("stays")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Append a load to the index and return its canonical documents with all columns.

        Null, empty and whitespace-only texts are duplicates of each other. An empty load adds
        nothing and returns no rows.
        """
        digests = compute_document_digests(documents)
        self.append(digests)
        distinct_digests = digests.select("digest").distinct()
        index_entries = self.read().join(distinct_digests, "digest", "left_semi")
        return filter_by_row_keys(
            documents, index_entries.select(F.col("keeper").alias("key"))
        )


def _best_row_agg() -> Column:
    sort_key = F.struct(-F.col("length"), F.col("key.doc_id").isNull(), "key", "serial")
    return F.min(sort_key).alias("best")
