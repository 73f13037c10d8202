"""Plain Parquet tables whose writes can be retried after a failure without data loss or duplicates.

Any Parquet reader can open these tables. Concurrent writers are not supported.
"""

import datetime
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from lotledger.functions.times import is_in_dates, week_start
from lotledger.operators.joins import LookupTable
from lotledger.schemas import DAILY_SUMMARY, DATE, HISTORY, LONG, TEXT
from lotledger.session import materialize, run_concurrently, session_settings
from lotledger.sources.filesystem import Location

log = logging.getLogger(__name__)

Dates = Collection[datetime.date]
Partitions = Collection[datetime.date | str]

# The journal is a sibling directory of the table, so it survives a table overwrite.
JOURNAL_SUFFIX = ".journal"
COMPLETE_MARKER = "_COMPLETE"
APPLIED_MARKER = "_APPLIED"
ABANDONED_MARKER = "_ABANDONED"
KEY = "_KEY"
VERSION = "_VERSION"

TARGET_FILE_BYTES = 128 * 1024**2
# Rewrites up to this size are worth shuffling to produce one file per partition.
GATHER_BYTES = 32 * 1024**2

# Each task sorts the rows it copies from the journal; small row groups and splits avoid spills.
_JOURNAL_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 1024**2)}
_JOURNAL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}


@dataclass(eq=False)
class StoredTable:
    """A Parquet directory with a fixed schema, optionally partitioned by date.

    ``partition`` names a date column in the schema or, with ``partition_value``, a derived column
    used only for partitioning, such as the month. Set ``partition_type`` if that is a string.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None
    partition_value: Column | None = None
    partition_type: DataType = DATE

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current rows, if any. ``partitions`` prunes the scan before files are listed."""
        return self._scan(self.path, partitions).select(*self.schema.names)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. ``rows`` must not be derived from this table."""
        Location(self.spark, self.path).check_replaceable()
        # Abandon pending writes instead of replaying them: a corrupt table may be why they failed.
        pending_entries = self.interrupted_writes()
        for entry in pending_entries:
            (entry / ABANDONED_MARKER).touch()
        self._advance_version()
        self._writer(rows).mode("overwrite").parquet(self.path)
        for entry in pending_entries:
            (entry / APPLIED_MARKER).touch()

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._advance_version()
        # A unique attempt ID prevents committing task output left behind by an interrupted job.
        attempt_id = uuid.uuid4().int % 2**31
        writer = self._writer(rows).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").parquet(self.path)

    def rewrite(
        self, rows: DataFrame, partitions: Partitions = (), grouped: bool = False
    ) -> None:
        """Overwrite ``partitions``, or an unpartitioned table, with rows that may derive from it.

        Spark does not replace files atomically, so the rows are first staged in a journal, from
        which ``recover`` can complete an interrupted write. Rows that are already ``grouped`` by
        partition skip the shuffle if they exceed ``GATHER_BYTES``.
        """
        if not self.exists():
            self.append(rows)
            return
        self._advance_version()
        self._swap(rows, partitions, grouped=grouped)

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        replaced: DataFrame | None = None,
        salt_by: Sequence[str] = (),
    ) -> list:
        """Delete existing rows whose key is in ``replaced`` (default: ``rows``) and insert ``rows``.

        Returns the changed partitions. Only partitions with deletes are rewritten; the rest are
        appended to. If the key determines the partition, unrelated partitions are pruned.
        ``salt_by`` names columns that vary within a key, for salting the join. The merge is
        idempotent and stays in the journal until its last write completes.
        """
        if self.partition is None:
            raise ValueError(
                f"Only a partitioned table can be merged into: {self.path}"
            )
        self.recover()
        entry = self._journal() / f"merge-{uuid.uuid4().hex}"
        self._placed(rows).write.parquet(str(entry / "rows"))
        if replaced is not None:
            replaced.select(*key).distinct().write.parquet(str(entry / "replaced"))
        (entry / KEY).write_text(",".join(key))
        (entry / COMPLETE_MARKER).touch()
        changed_partitions = self._apply_merge(entry, salt_by)
        entry.remove()
        return changed_partitions

    def file_counts(self) -> DataFrame:
        """Count the data ``files`` and total ``bytes`` per partition without opening any file."""
        files_df = self.spark.read.format("binaryFile").load(self.path)
        value = F.regexp_extract("path", f"/{self.partition}=([^/]+)/[^/]+$", 1)
        return files_df.groupBy(
            value.try_cast(self.partition_type).alias(self.partition)
        ).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))

    def compact(
        self,
        partitions: Partitions | None = None,
        target_bytes: int = TARGET_FILE_BYTES,
    ) -> list:
        """Compact small files to about ``target_bytes`` each and return the rewritten partitions.

        The data is unchanged. If ``partitions`` is given, only those are considered.
        """
        self.recover()
        compacted = set()
        # Compaction improves compression, so another pass may shrink a large partition further.
        while target_file_counts := self._fragmented(partitions, target_bytes):
            self._swap(
                self.read(target_file_counts),
                target_file_counts,
                files=target_file_counts,
            )
            compacted.update(target_file_counts)
        return sorted(compacted)

    def version(self) -> str | None:
        """Return a token that changes with the data, once ``track_version`` has been called."""
        return (self._journal() / VERSION).read_text()

    def track_version(self) -> str:
        """Return the ``version`` token, initializing it if necessary."""
        if not self.version():
            (self._journal() / VERSION).write_text(uuid.uuid4().hex)
        return self.version()

    def interrupted_writes(self) -> list[Location]:
        """Return journal entries that are not fully applied. Rows may be missing while any exist."""
        entries = self._journal().glob("*")
        return [
            e
            for e in entries
            if (e / COMPLETE_MARKER).exists() and not (e / APPLIED_MARKER).exists()
        ]

    def recover(self) -> None:
        """Replay interrupted writes from the journal. Call this before a read-modify-write."""
        entries = self.interrupted_writes()
        if any((entry / ABANDONED_MARKER).exists() for entry in entries):
            raise OSError(f"The build of {self.path} has not finished.")
        # A merge may have failed during a partition swap, so replay swaps before merges.
        for entry in sorted(entries, key=lambda entry: (entry / KEY).exists()):
            log.warning(
                "Completing an interrupted write; %s can be deleted afterwards", entry
            )
            apply_entry = self._apply_merge if (entry / KEY).exists() else self._apply
            apply_entry(entry)

    def partitions_of(self, keys: DataFrame) -> Partitions | None:
        """Return the partitions or globs that may contain ``keys``, or None for a full scan."""
        return (
            collect_distinct_dates(keys, self.partition)
            if self.partition in keys.columns
            else None
        )

    def _advance_version(self) -> None:
        if (marker := self._journal() / VERSION).exists():
            marker.write_text(uuid.uuid4().hex)

    def _fragmented(self, partitions: Partitions | None, target_bytes: int) -> dict:
        """Map each partition that has too many files to its target file count."""
        counts_df = self.file_counts().withColumn(
            "needed", F.ceil(F.col("bytes") / target_bytes)
        )
        if partitions is not None:
            counts_df = counts_df.filter(is_in_dates(F.col(self.partition), partitions))
        return dict(
            counts_df.filter("files > needed")
            .select(self.partition, "needed")
            .collect()
        )

    def _apply_merge(self, entry: Location, salt_by: Sequence[str] = ()) -> list:
        source_df = self._scan(str(entry / "rows"))
        rewritten_partitions = (
            self._rewrite_losing(entry, source_df, salt_by) if self.exists() else []
        )
        is_rewritten = is_in_dates(F.col(self.partition), rewritten_partitions)
        _, source_partitions = run_concurrently(
            self.spark,
            lambda: self.append(source_df.filter(~is_rewritten)),
            lambda: collect_distinct_dates(source_df, self.partition),
        )
        (entry / APPLIED_MARKER).touch()
        return sorted({*rewritten_partitions, *source_partitions})

    def _rewrite_losing(
        self, entry: Location, rows: DataFrame, salt_by: Sequence[str]
    ) -> list:
        """Merge into the partitions that have rows to delete, and return those partitions."""
        key = (entry / KEY).read_text().split(",")
        replaced_path = entry / "replaced"
        replaced_df = (
            self.spark.read.parquet(str(replaced_path))
            if replaced_path.exists()
            else rows
        )
        delete_keys = LookupTable(replaced_df.select(*key).distinct(), key)
        target_df = self._scan(self.path, self.partitions_of(delete_keys.table))
        target_keys_df = target_df.select(*dict.fromkeys([*key, self.partition]))
        matched_df = delete_keys.matching(target_keys_df)
        if not delete_keys.is_small:
            # New keys delete nothing, and dropping them may make the rest small enough to broadcast.
            matched_df = materialize(matched_df)
            delete_keys = LookupTable(matched_df.select(*key).distinct(), key)
        affected_partitions = collect_distinct_dates(matched_df, self.partition)
        if affected_partitions:
            is_affected = is_in_dates(F.col(self.partition), affected_partitions)
            retained_df = delete_keys.join(
                target_df.filter(is_affected), "left_anti", salt_by
            )
            inserts_df = rows.filter(is_affected)
            # A broadcast join keeps existing rows grouped, so only the inserts need a shuffle.
            if delete_keys.is_small:
                inserts_df = inserts_df.hint("rebalance", self.partition)
            self.rewrite(
                retained_df.unionByName(inserts_df),
                affected_partitions,
                grouped=delete_keys.is_small,
            )
        return affected_partitions

    def _swap(
        self,
        rows: DataFrame,
        partitions: Partitions,
        files: Mapping | None = None,
        grouped: bool = False,
    ) -> None:
        for partition_dir in [f"/{self.partition}={value}" for value in partitions] or [
            ""
        ]:
            Location(self.spark, self.path + partition_dir).check_replaceable()
        entry = self._journal() / uuid.uuid4().hex
        self._placed(rows).write.options(**_JOURNAL_OPTIONS).parquet(str(entry))
        (entry / COMPLETE_MARKER).touch()
        self._apply(entry, files, grouped and entry.size() > GATHER_BYTES)
        if partitions:
            for value in set(partitions) - set(
                collect_distinct_dates(self._scan(str(entry)), self.partition)
            ):
                self._empty_partition(value)
        entry.remove()

    def _journal(self) -> Location:
        return Location(self.spark, self.path.rstrip("/") + JOURNAL_SUFFIX)

    def _apply(
        self, entry: Location, files: Mapping | None = None, grouped: bool = False
    ) -> None:
        writer = self._writer(self._scan(str(entry)), files, grouped)
        with session_settings(self.spark, _JOURNAL_SPLITS if grouped else {}):
            writer.option("partitionOverwriteMode", "dynamic").mode(
                "overwrite"
            ).parquet(self.path)
        (entry / APPLIED_MARKER).touch()

    def _empty_partition(self, value: datetime.date | str) -> None:
        empty_df = empty_frame(self.spark, self.schema).drop(self.partition)
        empty_df.write.mode("overwrite").parquet(
            f"{self.path}/{self.partition}={value}"
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Select the schema columns and add the derived partition column, if any."""
        rows = rows.select(*self.schema.names)
        if self.partition_value is None:
            return rows
        return rows.withColumn(self.partition, self.partition_value)

    def _scan(self, path: str, partitions: Partitions | None = None) -> DataFrame:
        fields = [*self.schema]
        if self.partition_value is not None:
            fields.append(StructField(self.partition, self.partition_type))
        path_glob = (
            None if partitions is None else _partition_glob(self.partition, partitions)
        )
        return _read(self.spark, path, StructType(fields), path_glob)

    def _writer(
        self, rows: DataFrame, files: Mapping | None = None, grouped: bool = False
    ) -> DataFrameWriter:
        """Build a writer whose file count per partition is capped by ``files`` or based on size."""
        rows = self._placed(rows)
        if self.partition is None:
            return rows.write
        if files:
            rows = _repartition_for_write(rows, self.partition, files)
        elif not grouped:
            rows = rows.hint("rebalance", self.partition)
        return rows.write.partitionBy(self.partition).option(
            "partitionOverwriteMode", "static"
        )


class KeyedTable(StoredTable):
    """The current rows for each ``key``, partitioned by hash bucket and last active ``week``.

    An upsert reads only the buckets of its keys, and within those rewrites only the weeks in which
    they were last active. Inactive keys, eventually the vast majority, are left untouched. The
    number of ``buckets`` must not change for an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        week: Column,
        buckets: int,
    ):
        self.key = key
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
        super().__init__(
            spark, path, schema, "shelf", F.concat_ws("_", self.bucket, week), TEXT
        )

    def partitions_of(self, keys: DataFrame) -> Partitions:
        return [
            f"{bucket}_*" for (bucket,) in keys.select(self.bucket).distinct().collect()
        ]

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows for the given keys."""
        keys = keys.select(self.key).distinct()
        return self.read(self.partitions_of(keys)).join(keys, self.key, "left_semi")

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing all existing rows with the same keys."""
        self.merge(rows, [self.key])


class CalendarTable(StoredTable):
    """An aggregate table with a few rows per ``day``, stored in one small partition per month."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, day: Column):
        super().__init__(spark, path, schema, "month", F.trunc(day, "month"))
        self.day = day

    def replace_days(self, days: Dates, rows: DataFrame) -> None:
        """Replace the data for ``days`` with ``rows``, rewriting only the affected months."""
        if not days:
            return
        self.recover()
        months = {day.replace(day=1) for day in days}
        retained_df = self.read(months).filter(~is_in_dates(self.day, days))
        self.rewrite(retained_df.unionByName(rows), months)


@dataclass(frozen=True)
class BatchLog:
    """An idempotent log of micro-batch output. A replayed batch overwrites its earlier rows.

    With a ``day`` column, rows are partitioned by week and sorted by day, so that ``read_days``
    scans little more than the requested days.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day: str | None = None

    def write(self, batch_id: int, rows: DataFrame) -> None:
        rows = rows.select(*self.schema.names, F.lit(batch_id).alias("batch_id"))
        if self.day:
            by_week_df = rows.withColumn("week", week_start(self.day)).hint(
                "rebalance", "week"
            )
            writer = by_week_df.sortWithinPartitions("week", "batch_id", self.day).write
            writer = writer.partitionBy("week", "batch_id")
        else:
            writer = rows.hint("rebalance").write.partitionBy("batch_id")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        """Read all rows, including their ``batch_id``."""
        return self._scan(None)

    def read_days(self, days: Dates) -> DataFrame:
        """Read the rows for the given days, including their ``batch_id``."""
        weeks = {day - datetime.timedelta(day.weekday()) for day in days}
        return self._scan(_partition_glob("week", weeks)).filter(
            is_in_dates(F.col(self.day), days)
        )

    def days_of(self, batch_id: int) -> list[datetime.date]:
        """Return the distinct days in the given batch."""
        return collect_distinct_dates(
            self._scan(f"week=*/batch_id={batch_id}"), self.day
        )

    def _scan(self, path_glob: str | None) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch_id", LONG)])
        return _read(self.spark, self.path, schema, path_glob).select(*schema.names)


def history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the listing history table, partitioned by capture date."""
    return StoredTable(spark, path, HISTORY, "scraped_date")


def summary_table(spark: SparkSession, path: str) -> CalendarTable:
    """Return the daily summary table."""
    return CalendarTable(spark, path, DAILY_SUMMARY, F.col("scraped_date"))


def store(rows: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Write ``rows`` to ``path``, overwriting any existing table, and read them back."""
    table = StoredTable(rows.sparkSession, path, rows.schema, partition)
    table.overwrite(rows)
    return table.read()


def collect_distinct_dates(rows: DataFrame, column: str) -> list[datetime.date]:
    """Collect a column's distinct dates. The result is bounded by the date range, not row count."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognise and prune."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def _repartition_for_write(rows: DataFrame, column: str, files: Mapping) -> DataFrame:
    """Repartition each value of ``column`` into ``files[value]`` tasks, one per output file."""
    map_keys = F.lit(list(map(str, files)))
    lookup_key = F.col(column).cast("string")
    *offsets, num_tasks = accumulate(files.values(), initial=0)
    offset, num_files = (
        F.map_from_arrays(map_keys, F.lit(v))[lookup_key]
        for v in (offsets, [*files.values()])
    )
    task_id = offset + F.pmod(F.xxhash64(*rows.columns), num_files)
    return rows.repartitionById(num_tasks, task_id.cast("int"))


def _partition_glob(column: str, partitions: Partitions) -> str:
    """Build a glob pattern that matches the given partition directories."""
    return f"{column}={{{','.join(map(str, sorted(partitions)))}}}"


def _read(
    spark: SparkSession, base_path: str, schema: StructType, path_glob: str | None
) -> DataFrame:
    """Read a Parquet table, or only the directories matching ``path_glob``; empty if none exist."""
    location = Location(spark, base_path)
    reader = spark.read.schema(schema)
    if path_glob is None and location.exists():
        return reader.parquet(base_path)
    if path_glob is not None and (matched_paths := location.glob(path_glob)):
        return reader.option("basePath", base_path).parquet(*map(str, matched_paths))
    return empty_frame(spark, schema)
