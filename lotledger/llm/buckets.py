"""Parquet datasets that are bucketed and sorted by a join key for shuffle-free sort-merge joins.

Spark stores bucketing metadata in its catalog. These datasets are registered as external tables
only while being read or written, so they need no metastore and outlive the session.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotledger.llm.execution import SHUFFLE_CLEANUP_CONF, PARQUET_OPTIONS
from lotledger.session import session_settings
from lotledger.sources.filesystem import Location

# Lets a sort-merge join skip the sort when a bucket consists of a single sorted file.
BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class BucketLayout:
    """The schema, bucket key and bucket count of a dataset."""

    schema: str
    key: str
    buckets: int

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a bucketed dataset. Joins on the bucket key do not shuffle it."""
        table = self._register(spark, path)
        try:
            return spark.table(table).hint("merge")
        finally:
            spark.sql(f"DROP TABLE {table}")

    def append(self, df: DataFrame, path: str) -> None:
        """Append rows, writing one file per bucket if their partitioning matches the bucketing."""
        spark = df.sparkSession
        table = self._register(spark, path)
        try:
            with session_settings(spark, SHUFFLE_CLEANUP_CONF | BUCKET_ORDERING_CONF):
                df.write.insertInto(table)
        finally:
            spark.sql(f"DROP TABLE {table}")

    def _register(self, spark: SparkSession, path: str) -> str:
        folder = Location(spark, path)
        folder.make_folder()
        table = f"lotledger_{uuid.uuid4().hex}"
        options = ", ".join(
            f"'{name}' = '{value}'" for name, value in PARQUET_OPTIONS.items()
        )
        escaped_path = str(folder).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table} ({self.schema}) USING parquet OPTIONS ({options}) "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )
        return table


def get_or_init_setting(
    folder: Location, name: str, requested: int | None, default: int
) -> int:
    """Return an immutable index setting, persisting it as a marker file on first use."""
    markers = folder.glob(f"_{name}-*")
    if not markers:
        (folder / f"_{name}-{requested or default}").touch()
        return requested or default
    stored = int(str(markers[0]).rpartition("-")[2])
    if requested not in (None, stored):
        raise ValueError(f"The index at {folder} has {name} {stored}, not {requested}.")
    return stored


def get_or_init_bucket_count(
    spark: SparkSession, folder: Location, requested: int | None
) -> int:
    """Return an index's bucket count; a new index defaults to ``spark.sql.shuffle.partitions``."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return get_or_init_setting(folder, "buckets", requested, shuffle_partitions)
