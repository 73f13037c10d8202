"""Corpus table readers, row keys and fold assignment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.ranking import first_per_group
from lotledger.session import ensure_min_partitions
from lotledger.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use every core."""
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def row_key() -> Column:
    """Build a key from id and text hash to distinguish documents with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def filter_by_row_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document per ``row_key`` value in ``keys``, whose ``key`` must be unique."""
    # A type mismatch, even in nullability, would make the join shuffle the texts a second time.
    join_key = row_key().cast(keys.schema["key"].dataType)
    keyed_documents = documents.select(
        join_key.alias("key"), F.struct("*").alias("row")
    )
    return (
        first_per_group(keyed_documents, ["key"], ["key"])
        .join(keys.hint("merge"), "key")
        .select("row.*")
    )


def assign_fold(num_folds: int) -> Column:
    """Compute the fold as the CRC-32 of the id string modulo ``num_folds``; null ids get fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(0))
