"""Readers for the named input tables in a data directory. Each is a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lotledger import schemas
from lotledger.sources.filesystem import Location

PARQUET_SUFFIX = ".parquet"
# Limits how much data a stream reprocesses after a restart.
MAX_BATCH_BYTES = 256 * 1024**3

INPUT_SCHEMAS = {
    "listing_history": schemas.HISTORY,
    "raw_listings": schemas.RAW_LISTINGS,
    "capture_files": schemas.CAPTURE_FILES,
    "merged_exports": schemas.MERGED_EXPORTS,
    "saved_pages": schemas.SAVED_PAGES,
    "cell_readings": schemas.CELL_READINGS,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{data_dir}/{table_name}{PARQUET_SUFFIX}"


def is_packed(path: str) -> bool:
    """Return whether a path is a Parquet table (one row per text file), not a plain directory."""
    return path.rstrip("/").endswith(PARQUET_SUFFIX)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its explicit schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed listing history used by reports."""
    return read_input(spark, data_dir, "listing_history")


def read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records, staged as strings and not yet cleaned."""
    return read_input(spark, data_dir, "raw_listings")


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_parquet(
        spark, input_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the files that arrive in a directory."""
    if Location(spark, path).is_file():
        # The file source accepts a single file only as a glob pattern.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return file_stream(spark, files_per_batch).schema(schema).parquet(path)


def file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a stream reader that limits micro-batches by file count if given, else by bytes."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
