"""Spark execution helpers for materialization, model broadcasts and Arrow UDFs."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.llm.buffers import CHUNK_BYTES, iter_chunk_slices
from lotledger.session import scratch_folder, session_settings

Columns = Sequence[Any]

# Shuffle files are not needed after materialization; by default Spark keeps them until the next GC.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Rows may hold megabytes, so row groups are kept small and their size is checked early.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 1024**2),
    "parquet.page.size.row.check.min": "1",
}


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet in the shared scratch folder and read it back."""
    spark = rows.sparkSession
    path = scratch_folder(spark, purpose)
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class _PickleByValueWrapper:
    """Serializes a value with cloudpickle to include class definitions a plain broadcast omits."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size. Each Python worker keeps one copy across its tasks."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``rows`` whose names do not conflict with ``names``."""
    return [
        F.col("`" + name.replace("`", "``") + "`") for name in rows.drop(*names).columns
    ]


def with_computed_columns(
    rows: DataFrame,
    input_cols: Sequence[Column | str],
    compute: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of ``input_cols``.

    The first input must be a text column, which determines the chunk boundaries. Only the input
    columns are serialized to Python. The result is expanded with the ``inline`` generator so that
    a downstream filter does not make Spark evaluate the UDF twice.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(
                compute(*(column[chunk_slice] for column in columns)), arrow_schema
            )
            for chunk_slice in iter_chunk_slices(columns[0], chunk_bytes)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    results = F.arrow_udf(evaluate, spark_schema)(*input_cols)
    return rows.select(
        *columns_except(rows, spark_schema.names), F.inline(F.array(results))
    )


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``compute``, which yields the columns of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches):
        return (_to_record_batch(columns, arrow_schema) for columns in compute(batches))

    return rows.mapInArrow(evaluate, schema)


def map_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but call ``compute`` once per chunk, sized by the ``text`` column."""

    def process_chunks(batches):
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], chunk_bytes):
                yield from compute(batch[chunk_slice])

    return map_batches(rows, process_chunks, schema)


def map_groups(
    rows: DataFrame, key: str, compute: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to each group as one Arrow table. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(compute(group), arrow_schema)])

    return rows.groupBy(key).applyInArrow(evaluate, schema)


def compute_num_groups(
    spark: SparkSession, num_items: int, items_per_group: int
) -> int:
    """Return the hash group count for the target size, at least the shuffle partition count."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-num_items // items_per_group),
    )


def sum_column(rows: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or zero if there are no rows."""
    return rows.agg(F.sum(column)).first()[0] or 0


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
