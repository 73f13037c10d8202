"""Top-k selection and row numbering without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.session import materialize

SortOrder = Sequence[Column | str]


def top_k_rows(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with ``position`` prepended. Each task emits only its local top k."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(k).select(position.alias("position"), *df.columns)
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``position``.

    Spark also applies the limit before the shuffle, so a hot key shuffles k rows per input task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1).drop("position")


def flag_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep all rows and add ``is_first``, which is true for exactly one row of each group.

    Rows are first ranked within their input partition, and only the top rows are then ranked across
    the group, so even heavily duplicated rows are never all shuffled to one task. A retried task
    must see the same partition again, as it does when reading files or a checkpoint.
    """
    window = Window.partitionBy(*keys, "_heat").orderBy(*order_by)
    is_first_in_window = F.row_number().over(window) == 1
    return (
        df.withColumn("_heat", F.spark_partition_id())
        .withColumn("_heat", F.when(~is_first_in_window, F.col("_heat")))
        .withColumn("is_first", F.col("_heat").isNull() & is_first_in_window)
        .drop("_heat")
    )


def add_row_numbers(sorted_df: DataFrame) -> DataFrame:
    """Prepend a 1-based ``position`` column to the result of an ``orderBy``."""
    return add_row_numbers_from_slices(
        sorted_df.withColumn("_slice", F.spark_partition_id()), "_slice"
    )


def add_row_numbers_from_slices(df: DataFrame, slice_column: str) -> DataFrame:
    """Prepend a 1-based ``position`` column to presorted rows and drop ``slice_column``.

    A slice is a contiguous range of rows that one task reads in order, such as a partition or an
    unsplit file. Slices are ordered by ``slice_column``. Only one row per slice is shuffled.
    """
    indexed_df = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    cumulative_count = F.sum("_rows").over(Window.orderBy(slice_column))
    offsets = (
        indexed_df.groupBy(slice_column)
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(slice_column, (cumulative_count - F.col("_last")).alias("_shift"))
    )
    columns = [name for name in df.columns if name != slice_column]
    return indexed_df.join(F.broadcast(offsets), slice_column).select(
        (F.col("_serial") + F.col("_shift")).alias("position"), *columns
    )
