"""Ordered per-key computations that avoid putting all rows of a key into one window partition.

Each operator takes a ``block``: a non-null expression that is non-decreasing in sort order, such as
the week of a timestamp. Windows are partitioned by (key, block), and a second window, over at most
two rows per block, propagates the result across block boundaries. Results match those of a window
partitioned by key alone. Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotledger.session import materialize


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    values: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of ``values`` from the key's preceding row, or null if none."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    previous = F.lag(F.struct(*values))
    lagged_df = (
        df.withColumn("_block", block)
        .withColumn("previous", previous.over(block_window))
        .withColumn("_closes", F.lead("_block").over(block_window).isNull())
        .withColumn("_opens", F.col("previous").isNull())
    )
    block_starts_df = (
        lagged_df.filter(F.col("_opens") | F.col("_closes"))
        .withColumn("previous", previous.over(key_window))
        .filter("_opens")
    )
    return (
        lagged_df.filter(~F.col("_opens"))
        .unionByName(block_starts_df)
        .select(*df.columns, "previous")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    weight_col: str,
) -> DataFrame:
    """Add each key's cumulative sum of ``weight_col`` as ``running`` and full sum as ``total``."""
    blocked_df = materialize(df.withColumn("_block", block))
    key_window = Window.partitionBy(*keys)
    block_offset = F.sum("_weight").over(
        _cumulative_window(key_window.orderBy("_block"))
    ) - F.col("_weight")
    offsets_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.sum(weight_col).alias("_weight"))
        .withColumns(
            {"_before": block_offset, "total": F.sum("_weight").over(key_window)}
        )
    )
    block_window = _cumulative_window(
        Window.partitionBy(*keys, "_block").orderBy(*order)
    )
    running_total = F.col("_before") + F.sum(weight_col).over(block_window)
    return blocked_df.join(offsets_df, [*keys, "_block"]).select(
        *df.columns, running_total.alias("running"), "total"
    )


def aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    state: Sequence[str],
    mark: Column,
) -> DataFrame:
    """Aggregate each key's consecutive rows with equal ``state`` into runs (gaps and islands).

    Returns the keys, the state, ``run`` (1-based), ``rows_count``, and the ``mark`` of the run's
    ``first`` and ``last`` rows and of the ``next`` run's first row. State comparison is null-safe.
    ``mark`` must be non-null and non-decreasing in sort order, like a timestamp.
    """
    blocked_df = df.withColumn("_block", block)
    segments_df = materialize(
        _aggregate_runs_within_blocks(blocked_df, keys, order, state, mark)
    )

    # Only a block's first and last segments can belong to a run that spans blocks.
    segment_number = F.col("_piece")
    is_boundary = (segment_number == 1) | F.col("next").isNull()
    key_window = Window.partitionBy(*keys).orderBy("_block", "_piece")
    run_increment = F.when(segment_number > 1, segment_number - 1).otherwise(
        _is_state_change(state, key_window).cast("long")
    )
    boundary_df = segments_df.filter(is_boundary).withColumns(
        {
            "run": F.sum(run_increment).over(_cumulative_window(key_window)),
            "next": F.coalesce("next", F.lead("first").over(key_window)),
        }
    )
    merged_df = boundary_df.groupBy(*keys, *state, "run").agg(
        F.sum("rows_count").alias("rows_count"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max_by("next", "_block").alias("next"),
    )
    run_offset = (F.col("run") - segment_number).alias("_earlier_runs")
    interior_df = (
        segments_df.filter(~is_boundary)
        .join(
            boundary_df.filter(segment_number > 2).select(*keys, "_block", run_offset),
            [*keys, "_block"],
        )
        .withColumn("run", F.col("_earlier_runs") + segment_number)
    )
    return merged_df.unionByName(interior_df.select(*merged_df.columns))


def _aggregate_runs_within_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state: Sequence[str],
    mark: Column,
) -> DataFrame:
    block_window = Window.partitionBy(*keys, "_block")
    ordered_window = block_window.orderBy(*order)
    return (
        df.withColumn(
            "_piece",
            F.count_if(_is_state_change(state, ordered_window)).over(
                _cumulative_window(ordered_window)
            ),
        )
        .groupBy(*keys, "_block", "_piece", *state)
        .agg(
            F.count("*").alias("rows_count"),
            F.min(mark).alias("first"),
            F.max(mark).alias("last"),
        )
        .withColumn("next", F.lead("first").over(block_window.orderBy("_piece")))
    )


def _is_state_change(state: Sequence[str], window: WindowSpec) -> Column:
    """Return whether a row is first in its window or differs in state from the previous row."""
    current_state = F.struct(*state)
    return ~current_state.eqNullSafe(F.lag(current_state).over(window))
