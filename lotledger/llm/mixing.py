"""Weighted source mixing by upsampling and downsampling documents, using DataFrame operations.

Sizes are summed per source, each source gets a sampling rate, and a document is emitted
``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``. Sampling is
hash-based, so it is deterministic. Documents are never grouped by source. A null source is treated
like any other source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.joins import lookup_join
from lotledger.operators.ranking import add_row_numbers
from lotledger.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")


def compute_sampling_rates(
    documents: DataFrame,
    weights: Weights,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``weight``, ``target`` and ``rate``.

    ``weights`` maps sources to weights (0 if missing), or is a sequence assigned round-robin to
    the sources in code point order, nulls last. The budget is ``budget_share`` times the total
    ``size``, which defaults to the word count. Each target is capped at ``max_rate`` times its
    source's size, and the excess is redistributed by weight. A source of size 0 has rate 0.
    """
    size = word_count() if size is None else size
    sizes_df = materialize(
        documents.groupBy("source").agg(F.sum(size).alias("source_size"))
    )
    sources_df = materialize(_with_weights(sizes_df, weights))
    max_target = F.col("source_size") * float(max_rate)
    target_per_weight = _solve_target_per_weight(sources_df, max_target, budget_share)
    rate = F.least(
        F.try_divide(F.col("weight") * target_per_weight, "source_size"),
        F.lit(float(max_rate)),
    )
    return sources_df.withColumns(
        {
            "target": F.least(F.col("weight") * target_per_weight, max_target),
            "rate": F.when(F.col("source_size") > 0, rate).otherwise(0.0),
        }
    )


def with_sampling_plan(documents: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Join documents to ``rates_df`` on source, returning the structs ``row`` and ``plan``."""
    # Wrap the key in a struct for a null-safe join: structs containing null compare equal.
    join_key = F.struct("source").alias("key")
    rows_df = documents.select(join_key, "doc_id", F.struct("*").alias("row"))
    plans_df = rates_df.select(join_key, F.struct("*").alias("plan"))
    return lookup_join(rows_df, plans_df, ["key"], salt_by=["doc_id"]).select(
        "row", "plan"
    )


def resample_documents(
    documents: DataFrame, rates_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Resample rows at their source's rate. Rows sharing an ID and source get equal copy counts."""
    rate = F.col("plan.rate")
    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.source"), 11)
        / 2**53
    )
    num_copies = F.floor(rate).cast("int") + (
        uniform_sample < rate - F.floor(rate)
    ).cast("int")
    exploded_copies = F.explode(F.array_repeat(F.lit(0), num_copies))
    return (
        with_sampling_plan(documents, rates_df)
        .select("row", exploded_copies)
        .select("row.*")
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample ``documents`` at rates computed from word counts, preserving all columns.

    A null or empty text has size 0 but is sampled like the rest of its source. Duplicate rows are
    counted separately, and empty input returns no rows.
    """
    rates_df = compute_sampling_rates(
        documents, weights, budget_share=budget_share, max_rate=max_rate
    )
    return resample_documents(documents, rates_df, seed)


def _with_weights(sizes_df: DataFrame, weights: Weights) -> DataFrame:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("Give at least one weight, and none below zero.")
    if isinstance(weights, Mapping):
        weight = F.coalesce(
            *[
                F.when(F.col("source").eqNullSafe(source), float(weight))
                for source, weight in weights.items()
            ],
            F.lit(0.0),
        )
        return sizes_df.withColumn("weight", weight)
    weight_cycle = F.lit([float(weight) for weight in weights])
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    numbered_df = add_row_numbers(sizes_df.orderBy(F.asc_nulls_last("source")))
    return numbered_df.withColumn("weight", F.get(weight_cycle, weight_index)).drop(
        "position"
    )


def _solve_target_per_weight(
    sources_df: DataFrame, max_target: Column, budget_share: float
) -> float:
    """Find the target per unit of weight at which the capped targets sum to the budget."""
    target_per_weight = 0.0
    while True:
        is_capped = max_target <= F.col("weight") * target_per_weight
        remaining_budget, uncapped_weight = sources_df.agg(
            F.sum("source_size") * budget_share
            - F.sum(F.when(is_capped, max_target).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= target_per_weight
        ):
            return target_per_weight
        target_per_weight = remaining_budget / uncapped_weight
