"""Projection of expressions that are too expensive to evaluate twice."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Predicate pushdown inlines projected expressions into the filter, which re-evaluates every
    regular expression. Wrapping them in a generator prevents this, while filters on the other
    columns are still pushed down to the scan.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    computed_struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*passthrough_columns, F.inline(F.array(computed_struct)))
