"""Read-only SQL console over the views created by ``warehouse.register_views``."""

import logging
import re
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotledger.analytics.reports import TOP_FINAL_PRICES

log = logging.getLogger(__name__)

# The query that the console runs when none is given.
DEFAULT_QUERY = f"""
SELECT plate_number, max(current_offer) AS final_price
FROM snapshots
GROUP BY plate_number
ORDER BY final_price DESC NULLS LAST, plate_number
LIMIT {TOP_FINAL_PRICES}
"""

# Joins the latest capture to its day's average offer and each plate's history. The REBALANCE hint
# separates the aggregate from the join, so adaptive execution can split the skewed partition of a
# plate that every office lists.
LATEST_WITH_HISTORY_QUERY = """
WITH plate_past AS (
    SELECT /*+ REBALANCE */ plate_number, count(*) AS times_seen, max(current_offer) AS final_price
    FROM snapshots
    GROUP BY plate_number
)
SELECT source_file, plate_number, current_offer, avg_current_offer AS day_avg_offer,
       times_seen, final_price
FROM latest_snapshot
JOIN plate_past USING (plate_number)
JOIN (SELECT /*+ BROADCAST(daily_summary) */ * FROM daily_summary) USING (scraped_date)
"""

_WHITESPACE_OR_COMMENTS = r"(?:\s|--[^\n]*|/\*.*?\*/)*+"
_EXPLAIN = re.compile(
    rf"(?is)\A{_WHITESPACE_OR_COMMENTS}EXPLAIN\b{_WHITESPACE_OR_COMMENTS}(?:EXTENDED|FORMATTED|CODEGEN|COST)?"
)


class SqlError(ValueError):
    """Raised when a SQL statement is rejected or fails."""


@dataclass(frozen=True)
class QueryResult:
    """The result of a query: its rows and row count, or an error message."""

    seconds: float
    rows: DataFrame | None = None
    row_count: int = 0
    error: str | None = None

    @property
    def columns(self) -> list[str]:
        return [] if self.rows is None else self.rows.columns

    def rows_or_raise(self) -> DataFrame:
        if self.rows is None:
            raise SqlError(self.error)
        return self.rows


def run_sql(
    spark: SparkSession, query: str, output_path: str | None = None
) -> QueryResult:
    """Run one unmodified statement to completion, so that an error in any row is reported.

    Rows are counted during execution, and saved only if ``output_path`` names a new Parquet folder.
    """
    start_time = time.perf_counter()
    try:
        result_df = plan_sql(spark, query)
        observation = Observation()
        writer = result_df.observe(observation, F.count("*").alias("rows")).write
        with _as_sql_error():
            if output_path:
                writer.parquet(output_path)
            else:
                writer.format("noop").mode("overwrite").save()
    except SqlError as error:
        log.info("Query failed: %s", error)
        return QueryResult(time.perf_counter() - start_time, error=str(error))
    log.info("Query returned %d rows of %s", observation.get["rows"], result_df.columns)
    return QueryResult(
        time.perf_counter() - start_time, result_df, observation.get["rows"]
    )


def plan_sql(spark: SparkSession, query: str) -> DataFrame:
    """Return a DataFrame for a query, SHOW, DESCRIBE or EXPLAIN; otherwise raise ``SqlError``."""
    with _as_sql_error():
        if not _is_read_only(spark, query):
            raise SqlError(
                "The history is read-only: use a query, SHOW, DESCRIBE or EXPLAIN."
            )
        return spark.sql(query)


def describe_views(spark: SparkSession, view_names: Iterable[str]) -> DataFrame:
    """Return the position, type, row count and null count of each column in the given views."""
    profile_dfs = []
    for view_name in view_names:
        column_stats = [
            F.struct(
                F.lit(view_name).alias("view_name"),
                F.lit(column.col_name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(column.data_type).alias("data_type"),
                F.count("*").alias("rows_count"),
                F.count_if(F.isnull(column.col_name)).alias("null_rows"),
            )
            for position, column in enumerate(
                plan_sql(spark, f"DESCRIBE {view_name}").collect(), 1
            )
        ]
        stats_df = spark.table(view_name).agg(F.array(*column_stats).alias("columns"))
        profile_dfs.append(stats_df.select(F.inline("columns")))
    return reduce(DataFrame.union, profile_dfs)


def _is_read_only(spark: SparkSession, query: str) -> bool:
    """Check the statement with Spark's parser, because ``spark.sql`` executes commands eagerly."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    if parser.parsePlan(query).nodeName().startswith(("Show", "Describe")):
        return True
    try:
        parser.parsePlan(f"DESCRIBE QUERY {_EXPLAIN.sub('', query)}")
    except ParseException:
        return False
    return True


@contextmanager
def _as_sql_error() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        raise SqlError(str(error.java_exception.getMessage()).strip()) from error
    except PySparkException as error:
        raise SqlError(str(error).strip()) from error
