"""Tests that skew-resistant operators match their reference implementations and split hot keys."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotledger.operators import joins
from lotledger.operators.components import connected_components
from lotledger.operators.projection import with_expensive_columns
from lotledger.operators.quantiles import exact_quantiles
from lotledger.operators.ranking import flag_first_per_group, add_row_numbers
from lotledger.operators.sequences import (
    aggregate_runs,
    with_previous,
    with_running_total,
)
from tests.comparing import assert_same_rows, rows_of
from tests.planning import get_physical_plan
from tests.rows import make_df


def ordered_window():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture(scope="module")
def events(spark):
    """Return a skewed DataFrame in which about half of the rows share one key."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + list("abcdef")
    values = [None, 1, 1, 1, -7, 40]
    rows = [(rng.choice(keys), time, rng.choice(values)) for time in range(600)]
    return make_df(
        spark, rows + [("single", 5, 3)], "key string, time int, value int"
    ).checkpoint()


@pytest.fixture(params=[1, 7, 40, 1000], ids="blocks of {}".format)
def block(request, spark):
    return F.floor(F.col("time") / request.param)


@pytest.fixture
def many_tasks(configure):
    """Disable auto-broadcast and partition coalescing so small test inputs still span many tasks."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_with_previous_matches_lag(events, block):
    expected_df = events.withColumn(
        "previous", F.lag(F.struct("value")).over(ordered_window())
    )
    assert_same_rows(
        with_previous(events, ["key"], ["time"], block, ["value"]), expected_df
    )


def test_running_total_matches_window_sum(events, block):
    total = F.sum("time")
    expected_df = events.select(
        "*", total.over(ordered_window()), total.over(Window.partitionBy("key"))
    )
    assert_same_rows(
        with_running_total(events, ["key"], ["time"], block, "time"), expected_df
    )


def test_aggregate_runs_matches_sequential_scan(events, block):
    expected = []
    for key, time, value in sorted(rows_of(events)):
        current_run = expected[-1] if expected and expected[-1]["key"] == key else None
        if current_run and current_run["value"] == value:
            current_run.update(rows_count=current_run["rows_count"] + 1, last=time)
            continue
        if current_run:
            current_run["next"] = time
        run_number = current_run["run"] + 1 if current_run else 1
        expected.append(
            dict(
                key=key,
                value=value,
                run=run_number,
                rows_count=1,
                first=time,
                last=time,
                next=None,
            )
        )
    result_df = aggregate_runs(
        events, ["key"], ["time"], block, ["value"], F.col("time")
    )
    assert_same_rows(result_df, [run.values() for run in expected])


@pytest.mark.parametrize(
    "column, bin_width", [("value", 1), ("time", 50), ("time", 10**6)]
)
def test_exact_quantiles_match_numpy(events, column, bin_width):
    fractions = {"lowest": 0, "p25": 0.25, "median": 0.5, "p95": 0.95, "highest": 1}
    groups = {}
    for row in events.filter(F.col(column).isNotNull()).collect():
        groups.setdefault(row.key, []).append(row[column])
    expected = [
        (
            key,
            len(v),
            min(v),
            max(v),
            np.mean(v),
            *np.quantile(v, list(fractions.values())),
        )
        for key, v in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(events, ["key"], column, fractions, bin_width), expected
    )


def test_row_numbers_are_consecutive_across_partitions(events, many_tasks):
    numbered_df = add_row_numbers(events.orderBy(F.desc("key"), "time"))
    sorted_rows = sorted(sorted(rows_of(events)), key=lambda row: row[0], reverse=True)
    assert rows_of(numbered_df) == [
        (position, *row) for position, row in enumerate(sorted_rows, 1)
    ]
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 4


def test_flag_first_per_group_flags_one_row_among_duplicates(events):
    flagged_df = flag_first_per_group(events.union(events), ["key"], ["time"])
    assert flagged_df.count() == 2 * events.count()
    first_rows_df = flagged_df.filter("is_first").select("key", "time")
    assert_same_rows(first_rows_df, events.groupBy("key").min("time"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, configure, many_tasks, how):
    configure({joins.ROWS_PER_SALT_SETTING: "60"})
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3), ("unseen", 4)], "key string, fact int"
    )
    assert_same_rows(
        joins.salted_join(events, lookup_df, ["key"], how),
        events.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(
    events, configure, many_tasks
):
    configure({joins.ROWS_PER_SALT_SETTING: "5"})
    hot_key_df = events.filter(F.col("key") == "hot")
    joined_df = joins.salted_join(
        hot_key_df, hot_key_df.groupBy("key").max("time"), ["key"], salt_by=["time"]
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < hot_key_df.count() / 3


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, configure, many_tasks
):
    configure({joins.ROWS_PER_SALT_SETTING: "50"})
    duplicates_df = spark.range(0, 4000, numPartitions=40).select(
        F.expr("id div 4000").alias("key")
    )
    joined_df = joins.salted_join(duplicates_df, spark.range(2).toDF("key"), ["key"])
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 3


def test_lookup_is_broadcast_only_within_size_threshold(
    spark, events, configure, many_tasks
):
    configure({joins.BROADCAST_SETTING: "1000"})
    small_df, large_df = (
        make_df(spark, [("hot", "x" * n)], "key string, note string") for n in (9, 999)
    )
    assert "SortMergeJoin" not in get_physical_plan(
        joins.lookup_join(events, small_df, ["key"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        joins.lookup_join(events, large_df, ["key"])
    )


def test_expensive_column_is_computed_once(events):
    df = with_expensive_columns(events, {"letter": F.regexp_extract("key", "[a-c]", 0)})
    assert (
        get_physical_plan(df.filter(F.col("letter") != "")).count("regexp_extract") == 1
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(200, leaf) for leaf in range(201, 260)]]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    labels_df = connected_components(make_df(spark, edges, "node long, other long"))
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in components) == [
        [*range(100)],
        [*range(200, 260)],
        [300, 301, 302],
    ]
