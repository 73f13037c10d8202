"""Per-plate streaming jobs: current state, sessions and cross-site offer mismatches."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.analytics.lifecycle import (
    SESSION_GAP_HOURS,
    build_daily_sessions,
    merge_sessions,
)
from lotledger.analytics.sites import find_offer_mismatches
from lotledger.functions.amounts import effective_price
from lotledger.functions.times import capture_date, week_start
from lotledger.schemas import (
    CAPTURE_KEY,
    DATE,
    HISTORY_KEY,
    INT,
    LOCAL_TIME,
    LONG,
    TEXT,
    schema_of,
)
from lotledger.session import materialize
from lotledger.sources.filesystem import Location
from lotledger.sources.tables import BatchLog, KeyedTable, StoredTable
from lotledger.streaming.runner import RunningJob, Target, start

# More buckets make small batches cheaper, but cause large batches to write more files.
PLATE_BUCKETS = 8
_SORT_TASKS_PER_CORE = 16

SESSIONS = schema_of(
    plate=TEXT,
    first_seen=LOCAL_TIME,
    last_seen=LOCAL_TIME,
    observations=LONG,
    max_offer=INT,
    active_week=DATE,
)
MISMATCHES = schema_of(
    file_a=TEXT, plate_a=TEXT, offer_a=INT, file_b=TEXT, plate_b=TEXT, offer_b=INT
)


def start_plate_state_stream(
    history_df: DataFrame, target: Target, buckets: int = PLATE_BUCKETS
) -> RunningJob:
    """Maintain one current record per plate in Spark's state store and upsert changed records."""
    price = effective_price().alias("price")
    listings_df = history_df.select(
        "plate_number", *CAPTURE_KEY, "listing_type", "current_offer", price
    )
    latest_record = F.max(F.struct(*CAPTURE_KEY, "listing_type", "price"))
    by_plate = _repartition_for_sort(listings_df).groupBy("plate_number")
    state_df = by_plate.agg(
        F.min("scraped_at").alias("first_seen"),
        latest_record["scraped_at"].alias("last_seen"),
        F.count("*").alias("observations"),
        F.max("current_offer").alias("final_price"),
        latest_record["source_file"].alias("last_file"),
        latest_record["listing_type"].alias("listing_type"),
        latest_record["price"].alias("price"),
    )
    spark = history_df.sparkSession
    week = week_start("last_seen")
    table = KeyedTable(
        spark, target.table, state_df.schema, "plate_number", week, buckets
    )
    return start(
        state_df, target, lambda updates_df, _: table.upsert(updates_df), table.read
    )


def start_sessions_stream(
    history_df: DataFrame,
    target: Target,
    gap_hours: int = SESSION_GAP_HOURS,
    buckets: int = PLATE_BUCKETS,
) -> RunningJob:
    """Sessionize listings by normalized plate, merging sessions when a late row fills their gap.

    Without a watermark, Spark's session windows would have to emit every session after every batch.
    This job recomputes sessions only for the plates in the batch.
    """
    spark = history_df.sparkSession
    sessions_table = KeyedTable(
        spark, target.table, SESSIONS, "plate", F.col("active_week"), buckets
    )
    staging_table = StoredTable(spark, target.state("restated"), SESSIONS)

    def read_sessions() -> DataFrame:
        return sessions_table.read().drop("active_week")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Counts are additive, so a replay must reuse the staged result to avoid double counting.
        batch_marker = Location(spark, f"{staging_table.path}/_BATCH_{batch_id}")
        if not batch_marker.exists():
            daily_sessions_df = materialize(build_daily_sessions(batch_df))
            existing_df = sessions_table.rows_of(daily_sessions_df).drop("active_week")
            last_active = F.max("last_seen").over(Window.partitionBy("plate"))
            merged_df = merge_sessions(
                existing_df.unionByName(daily_sessions_df), gap_hours
            )
            staging_table.overwrite(
                merged_df.withColumn("active_week", week_start(last_active))
            )
            batch_marker.touch()
        sessions_table.upsert(staging_table.read())

    listings_df = history_df.select("plate_number", "scraped_at", "current_offer")
    return start(listings_df, target, process_batch, read_sessions)


def start_offer_mismatches_stream(history_df: DataFrame, target: Target) -> RunningJob:
    """Append pairs of offers that differ between an office's two sites within twelve hours.

    A stream-stream join without a watermark would hold every offer in executor state. Instead,
    offers are logged by day, each batch is joined with its own and adjacent days, and a pair is
    emitted by the batch in which its second row arrives.
    """
    spark = history_df.sparkSession
    offers_df = history_df.filter(F.col("current_offer").isNotNull()).select(
        *HISTORY_KEY,
        "current_offer",
        "scraped_at",
        capture_date("scraped_at").alias("day"),
    )
    offer_log = BatchLog(spark, target.state("offers"), offers_df.schema, day="day")
    mismatch_log = BatchLog(spark, target.table, MISMATCHES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        offer_log.write(batch_id, batch_df)
        days = offer_log.days_of(batch_id)
        candidates_df = offer_log.read_days(
            {day + datetime.timedelta(offset) for day in days for offset in (-1, 0, 1)}
        )
        pairs_df = find_offer_mismatches(
            candidates_df, is_new=F.col("batch_id") == batch_id
        )
        columns = [
            f"{side}.{name}"
            for side in "ab"
            for name in (*HISTORY_KEY, "current_offer")
        ]
        mismatch_log.write(batch_id, pairs_df.select(*columns).toDF(*MISMATCHES.names))

    return start(
        offers_df, target, process_batch, lambda: mismatch_log.read().drop("batch_id")
    )


def _repartition_for_sort(df: DataFrame) -> DataFrame:
    """Repartition by plate and input split to reduce the amount of data each task sorts.

    Aggregating strings sorts all the rows in a task, and one split of a highly compressed file can
    decompress to gigabytes. The split ID salts the key, so a hot plate stays spread across tasks.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        _SORT_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    salted_df = df.withColumn("_split", F.spark_partition_id())
    return salted_df.repartition(num_partitions, "plate_number", "_split").drop(
        "_split"
    )
