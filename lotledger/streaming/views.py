"""Streaming jobs that maintain the dashboard's materialized views.

Each view is computed from its previous contents and the new micro-batch, and updates are
idempotent, so the stored view is the only state required.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.analytics.reports import (
    TOP_FINAL_PRICES,
    get_latest_capture_time,
    get_latest_capture_rows,
    top_final_prices,
)
from lotledger.schemas import HISTORY, INT, TEXT, schema_of
from lotledger.session import materialize
from lotledger.sources.tables import StoredTable
from lotledger.streaming.runner import RunningJob, Target, start

TOP_LIST = schema_of(position=INT, plate_number=TEXT, final_price=INT)


def start_latest_snapshot_stream(history_df: DataFrame, target: Target) -> RunningJob:
    """Maintain a snapshot of the latest capture time. Batches of only older rows write nothing."""
    view = StoredTable(history_df.sparkSession, target.table, HISTORY)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        view.recover()
        existing_df = view.read()
        latest_capture_time = get_latest_capture_time(
            batch_df.unionByName(existing_df)
        ).scalar()
        updates_df = materialize(
            batch_df.filter(F.col("scraped_at") == latest_capture_time)
        )
        if not updates_df.isEmpty():
            view.rewrite(
                get_latest_capture_rows(existing_df.unionByName(updates_df)).distinct()
            )

    return start(history_df, target, process_batch, view.read)


def start_top_final_prices_stream(
    history_df: DataFrame, target: Target, k: int = TOP_FINAL_PRICES
) -> RunningJob:
    """Maintain the top ``k`` plates by highest offer so far.

    The top-k threshold never decreases. An evicted plate can re-enter only with a new highest
    offer, which is in the incoming batch, so no state is needed for evicted plates.
    """
    view = StoredTable(history_df.sparkSession, target.table, TOP_LIST)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        view.recover()
        existing_df = view.read().select(
            "plate_number", F.col("final_price").alias("current_offer")
        )
        view.rewrite(top_final_prices(existing_df.unionByName(batch_df), k))

    offers_df = history_df.select("plate_number", "current_offer")
    return start(offers_df, target, process_batch, view.read)
