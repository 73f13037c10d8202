"""Queries that build, merge, export or restore the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.analytics.reports import daily_summary, get_latest_capture_rows
from lotledger.functions.times import is_in_dates
from lotledger.history import cleaning, corrections
from lotledger.plans import build, capture, load
from lotledger.plans.warehouse import Warehouse, open_snapshots
from lotledger.schemas import RAW_FIELDS
from lotledger.session import materialize, scratch_folder, ensure_min_partitions
from lotledger.sources import landing, merged_csv
from lotledger.sources.inputs import (
    input_path,
    read_history,
    read_input,
    read_raw_listings,
)
from lotledger.sources.tables import history_table, store, summary_table
from lotledger.streaming.ingest import follow_into_warehouse


def read_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all capture files into one table of raw string fields, regardless of their headers."""
    records_df = landing.read_raw_snapshots(
        spark, input_path(data_dir, "capture_files")
    )
    return records_df.select(
        F.col("source_path").alias("source_file"), "row_pos", *RAW_FIELDS
    )


def build_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the staged records into a typed history table, and return the stored table."""
    path = scratch_folder(spark, "snapshots")
    return build.build_history(read_raw_listings(spark, data_dir), path).rows


def build_snapshots_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a separate history table with all known capture errors corrected."""
    raw_df = read_raw_listings(spark, data_dir)
    path = scratch_folder(spark, "snapshots-corrected")
    return build.build_history(raw_df, path, corrections.ALL_CORRECTIONS).rows


def build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics that a build of the staged records would report."""
    return cleaning.build_summary(read_raw_listings(spark, data_dir))


def repair_starting_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return layout A's misaligned starting prices alongside each record's corrected price."""
    return corrections.repair_starting_prices(read_raw_listings(spark, data_dir))


def rebuild_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history, its views and its export from the capture files; return the history."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    build.rebuild(
        landing.read_files(spark, input_path(data_dir, "capture_files")), warehouse
    )
    return warehouse.history.read()


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the pages, rebuild from old and new files, and return the published summary."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    capture.daily_run(
        ensure_min_partitions(read_input(spark, data_dir, "saved_pages")),
        scratch_folder(spark, "landing"),
        warehouse,
        packed_files=input_path(data_dir, "capture_files"),
    )
    return warehouse.daily_summary.read()


def upsert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged records into a stored copy of the history, and return that copy."""
    target_table = history_table(spark, scratch_folder(spark, "snapshots"))
    target_table.overwrite(read_history(spark, data_dir))
    load.upsert_snapshots(
        target_table, cleaning.build_snapshots(read_raw_listings(spark, data_dir))
    )
    return target_table.read()


def load_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged records, then stream the files; return table and export metrics after each."""
    warehouse = _create_warehouse_copy(spark, data_dir)
    warehouse.publish()
    load.load_records(read_raw_listings(spark, data_dir), warehouse)
    load_metrics_df = materialize(_read_published_metrics(warehouse, "load"))
    file_stream = landing.stream_files(spark, input_path(data_dir, "capture_files"))
    follow_into_warehouse(
        file_stream, warehouse, scratch_folder(spark, "progress")
    ).result()
    return load_metrics_df.union(_read_published_metrics(warehouse, "follow"))


def withdraw_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw duplicate files from a copy of the history; return retained and withdrawn rows."""
    warehouse = _create_warehouse_copy(spark, data_dir)
    load.withdraw_copies(warehouse)
    retained_df = warehouse.history.read().withColumn("withdrawn", F.lit(False))
    return retained_df.union(
        warehouse.withdrawn.read().withColumn("withdrawn", F.lit(True))
    )


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary, then recompute and flag the dates affected by staged records."""
    history_df = read_history(spark, data_dir)
    target_table = summary_table(spark, scratch_folder(spark, "daily-summary"))
    target_table.overwrite(daily_summary(history_df))
    staged_df = cleaning.build_snapshots(read_raw_listings(spark, data_dir))
    refreshed_dates = load.refresh_daily_summary(target_table, history_df, staged_df)
    return target_table.read().withColumn(
        "refreshed", is_in_dates(F.col("scraped_date"), refreshed_dates)
    )


def export_merged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as ordered CSV, and read it back with each record's position."""
    path = scratch_folder(spark, "merged-csv")
    merged_csv.export_merged_csv(read_history(spark, data_dir), path)
    return merged_csv.read_with_positions(spark, path)


def open_snapshots_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the ``snapshots`` table in the data folder, falling back to the downloaded exports."""
    table_path = Warehouse(spark, data_dir).history.path
    return open_snapshots(
        spark, table_path, input_path(data_dir, "merged_exports")
    ).rows


def restore_history_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a history table from overlapping exports, preferring the latest download."""
    downloads_df = merged_csv.read_downloads(
        spark, input_path(data_dir, "merged_exports")
    )
    return build.restore_history(
        downloads_df, scratch_folder(spark, "snapshots-restored")
    ).rows


def _create_warehouse_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.history.overwrite(read_history(spark, data_dir))
    return warehouse


def _read_published_metrics(warehouse: Warehouse, refresh_label: str) -> DataFrame:
    """Return daily summaries and latest-capture row counts from both the views and the export."""
    records_df = merged_csv.read_export(warehouse.spark, warehouse.export_path).select(
        "scraped_date", "scraped_at", "plate_number", "listing_type", "current_offer"
    )
    exported_df = store(records_df, scratch_folder(warehouse.spark, "exported"))
    sources = {
        "table": (warehouse.daily_summary.read(), warehouse.latest_snapshot.read()),
        "export": (daily_summary(exported_df), get_latest_capture_rows(exported_df)),
    }
    table_metrics_df, export_metrics_df = (
        summary_df.join(
            latest_df.groupBy("scraped_date").count(), "scraped_date", "left"
        ).select(
            F.lit(refresh_label).alias("refresh"),
            F.lit(source).alias("source"),
            *summary_df.columns,
            F.coalesce("count", F.lit(0)).alias("latest_rows"),
        )
        for source, (summary_df, latest_df) in sources.items()
    )
    return table_metrics_df.union(export_metrics_df)
