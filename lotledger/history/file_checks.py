"""Data quality checks for files in the landing folder, to be run before a build."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.csv import (
    first_record,
    header_names,
    split_fields,
    split_records,
)
from lotledger.functions.files import capture_time, is_csv_name
from lotledger.functions.times import SECONDS_PER_HOUR, capture_date, seconds_between
from lotledger.operators.projection import with_expensive_columns
from lotledger.operators.quantiles import exact_quantiles
from lotledger.schemas import RAW_FIELDS


def audit_capture_files(files: DataFrame) -> DataFrame:
    """Report each file's first failed check, or ``ok``, with its total and ragged record counts."""
    lines, header = F.col("lines"), F.col("header")
    ragged_lines = F.filter(
        lines, lambda line: F.array_size(split_fields(line)) != F.array_size(header)
    )
    file_stats = (
        files.withColumn("lines", split_records(F.col("csv_text")))
        .withColumn("header", header_names(lines))
        .withColumns(
            {
                "records": F.greatest(F.array_size(lines) - 1, F.lit(0)),
                "ragged_records": F.array_size(ragged_lines),
            }
        )
    )
    status = (
        F.when(~is_csv_name(), "not_csv")
        .when(capture_time("file_name").isNull(), "no_stamp")
        .when(header.isNull(), "empty")
        .when(~F.array_contains(header, "plate_number"), "no_plate_column")
        .when(F.col("records") == 0, "header_only")
        .when(F.col("ragged_records") > 0, "ragged")
        .otherwise("ok")
    )
    count_cols = [
        F.when(is_csv_name(), F.col(name).cast("long")).alias(name)
        for name in ("records", "ragged_records")
    ]
    return file_stats.select("file_name", status.alias("status"), *count_cols)


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report each header variant, when it was seen and how it differs from ``RAW_FIELDS``."""
    header = F.lower(F.array_join(header_names(first_record(F.col("csv_text"))), ","))
    variants = (
        with_expensive_columns(files.filter(is_csv_name()), {"header": header})
        .filter(F.col("header").isNotNull())
        .groupBy("header")
        .agg(
            F.count("*").alias("files"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    expected_cols = F.lit(list(RAW_FIELDS))
    actual_cols = F.split("header", ",")
    return variants.withColumns(
        {
            "absent_columns": F.sort_array(F.array_except(expected_cols, actual_cols)),
            "unknown_columns": F.sort_array(F.array_except(actual_cols, expected_cols)),
        }
    )


def build_late_file_report(files: DataFrame) -> DataFrame:
    """Report the arrival lag, late file count and last arrival time for each capture date."""
    arrivals = (
        with_expensive_columns(
            files.filter(is_csv_name()), {"stamp": capture_time("file_name")}
        )
        .filter(F.col("stamp").isNotNull())
        .select(
            capture_date("stamp").alias("capture_date"),
            seconds_between(F.col("stamp"), F.col("arrived_at")).alias("lag"),
            "arrived_at",
        )
    )
    lag_stats = exact_quantiles(
        arrivals, ["capture_date"], "lag", {"median": 0.5}, bin_width=SECONDS_PER_HOUR
    )
    daily_stats = arrivals.groupBy("capture_date").agg(
        F.count_if(capture_date("arrived_at") > F.col("capture_date")).alias(
            "late_files"
        ),
        F.max("arrived_at").alias("complete_at"),
    )
    return daily_stats.join(lag_stats, "capture_date").select(
        "capture_date",
        F.col("count").alias("files"),
        "late_files",
        F.col("median").alias("median_lag_seconds"),
        F.col("max").alias("max_lag_seconds"),
        "complete_at",
    )
