"""Data quality checks for raw records that cleaning rejects, misparses or deduplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.amounts import parse_amount, parse_outcome
from lotledger.functions.files import TIMESTAMP_PATTERN, file_name, layout_of
from lotledger.functions.text import matches
from lotledger.history.cleaning import (
    RECORD_ORDER,
    identify,
    is_valid,
    select_raw,
    valid_rows,
)
from lotledger.operators.joins import lookup_join
from lotledger.operators.ranking import flag_first_per_group
from lotledger.schemas import AMOUNT_FIELDS, HISTORY_KEY, RAW_LISTINGS
from lotledger.session import materialize

TIMESTAMP_REJECT_REASONS = ("no_stamp", "bad_stamp")


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every raw record that a build drops, unchanged, with its rejection ``reason``.

    Exact duplicates count separately, so accepted and rejected records add up to the input. Full
    records are shuffled only for plates that are duplicated within a file.
    """
    records = identify(select_raw(raw).withColumn("raw_plate", F.col("plate_number")))
    valid_records = valid_rows(records)
    duplicate_keys = (
        valid_records.groupBy(*HISTORY_KEY).count().filter(F.col("count") > 1)
    )
    duplicates = lookup_join(
        valid_records, duplicate_keys, HISTORY_KEY, "left_semi", salt_by=["row_pos"]
    )
    flagged = flag_first_per_group(materialize(duplicates), HISTORY_KEY, RECORD_ORDER)
    reason = (
        F.when(~matches("source_path", TIMESTAMP_PATTERN), "no_stamp")
        .when(F.col("scraped_at").isNull(), "bad_stamp")
        .when(F.col("plate_number").isNull(), "no_plate")
        .otherwise("duplicate")
    )
    return (
        records.filter(~is_valid())
        .unionByName(flagged.filter(~F.col("is_first")).drop("is_first"))
        .withColumns({"reason": reason, "plate_number": F.col("raw_plate")})
        .select(*RAW_LISTINGS.names, "reason")
    )


def find_conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Find plates that are duplicated within a file with conflicting amounts."""
    records = raw.select("plate_number", *AMOUNT_FIELDS, *RECORD_ORDER).distinct()
    versions = (
        valid_rows(identify(records))
        .groupBy(
            *HISTORY_KEY, *[parse_amount(name).alias(name) for name in AMOUNT_FIELDS]
        )
        .agg(
            F.count("*").alias("records"),
            F.min(F.struct(*RECORD_ORDER)).alias("first_record"),
        )
    )
    per_plate = versions.groupBy(*HISTORY_KEY).agg(
        F.sum("records").alias("records"),
        F.count("*").alias("versions"),
        F.min_by("current_offer", "first_record").alias("kept_offer"),
        F.min("current_offer").alias("min_offer"),
        F.max("current_offer").alias("max_offer"),
    )
    return per_plate.filter(F.col("versions") > 1)


def profile_raw_values(raw: DataFrame) -> DataFrame:
    """Count raw values by layout, amount field and parse outcome.

    Values are pre-aggregated, so each distinct value is classified only once.
    """
    value_counts = (
        raw.withColumn("layout", layout_of(file_name("source_path")))
        .unpivot("layout", list(AMOUNT_FIELDS), "field", "text")
        .groupBy("layout", "field", "text")
        .count()
    )
    return value_counts.groupBy(
        "layout", "field", parse_outcome("text").alias("outcome")
    ).agg(F.sum("count").alias("rows_count"), F.count("text").alias("distinct_values"))
