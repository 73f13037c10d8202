"""Test the physical plan properties that the jobs rely on to scale."""

import re

from lotledger.analytics import auctions, feeds, reports, sites
from lotledger.history.record_checks import get_rejected_rows
from lotledger.pages.extraction import extract_listings
from lotledger.plans.console import LATEST_WITH_HISTORY_QUERY
from lotledger.sources.inputs import read_history, read_input, read_raw_listings
from lotledger.sources.tables import history_table
from tests.comparing import assert_same_rows, rows_of
from tests.faults import data_files
from tests.planning import get_physical_plan
from tests.rows import history, make_listing


def test_pages_are_parsed_once_and_never_shuffled(spark, usual_dir):
    plan = get_physical_plan(
        extract_listings(read_input(spark, usual_dir, "saved_pages"))
    )
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


def test_top_final_prices_prunes_columns_and_avoids_global_sort(spark, usual_dir):
    plan = get_physical_plan(
        reports.top_final_prices(read_history(spark, usual_dir)), "formatted"
    )
    assert "struct<plate_number:string,current_offer:int>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_offer_filter_is_pushed_down(spark, usual_dir):
    plan = get_physical_plan(
        auctions.get_finished_auction_offers(read_history(spark, usual_dir)),
        "formatted",
    )
    assert "GreaterThan(current_offer,0)" in plan


def test_latest_capture_scans_one_date_partition(spark, tmp_path):
    table = history_table(spark, str(tmp_path / "history"))
    old_row, latest_row, deleted_row = (
        make_listing("7", f"2024-03-0{day} 08:00", day) for day in (1, 2, 3)
    )
    table.overwrite(history(spark, old_row, latest_row, deleted_row))
    table.merge(history(spark), ["source_file"], replaced=history(spark, deleted_row))
    for path in data_files(tmp_path / "history/scraped_date=2024-03-01"):
        path.write_text("damaged for the test")

    latest_df = reports.get_latest_capture_rows(table.read())
    assert "PartitionFilters: []" not in get_physical_plan(latest_df) and rows_of(
        latest_df
    ) == [latest_row]
    assert reports.get_latest_capture_time(table.read()).first()[0].day == 2


def test_quarantine_shuffles_only_duplicate_plate_records(spark, usual_dir):
    invalid_plan, _, duplicates_plan = get_physical_plan(
        get_rejected_rows(read_raw_listings(spark, usual_dir))
    ).partition("FileScan")
    assert "Exchange" not in invalid_plan and "FileScan" not in duplicates_plan


def test_capture_changes_shuffles_once_and_splits_large_captures(spark, monkeypatch):
    monkeypatch.setattr(feeds, "_ROWS_PER_PART", 5)
    earlier_rows = [make_listing(f"{n}", "2024-03-01 08:00", 10) for n in range(30)]
    later_rows = [
        make_listing(f"{n}", "2024-03-04 08:00", 20 if n == 7 else 10)
        for n in range(1, 31)
    ]
    changes_df = feeds.capture_changes(history(spark, *earlier_rows, *later_rows))
    assert get_physical_plan(changes_df).count("Exchange hashpartitioning") == 1
    assert_same_rows(
        changes_df.select("plate_number", "change", "old_price", "new_price"),
        [
            ("0", "delisted", 10, None),
            ("7", "changed", 10, 20),
            ("30", "listed", None, 10),
        ],
    )


def test_equal_offers_produce_no_mismatch_pairs(spark):
    observations_df = spark.range(100_000).selectExpr(
        "'7' AS plate_number",
        "concat(if(id % 2 = 0, 'a_', 'a_side_'), id) AS source_file",
        "100 AS current_offer",
        "TIMESTAMP_NTZ '2024-03-01 08:00' AS scraped_at",
    )
    mismatches_df = sites.find_offer_mismatches(observations_df)
    assert mismatches_df.collect() == [] and "EmptyRelation" in get_physical_plan(
        mismatches_df
    )
