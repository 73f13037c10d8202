"""Test the reports on small datasets with hand-calculated expected results."""

from datetime import date, datetime

from pyspark.sql import functions as F

from lotledger.analytics import auctions, lifecycle, reports, sites, trends
from lotledger.history.file_checks import detect_header_drift
from lotledger.history.record_checks import get_rejected_rows
from lotledger.queries import market
from lotledger.sources.inputs import input_path
from tests.comparing import assert_same_rows, rows_of
from tests.rows import files, history, make_listing, make_raw_df, make_raw_record


def march_date(day):
    return date(2024, 3, day)


def seen(plate, day, offer=None, feed="a", ends=None, bids=None, **extra_fields):
    """Build a listing scraped on ``day`` of March 2024; ``ends`` is the auction's end day."""
    end_date_label = ends and f"{ends:02}.03.2024"
    scraped_at = march_date(day).isoformat()
    return make_listing(
        plate,
        scraped_at,
        offer,
        feed,
        time_to_go_label=end_date_label,
        offers_number=bids,
        **extra_fields,
    )


def test_min_increment_violations(spark):
    # The first bid may equal the opening offer, the next two together fall short of the minimum, and the last is valid.
    bid_history = [(1, 100, 0), (2, 100, 1), (3, 190, 3), (4, 240, 4)]
    rows = [
        seen("7", day, offer, ends=9, bids=bid_count, min_increment=50)
        for day, offer, bid_count in bid_history
    ]
    other_feed_row = seen("7", 5, 240, "b", ends=9, bids=8, min_increment=50)
    assert rows_of(
        auctions.find_min_increment_violations(history(spark, *rows, other_feed_row))
    ) == [("a_20240303_000000.csv", "7", march_date(9), 90, 100)]


def test_feed_sell_through(spark):
    history_df = history(
        spark,
        seen("1", 4, 900, ends=5, bids=1),
        seen("1", 5, 300, ends=5, bids=2),
        seen("2", 5, 100, ends=10, bids=0),
        seen("3", 5, 100, ends=11, bids=0),
        seen("still running", 12, 500, ends=12, bids=4),
    )
    expected = [
        ("a", march_date(4), 2, 1, 0.5, 300),
        ("a", march_date(11), 1, 0, 0.0, 0),
    ]
    assert_same_rows(auctions.compute_feed_sell_through(history_df), expected)


def test_auction_results(spark):
    history_df = history(
        spark,
        seen("7", 1, 120, ends=4, bids=0),
        seen("ZZ 7", 1, 100, "a_side", ends=4),
        seen("7", 2, 900, ends=4, bids=3),
        seen("7", 3, 200, ends=4, bids=2),
        seen("7", 9, 50, ends=9, bids=1),
        seen("8", 1, 10, ends=2, bids=0),
        seen("9", 1, 10, ends=2),
    )
    march_1, march_3, march_9 = (datetime(2024, 3, day) for day in (1, 3, 9))
    assert_same_rows(
        auctions.summarize_auction_results(history_df),
        [
            ("7", march_date(4), march_1, march_3, 4, 100, 200, 3, "bid"),
            ("7", march_date(9), march_9, march_9, 1, 50, 50, 1, "open"),
            ("8", march_date(2), march_1, march_1, 1, 10, 10, 0, "no_bids"),
            ("9", march_date(2), march_1, march_1, 1, 10, 10, None, "unknown"),
        ],
    )


def test_listing_periods(spark):
    history_df = history(
        spark, seen("7", 1, 5), seen("zz 7", 1, 9, "b"), seen("7", 4), seen("7", 8)
    )
    assert_same_rows(
        lifecycle.compute_listing_periods(history_df),
        [
            ("7", 1, march_date(1), march_date(4), 2, 3, 9, False),
            ("7", 2, march_date(8), march_date(8), 1, 1, None, True),
        ],
    )


def test_daily_market_flow(spark):
    plates_by_day = {1: "12", 2: "23", 9: "14"}
    history_df = history(
        spark,
        *[seen(plate, day) for day in plates_by_day for plate in plates_by_day[day]],
    )
    expected = [
        (march_date(1), 2, 2, 0, 0),
        (march_date(2), 2, 1, 0, 1),
        (march_date(9), 2, 1, 1, 2),
    ]
    assert_same_rows(lifecycle.compute_daily_market_flow(history_df), expected)


def test_time_on_market(spark):
    # The history ends on the 10th, so the plate last seen on the 7th still counts as listed.
    days_by_plate = {"1": [1], "2": [6, 7], "3": [1, 3], "4": [1, 10]}
    history_df = history(
        spark,
        *[seen(plate, day) for plate in days_by_plate for day in days_by_plate[plate]],
    )
    expected = [
        (1, 1, 4, 1, 0.75),
        (1, 2, 3, 0, 0.75),
        (1, 3, 2, 1, 0.375),
        (1, 10, 1, 0, 0.375),
    ]
    assert_same_rows(lifecycle.estimate_time_on_market(history_df), expected)


def test_daily_top_plates(spark):
    prices = [
        ("1", 1, 30),
        ("2", 1, 30),
        ("3", 1, 10),
        ("3", 2, 50),
        ("1", 2, 30),
        ("3", 4, 50),
    ]
    assert_same_rows(
        trends.get_daily_top_plates(
            history(spark, *[seen(*price) for price in prices]), k=1
        ),
        [
            (march_date(1), 1, "1", 30, None),
            (march_date(2), 1, "3", 50, 3),
            (march_date(4), 1, "3", 50, None),
        ],
    )


def test_dashboard_metrics(spark):
    fixed_price_row = seen("2", 2, starting_price=80)
    history_df = history(
        spark,
        seen("1", 1, 90),
        seen("1", 2, 20),
        seen("1", 2, 40, "b"),
        fixed_price_row,
    )
    assert rows_of(reports.headline_metrics(history_df)) == [
        (4, 2, 2, datetime(2024, 3, 2))
    ]
    assert rows_of(reports.daily_summary(history_df))[1] == (
        march_date(2),
        3,
        2,
        2,
        1,
        30.0,
        40,
    )
    assert rows_of(reports.daily_max_offer(history_df)) == [
        (march_date(1), 90),
        (march_date(2), 80),
    ]
    assert rows_of(reports.top_latest_prices(history_df, 2)) == [
        (1, "2", 80),
        (2, "1", 40),
    ]
    assert rows_of(reports.top_final_prices(history_df)) == [
        (1, "1", 90),
        (2, "2", None),
    ]


def test_long_chain_of_feeds_is_one_group(spark, tmp_path):
    chain_rows = [
        seen(f"{n + offset}", 1, feed=f"f{n:03}")
        for n in range(120)
        for offset in (0, 1)
    ]
    history_df = history(spark, *chain_rows, seen("999", 1, feed="alone"))
    history_df.write.parquet(input_path(str(tmp_path), "listing_history"))
    expected = [("alone", "alone", 1), *[(f"f{n:03}", "f000", 120) for n in range(120)]]
    assert_same_rows(market.linked_feed_groups(spark, str(tmp_path)), expected)


def test_offer_mismatches_require_at_least_one_new_row(spark):
    history_df = history(
        spark,
        make_listing("7", "2024-03-01 20:00", 1),
        make_listing("7", "2024-03-01 21:00", 20),
        make_listing("ZZ 7", "2024-03-01 22:00", 2, "a_side"),
        make_listing("ZZ 7", "2024-03-02 08:00", 20, "a_side"),
        make_listing("ZZ 7", "2024-03-02 08:01", 30, "a_side"),
    )
    mismatches_df = sites.find_offer_mismatches(
        history_df, is_new=F.col("current_offer") >= 20
    )
    offers_df = mismatches_df.select("a.current_offer", "b.current_offer")
    assert_same_rows(offers_df, [(1, 20), (20, 2), (20, 30)])


def test_rejected_rows(spark):
    path = "a_20240301_080000.csv"
    raw_df = make_raw_df(
        spark,
        *[
            make_raw_record(path, row_pos, plate)
            for row_pos, plate in [(1, "7"), (1, "7"), (2, "7!"), (3, "-")]
        ],
        make_raw_record(path, 4, "8"),
        make_raw_record("a.csv", 5, None),
        make_raw_record("a_20241301_080000.csv", 6, "7"),
    )
    assert_same_rows(
        get_rejected_rows(raw_df).select("row_pos", "reason"),
        [
            (1, "duplicate"),
            (2, "duplicate"),
            (3, "no_plate"),
            (5, "no_stamp"),
            (6, "bad_stamp"),
        ],
    )


def test_header_is_the_first_record(spark):
    csv_by_file = {
        "a.csv": '﻿\r\n\nPlate_Number,"a\nb"\n1,2',
        "b.csv": "\n",
        "c.csv": "",
    }
    headers_df = detect_header_drift(files(spark, csv_by_file)).select(
        "header", "files"
    )
    assert rows_of(headers_df) == [("plate_number,a\nb", 1)]
