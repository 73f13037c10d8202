"""Tests for cleaning raw records into history rows."""

from datetime import date

import pytest
from lotledger.plans import build
from lotledger.sources.inputs import read_raw_listings
from tests.comparing import rows_of
from tests.rows import make_raw_df, make_raw_record

FILE_A = "a_20240301_080000.csv"
FILE_B = "a_side_20240301_200000.csv"
FAULTY_RECORDS = [
    make_raw_record(
        FILE_A,
        1,
        "7",
        starting_price="900",
        current_offer="9",
        time_to_go="1 giorno 0:00:30",
    ),
    make_raw_record(FILE_A, 2, "8", starting_price="900"),
    make_raw_record(FILE_A, 3, "--", starting_price="700"),
    make_raw_record(
        FILE_B,
        1,
        "ZZ 7",
        starting_price="1",
        current_offer="9",
        time_to_go=" 04.03.2024",
    ),
]


def test_valid_and_quarantined_counts_sum_to_input_count(spark, data_dir, tmp_path):
    raw_df = read_raw_listings(spark, data_dir)
    result = build.build_history(raw_df, str(tmp_path / "history"))
    counts_by_reason = build.quarantine(raw_df, str(tmp_path / "quarantine")).set_aside
    assert result.rows.count() + sum(counts_by_reason.values()) == raw_df.count()
    invalid_timestamp_count = counts_by_reason.get(
        "no_stamp", 0
    ) + counts_by_reason.get("bad_stamp", 0)
    assert result.set_aside == {"no_valid_stamp": invalid_timestamp_count}


def test_strict_quarantine_fails_only_on_missing_timestamp(spark, tmp_path):
    path = str(tmp_path / "quarantine")
    assert build.quarantine(
        make_raw_df(spark, *FAULTY_RECORDS), path, strict=True
    ).set_aside == {"no_plate": 1}
    with pytest.raises(build.MissingTimestampError, match="manual.csv"):
        build.quarantine(
            make_raw_df(spark, make_raw_record("manual.csv", 1, "7")), path, strict=True
        )
