"""Compare the saved-page queries with a brute-force reference implementation."""

import pyarrow.parquet as pq
import pytest

from lotledger.queries import builds, streams
from lotledger.queries import pages as queries
from lotledger.queries.catalog import sql_for
from lotledger.schemas import RAW_FIELDS, RAW_LISTINGS
from lotledger.sources.inputs import input_path
from tests import awkward, brute_force
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def pages(data_dir):
    return pq.read_table(input_path(data_dir, "saved_pages")).to_pylist()


def enumerate_records(files):
    return [
        (file_name, position, *record)
        for file_name, records in files.items()
        for position, record in enumerate(records, 1)
    ]


def build_history_sql(files, output_dir):
    """Write the files' records to Parquet and return SQL that builds the expected history."""
    path = output_dir / "records.parquet"
    records = [
        (*record, file_name, position)
        for file_name, position, *record in enumerate_records(files)
    ]
    awkward.write_rows(path, records, RAW_LISTINGS)
    return f"WITH records AS (FROM '{path}') FROM ({sql_for('parts/cleaned_records')})"


def test_extract_listings(spark, data_dir, pages):
    expected = [
        (page["page_id"], position, section, *record)
        for page in pages
        for position, (section, record) in enumerate(
            brute_force.extract_listings(page, limited=False), 1
        )
    ]
    assert_same_rows(queries.extract_listings(spark, data_dir), expected)


def test_capture_layout_a(spark, data_dir, pages):
    files = brute_force.captured_files(page for page in pages if page["layout"] == "A")
    assert_same_rows(
        queries.capture_layout_a(spark, data_dir), enumerate_records(files)
    )


def test_capture_layout_b(spark, data_dir, pages):
    files = brute_force.captured_files(page for page in pages if page["layout"] == "B")
    without_increment = [row[:4] + row[5:] for row in enumerate_records(files)]
    assert_same_rows(queries.capture_layout_b(spark, data_dir), without_increment)


def test_page_profile(spark, data_dir, pages):
    def profile_html(html):
        if html is None:
            return None, None, None
        return brute_force.title(html), len(html), "tabContent" in html

    expected = [
        (page["page_id"], page["url"], *profile_html(page["html"])) for page in pages
    ]
    assert_same_rows(queries.page_profile(spark, data_dir), expected)


def test_page_listing_counts(spark, data_dir, pages):
    sections_by_page = {
        page["page_id"]: [name for name, _ in brute_force.extract_listings(page)]
        for page in pages
    }
    expected = [
        (page_id, names.count("auction"), len(names))
        for page_id, names in sections_by_page.items()
    ]
    assert_same_rows(queries.page_listing_counts(spark, data_dir), expected)


def test_page_extraction_losses(spark, data_dir, pages):
    expected = []
    for page in pages:
        for section, records in brute_force.parse_sections(page).items():
            extracted_count = len(
                brute_force.select_readable_records(page["layout"], section, records)
            )
            at_limit = (page["layout"], section, extracted_count) == ("B", "auction", 5)
            if extracted_count < len(records):
                reason = "limit" if at_limit else "missing_cell"
                expected.append(
                    (page["page_id"], section, len(records), extracted_count, reason)
                )
    assert expected
    assert_same_rows(queries.page_extraction_losses(spark, data_dir), expected)


def test_stream_pages_to_snapshots(spark, data_dir, pages, tmp_path):
    sql = build_history_sql(brute_force.captured_files(pages), tmp_path)
    result_df = streams.stream_pages_to_snapshots(spark, data_dir)
    assert_matches_sql(result_df, connect_duckdb(data_dir), sql)


def test_daily_run(spark, data_dir, pages, tmp_path):
    landed_files = {
        file["file_name"]: brute_force.parse_csv_records(file["csv_text"])
        for file in pq.read_table(input_path(data_dir, "capture_files")).to_pylist()
        if file["file_name"].endswith(".csv")
    }
    history_sql = build_history_sql(
        landed_files | brute_force.captured_files(pages), tmp_path
    )
    sql = f"WITH summarized AS ({history_sql}) FROM ({sql_for('parts/day_figures')})"
    assert_matches_sql(builds.daily_run(spark, data_dir), connect_duckdb(data_dir), sql)


@pytest.mark.parametrize(
    "query, layout, section",
    [
        (queries.extract_auctions_a, "A", "auction"),
        (queries.extract_fixed_a, "A", "fixed"),
        (queries.extract_auctions_b, "B", "auction"),
        (queries.extract_fixed_b, "B", "fixed"),
    ],
)
def test_extracts_single_section(spark, data_dir, pages, query, layout, section):
    result_df = query(spark, data_dir)
    expected = [
        (
            page["page_id"],
            position,
            *[record[RAW_FIELDS.index(field)] for field in result_df.columns[2:]],
        )
        for page in pages
        for position, (record_section, record) in enumerate(
            brute_force.extract_listings(page), 1
        )
        if (page["layout"], record_section) == (layout, section)
    ]
    assert_same_rows(result_df, expected)
