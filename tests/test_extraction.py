"""Tests for parsing malformed HTML and writing capture files. All pages are synthetic."""

from dataclasses import replace
from unittest import mock

import pyarrow as pa
import pytest

from lotledger.pages import markup as parser
from lotledger.pages.extraction import extract_listings, extract_section, scan_sections
from lotledger.pages.health import page_profile
from lotledger.pages.layouts import LAYOUT_A, LAYOUT_B, Layout, Section
from lotledger.plans.capture import capture_pages, daily_run
from lotledger.queries import pages as queries
from lotledger.sources.inputs import input_path
from tests import markup
from tests.batches import only_small_batches
from tests.comparing import rows_of
from tests.faults import stopped_at
from tests.rows import pages, make_saved_page


def cell_texts(html, rows="table/tbody/tr", cell="td[2]"):
    section_spec = (
        "x",
        parser.compile_path(rows),
        1,
        {"cell": parser.compile_path(cell)},
    )
    listings = parser.read_sections(html, {"only": section_spec})["only"]
    return [listing and listing["cell"] for listing in listings]


@pytest.mark.parametrize(
    "table, expected",
    [
        (
            "<tr><td></td><td> a &amp;&#x41;&nbsp;\n</td></tr>",
            [" a &A\N{NO-BREAK SPACE}\n"],
        ),
        ("<TR><TD></td><td>a<BR>b<img alt='>'>c</TD></TR>", ["abc"]),
        ("<thead><tr><td><td>head</thead><tr><td><td>a<tr><td>", ["a", None]),
        ("<tr><td><p>open<li>open</td><td>a < b <3</td></tr>", ["a < b <3"]),
        (
            "<tr><td><!-- </td><td> --></td><td>a<script>'</td>'</script>b</td></tr>",
            ["ab"],
        ),
        (
            "<tr><td><table><tr><td></td><td>inner</td></tr></table></td><td>a</td></tr>",
            ["a"],
        ),
        ("<tr><td></span></td><td></td></tr>", [""]),
        ("<tr><td></td><td>" + "<b>" * 5000 + "deep</td></tr>", ["deep"]),
    ],
    ids=[
        "entities",
        "case",
        "unclosed",
        "brackets",
        "invisible",
        "nested",
        "stray",
        "deep",
    ],
)
def test_extracts_cells_from_malformed_html(table, expected):
    assert cell_texts(f"<div id=x><table>{table}</table></div>") == expected


def test_selects_first_element_with_exact_id_match():
    decoys = "<p data-id='x' title=' id=x'><i>no</i></p><p id='X'><i>no</i></p>"
    html = f"{decoys}<p ID = 'x'><i><b>yes</b></i></p><p id='x'><i><b>no</b></i></p>"
    assert cell_texts(html, rows="i", cell="b") == ["yes"]


def test_path_step_without_index_searches_all_children():
    html = "<div id=x><div></div><div><i><a></a><a><b>yes</b></a></i></div></div>"
    assert cell_texts(html, rows="div/i", cell="a/b") == ["yes"]


def test_extracts_title_at_end_of_large_page(spark):
    html = (
        "<p class='x'>filler" * 100_000
        + "<script>"
        + "<" * 500_000
        + "</script><TITLE> a\nb"
    )
    assert page_profile(pages(spark, make_saved_page(1, html))).first().title == "a b"


def test_limit_and_paths_are_configurable(spark):
    auctions_html = markup.layout_b(
        [[f"ZZ • {n}", "", "1", "0"] for n in range(7)], None
    )
    limited_layout = replace(LAYOUT_B, auction=replace(LAYOUT_B.auction, limit=2))
    menu = Section("menu", "li", {"plate_number": "a"})
    custom_layout = Layout("C", auction=replace(menu, container="absent"), fixed=menu)
    pages_df = pages(
        spark,
        make_saved_page(1, auctions_html, "B"),
        make_saved_page(2, "<ul id=menu><li><a>9", "C"),
    )
    listings_df = extract_listings(
        pages_df, [limited_layout, custom_layout], limited=True
    )
    assert rows_of(listings_df.select("section", "plate_number")) == [
        ("auction", "ZZ 0"),
        ("auction", "ZZ 1"),
        ("fixed", "9"),
    ]


def test_capture_writes_one_named_file_per_valid_page(spark, tmp_path):
    malformed_row = ["8", "1"]
    layout_a = markup.layout_a(
        [["7", "1,5", "", 'é"', "x", "2"], malformed_row], [["9", "400"]]
    )
    pages_df = pages(
        spark,
        make_saved_page(
            1, markup.layout_a(None, [["superseded", "1"]]), at="2024-03-01 08:00:00.9"
        ),
        make_saved_page(2, layout_a),
        make_saved_page(3, markup.page("Service unavailable")),
        make_saved_page(4, markup.layout_b([], None), "B", "a_side"),
        make_saved_page(5, None, "B", "b_side"),
    )
    report = capture_pages(pages_df, str(tmp_path))
    assert (report.files_written, report.pages_skipped) == (2, 2)
    assert {row.page_id for row in report.skipped.collect()} == {3, 5}
    assert {path.name: path.read_bytes().decode() for path in tmp_path.glob("*/*")} == {
        "a_20240301_080000.csv": (
            "plate_number,starting_price,min_increment,current_offer,time_to_go,offers_number\r\n"
            '7,"1,5",,"é""",x,2\r\n'
            "9,400,N/A,N/A,N/A,N/A\r\n"
        ),
        "a_side_20240301_080000.csv": (
            "plate_number,starting_price,current_offer,time_to_go,offers_number\r\n"
        ),
    }


def test_layout_b_takes_precedence_on_file_name_collision(spark, tmp_path):
    pages_df = pages(
        spark,
        make_saved_page(1, markup.layout_b(None, [["from B", "1"]]), "B"),
        make_saved_page(2, markup.layout_a(None, [["from A", "1"]])),
    )
    capture_pages(pages_df, str(tmp_path))
    (output_path,) = tmp_path.glob("captures-2024-03-01-*/a_20240301_080000.csv")
    assert "from B" in output_path.read_text()


def test_handles_oversized_numeric_entities(spark):
    # Synthetic entities: one outside the Unicode range, and one valid but zero-padded.
    entities = f"&#{'9' * 5000};&#{'0' * 5000}65;"
    html = f"<title>{entities}</title>" + markup.layout_a(None, [["PLATE", "1"]])
    pages_df = pages(spark, make_saved_page(1, html.replace("PLATE", entities)))
    assert extract_listings(pages_df).first().plate_number == "\ufffdA"
    assert page_profile(pages_df).first().title == "\ufffdA"


def test_scan_skips_unrequested_sections(spark):
    pages_df = pages(spark, make_saved_page(1, markup.layout_a([], [["9", "1"]])))
    row = scan_sections(pages_df, sections=["auction"]).first()
    assert (row.auction, row.fixed) == ([], None)


def assert_scans_in_chunks(spark, job):
    """Assert that the page scan in ``job`` splits a large batch into chunks without losing rows."""
    pages_df = pages(spark)
    with mock.patch.object(type(pages_df), "mapInArrow") as mock_map_in_arrow:
        with stopped_at(type(pages_df), "mapInArrow", after=True):
            job(pages_df)
    _, scan, _ = mock_map_in_arrow.call_args.args
    padding = " " * 100_000
    html_pages = [
        render(None, [[f"{page_id}", "1"]]) + padding
        for page_id, render in enumerate([markup.layout_a, markup.layout_b] * 25)
    ]
    batch = pa.record_batch(
        {"page_id": range(50), "layout": ["A", "B"] * 25, "html": html_pages}
    )
    chunks = list(scan([batch, batch[:0]]))
    assert max(map(len, chunks)) <= 11
    single_row_batches = scan(batch[row : row + 1] for row in range(50))
    rows = pa.Table.from_batches(chunks).to_pylist()
    assert rows == pa.Table.from_batches(single_row_batches).to_pylist()
    assert [row["page_id"] for row in rows] == [*range(50)] and any(
        row["fixed"] for row in rows
    )


def test_extract_listings_scans_in_chunks(spark):
    assert_scans_in_chunks(spark, extract_listings)


def test_extract_section_scans_in_chunks(spark):
    assert_scans_in_chunks(
        spark, lambda pages_df: extract_section(pages_df, LAYOUT_A, "fixed")
    )


def test_capture_pages_scans_in_chunks(spark, tmp_path):
    assert_scans_in_chunks(
        spark, lambda pages_df: capture_pages(pages_df, str(tmp_path), [LAYOUT_B])
    )


def large_pages(spark):
    """Build 12 MB of layout A pages, each with a distinct feed and its page ID as the plate number."""
    html_pages = [
        markup.layout_a(None, [[f"{n}", "1"]]) + " " * 200_000 for n in range(60)
    ]
    return pages(
        spark,
        *[make_saved_page(n, html, feed=f"f{n}") for n, html in enumerate(html_pages)],
    )


@pytest.mark.parametrize(
    "query, rows",
    [
        (queries.extract_fixed_a, 60),
        (queries.extract_listings, 60),
        (queries.page_listing_counts, 60),
        (queries.page_extraction_losses, 0),
    ],
)
def test_query_limits_python_batch_size(spark, tmp_path, query, rows):
    large_pages(spark).write.parquet(input_path(str(tmp_path), "saved_pages"))
    with only_small_batches(spark, "scan"):
        result = query(spark, str(tmp_path)).collect()
    assert sorted(row.page_id for row in result) == [*range(rows)]


@pytest.mark.parametrize("step", ["scan", "write", "read"])
def test_capture_limits_python_batch_size(spark, tmp_path, step):
    price = "1" * 200_000
    html_pages = [markup.layout_b(None, [[f"{n}", price]]) for n in range(60)]
    pages_df = pages(
        spark,
        *[make_saved_page(n, html, "B", f"f{n}") for n, html in enumerate(html_pages)],
    )
    pages_df.write.parquet(input_path(str(tmp_path), "saved_pages"))
    with only_small_batches(spark, step):
        result = queries.capture_layout_b(spark, str(tmp_path)).collect()
    assert sorted(int(row.plate_number) for row in result) == [*range(60)]
    assert all(row.starting_price == price for row in result)
