"""Extraction of listings from saved pages.

Python parses each page once and returns the raw cells of its two sections. The capture rules
(where a section ends, limits, padding, numbering, file names and CSV text) are column
expressions on those arrays, so a page's listings are never shuffled to different partitions.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from lotledger.functions.csv import LINE_END, format_record
from lotledger.functions.files import snapshot_name
from lotledger.functions.text import (
    NOT_APPLICABLE,
    empty_to_null,
    first_non_empty,
    normalize_label,
)
from lotledger.operators.ranking import first_per_group
from lotledger.pages import markup
from lotledger.pages.layouts import LAYOUTS, SECTIONS, Layout, Section
from lotledger.schemas import RAW_FIELDS, SAVED_PAGES, TEXT, schema_of
from lotledger.session import materialize, small_arrow_batches

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

# Columns holding a cell's text as reported by the browser, most reliable first.
CELL_READINGS = ("visible_text", "inner_text", "text_content")

SKIPPED_PAGES = StructType([field for field in SAVED_PAGES if field.name != "html"])

_CELLS = ArrayType(schema_of(**dict.fromkeys(RAW_FIELDS, TEXT)))
# Cells use far more memory as Python objects, so flush them after parsing this much HTML.
_MAX_BUFFERED_HTML_CHARS = 1024**2


def scan_sections(
    pages: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    sections: Sequence[str] = SECTIONS,
) -> DataFrame:
    """Replace ``html`` with the arrays ``auction`` and ``fixed``, one entry per listing.

    An array is null if the page lacks that section or it is not among ``sections``, and an entry is
    null if it lacks a cell. The result is lazy; use ``materialize_scan`` to keep memory usage low.
    """
    selectors_by_layout = {
        layout.name: {
            section: _compile_section(getattr(layout, section)) for section in sections
        }
        for layout in layouts
    }
    cells_type = pa.list_(pa.struct([(name, pa.string()) for name in RAW_FIELDS]))

    def build_output_batch(
        batch: pa.RecordBatch, parsed_pages: list[dict]
    ) -> pa.RecordBatch:
        result = batch.drop_columns("html")
        for section in SECTIONS:
            listings = pa.array(
                [page.get(section) for page in parsed_pages], cells_type
            )
            result = result.append_column(section, listings)
        return result

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed_pages, buffered_chars = [], 0
            for end, (layout, html) in enumerate(
                zip(batch["layout"], batch["html"]), start=1
            ):
                html_text = html.as_py() or ""
                parsed_pages.append(
                    markup.read_sections(
                        html_text, selectors_by_layout.get(layout.as_py(), {})
                    )
                )
                buffered_chars += len(html_text)
                if buffered_chars >= _MAX_BUFFERED_HTML_CHARS or end == len(batch):
                    yield build_output_batch(
                        batch[end - len(parsed_pages) : end], parsed_pages
                    )
                    parsed_pages, buffered_chars = [], 0

    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    return pages.mapInArrow(
        parse_batches,
        StructType(passthrough_fields + [StructField(s, _CELLS) for s in SECTIONS]),
    )


def materialize_scan(df: DataFrame) -> DataFrame:
    """Materialize a page scan, using small Arrow batches to limit Python memory usage."""
    with small_arrow_batches(df.sparkSession):
        return materialize(df)


def listings_per_page(
    pages: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    limited: bool = True,
    sections: Sequence[str] = SECTIONS,
) -> DataFrame:
    """Return one row per page, replacing ``html`` with the extracted listings and their counts.

    ``listings`` holds auctions followed by fixed-price listings. Each section ends before its first
    incomplete listing and, if ``limited``, at the layout's limit. ``<section>_rows`` counts the
    listings read and ``<section>_present`` those on the page (null if the section is absent).
    """
    scanned_df = scan_sections(pages, layouts, sections)
    count_cols = {}
    for section in SECTIONS:
        first_incomplete_pos = F.array_position(F.transform(section, F.isnull), True)
        complete_count = F.when(
            first_incomplete_pos > 0, first_incomplete_pos - 1
        ).otherwise(F.array_size(section))
        readable_count = F.coalesce(complete_count, F.lit(0)).cast("int")
        limit = section_limit(section, layouts if limited else ())
        count_cols[f"{section}_present"] = F.array_size(section)
        count_cols[f"{section}_rows"] = F.least(readable_count, limit)

    section_slices = [
        F.coalesce(F.slice(s, 1, F.col(f"{s}_rows")), F.array()) for s in SECTIONS
    ]
    listings = F.transform(
        F.concat(*section_slices), lambda cells: _as_record(cells, layouts)
    )
    return (
        scanned_df.withColumns(count_cols)
        .withColumn("listings", listings)
        .drop(*SECTIONS)
    )


def section_limit(section: str, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Return the section's listing limit for the row's layout, or null if unlimited."""
    limit = F.lit(None).cast("int")
    for layout in layouts:
        if (max_listings := getattr(layout, section).limit) is not None:
            limit = F.when(F.col("layout") == layout.name, max_listings).otherwise(
                limit
            )
    return limit


def has_sections() -> Column:
    """Return whether a ``listings_per_page`` row has any section, and so is not an outage."""
    return F.coalesce(*[f"{section}_present" for section in SECTIONS]).isNotNull()


def extract_listings(
    pages: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    limited: bool = False,
    sections: Sequence[str] = SECTIONS,
) -> DataFrame:
    """Return one row per listing, with its page, section and ``row_pos`` across both sections."""
    parsed_df = listings_per_page(
        filter_pages_by_layout(pages, layouts).select("page_id", "layout", "html"),
        layouts,
        limited,
        sections,
    )
    # posexplode_outer stops Spark from inferring a filter that would build every array twice.
    exploded_df = parsed_df.select(
        "page_id", "auction_rows", F.posexplode_outer("listings")
    )
    return exploded_df.filter(F.col("pos").isNotNull()).select(
        "page_id",
        (F.col("pos") + 1).cast("long").alias("row_pos"),
        F.when(F.col("pos") < F.col("auction_rows"), "auction")
        .otherwise("fixed")
        .alias("section"),
        "col.*",
    )


def extract_section(pages: DataFrame, layout: Layout, section: str) -> DataFrame:
    """Extract one section of one layout, up to its limit, with only the fields it defines."""
    # Row positions continue from the preceding sections, so only later sections can be skipped.
    required_sections = SECTIONS[: SECTIONS.index(section) + 1]
    listings_df = extract_listings(pages, [layout], True, required_sections).filter(
        F.col("section") == section
    )
    return listings_df.select("page_id", "row_pos", *getattr(layout, section).cells)


def filter_pages_by_layout(pages: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return the pages that have one of the given layouts."""
    return pages.filter(F.col("layout").isin([layout.name for layout in layouts]))


def select_captures(
    parsed_df: DataFrame, precedence: Sequence[Layout] = ()
) -> DataFrame:
    """Drop outage pages, add ``file_name`` and deduplicate on it.

    Among pages sharing a name, prefer the layout listed last in ``precedence``, then the most
    recently saved page.
    """
    file_name = snapshot_name("feed", F.col("captured_at"))
    named_df = parsed_df.filter(has_sections()).withColumn("file_name", file_name)
    layout_order = [F.col("layout") != layout.name for layout in reversed(precedence)]
    return first_per_group(named_df, ["file_name"], [*layout_order, F.desc("page_id")])


def skipped_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages that produce no capture because they have no HTML or neither section."""
    return parsed_df.filter(~has_sections()).select(*SKIPPED_PAGES.names)


def capture_files(
    captures_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Serialize each capture as CSV for the landing folder, using its layout's header."""
    csv_exprs = [
        F.when(F.col("layout") == layout.name, _to_csv_text(layout))
        for layout in layouts
    ]
    return captures_df.select("file_name", F.coalesce(*csv_exprs).alias("csv_text"))


def to_capture_records(captures_df: DataFrame) -> DataFrame:
    """Explode each capture's listings into raw records, as if they had been read from its file."""
    exploded_df = captures_df.select("file_name", F.posexplode("listings"))
    return exploded_df.select(
        "col.*",
        F.col("file_name").alias("source_path"),
        (F.col("pos") + 1).cast("long").alias("row_pos"),
    )


def first_cell_reading(readings_df: DataFrame) -> DataFrame:
    """Return each cell's first non-empty value among ``CELL_READINGS`` and its source column."""
    *preferred_cols, fallback_col = CELL_READINGS
    candidate_sources = [F.when(F.col(name) != "", name) for name in preferred_cols]
    return readings_df.select(
        "reading_id",
        F.coalesce(*candidate_sources, F.lit(fallback_col)).alias("chosen_from"),
        first_non_empty(*CELL_READINGS).alias("cell_text"),
    )


def _compile_section(section: Section) -> markup.SectionSelector:
    cell_paths = {
        field: markup.compile_path(path) for field, path in section.cells.items()
    }
    return (
        section.container,
        markup.compile_path(section.rows),
        section.stride,
        cell_paths,
    )


def _as_record(cells: Column, layouts: Sequence[Layout]) -> Column:
    """Build a struct of a listing's six fields.

    A field is ``N/A`` if the section has no cell for it, and null if the layout's header omits it.
    """
    layout_col = F.col("layout")
    fields = []
    for name in RAW_FIELDS:
        text = F.coalesce(cells[name], F.lit(NOT_APPLICABLE))
        if name == "plate_number":
            needs_normalization = layout_col.isin(
                [layout.name for layout in layouts if layout.tidy_plates]
            )
            text = F.when(needs_normalization, normalize_label(text)).otherwise(text)
        if layouts_without_field := [
            layout.name for layout in layouts if name not in layout.header
        ]:
            text = F.when(~layout_col.isin(layouts_without_field), text)
        fields.append(empty_to_null(text).alias(name))
    return F.struct(*fields)


def _to_csv_text(layout: Layout) -> Column:
    def format_line(record: Column) -> Column:
        return format_record(F.array(*[record[name] for name in layout.header]))

    lines = F.transform("listings", format_line)
    return F.concat(F.lit(",".join(layout.header) + LINE_END), F.array_join(lines, ""))
