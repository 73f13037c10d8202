"""Health checks on saved pages: outages, and listings that a capture fails to extract."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.times import capture_date
from lotledger.operators.sequences import aggregate_runs
from lotledger.pages.extraction import listings_per_page, section_limit
from lotledger.pages.layouts import MARKER_A, MARKER_B, SECTIONS
from lotledger.pages.markup import INVISIBLE, TAG_REST, decode_entities

_MARKUP = rf"<(?:{INVISIBLE}|/?[a-zA-Z]{TAG_REST})"
_TITLE_START = r"<title(?=[\s>])"
# Skips whole tags, scripts and comments, so that a title inside one of them is not matched.
_TITLE = (
    rf"(?is)\A(?:[^<]++|(?!{_TITLE_START})(?:{_MARKUP}|<))*+"
    rf"{_TITLE_START}{TAG_REST}(.*?)(?:</title\s*>|\z)"
)


def is_outage(html_col: str = "html") -> Column:
    """Return whether the HTML is null or contains neither site's marker, as on an error page."""
    html = F.col(html_col)
    return html.isNull() | ~(html.contains(MARKER_A) | html.contains(MARKER_B))


def page_title(html_col: str = "html") -> Column:
    """Extract the text of the first title element, or an empty string if there is none.

    Only the title is sent to Python.
    """

    @F.pandas_udf("string")
    def decode(titles: pd.Series) -> pd.Series:
        return titles.map(decode_entities, na_action="ignore")

    encoded_title = F.regexp_replace(F.regexp_extract(html_col, _TITLE, 1), _MARKUP, "")
    return F.trim(F.regexp_replace(decode(encoded_title), r"[ \t\n\f\r]+", " "))


def page_profile(pages: DataFrame, marker: str = MARKER_A) -> DataFrame:
    """Return each page's title, its length in characters and whether it contains ``marker``."""
    return pages.select(
        "page_id",
        "url",
        page_title().alias("title"),
        F.length("html").alias("html_length"),
        F.col("html").contains(marker).alias("has_marker"),
    )


def page_listing_counts(pages: DataFrame) -> DataFrame:
    """Count the auction and total listings captured from each page; both are 0 for an outage."""
    return listings_per_page(pages.select("page_id", "layout", "html")).select(
        "page_id",
        F.col("auction_rows").cast("long"),
        (F.col("auction_rows") + F.col("fixed_rows")).cast("long").alias("total_rows"),
    )


def page_extraction_losses(pages: DataFrame) -> DataFrame:
    """Return the sections with more listings than were captured, and why extraction stopped."""
    section_stats = [
        F.struct(
            F.lit(section).alias("section"),
            F.col(f"{section}_present").alias("rows_present"),
            F.col(f"{section}_rows").alias("rows_read"),
            F.when(F.col(f"{section}_rows") == section_limit(section), "limit")
            .otherwise("missing_cell")
            .alias("reason"),
        )
        for section in SECTIONS
    ]
    return (
        listings_per_page(pages.select("page_id", "layout", "html"))
        .select("page_id", F.inline(F.array(*section_stats)))
        .where(F.col("rows_read") < F.col("rows_present"))
    )


def page_outage_episodes(pages: DataFrame) -> DataFrame:
    """Return each run of consecutive outage pages per feed, with its recovery time."""
    order_cols = ["captured_at", "page_id"]
    episodes_df = aggregate_runs(
        pages.select("feed", *order_cols, is_outage().alias("is_outage")),
        keys=["feed"],
        order=order_cols,
        block=capture_date("captured_at"),
        state=["is_outage"],
        mark=F.struct(*order_cols),
    )
    return episodes_df.where("is_outage").select(
        "feed",
        F.col("first.page_id").alias("first_page_id"),
        F.col("first.captured_at").alias("started_at"),
        F.col("last.captured_at").alias("last_failed_at"),
        F.col("rows_count").alias("failed_pages"),
        F.col("next.captured_at").alias("recovered_at"),
    )
