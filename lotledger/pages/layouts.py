"""Selectors that locate each site's listings. A new site needs only a new ``Layout``."""

from collections.abc import Mapping
from dataclasses import dataclass

from lotledger.schemas import RAW_FIELDS

SECTIONS = ("auction", "fixed")


@dataclass(frozen=True)
class Section:
    """Selectors for one section of listings on a page.

    ``rows`` is the path from the element with id ``container`` to the rows, of which every
    ``stride``-th is a listing. ``cells`` maps each field to its path within a listing. Paths name
    child elements, and ``[n]`` selects the n-th with that tag. A capture reads at most ``limit``
    listings.
    """

    container: str
    rows: str
    cells: Mapping[str, str]
    stride: int = 1
    limit: int | None = None


@dataclass(frozen=True)
class Layout:
    """A site's two sections, its capture file header, and whether to normalize plate numbers."""

    name: str
    auction: Section
    fixed: Section
    header: tuple[str, ...] = RAW_FIELDS
    tidy_plates: bool = False


# The ids and element paths of the two sites' pages.
LAYOUT_A = Layout(
    name="A",
    auction=Section(
        container="tabContent1",
        rows="div/div/div[1]/table/tbody/tr",
        stride=7,
        cells={
            "plate_number": "td[1]/a/div/div[4]",
            "starting_price": "td[2]",
            "min_increment": "td[3]",
            "current_offer": "td[4]",
            "time_to_go": "td[5]",
            "offers_number": "td[6]",
        },
    ),
    fixed=Section(
        container="tabContent3",
        rows="div/div[1]/div/div",
        cells={"plate_number": "div[1]/div[4]", "starting_price": "div[3]"},
    ),
)

LAYOUT_B = Layout(
    name="B",
    auction=Section(
        container="CAR",
        rows="table/tbody/tr",
        limit=5,
        cells={
            "plate_number": "th[2]/a/div",
            "time_to_go": "th[3]",
            "current_offer": "th[4]",
            "offers_number": "th[5]/span[1]",
        },
    ),
    fixed=Section(
        container="CARPLATESLIST",
        rows="table/tbody/tr",
        cells={"plate_number": "th[2]/a/div", "starting_price": "th[4]"},
    ),
    header=(
        "plate_number",
        "starting_price",
        "current_offer",
        "time_to_go",
        "offers_number",
    ),
    tidy_plates=True,
)

LAYOUTS = (LAYOUT_A, LAYOUT_B)

# Strings found only in healthy pages of layouts A and B, respectively.
MARKER_A = "tabContent"
MARKER_B = "CARPLATESLIST"
