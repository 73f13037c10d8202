"""Slow, simple reference implementations of page and CSV parsing using the standard library."""

import csv
import io
import re
from html.parser import HTMLParser
from itertools import count, takewhile
from xml.etree.ElementTree import Element, SubElement

from lotledger.schemas import RAW_FIELDS

_A_CELLS = ["td[1]/a/div/div[4]", "td[2]", "td[3]", "td[4]", "td[5]", "td[6]"]

# (layout, section) -> (container ID, row paths with and without tbody, stride, cell path per field)
_SECTIONS = {
    ("A", "auction"): (
        "tabContent1",
        ["div/div/div[1]/table/tbody/tr", "div/div/div[1]/table/tr"],
        7,
        _A_CELLS,
    ),
    ("A", "fixed"): (
        "tabContent3",
        ["div/div[1]/div/div"],
        1,
        ["div[1]/div[4]", "div[3]", None, None, None, None],
    ),
    ("B", "auction"): (
        "CAR",
        ["table/tbody/tr", "table/tr"],
        1,
        ["th[2]/a/div", None, None, "th[4]", "th[3]", "th[5]/span[1]"],
    ),
    ("B", "fixed"): (
        "CARPLATESLIST",
        ["table/tbody/tr", "table/tr"],
        1,
        ["th[2]/a/div", "th[4]", None, None, None, None],
    ),
}


class _TreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.open = [Element("page")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(self.open[-1], tag, dict(attrs))
        if tag not in ("br", "img", "meta", "link", "p", "li"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag == self.open[-1].tag:
            self.open.pop()

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "text").text = data


def title(html):
    element = _TreeParser(html).open[0].find(".//title")
    text = "" if element is None else "".join(element.itertext())
    return re.sub(r"[ \t\n\f\r]+", " ", text).strip(" ")


def parse_sections(page):
    """Map each section name to its six-field records, using None for incomplete records."""
    root = _TreeParser(page["html"] or "").open[0]
    sections = {}
    for (layout, section), (
        container_id,
        row_paths,
        stride,
        cell_paths,
    ) in _SECTIONS.items():
        container = root.find(f".//*[@id='{container_id}']")
        if layout != page["layout"] or container is None:
            continue
        sections[section] = []
        for position in count(1, stride):
            rows = [
                row
                for path in row_paths
                for row in container.findall(f"{path}[{position}]")
            ]
            if not rows:
                break
            sections[section].append(_extract_record(rows[0], cell_paths, layout))
    return sections


def select_readable_records(layout, section, records, limited=True):
    complete_records = list(takewhile(bool, records))
    return (
        complete_records[:5]
        if limited and (layout, section) == ("B", "auction")
        else complete_records
    )


def extract_listings(page, limited=True):
    """Return (section name, record) pairs in page order."""
    return [
        (section, record)
        for section, records in parse_sections(page).items()
        for record in select_readable_records(page["layout"], section, records, limited)
    ]


def captured_files(pages):
    """Return the expected records of each capture file for ``pages``, keyed by filename."""
    return {
        f"{page['feed']}_{page['captured_at']:%Y%m%d_%H%M%S}.csv": [
            record for _, record in extract_listings(page)
        ]
        for page in sorted(pages, key=lambda page: page["page_id"])
        if parse_sections(page)
    }


def parse_csv_lines(text):
    reader = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    return [[field or None for field in row] for row in reader if row]


def parse_csv_records(text):
    """Parse the data rows of a capture file into six-field tuples."""
    header, *rows = parse_csv_lines(text) or [[]]
    columns = [(name or "").lower() for name in header]
    records = [
        dict(reversed(list(zip(columns, row + [None] * len(columns))))) for row in rows
    ]
    return [tuple(map(record.get, RAW_FIELDS)) for record in records]


def _extract_record(row, cell_paths, layout):
    if any(path and row.find(path) is None for path in cell_paths):
        return None
    values = [
        "".join(row.find(path).itertext()) if path else "N/A" for path in cell_paths
    ]
    if layout == "B":
        values[0], values[2] = " ".join(values[0].replace("•", " ").split()), None
    return tuple(value or None for value in values)
