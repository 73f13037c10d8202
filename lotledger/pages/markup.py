"""Lenient HTML parser that extracts the cells of each section from a single page.

Spark's ``xpath`` functions need well-formed XML, which saved pages are not. This module imports
only the standard library, so that it can be serialized and sent to executors with the task.
"""

import re
from collections.abc import Mapping
from html import unescape

# An element is a (tag, children) pair. A text node is (None, text).
Element = tuple[str | None, list | str]
Path = tuple[tuple[str, int], ...]
# A section's container id, row path, row stride and cell paths.
SectionSelector = tuple[str, Path, int, Mapping[str, Path]]
# A listing's cell text by field, or None if a cell is missing.
Listing = dict[str, str] | None

# These regex fragments behave the same in Python and Java. Both match after a "<".
TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>?"""
INVISIBLE = (
    r"(?is:!--(?:.*?-->|.*)"
    r"|script(?=[\s/>])(?:.*?</script\s*>|.*)"
    r"|style(?=[\s/>])(?:.*?</style\s*>|.*)"
    r"|[!?][^>]*+>?)"
)

_MARKUP = re.compile(
    rf"<(?:{INVISIBLE}|(/?)([a-zA-Z][^\s/>]*+)(?:>|({TAG_REST})))", re.ASCII
)
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
# Eight significant digits already exceed the Unicode range, so further digits can be dropped.
_LONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = (
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header"
    " hr main nav ol p pre section table ul"
).split()
# The open elements that each start tag implicitly closes, as in a browser.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, {"p"}),
    "li": {"p", "li"},
    **dict.fromkeys(("td", "th"), {"p", "li", "td", "th"}),
    "tr": {"p", "li", "td", "th", "tr"},
    **dict.fromkeys(
        ("tbody", "tfoot"), {"p", "li", "td", "th", "tr", "thead", "tbody"}
    ),
}


def decode_entities(text: str) -> str:
    """Decode like ``html.unescape``, without raising on references with thousands of digits."""
    return unescape(_LONG_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)


def compile_path(path: str) -> Path:
    """Parse a path like ``"td[1]/a"`` into ``(("td", 1), ("a", 0))``; 0 matches any position."""
    return tuple(
        (tag, int(position or 0))
        for tag, position in re.findall(r"(\w+)(?:\[(\d+)\])?", path)
    )


def read_sections(
    html: str, selectors: Mapping[str, SectionSelector]
) -> dict[str, list[Listing]]:
    """Return the listings of each section present on the page."""
    elements = _elements_by_id(html)
    return {
        name: [
            _read_cells(row, cells)
            for row in _rows(elements[container_id], row_path)[::stride]
        ]
        for name, (container_id, row_path, stride, cells) in selectors.items()
        if container_id in elements
    }


def _elements_by_id(html: str) -> dict[str, Element]:
    """Parse a page and return the first element with each id."""
    elements = {}
    current = ("", [])
    stack = [current]
    tokens = iter(_MARKUP.split(html)[1:])
    for is_end_tag, tag, attributes, text in zip(tokens, tokens, tokens, tokens):
        if is_end_tag:
            if tag == current[0]:
                stack.pop()
            else:
                _close_element(stack, tag.lower())
        elif tag:
            tag = tag.lower()
            while stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                stack.pop()
            if tag == "tr" and stack[-1][0] == "table":
                stack[-1][1].append(tbody := ("tbody", []))
                stack.append(tbody)
            stack[-1][1].append(element := (tag, []))
            if tag not in _VOID_TAGS:
                stack.append(element)
            if attributes and "id" in attributes.lower():
                elements.setdefault(_extract_id(attributes), element)
        current = stack[-1]
        if text:
            current[1].append((None, text))
    return elements


def _rows(container: Element, path: Path) -> list[Element]:
    """Return rows by position. If several parents match, take row n from the first that has one."""
    rows = []
    for parent in _select(container, path[:-1]):
        rows += _select(parent, path[-1:])[len(rows) :]
    return rows


def _close_element(stack: list[Element], tag: str) -> None:
    """Close the innermost open ``tag`` element and its descendants; ignore unmatched end tags."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth][0] == tag:
            del stack[depth:]
            return


def _extract_id(attributes: str) -> str:
    for name, *value in _ATTRIBUTE.findall(attributes):
        if name.lower() == "id":
            return decode_entities("".join(value))
    return ""


def _read_cells(row: Element, cells: Mapping[str, Path]) -> Listing:
    matches = {field: _select(row, path) for field, path in cells.items()}
    return (
        {field: _extract_text(elements[0]) for field, elements in matches.items()}
        if all(matches.values())
        else None
    )


def _select(start: Element, path: Path) -> list[Element]:
    selected = [start]
    for tag, position in path:
        parents, selected = selected, []
        for _, children in parents:
            matches = [child for child in children if child[0] == tag]
            selected += matches[position - 1 : position] if position else matches
    return selected


def _extract_text(element: Element) -> str:
    text_parts, stack = [], element[1][::-1]
    while stack:
        tag, content = stack.pop()
        if tag is None:
            text_parts.append(decode_entities(content))
        else:
            stack += content[::-1]
    return "".join(text_parts)
