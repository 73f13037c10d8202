"""Synthetic HTML for both layouts. Each listing is a list of cell markup; shorten it to omit a cell."""

import re

_DECOYS = (
    '<!-- <title>no</title><div id="CAR"><table><tr><th>no</th></tr></table></div> -->'
    "<script>if (a < b) write('<title>no</title><div id=\"CAR\">');</script>"
    "<style>div > p { margin: 0 }</style>"
)


def page(body, title="Plates"):
    head = "" if title is None else f"<title>{title}</title>"
    menu = '<ul><li><a data-id="CAR" title="a > b id=CAR">Home</a><li id="car">Help</ul><p>Hello'
    return f"<!DOCTYPE html><html><head>{_DECOYS}{head}</head><body>{menu}{body}</body></html>"


def layout_a(auctions, fixed):
    """Render layout A. Auctions have six cells in header order; fixed listings have plate and price."""
    html = ""
    if auctions is not None:
        rows = "".join(
            f"<tr><td><a>{_plate_box(plate)}</a></td>{_wrap_cells('td', cells)}</tr>"
            + "<tr><td>detail<br></td></tr>" * 6
            for plate, *cells in auctions
        )
        html += f'<div id="tabContent1"><div><div><div>{_table(rows)}</div></div></div></div>'
    if fixed is not None:
        cards = "".join(
            f"<div>{_plate_box(plate)}<p>new<div>Price</div>{_wrap_cells('div', cells)}</div>"
            for plate, *cells in fixed
        )
        html += f"<div id='tabContent3'><div><div><div>{cards}</div></div><div>1</div></div></div>"
    return html


def layout_b(auctions, fixed):
    """Render layout B. Auctions have plate, end date, offer and bids; fixed listings have plate and price."""
    html = ""
    if auctions is not None:
        rows = "".join(
            f"<tr>{_plate_cells(plate)}{_wrap_cells('th', cells[:2])}"
            f"<th>{_wrap_cells('span', cells[2:])}</th></tr>"
            for plate, *cells in auctions
        )
        html += f"<div class=pane id=CAR>{_table(rows)}</div>"
    if fixed is not None:
        rows = "".join(
            f"<tr>{_plate_cells(plate)}<th><br></th>{_wrap_cells('th', cells)}</tr>"
            for plate, *cells in fixed
        )
        html += f'<div id="CARPLATESLIST">{_table(rows)}</div>'
    return html


def without_tbody(html):
    return re.sub("</?tbody>", "", html)


def uppercase_markup(html):
    """Convert tag names and the ``id`` attribute name to uppercase."""
    return re.sub(r"</?[a-z]+| id=", lambda match: match[0].upper(), html)


def _wrap_cells(tag, cells):
    return "".join(f"<{tag}>{cell}</{tag}>" for cell in cells)


def _table(rows):
    return f"<table><thead><tr><th>No.</th></tr></thead><tbody>{rows}</tbody></table>"


def _plate_box(plate):
    return f'<div><div><img src="crest.png"></div><div>ZZ</div><div>•</div><div>{plate}</div></div>'


def _plate_cells(plate):
    return f"<th><img></th><th><a><div><b>{plate}</b><!-- x --><script>x()</script></div></a></th>"
