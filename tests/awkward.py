"""Small edge-case input tables with ties, nulls, boundary timestamps and malformed text.

All data, including the deliberately corrupted text, is synthetic. Values are sampled from short
lists so that keys collide often.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from html import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lotledger.schemas import HISTORY_COLUMNS, RAW_FIELDS
from lotledger.sources.inputs import INPUT_SCHEMAS, input_path
from tests import markup

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{BYTE ORDER MARK}"

FEEDS = ["a", "a_side", "a_side_side", "b", "b_side", "c_x", "é_side", "d", "e_side"]
NUMBERS = "7 07 71 72 70 777 700 789 787 123 120 000 1234567890".split()
AMOUNTS = [
    None,
    None,
    0,
    1,
    50,
    100,
    100,
    150,
    150,
    200,
    1000,
    1001,
    15000,
    -5,
    2**31 - 1,
]
# Times at and around midnight, a time in the DST gap, and exact 12-hour intervals.
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=2, minutes=30),
    timedelta(hours=12),
    timedelta(hours=14, minutes=30),
    timedelta(hours=23, minutes=59, seconds=59, microseconds=500_000),
]
EDGE_CASE_LABELS = [
    None,
    "",
    "N/A",
    "31.02.2024",
    "01.04.0000",
    "01.04.2024\n",
    "2 GIORNI 01:00:00",
    "2 giorni 1:00:00",
    "0 giorni 99:99:99",
    ' a, "quoted"\r\nlabel \\ ',
    "lone\rreturn",
    "#😀",
]
RAW_AMOUNTS = [
    *[
        None,
        "",
        " ",
        "N/A",
        f"{NBSP}none ",
        "\tN/A",
        "n/a\n",
        "soon",
        "５０",
        "0",
        "007",
    ],
    *["2'000", "SFr. 8'150", "-12.50", "1,5", "2147483647", "2147483648", "9" * 30],
    *['a"b', "1\r\n2"],
]
RAW_TIMES = [
    *[
        None,
        "",
        " null",
        "3 giorni 04:05:06",
        "1 giorno 00:00:30",
        "2\ngiorni",
        "123:45:67",
    ],
    *[
        " 04.03.2024",
        "31.04.2024",
        "30000 giorni",
        "9" * 400 + " giorni",
        f"4{NBSP}giorni",
        "x",
    ],
]
RAW_PLATES = [
    None,
    "",
    "--",
    "N/A",
    "ZZ",
    "71",
    " 71",
    "ZZ 71",
    "zz • 71",
    "7é1",
    "QX9",
    "qx9",
]
FILE_TIMESTAMPS = [
    *["20240331_023000", "20240401_000000", "00010101_000000", "99991231_235959"],
    *[
        "20240230_120000",
        "20240401_120060",
        "20240401_240000",
        "00000101_000000",
        "manual",
    ],
]


def write_tables(data_dir, seed=0, empty=False):
    """Write all six input tables to ``data_dir``."""
    rng = random.Random(seed)
    history = _generate_history(rng)
    tables = {
        "listing_history": history,
        "raw_listings": _generate_raw_listings(rng, history),
        "capture_files": _generate_capture_files(rng),
        "merged_exports": _generate_merged_exports(rng, history),
        "saved_pages": _generate_saved_pages(rng),
        "cell_readings": _generate_cell_readings(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_rows(
            input_path(data_dir, name), [] if empty else rows, INPUT_SCHEMAS[name]
        )
    return str(data_dir)


def write_rows(path, rows, schema):
    """Write tuples to a single Parquet file."""
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def _generate_history(rng):
    plates = [series + number for series in ("", "A", "B") for number in NUMBERS]
    plates += [f"{series}71" for series in "CDEFGHI"] + ["NA", "", "ZZ5"]
    days = [day for day in range(45) if not 20 <= day <= 28 and day != 5]
    active_ranges = {
        plate: sorted(rng.choices(range(-10, 60), k=2)) for plate in plates
    }
    rows_by_key = {}
    for feed in FEEDS:
        feed_plates = rng.sample(plates, 4 if feed in FEEDS[5:] else 30)
        for day in rng.sample(days, 3 if feed == "d" else 28):
            for time_of_day in rng.sample(TIMES_OF_DAY, rng.randint(1, 2)):
                scraped_at = datetime(2024, 3, 18) + timedelta(day) + time_of_day
                active_plates = [
                    p
                    for p in feed_plates
                    if active_ranges[p][0] <= day <= active_ranges[p][1]
                ]
                listings = [
                    _generate_listing(rng, p, scraped_at)
                    for p in active_plates
                    if rng.random() < 0.5
                ]
                suffixes = ["", " (1)"] if rng.random() < 0.15 else [""]
                filenames = [
                    f"{feed}_{scraped_at:%Y%m%d_%H%M%S}{suffix}.csv"
                    for suffix in suffixes
                ]
                for filename in (
                    ["nameless.csv"] if feed == "c_x" and day % 2 else filenames
                ):
                    for listing in listings:
                        rows_by_key[filename, listing[0]] = (
                            *listing,
                            filename,
                            scraped_at,
                            scraped_at.date(),
                        )
    return list(rows_by_key.values())


def _generate_listing(rng, plate, scraped_at):
    plate_number = rng.choice(
        [plate, plate, plate, f"ZZ {plate}", f"zz  {plate.lower()}"]
    )
    ends_at = datetime(2024, 3, 20, 21) + timedelta(
        8 * ((scraped_at.toordinal() + 2) // 8 - 92370)
    )
    remaining = (
        ends_at - scraped_at + timedelta(seconds=rng.choice([0, 0, 60, 61, 600]))
    )
    time_part = f"{datetime.min + timedelta(seconds=remaining.seconds):%H:%M:%S}"
    countdown = f"{max(remaining.days, 0)} giorn{rng.choice('oi')} {time_part}"
    label = rng.choice(
        [countdown, countdown, f"{ends_at:%d.%m.%Y}", rng.choice(EDGE_CASE_LABELS)]
    )
    listing_type = rng.choice(
        ["auction", "auction", "fixed_price", "fixed_price", "Auction"]
    )
    offer = (
        rng.choice(AMOUNTS)
        if listing_type != "fixed_price" or rng.random() < 0.1
        else None
    )
    bids = rng.choice([None, None, 0, 0, 3])
    return (
        plate_number,
        rng.choice(AMOUNTS),
        rng.choice([None, 50]),
        offer,
        bids,
        label,
        0,
        listing_type,
    )


def _generate_raw_record(rng):
    starting_price, increment, offer, bids = rng.choices(RAW_AMOUNTS, k=4)
    return (
        rng.choice(RAW_PLATES),
        starting_price,
        increment,
        offer,
        rng.choice(RAW_TIMES),
        bids,
    )


def _generate_raw_listings(rng, history):
    filenames = [
        f"{feed}_{timestamp}.csv" for feed in FEEDS[:2] for timestamp in FILE_TIMESTAMPS
    ]
    filenames += [row[8] for row in rng.sample(history, 12)]
    # Redeliver every file of the first day from a directory with a conflicting timestamp.
    first_day = min(row[10] for row in history)
    backup_dir = "/backup/20240601_010101/"
    paths = {backup_dir + row[8] for row in history if row[10] == first_day}
    prefixes = ["", "/in/", "/x_side_y/", "D:\\in\\", backup_dir, "/20241301_000000/"]
    paths |= {
        prefix + filename
        for filename in filenames
        for prefix in rng.sample(prefixes, 2)
    }
    rows = []
    for path in sorted(paths):
        for position in rng.sample(range(1, 14), 11):
            rows += [(*_generate_raw_record(rng), path, position)] * rng.choice(
                [1, 1, 1, 3]
            )
    return rows


def _as_csv(rng, records):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_terminator = rng.choice(["\n", "\r\n", "\r\n\r\n"])
    csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
        records
    )
    return rng.choice(["", "", BOM, "\n"]) + buffer.getvalue()


def _generate_capture_files(rng):
    contents = ["", BOM, "\r\n\n", '""\n""', 'plate_number,x\n7"1,"a"b\n"open,\n1']
    columns = [*RAW_FIELDS, "Éclat", "", "a,b", " time_to_go"]
    while len(contents) < 90:
        header = rng.sample(columns, rng.randint(4, 9))
        header = rng.choice(
            [RAW_FIELDS, header, [*map(str.upper, header), "plate_number"]]
        )
        records = [
            dict(zip(RAW_FIELDS, _generate_raw_record(rng)))
            for _ in range(rng.randint(0, 8))
        ]
        rows = [
            [record.get(name.lower(), "x") for name in header] for record in records
        ]
        ragged_rows = [
            rng.choice([row] * 12 + [row[:2], [*row, "more"]]) for row in rows
        ]
        contents.append(_as_csv(rng, [header, *ragged_rows]))
    suffixes = [".csv", " (1).csv", "+100%.csv", ".CSV", ".csv.tmp"]
    filenames = [
        f"{feed}_{ts}{suffix}"
        for feed in FEEDS[:2]
        for ts in FILE_TIMESTAMPS
        for suffix in suffixes
    ]
    arrival_times = [datetime(2024, 4, 2) + rng.choice(TIMES_OF_DAY) for _ in filenames]
    return list(zip(filenames, contents, arrival_times))


def _generate_merged_exports(rng, history):
    edge_case_values = [
        "+5",
        " 5",
        "1.0",
        "2147483648",
        "2024-02-30",
        "2024-4-1",
        "2024-04-01 24:00:00",
        "",
    ]
    exports = []
    for export_id in range(12):
        records = [list(row) for row in rng.choices(history[:25], k=20)]
        for record in rng.sample(records, 8):
            record[rng.randrange(len(record))] = rng.choice(edge_case_values)
        records[0].append("surplus")
        text = _as_csv(rng, [HISTORY_COLUMNS, *records])
        downloaded_at = datetime(2024, 5, 1 + rng.randrange(3))
        exports.append(
            (export_id, downloaded_at, text[: len(text) - rng.randrange(70)])
        )
    return exports


def _generate_saved_pages(rng):
    def generate_cells(num_cells):
        cells = [escape(value or "") for value in _generate_raw_record(rng)]
        return cells[: num_cells - 1] if rng.random() < 0.08 else cells[:num_cells]

    def generate_section(num_cells):
        rows = [generate_cells(num_cells) for _ in range(rng.randint(0, 8))]
        return None if rng.random() < 0.25 else rows

    titles = [None, "", " a &amp;\n b&nbsp;", "x &lt;y&gt; 😀"]
    pages = []
    for page_id in range(150):
        layout = rng.choice("AAAABBBBC")
        if rng.choice([layout] * 9 + ["B"]) == "A":
            body = markup.layout_a(generate_section(6), generate_section(2))
        else:
            body = markup.layout_b(generate_section(4), generate_section(2))
        html = markup.page(body, rng.choice(titles))
        html = rng.choice(
            [html] * 4
            + [None, markup.without_tbody(html), markup.uppercase_markup(html)]
        )
        captured_at = (
            datetime(2024, 3, 31)
            + timedelta(rng.randrange(3))
            + rng.choice(TIMES_OF_DAY)
        )
        feed = rng.choice(["a", "_b 100%", "c:+é"]) + ("_side" if layout == "B" else "")
        url = rng.choice([None, "https://plates.example"])
        pages.append((page_id, url, html, captured_at, layout, feed))
    return pages


def _generate_cell_readings(rng):
    readings = [
        None,
        "",
        " ",
        f"\n\t 2'350 x{NBSP}\r",
        "900",
        "\N{IDEOGRAPHIC SPACE}1\x85",
    ]
    return [(index, "a", 1, *rng.choices(readings, k=3)) for index in range(150)]
