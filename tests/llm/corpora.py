"""Small test corpora. All texts are synthetic."""

import re
from string import ascii_lowercase, ascii_uppercase

import duckdb

from tests.rows import make_df

SCHEMA = "doc_id long, text string, lang string, source string"

# Null and duplicate IDs; duplicate rows; null, empty, blank and very long texts; special characters.
EDGE_CASE_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog.", "en", "web"),
    (1, "The quick brown fox jumps over the lazy dog.", "en", "web"),
    (1, "Another text under the same id", "en", "books"),
    (2, "the  QUICK brown fox\tjumps over the lazy dog.\n", None, "web"),
    (3, None, "de", "web"),
    (4, "", "de", None),
    (5, " \t\r\n\x0b\x0c", None, None),
    (None, "Über den Straßen weht ein kühler Wind.", "de", "Äther"),
    (None, None, None, None),
    (-7, "nul\x00 no\xa0break 日本語 😀 İǅ J̌ \x1c\x85", "xx", "web"),
    (2**40, " ".join(f"word{n * n % 7919}" for n in range(30_000)), "en", "books"),
    (9, "123 ... 456", "en", "digits"),
]

# Column names that the operators use internally, plus some that need quoting.
CLASHING_COLUMNS = (
    "row key score spans items plan Count _salt serial size part rank a.b c`d".split()
)

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def make_corpus(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *[f"'x' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS]
    )


def make_edge_case_corpus(spark, rows=EDGE_CASE_ROWS):
    return with_clashing_columns(make_df(spark, rows, SCHEMA))


def pad_rows(rows):
    """Pad rows with the extra column values that ``make_edge_case_corpus`` adds."""
    return [(*row, *["x"] * len(CLASHING_COLUMNS)) for row in rows]


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def connect_duckdb_with_tables(**tables):
    """Return a DuckDB connection with the given DataFrames registered by name."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection
