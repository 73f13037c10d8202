"""Trim and normalize text scraped from web pages."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-insensitive markers for missing values. Null and the empty string also count as missing.
MISSING_TOKENS = ("N/A", "NA", "NULL", "NONE")
NOT_APPLICABLE = "N/A"

# Unicode space separators (category Zs), and all characters with the White_Space property.
SPACE_SEPARATORS = "".join(
    map(chr, (0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))
)
WHITE_SPACE = SPACE_SEPARATORS + "".join(
    map(chr, (*range(0x09, 0x0E), 0x85, 0x2028, 0x2029))
)

_MISSING_VALUE_PATTERN = (
    rf"\A\p{{Zs}}*+(?i:{'|'.join(map(re.escape, MISSING_TOKENS))})?\p{{Zs}}*+\z"
)


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Trim Unicode spaces and return null if nothing remains. Line breaks are preserved."""
    return empty_to_null(F.btrim(text, F.lit(SPACE_SEPARATORS)))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether a regular expression matches anywhere in the text."""
    return F.rlike(text, F.lit(pattern))


def is_missing(text: Column | str) -> Column:
    """Check whether a field is null, blank or one of ``MISSING_TOKENS``. Never returns null."""
    return F.isnull(text) | matches(text, _MISSING_VALUE_PATTERN)


def normalize_label(text: Column | str) -> Column:
    """Collapse bullets and whitespace to one space and trim: ``" ZZ • 71"`` becomes ``"ZZ 71"``."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"(?U)[\s•]+", " "))


def first_non_empty(*cols: Column | str) -> Column:
    """Return the first non-null, non-empty value, or else the last, with whitespace trimmed.

    A whitespace-only value counts as non-empty and yields an empty string.
    """
    *preferred, fallback = cols
    return F.btrim(
        F.coalesce(*map(empty_to_null, preferred), fallback), F.lit(WHITE_SPACE)
    )
