"""Sanitize plate identifiers, normalize them across sites and extract their numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import empty_to_null, matches

# The region code that layout B prepends to every plate.
REGION_PREFIX = "ZZ"

# Shorter numbers match patterns trivially.
MIN_PATTERN_DIGITS = 3
NUMBER_PATTERNS = ("repeated", "round", "run", "palindrome")
PLAIN_PATTERN = "plain"


def sanitize_id(text: Column | str) -> Column:
    """Keep only a plate's ASCII letters, digits and inner spaces; null if nothing remains."""
    return empty_to_null(F.trim(F.regexp_replace(text, "[^0-9A-Za-z ]", "")))


def bare_plate(
    plate: Column | str = "plate_number", prefix: str = REGION_PREFIX
) -> Column:
    """Normalize a plate to its canonical form: uppercase, without spaces or the region code."""
    normalized = F.replace(F.upper(plate), F.lit(" "))
    unprefixed = F.substr(normalized, F.lit(len(prefix) + 1))
    return F.when(normalized.startswith(prefix), unprefixed).otherwise(normalized)


def plate_digits(plate: Column | str = "plate") -> Column:
    """Extract a plate's trailing digits as a string, which is empty if there are none."""
    return F.regexp_extract(plate, r"(?<!\d)\d++\z", 0)


def digit_count(plate: Column | str = "plate") -> Column:
    """Count the digits in a plate's number, including leading zeros."""
    return F.length(plate_digits(plate))


def has_number(plate: Column | str = "plate") -> Column:
    """Check whether a plate ends in a digit, which distinguishes real plates from placeholders."""
    return F.substring(plate, -1, 1).between("0", "9")


def number_pattern(digits: Column | str) -> Column:
    """Return the first match in ``NUMBER_PATTERNS`` (e.g. 777, 700, 789, 787), else ``plain``."""
    return (
        F.when(matches(digits, r"\A(\d)\1*+\z"), "repeated")
        .when(matches(digits, r"\A\d0++\z"), "round")
        .when(F.contains(F.lit("0123456789"), digits), "run")
        .when(F.equal_null(digits, F.reverse(digits)), "palindrome")
        .otherwise(PLAIN_PATTERN)
    )
