"""Parse and build capture file names of the form ``<feed>_yyyyMMdd_HHmmss.csv``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_SUFFIX = ".csv"
# Appended to an office's primary feed name to identify its secondary site.
SIDE_SUFFIX = "_side"
# Matches the capture timestamp in a path, formatted as yyyyMMdd_HHmmss.
TIMESTAMP_PATTERN = r"\d{8}_\d{6}"


def file_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash or backslash."""
    return F.substring_index(F.substring_index(path, "/", -1), "\\", -1)


def is_csv_name(name: Column | str = "file_name") -> Column:
    """Check for the CSV suffix, which distinguishes captures from temporary or backup files."""
    return F.endswith(name, F.lit(CSV_SUFFIX))


def capture_time(path: Column | str) -> Column:
    """Parse the first timestamp in the full path as local time; null if missing or invalid."""
    timestamp_str = F.regexp_substr(path, F.lit(TIMESTAMP_PATTERN))
    parts_pattern = r"\A((?!0000)....)(..)(..)_(..)(..)(..)"
    return F.regexp_replace(timestamp_str, parts_pattern, "$1-$2-$3 $4:$5:$6").try_cast(
        "timestamp_ntz"
    )


def snapshot_name(feed: Column | str, captured_at: Column) -> Column:
    """Build the file name for a feed capture, in the format that ``capture_time`` parses."""
    # date_format would convert through the session time zone and shift timestamps in a DST gap.
    timestamp_str = F.substring(captured_at.cast("string"), 1, 19)
    return F.concat(
        feed, F.lit("_"), F.translate(timestamp_str, " -:", "_"), F.lit(CSV_SUFFIX)
    )


def feed_of(name: Column | str = "source_file") -> Column:
    """Extract the feed: the name up to the first underscore followed by a digit, or all of it."""
    return F.regexp_extract(name, r"\A(?:[^_]++|_(?!\d))*+", 0)


def is_side_file(name: Column | str = "source_file") -> Column:
    """Check whether a file was captured from the secondary site."""
    return F.contains(name, F.lit(f"{SIDE_SUFFIX}_"))


def layout_of(name: Column | str = "source_file") -> Column:
    """Return ``B`` for files from an office's secondary site and ``A`` for its primary site."""
    return F.when(is_side_file(name), "B").otherwise("A")
