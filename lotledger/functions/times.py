"""Column expressions for countdowns, end dates and local timestamp arithmetic.

Capture timestamps have no time zone. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff``
would convert them through the session time zone, so these expressions use casts and intervals.
"""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import empty_to_null, is_missing, matches

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Countdown components, matched anywhere in a label.
PLURAL_DAYS_PATTERN = r"(\d+)\s+giorni"
ANY_DAYS_PATTERN = r"(\d+)\s+giorn[oi]"
CLOCK_PATTERN = r"\d{1,2}:\d{2}:\d{2}"

# Full-match patterns for auction end labels: layout A's countdown and layout B's date.
COUNTDOWN_LABEL_PATTERN = r"\A\d{1,4} giorn[oi] \d{2}:\d{2}:\d{2}\z"
DATE_LABEL_PATTERN = r"\A\d{2}\.\d{2}\.(?!0000)\d{4}\z"


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` seconds for local timestamp arithmetic."""
    return F.expr("INTERVAL 1 SECOND") * count


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start``, rounded down to whole seconds."""
    return F.floor((end - start).cast("decimal(20, 6)")).cast("long")


def capture_date(timestamp: Column | str) -> Column:
    """Return the date of a local timestamp."""
    return F.to_date(timestamp)


def is_in_dates(date_col: Column, dates: Iterable[datetime.date | str]) -> Column:
    """Check whether a date is in ``dates``, using string literals to support years before 1000."""
    return date_col.isin([str(date) for date in dates])


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or local timestamp."""
    return F.trunc(capture_date(timestamp), "week")


def period_number(timestamp: Column | str, period_days: int) -> Column:
    """Return the index, counted from the Unix epoch, of the period containing a date or timestamp."""
    return F.floor(F.unix_date(capture_date(timestamp)) / period_days)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a local timestamp to the hour."""
    return capture_date(timestamp).cast("timestamp_ntz") + seconds(
        F.hour(timestamp) * SECONDS_PER_HOUR
    )


def _parse_clock_seconds(time_str: Column) -> Column:
    """Convert an ``H:MM:SS`` or ``HH:MM:SS`` string to seconds, without validating ranges."""
    hours = F.substring_index(time_str, ":", 1).cast("int")
    minutes = F.substring(time_str, -5, 2).cast("int")
    return (
        hours * SECONDS_PER_HOUR
        + minutes * SECONDS_PER_MINUTE
        + F.substring(time_str, -2, 2).cast("int")
    )


def countdown_seconds(
    label: Column | str, days_pattern: str = PLURAL_DAYS_PATTERN
) -> Column:
    """Parse a countdown label into seconds remaining, as stored in the history table.

    The day and time components each default to 0. By default only the plural ``giorni`` matches,
    so ``1 giorno 00:00:30`` yields 30; pass ``ANY_DAYS_PATTERN`` to match the singular too.
    Returns null if the label is missing or the total overflows 32 bits.
    """
    # The lookbehind keeps the search linear on long runs of digits.
    days = empty_to_null(F.regexp_extract(label, rf"(?<!\d){days_pattern}", 1))
    time_str = F.coalesce(
        empty_to_null(F.regexp_extract(label, CLOCK_PATTERN, 0)), F.lit("0:00:00")
    )
    total = F.coalesce(
        days.cast("double"), F.lit(0.0)
    ) * SECONDS_PER_DAY + _parse_clock_seconds(time_str)
    return F.when(~is_missing(label), total.try_cast("int"))


def label_date(label: Column | str = "time_to_go_label") -> Column:
    """Parse a label as a date; null unless the entire label is a valid ``dd.MM.yyyy`` date."""
    year = F.substring(label, 7, 4)
    month = F.substring(label, 4, 2)
    day = F.substring(label, 1, 2)
    return F.when(
        matches(label, DATE_LABEL_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def countdown_end_time(
    label: str = "time_to_go_label", scraped_at: str = "scraped_at"
) -> Column:
    """Return the timestamp at which a countdown expires; null if the label is not a countdown."""
    days = F.substring_index(label, " ", 1).cast("int")
    remaining = seconds(
        days * SECONDS_PER_DAY + _parse_clock_seconds(F.substring(label, -8, 8))
    )
    return F.when(
        matches(label, COUNTDOWN_LABEL_PATTERN), F.col(scraped_at) + remaining
    )


def end_date(label: str = "time_to_go_label", scraped_at: str = "scraped_at") -> Column:
    """Derive the auction end date from either site's label; null if it cannot be parsed."""
    return F.coalesce(
        label_date(label), capture_date(countdown_end_time(label, scraped_at))
    )
