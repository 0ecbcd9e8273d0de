"""Parsing helpers for ``HH:MM:SS`` time strings. Malformed input parses to null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, when

# 1-based start position of each two-digit part.
PART_POSITIONS = {"hour": 1, "minute": 4, "second": 7}


def extract_time_part(part: str, column: str = "time") -> Column:
    """Extract the hour, minute or second. Return null unless both characters are digits."""
    text = substring(column, PART_POSITIONS[part], 2)
    return when(text.rlike(r"\A[0-9]{2}\z"), text.try_cast("int"))


def seconds_of_day(column: str = "time") -> Column:
    """Return seconds since midnight, or null if the text is not three colon-separated two-digit numbers."""
    hour, minute, second = (
        substring(column, start, 2).try_cast("int") for start in PART_POSITIONS.values()
    )
    return when(
        col(column).rlike(r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        hour * 3600 + minute * 60 + second,
    )


def is_valid_time(text: Column) -> Column:
    """Check whether the text is a time from 00:00:00 to 23:59:59. Return false for null."""
    return text.isNotNull() & text.rlike(
        r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    )
