"""Parsing of numeric strings and conversion of milliseconds to hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.functions.columns import ColumnOrName, as_column

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

MAX_INTEGER_DIGITS = 13
MAX_INTEGER = 10**MAX_INTEGER_DIGITS - 1


def is_integer(text: ColumnOrName) -> Column:
    """Return whether `text` is an optional minus and 1 to 13 ASCII digits. A cast would also accept `+5` and ` 5 `."""
    return as_column(text).rlike(rf"\A-?[0-9]{{1,{MAX_INTEGER_DIGITS}}}\z")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a string as a long, returning null if it fails `is_integer`."""
    return F.when(is_integer(text), as_column(text).cast("long"))


def parse_user_id(text: ColumnOrName) -> Column:
    """Parse a decimal string as a 64-bit id, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(r"\A-?[0-9]{1,19}\z"), text.try_cast("long"))


def hours(ms: ColumnOrName) -> Column:
    """Convert milliseconds to hours. Sum before converting, so that results do not depend on partitioning."""
    return as_column(ms) / HOUR_MS


def hours_or_zero(ms: ColumnOrName) -> Column:
    """Convert milliseconds to hours, treating null as 0."""
    return hours(F.coalesce(ms, F.lit(0)))
