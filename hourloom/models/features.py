"""Feature expressions shared by several models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.functions.clock import local_hour

NUM_DAY_BANDS = 6


def words(text_col: str) -> Column:
    """Return a text's distinct lower-case words in order of appearance, or an empty array for null."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_distinct(tokens)


def day_band(timezone: str) -> Column:
    """Bucket an entry's local start time into a four-hour band, numbered 0 to 5."""
    return (local_hour("start_ms", timezone) / (24 // NUM_DAY_BANDS)).cast("int")
