"""Column expressions for text, words and word spans."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.functions.columns import ColumnOrName, as_column, bind_once

# Regex character class contents: ASCII whitespace, and all non-alphanumeric ASCII characters.
SPACES = r"\x20\x09-\x0D"
SPACES_AND_PUNCTUATION = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Convert null to an empty string and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_key(text: ColumnOrName = "text") -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return F.xxhash64(sanitize_text(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # `lower` is much faster than `translate` and gives the same result for ASCII-only text.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def words(text: ColumnOrName, separators: str) -> Column:
    """Split the text on `separators` into an array of non-empty words."""
    return F.regexp_extract_all(text, F.lit(f"[^{separators}]+"), 0)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open word range [`start`, `end`)."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _complement_spans(spans: Column, n_words: Column) -> Column:
    # With starts and ends sorted independently, gaps occur exactly where the i-th end precedes the next start.
    ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    starts = F.array_append(F.sort_array(spans["start"]), n_words.cast("int"))
    return F.filter(
        F.zip_with(ends, starts, span), lambda gap: gap["start"] < gap["end"]
    )


def merge_spans(spans: ColumnOrName) -> Column:
    """Merge overlapping and adjacent spans and return them in ascending order."""
    max_int = F.lit(2**31 - 1)
    return _complement_spans(_complement_spans(as_column(spans), max_int), max_int)


def count_covered_words(merged_spans: ColumnOrName) -> Column:
    """Count the words covered by the spans, which must already be merged."""
    return F.aggregate(
        merged_spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def remove_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words covered by `spans`, preserving the trailing separators of the remaining words."""

    def select_uncovered(parts: Column) -> Column:
        gaps = _complement_spans(spans, F.size(parts))
        return F.flatten(
            F.transform(
                gaps,
                lambda gap: F.slice(parts, gap["start"] + 1, gap["end"] - gap["start"]),
            )
        )

    parts = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    return F.when(
        F.size(spans) > 0, F.array_join(bind_once(parts, select_uncovered), "")
    ).otherwise(text)
