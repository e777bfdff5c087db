"""Formatting of human-readable text: summary lines, report names and folder names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.functions.clock import day_label
from hourloom.functions.columns import ColumnOrName, as_column

# Format strings for summary headings, project lines and report file names.
HEADING_FORMAT = ">>>>>>>> %s"
PROJECT_LINE_FORMAT = "### %s | %s hrs | %s"
FILE_NAME_FORMAT = "%s - %s %s - %s.csv"

# Report type labels used in file names.
TIMESHEET_KIND = "timesheet"
TASK_KINDS = {"pt": "tarefas", "en": "tasks"}

_SLUG_LENGTH = 40
_DIGEST_LENGTH = 32


def _pad_width(text: ColumnOrName, width: int) -> Column:
    """Return the larger of `width` and the text length, because Spark's padding functions truncate longer text."""
    return F.greatest(F.length(text), F.lit(width))


def _align_right(text: Column, width: int) -> Column:
    return F.lpad(text, _pad_width(text, width), " ")


def format_fixed_point(value: ColumnOrName, decimals: int) -> Column:
    """Format a double to `decimals` places, rounding its exact binary value half to even (0.25 gives 0.2)."""
    return F.replace(F.format_number(value, decimals), F.lit(","), F.lit(""))


def format_summary_heading(user_name: ColumnOrName) -> Column:
    """Format the heading line of a user's summary."""
    return F.format_string(HEADING_FORMAT, F.upper(user_name))


def format_summary_line(
    project: ColumnOrName, hours: ColumnOrName, total_hours: ColumnOrName
) -> Column:
    """Format a project's hours and percentage in fixed-width columns. A zero total gives `inf%`, `-inf%` or `nan%`."""
    hours = as_column(hours)
    non_finite = F.when(hours > 0, "inf").when(hours < 0, "-inf").otherwise("nan")
    percent = F.concat(
        F.coalesce(
            format_fixed_point(F.try_divide(hours, total_hours) * 100, 2), non_finite
        ),
        F.lit("%"),
    )
    return F.format_string(
        PROJECT_LINE_FORMAT,
        F.rpad(project, _pad_width(project, 20), " "),
        _align_right(format_fixed_point(hours, 1), 4),
        _align_right(percent, 6),
    )


def task_report_kind(lang: ColumnOrName) -> Column:
    """Return the localized task report label: English for `en`, otherwise Portuguese."""
    return F.when(as_column(lang) == "en", TASK_KINDS["en"]).otherwise(TASK_KINDS["pt"])


def report_file_name(
    user_name: ColumnOrName, kind: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Build a report's user-facing file name, like `Ana - timesheet Nov 01 - Nov 30.csv`."""
    return F.format_string(
        FILE_NAME_FORMAT, user_name, kind, day_label(start), day_label(end)
    )


def user_folder_name(user_name: ColumnOrName) -> Column:
    """Build a folder name that is safe on any file system and unique to the exact user name.

    The slug is only for readability; the hash of the full name prevents collisions between `Ana`, `ana` and `Ana/`.
    """
    slug = F.left(
        F.regexp_replace(user_name, "[^A-Za-z0-9]+", "_"), F.lit(_SLUG_LENGTH)
    )
    return F.concat(
        slug, F.lit("-"), F.left(F.sha2(user_name, 256), F.lit(_DIGEST_LENGTH))
    )
