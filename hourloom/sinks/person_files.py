"""Read and write per-user reports.

Each report has one `person=<folder>` directory per user name. User names are not path-safe, so a `people`
index next to the reports maps directories to users. Rows are range-partitioned evenly across tasks, so a
report that crosses a partition boundary spans several CSV files, to be read in filename order. The writers
evaluate their input more than once, so materialize expensive DataFrames first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.clock import local_time
from hourloom.functions.columns import ColumnOrName
from hourloom.functions.text import (
    TIMESHEET_KIND,
    user_folder_name,
    report_file_name,
    task_report_kind,
)
from hourloom.operators.joins import skew_join
from hourloom.operators.sheet_text import parse_instant_sheets
from hourloom.operators.timesheet import TOTAL_LABEL, expand_days_to_columns
from hourloom.period import Period
from hourloom.session import get_shuffle_partitions
from hourloom.sinks.output import Output, sort_for_output

_MIN_ROWS_PER_TASK = 250

PEOPLE_SCHEMA = (
    "person STRING, user_name STRING, task_file STRING, timesheet_file STRING"
)
TASK_FILE_SCHEMA = "index BIGINT, Project STRING, Task STRING, hours DOUBLE"


def period_report_name(report_kind: Column, period: Period) -> Column:
    """Build the delivery filename of each `user_name`'s report for a period."""
    return report_file_name(
        "user_name", report_kind, F.lit(period.start), F.lit(period.end)
    )


def _repartition_by_user(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    # Opening files dominates the cost, not data size, so set an explicit count to prevent AQE coalescing.
    num_partitions = min(
        get_shuffle_partitions(df.sparkSession), 1 + df.count() // _MIN_ROWS_PER_TASK
    )
    return df.repartitionByRange(num_partitions, "user_name", *order_by)


def _person_column() -> Column:
    return user_folder_name("user_name").alias("person")


def _partition_and_sort_by_user(
    df: DataFrame, order_by: Sequence[ColumnOrName], columns: Sequence[ColumnOrName]
) -> DataFrame:
    return (
        _repartition_by_user(df, *order_by)
        .sortWithinPartitions("user_name", *order_by)
        .select(_person_column(), *columns)
    )


def _with_person_from_path(df: DataFrame) -> DataFrame:
    """Replace the `file` column with the `person` partition value parsed from its path."""
    return df.withColumn(
        "person", F.substring_index(F.substring_index("file", "/person=", -1), "/", 1)
    ).drop("file")


def write_people_index(
    output: Output, df: DataFrame, period: Period, lang: str = "pt"
) -> None:
    """Write an index mapping each user name in `df` to its directory and report delivery filenames."""
    users_df = df.select("user_name").dropna().distinct()
    index_df = users_df.select(
        _person_column(),
        "user_name",
        period_report_name(task_report_kind(F.lit(lang)), period).alias("task_file"),
        period_report_name(F.lit(TIMESHEET_KIND), period).alias("timesheet_file"),
    )
    output.write_csv("people", sort_for_output(index_df, "user_name"))


def write_task_reports(output: Output, task_hours_df: DataFrame) -> None:
    """Write each user's numbered task hours with the header `index, Project, Task, hours`."""
    renamed_df = task_hours_df.withColumnsRenamed(
        {"row_index": "index", "project": "Project", "task": "Task"}
    )
    output.write_csv_folders(
        "tasks",
        _partition_and_sort_by_user(
            renamed_df, ["index"], ["index", "Project", "Task", "hours"]
        ),
        ["person"],
    )


def read_task_reports(output: Output) -> DataFrame:
    """Read all task reports, joining the people index to add the user name and filename."""
    reports_df = _with_person_from_path(
        output.read_csv_folders("tasks", TASK_FILE_SCHEMA)
    )
    joined_df = skew_join(
        reports_df, output.read_csv("people", PEOPLE_SCHEMA), ["person"]
    )
    return joined_df.select(
        "user_name",
        F.col("index").alias("row_index"),
        F.col("Project").alias("project"),
        F.col("Task").alias("task"),
        "hours",
        F.col("task_file").alias("file_name"),
    )


def write_timesheets(output: Output, lines_df: DataFrame, period: Period) -> None:
    """Write each user's `period_lines` in wide format, sorted by project with the total last and empty cells blank."""
    sorted_df = _partition_and_sort_by_user(
        lines_df, ["is_total", "project"], ["project", "is_total", "cells"]
    )
    output.write_csv_folders(
        "timesheets", expand_days_to_columns(sorted_df, period), ["person"]
    )


def write_instant_cells(output: Output, cells_df: DataFrame, time_zone: str) -> None:
    """Write each user's cells in long format, sorted by project and start time with totals last."""
    total_label = F.lit(TOTAL_LABEL)
    columns = [
        F.coalesce("project", total_label).alias("project"),
        F.isnull("project").alias("is_total"),
        F.coalesce(local_time("start_ms", time_zone).cast("string"), total_label).alias(
            "local_start"
        ),
        "start_ms",
        "hours",
    ]
    order_by = [F.isnull("project"), "project", F.isnull("start_ms"), "start_ms"]
    output.write_csv_folders(
        "instant_cells",
        _partition_and_sort_by_user(cells_df, order_by, columns),
        ["person"],
    )


def write_instant_sheets(output: Output, lines_df: DataFrame) -> None:
    """Write `format_instant_sheet_lines` output as one CSV file per user and page, under `page=<number>`."""
    pages_df = _repartition_by_user(lines_df, "page").sortWithinPartitions(
        "user_name", "page", "section", "project"
    )
    output.write_line_folders(
        "instant_sheets",
        pages_df.select(_person_column(), "page", "line_text"),
        ["person", "page"],
    )


def read_instant_sheets(output: Output) -> DataFrame:
    """Read the non-empty cells of all instant sheets, excluding totals, with user names from the people index."""
    cells_df = parse_instant_sheets(
        _with_person_from_path(output.read_texts("instant_sheets")), "person"
    )
    joined_df = skew_join(
        cells_df, output.read_csv("people", PEOPLE_SCHEMA), ["person"]
    )
    return joined_df.select("user_name", "project", "start_ms", "hours")


def write_summaries(output: Output, lines_df: DataFrame) -> None:
    """Write all summary lines as one text report, sorted by user and line number."""
    output.write_text(
        "summaries",
        sort_for_output(lines_df, "user_name", "line_no").select("line_text"),
    )
