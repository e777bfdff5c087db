"""End-to-end pipeline for one period: snapshots, quarantine and all three reports for every user."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.clock import local_date
from hourloom.operators import reports
from hourloom.operators.entries import filter_period, flatten_entries, rejection_reason
from hourloom.operators.joins import latest_per_key
from hourloom.operators.members import filter_assignees, select_members_or_raise
from hourloom.operators.sheet_text import format_instant_sheet_lines
from hourloom.operators.tasks import (
    aggregate_project_time,
    filter_referenced_tasks,
    flatten_task_hierarchy,
)
from hourloom.operators.timesheet import (
    instant_cells,
    period_lines,
    expand_days_to_columns,
)
from hourloom.period import Period
from hourloom.scratch import materialize
from hourloom.session import run_concurrently
from hourloom.sinks import person_files
from hourloom.sinks.output import Output

GRAINS = ("day", "instant")


@dataclass(frozen=True)
class Layout:
    """Layout options: report name language, timesheet column grain, and columns per page at `instant` grain."""

    lang: str = "pt"
    grain: str = "day"
    page_columns: int | None = None

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"the grain is {' or '.join(GRAINS)}, not {self.grain}")
        if self.page_columns is not None and (
            self.grain != "instant" or self.page_columns < 1
        ):
            raise ValueError("only sheets by instant have pages, of one column or more")


def save_snapshots(out: Output, raw_df: DataFrame, docs_df: DataFrame) -> None:
    """Save rows of `time_entries` and `task_docs` as gzipped JSON Lines, from which the tables can be restored."""
    out.write_json("snapshots/time_entries", raw_df, compressed=True)
    out.write_json("snapshots/tasks", docs_df, compressed=True)


def _write_sheets(
    out: Output, timesheets_df: DataFrame, period: Period, layout: Layout
) -> None:
    if layout.grain == "day":
        person_files.write_timesheets(out, timesheets_df, period)
    else:
        lines_df = format_instant_sheet_lines(
            timesheets_df, period.zone, layout.page_columns
        )
        person_files.write_instant_sheets(out, materialize(lines_df))


def run_period_reports(
    raw_df: DataFrame,
    docs_df: DataFrame,
    rosters_df: DataFrame,
    out: Output,
    period: Period,
    member_no: int | None = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Write all outputs for a period and return its timesheets: wide format by ISO date, or long format by instant.

    The output directory is named after the period and the selected member, so a rerun overwrites only its own
    files. A member number not found in any account's first team is rejected before anything is written. Only
    entries in the period are read, so an entry with an unparseable start time is not quarantined by any period.
    """
    members_df = select_members_or_raise(rosters_df, member_no)
    out = out.folder(
        f"{period}" if member_no is None else f"{period}_member-{member_no}"
    )

    period_entries_df = flatten_entries(
        filter_period(raw_df, period.start_ms, period.eod_ms)
    )
    member_entries_df = materialize(
        filter_assignees(period_entries_df, members_df).withColumn(
            "reason", rejection_reason()
        )
    )
    referenced_tasks_df = materialize(
        latest_per_key(
            filter_referenced_tasks(docs_df, member_entries_df), ["task_id"], "doc_pos"
        )
    )
    malformed_df = member_entries_df.filter(F.col("reason") != "blocked").select(
        *raw_df.columns, "reason"
    )

    by_day = layout.grain == "day"
    grain_col = (
        local_date("start_ms", period.zone).alias("work_date") if by_day else "start_ms"
    )
    valid_df = member_entries_df.filter(F.isnull("reason"))
    time_df = materialize(
        aggregate_project_time(
            valid_df,
            flatten_task_hierarchy(referenced_tasks_df),
            "user_name",
            "task_name",
            grain_col,
        )
    )
    timesheets_df = materialize(
        (period_lines if by_day else instant_cells)(time_df, period)
    )
    run_concurrently(
        out.spark,
        lambda: save_snapshots(
            out, member_entries_df.select(*raw_df.columns), referenced_tasks_df
        ),
        lambda: out.write_table("quarantine", malformed_df),
        lambda: person_files.write_people_index(out, time_df, period, layout.lang),
        lambda: person_files.write_task_reports(
            out,
            materialize(reports.index_task_rows(reports.aggregate_task_hours(time_df))),
        ),
        lambda: _write_sheets(out, timesheets_df, period, layout),
        lambda: person_files.write_summaries(
            out, reports.format_summary_lines(time_df)
        ),
    )
    return expand_days_to_columns(timesheets_df, period) if by_day else timesheets_df
