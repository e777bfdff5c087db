"""Per-person reports: totals, project shares, task hours and the printed summary.

People, projects and tasks are grouped by their exact names, so namesakes merge and a rename splits. A
name like "admin" thus gathers projects from any number of teams, and no step holds one name in one task.

`booked` has `user_name`, `project` and `duration_ms`, per entry or already summed. Time without a project
gets no row of its own but counts in the person's total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.columns import with_column_no_pushdown
from hourloom.functions.numbers import hours
from hourloom.functions.text import format_summary_heading, format_summary_line
from hourloom.operators.entries import convert_to_hours, sum_time
from hourloom.operators.joins import skew_join
from hourloom.operators.ordered import (
    running_count_before,
    group_total,
    add_row_numbers,
    scan,
)
from hourloom.operators.tasks import HIERARCHY_COLUMNS, enrich_entries


def user_totals(entries: DataFrame) -> DataFrame:
    """Entries, milliseconds and hours per user name."""
    return sum_time(entries.dropna(subset=["user_name"]), "user_name").select(
        "user_name",
        "entries",
        F.col("duration_ms").alias("total_ms"),
        hours("duration_ms").alias("hours"),
    )


def project_hours(booked: DataFrame) -> DataFrame:
    """Hours per person and project."""
    totals = sum_time(
        booked.dropna(subset=["user_name", "project"]), "user_name", "project"
    )
    return totals.select("user_name", "project", hours("duration_ms").alias("hours"))


def compute_project_shares(booked: DataFrame, *report: str) -> DataFrame:
    """Hours per person and project, and their `fraction` of the person's time; null if that time is 0.

    `report` names columns that tell several reports apart, such as a week or a request.
    """
    person = [*report, "user_name"]
    totals = sum_time(booked.filter(F.col("user_name").isNotNull()), *person, "project")
    people = totals.groupBy(*person).agg(F.sum("duration_ms").alias("person_ms"))
    # Keeping this filter above the aggregation lets both sides of the join read one shuffle.
    shown = with_column_no_pushdown(
        totals, "is_shown", F.col("project").isNotNull()
    ).filter("is_shown")
    fraction = F.try_divide("duration_ms", "person_ms")
    return skew_join(shown, people, person, nulls_match=True).select(
        *person,
        "project",
        hours("duration_ms").alias("hours"),
        fraction.alias("fraction"),
    )


def format_summary_lines(booked: DataFrame) -> DataFrame:
    """Each person's summary as text: a heading as `line_no` 0, then a line per project in name order."""
    totals = sum_time(
        booked.filter(F.col("user_name").isNotNull()), "user_name", "project"
    )
    numbered = scan(
        totals.withColumn("is_hidden", F.isnull("project")),
        ["user_name"],
        ["is_hidden", "project"],
        earlier=running_count_before(),
        person_ms=group_total("duration_ms"),
    )
    heading = F.when(F.col("earlier") == 0, format_summary_heading("user_name"))
    text = format_summary_line("project", hours("duration_ms"), hours("person_ms"))
    lines = F.stack(
        F.lit(2),
        "earlier",
        heading,
        F.col("earlier") + 1,
        F.when(~F.col("is_hidden"), text),
    )
    return numbered.select("user_name", lines.alias("line_no", "line_text")).dropna(
        subset=["line_text"]
    )


def aggregate_task_hours(booked: DataFrame, *report: str) -> DataFrame:
    """Hours per person, project and task, the task being named as the entry itself names it."""
    named = booked.withColumnRenamed("task_name", "task").dropna(
        subset=["user_name", "project", "task"]
    )
    keys = [*report, "user_name", "project", "task"]
    return sum_time(named, *keys).select(*keys, hours("duration_ms").alias("hours"))


def aggregate_task_hours_by_hierarchy(
    entries: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Entries and hours per team, person, place in the hierarchy and task name. Nothing is left out for a null."""
    placed = enrich_entries(
        sum_time(entries, "team_id", "user_name", "task_id", "task_name"), tasks
    )
    totals = sum_time(placed, "team_id", "user_name", *HIERARCHY_COLUMNS, "task_name")
    return convert_to_hours(totals).withColumnsRenamed(
        {"list_name": "project", "task_name": "task"}
    )


def index_task_rows(task_rows: DataFrame) -> DataFrame:
    """Number each person's `task_hours` from 0 by project and task."""
    return scan(
        task_rows, ["user_name"], ["project", "task"], row_index=running_count_before()
    )


def number_report_rows(task_rows: DataFrame) -> DataFrame:
    """Number everybody's `task_hours` from 1 by person, project and task."""
    numbered = add_row_numbers(
        task_rows, ["user_name", "project", "task"], "report_pos", first=1
    )
    return numbered.select("report_pos", *task_rows.columns)


def replay_task_hours(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Each run's task hours from its own saved entries and task documents, nulls included.

    Where several keys of a snapshot answered with the same task, the smallest key's document counts.
    """
    usable = entries.dropna(subset=["task_id", "start_ms", "duration_ms"])
    per_task = sum_time(
        usable, "run_id", "user_name", "task_id", F.col("task_name").alias("task")
    )
    projects = docs.groupBy("run_id", "task_id").agg(
        F.min_by("task_list.name", "task_key").alias("project")
    )
    booked = skew_join(per_task, projects, ["run_id", "task_id"])
    totals = sum_time(booked, "run_id", "user_name", "project", "task")
    return convert_to_hours(totals)
