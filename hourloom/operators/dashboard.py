"""Team and project metrics for the client statement and the dashboard.

`entries` are reportable entries and `tasks` is `current_tasks`. Window functions here run over weeks, months
or the hours of a week, so partition size is bounded by the number of periods rather than by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.clock import local_date, local_hour, local_month, local_week
from hourloom.functions.numbers import hours
from hourloom.operators.entries import sum_time
from hourloom.operators.joins import top_per_key, with_group_aggregates
from hourloom.operators.tasks import (
    enrich_entries,
    aggregate_project_time,
    with_project,
)
from hourloom.scratch import materialize


def _weekly_project_time(
    entries: DataFrame, tasks: DataFrame, timezone: str
) -> DataFrame:
    return aggregate_project_time(
        entries,
        tasks,
        "team_id",
        "user_id",
        local_week("start_ms", timezone).alias("week_start"),
    )


def weekly_statement(entries: DataFrame, tasks: DataFrame, timezone: str) -> DataFrame:
    """Aggregate hours, users and tasks per team, project and week, with the project's cumulative hours."""
    weekly_totals = (
        _weekly_project_time(entries, tasks, timezone)
        .filter(F.col("project").isNotNull())
        .groupBy("team_id", "project", "week_start")
        .agg(
            F.sum("duration_ms").alias("duration_ms"),
            F.count_distinct("user_id").alias("people"),
            F.count_distinct("task_id").alias("tasks"),
        )
    )
    cumulative_ms = F.sum("duration_ms").over(
        Window.partitionBy("team_id", "project").orderBy("week_start")
    )
    return weekly_totals.select(
        "team_id",
        "project",
        "week_start",
        hours("duration_ms").alias("hours"),
        "people",
        "tasks",
        hours(cumulative_ms).alias("hours_to_date"),
    )


def weekly_indicators(entries: DataFrame, tasks: DataFrame, timezone: str) -> DataFrame:
    """Compute each team's weekly activity metrics and growth over the previous calendar week."""
    weekly_totals = (
        _weekly_project_time(entries, tasks, timezone)
        .groupBy("team_id", "week_start")
        .agg(
            F.sum("entries").alias("entries"),
            F.count_distinct("user_id").alias("people"),
            F.count_distinct("project").alias("projects"),
            F.sum("duration_ms").alias("duration_ms"),
        )
    )
    prev_week = (
        Window.partitionBy("team_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_previous = weekly_totals.withColumn(
        "previous_ms", F.coalesce(F.sum("duration_ms").over(prev_week), F.lit(0))
    )
    return with_previous.select(
        "team_id",
        "week_start",
        "entries",
        "people",
        "projects",
        hours("duration_ms").alias("hours"),
        F.try_divide(hours("duration_ms"), "people").alias("hours_per_person"),
        hours("previous_ms").alias("previous_hours"),
        F.try_divide(F.col("duration_ms") - F.col("previous_ms"), "previous_ms").alias(
            "growth"
        ),
    )


def hierarchy_rollup(entries: DataFrame, tasks: DataFrame) -> DataFrame:
    """Roll up entries, users and hours by list, folder and space, with a grand total. A null id is its own group."""
    levels = ("space_id", "folder_id", "list_id")
    enriched = enrich_entries(sum_time(entries, "task_id", "user_id"), tasks)
    level = (
        F.when(F.grouping("space_id") == 1, "all")
        .when(F.grouping("folder_id") == 1, "space")
        .when(F.grouping("list_id") == 1, "folder")
        .otherwise("list")
    )
    # Sum as decimal, since the milliseconds of trillions of entries would overflow a 64-bit integer.
    total_ms = F.sum(F.col("duration_ms").cast("decimal(19,0)")).cast("double")
    totals = enriched.rollup(*levels).agg(
        level.alias("rollup_level"),
        F.sum("entries").alias("entries"),
        F.count_distinct("user_id").alias("people"),
        hours(total_ms).alias("hours"),
    )
    return totals.select("rollup_level", *levels, "entries", "people", "hours")


def top_tasks(entries: DataFrame, tasks: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` tasks by logged time per team and project, with their fraction of the project total."""
    task_totals = entries.groupBy("team_id", "task_id").agg(
        F.sum("duration_ms").alias("duration_ms"),
        F.max_by("task_name", "entry_pos").alias("task_name"),
    )
    task_totals = materialize(
        with_project(task_totals, tasks).filter(F.col("project").isNotNull())
    )
    project_keys = ["team_id", "project"]
    ranked_tasks = top_per_key(
        task_totals, project_keys, [F.desc("duration_ms"), "task_id"], n, "task_rank"
    )
    project_totals = task_totals.groupBy(*project_keys).agg(
        F.sum("duration_ms").alias("project_ms")
    )
    return ranked_tasks.join(project_totals, project_keys).select(
        *project_keys,
        "task_rank",
        "task_id",
        "task_name",
        hours("duration_ms").alias("hours"),
        F.try_divide("duration_ms", "project_ms").alias("fraction"),
    )


def project_staffing(entries: DataFrame, tasks: DataFrame, timezone: str) -> DataFrame:
    """Count active, new and retained users per team, project and month, with the top contributor's share."""
    user_entries = entries.filter(F.col("user_id").isNotNull())
    month_start = local_month("start_ms", timezone).alias("month_start")
    totals = aggregate_project_time(
        user_entries, tasks, "team_id", "user_id", month_start
    ).filter(F.col("project").isNotNull())
    user_window = Window.partitionBy("team_id", "project", "user_id").orderBy(
        "month_start"
    )
    user_months = sum_time(
        totals, "team_id", "project", "user_id", "month_start"
    ).withColumn("month_before", F.lag("month_start").over(user_window))
    return user_months.groupBy("team_id", "project", "month_start").agg(
        F.count("*").alias("people"),
        F.count_if(F.isnull("month_before")).alias("newcomers"),
        F.count_if(F.add_months("month_before", 1) == F.col("month_start")).alias(
            "stayed"
        ),
        F.min_by("user_id", F.struct(-F.col("duration_ms"), "user_id")).alias(
            "lead_user_id"
        ),
        F.try_divide(F.max("duration_ms"), F.sum("duration_ms")).alias("lead_fraction"),
    )


def totals_by_hour_of_week(entries: DataFrame, timezone: str) -> DataFrame:
    """Total entries and hours by team and by the weekday (1 is Monday) and hour of their start."""
    hourly_totals = sum_time(
        entries,
        "team_id",
        (F.weekday(local_date("start_ms", timezone)) + 1).alias("day_of_week"),
        local_hour("start_ms", timezone).alias("hour_of_day"),
    )
    team_entries = F.sum("entries").over(Window.partitionBy("team_id"))
    metrics = {
        "hours": hours("duration_ms"),
        "entry_fraction": F.col("entries") / team_entries,
    }
    return hourly_totals.withColumns(metrics).drop("duration_ms")


def find_heavy_hitter_tasks(entries: DataFrame, min_percent: int = 5) -> DataFrame:
    """Find tasks that account for at least `min_percent` percent of their team's entries.

    Partial aggregation already reduces a hot task key to one row per partition, so exact counts are used.
    """
    counts = entries.groupBy("team_id", "task_id").agg(
        F.count("*").alias("estimated_entries")
    )
    with_totals = with_group_aggregates(
        counts, ["team_id"], team_entries=F.sum("estimated_entries")
    )
    return with_totals.filter(
        F.col("estimated_entries") * 100 >= F.col("team_entries") * min_percent
    )
