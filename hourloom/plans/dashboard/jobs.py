"""Jobs that produce the client statement and dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourloom.operators import dashboard, sketches
from hourloom.operators.tasks import compute_hours_as_booked
from hourloom.plans.defaults import ZONE
from hourloom.plans.inputs import Inputs
from hourloom.scratch import materialize
from hourloom.sinks.output import Output, sort_for_output


def project_weekly_statement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Write the client statement of weekly and cumulative hours per team and project as CSV, partitioned by week."""
    inputs = Inputs(spark, data_dir)
    statement = materialize(
        dashboard.weekly_statement(inputs.entries(), inputs.tasks(), zone)
    )
    sorted_statement = sort_for_output(statement, "week_start", "team_id", "project")
    Output(spark, out_dir).write_csv(
        "weekly_statements", sorted_statement, partition_by=["week_start"]
    )
    return statement


def dashboard_weekly_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Write each team's weekly indicators and their week-over-week change."""
    inputs = Inputs(spark, data_dir)
    indicators = dashboard.weekly_indicators(inputs.entries(), inputs.tasks(), zone)
    return Output(spark, out_dir).write_table("weekly_indicators", indicators)


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hours and headcount per list, with folder and space subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    return dashboard.hierarchy_rollup(inputs.entries(), inputs.tasks())


def top_tasks_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tasks by tracked time for each team and project."""
    inputs = Inputs(spark, data_dir)
    return dashboard.top_tasks(inputs.entries(), inputs.tasks())


def project_hours_as_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare point-in-time and current project hours to show the effect of task moves and list renames."""
    inputs = Inputs(spark, data_dir)
    return compute_hours_as_booked(inputs.entries(), inputs.read("task_docs"))


def project_staffing(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Compute monthly staffing per project: new users, retained users and the top contributor's share."""
    inputs = Inputs(spark, data_dir)
    return dashboard.project_staffing(inputs.entries(), inputs.tasks(), zone)


def hour_of_week_heatmap(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Aggregate each team's entries by the hour of the week in which they start."""
    return dashboard.totals_by_hour_of_week(Inputs(spark, data_dir).entries(), zone)


def approx_active_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Write daily user and task sketches, and use them to estimate daily, monthly and overall distinct counts."""
    daily_sketches = sketches.daily_sketches(Inputs(spark, data_dir).entries(), zone)
    return sketches.estimate_active_counts(
        Output(spark, out_dir).write_table("daily_sketches", daily_sketches)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of entry duration per project."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_duration_quantiles(inputs.entries(), inputs.tasks())


def approx_heavy_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter tasks that account for at least 5% of a team's entries."""
    return dashboard.find_heavy_hitter_tasks(Inputs(spark, data_dir).entries())
