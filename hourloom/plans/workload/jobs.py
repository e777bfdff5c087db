"""Jobs that analyze how users' work is distributed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourloom.operators import workload
from hourloom.operators.tasks import with_project
from hourloom.period import Period
from hourloom.plans.defaults import TRACKED_WEEKS, ZONE
from hourloom.plans.inputs import Inputs


def rolling_workload(
    spark: SparkSession, data_dir: str, period: Period = TRACKED_WEEKS
) -> DataFrame:
    """Return a gap-filled daily time series per user with trailing 7-day and 28-day hours."""
    return workload.rolling_workload(Inputs(spark, data_dir).entries(), period)


def hours_split_at_midnight(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Return daily hours with overnight and multi-day entries split at midnight, alongside the reported hours."""
    return workload.split_at_midnight(Inputs(spark, data_dir).timed_entries(), zone)


def project_switches(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Return the project count, switch count and longest single-project run per user and day."""
    inputs = Inputs(spark, data_dir)
    return workload.project_switches(
        with_project(inputs.entries(), inputs.tasks()), zone
    )


def missing_timesheets(
    spark: SparkSession, data_dir: str, period: Period = TRACKED_WEEKS
) -> DataFrame:
    """Find members who logged no time in a week and would be silently omitted from its reports."""
    inputs = Inputs(spark, data_dir)
    return workload.find_missing_weeks(inputs.raw_entries(), inputs.members(), period)


def booking_gaps(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Find gaps of three or more working days in which an otherwise active user logged no time."""
    return workload.booking_gaps(Inputs(spark, data_dir).timed_entries(), zone)


def overlapping_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that start before an earlier entry by the same user has ended."""
    return workload.overlapping_entries(Inputs(spark, data_dir).timed_entries())


def peak_concurrent_timers(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Return the peak number of concurrent timers per team and day, which also helps detect shared logins."""
    return workload.peak_timers(Inputs(spark, data_dir).timed_entries(), zone)
