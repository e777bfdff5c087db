"""Jobs that audit time entries before their hours are billed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourloom.operators import audit
from hourloom.plans.defaults import ZONE
from hourloom.plans.inputs import Inputs


def unreported_time_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fetched time against reported time per team, breaking down the difference by exclusion reason."""
    inputs = Inputs(spark, data_dir)
    return audit.reconcile_time(inputs.raw_entries(), inputs.tasks(), inputs.members())


def period_gap_entries(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Find entries that start after the end-of-day cutoff and would never be billed if a period ended that day."""
    return audit.entries_after_eod(Inputs(spark, data_dir).entries(), zone)


def task_lookup_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tasks whose hours have no project due to a missing document, and whether retrying the lookup could help."""
    inputs = Inputs(spark, data_dir)
    return audit.find_tasks_without_docs(inputs.entries(), inputs.read("task_docs"))


def namesake_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and lists with colliding names, whose hours are merged because reports group by name."""
    inputs = Inputs(spark, data_dir)
    return audit.namesake_collisions(inputs.entries(), inputs.tasks())


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate entries and the hours by which they inflate the reports."""
    return audit.duplicate_entries(Inputs(spark, data_dir).raw_entries())


def duration_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose recorded duration does not match their start and end times."""
    return audit.duration_mismatches(Inputs(spark, data_dir).entries())


def late_entry_profile(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Profile the arrival delay of entries, which determines how far back periods must be reprocessed."""
    return audit.late_entry_profile(Inputs(spark, data_dir).raw_entries(), zone)


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries far longer than is typical for their user, which suggests a timer was left running."""
    return audit.duration_outliers(Inputs(spark, data_dir).timed_entries())


def audit_sample(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Return a reproducible random sample of ten entries per team and month."""
    return audit.audit_sample(Inputs(spark, data_dir).entries(), zone)
