"""Jobs that analyze relationships between tasks, lists and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourloom.operators import relations
from hourloom.plans.inputs import Inputs


def subtask_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up subtask hours to all ancestor tasks, at any depth."""
    inputs = Inputs(spark, data_dir)
    return relations.roll_up_subtask_hours(inputs.entries(), inputs.tasks())


def merged_task_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve hours logged on merged tasks to the final merge target and its project."""
    inputs = Inputs(spark, data_dir)
    return relations.resolve_merged_tasks(inputs.entries(), inputs.read("task_docs"))


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users connected by shared lists. Each group's reports can be finalized independently."""
    inputs = Inputs(spark, data_dir)
    return relations.find_collaboration_groups(inputs.entries(), inputs.tasks())


def person_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve logins to identities by shared email address and total the hours per identity."""
    inputs = Inputs(spark, data_dir)
    return relations.resolve_identities(inputs.read("rosters"), inputs.entries())


def collaborator_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users in each team who logged time on the same tasks."""
    return relations.find_collaborator_pairs(Inputs(spark, data_dir).entries())


def project_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate list names within a space, which split a project's hours across several rows."""
    return relations.find_name_variants(Inputs(spark, data_dir).read("task_docs"))
