"""Derive the current and historical task hierarchy from task documents, and map entries to projects.

A project is the name of a task's list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.clock import local_date, local_time
from hourloom.functions.columns import ColumnOrName
from hourloom.functions.numbers import hours
from hourloom.operators.entries import convert_to_hours, sum_time
from hourloom.operators.joins import latest_per_key, skew_join, with_group_aggregates
from hourloom.operators.ordered import (
    running_max_before,
    add_row_numbers,
    scan,
    assign_streaks,
)

HIERARCHY_COLUMNS = ("space_id", "folder_id", "list_id", "list_name")


def flatten_task_hierarchy(docs: DataFrame) -> DataFrame:
    """Flatten the space, folder and list structs of task documents into top-level columns."""
    return docs.withColumns(
        {
            "space_id": F.col("task_space.id"),
            "folder_id": F.col("task_folder.id"),
            "list_id": F.col("task_list.id"),
            "list_name": F.col("task_list.name"),
        }
    ).drop("task_space", "task_folder", "task_list")


def get_successful_lookups(docs: DataFrame) -> DataFrame:
    """Return the flattened documents of all successful task lookups."""
    return flatten_task_hierarchy(docs).filter(F.col("task_id").isNotNull())


def current_tasks(docs: DataFrame) -> DataFrame:
    """Return the most recently loaded document per task, flattened and keyed by the document's own `task_id`."""
    return latest_per_key(get_successful_lookups(docs), ["task_id"], "doc_pos")


def number_documents(
    docs: DataFrame, snapshot_keys: Sequence[str], *tiebreakers: str, first: int = 0
) -> DataFrame:
    """Add `doc_pos` so that a task's current document is the one with the smallest key in its latest snapshot."""
    numbered = add_row_numbers(
        docs, [*snapshot_keys, "task_key", *tiebreakers], "doc_pos"
    )
    with_bounds = with_group_aggregates(
        numbered, snapshot_keys, _ends=F.min("doc_pos") + F.max("doc_pos")
    )
    return with_bounds.withColumn(
        "doc_pos", F.col("_ends") - F.col("doc_pos") + first
    ).drop("_ends")


def filter_referenced_tasks(tasks: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the rows of `tasks` referenced by at least one entry."""
    return skew_join(
        tasks, entries.select("task_id").distinct(), ["task_id"], "left_semi"
    )


def enrich_entries(entries: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add the space, folder and list of each row's task from `current_tasks`; null for an unknown task."""
    return skew_join(entries, tasks.select("task_id", *HIERARCHY_COLUMNS), ["task_id"])


def with_project(entries: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add the `project` of each row's task from `current_tasks`; null for an unknown task."""
    return skew_join(
        entries,
        tasks.select("task_id", F.col("list_name").alias("project")),
        ["task_id"],
    )


def aggregate_project_time(
    entries: DataFrame, tasks: DataFrame, *keys: ColumnOrName
) -> DataFrame:
    """Sum time by `keys` and task, then add the project. Pre-aggregating reduces the rows shuffled by the join."""
    return with_project(sum_time(entries, *keys, "task_id"), tasks)


def entry_facts(entries: DataFrame, tasks: DataFrame, zone: str) -> DataFrame:
    """Build one fact row per entry, with its local times, hours and task hierarchy."""
    facts = entries.select(
        "entry_pos",
        "time_id",
        "time_description",
        "task_id",
        "task_name",
        "user_id",
        "user_name",
        local_time("start_ms", zone).alias("local_start"),
        local_time("end_ms", zone).alias("local_end"),
        local_date("start_ms", zone).alias("work_date"),
        "duration_ms",
        hours("duration_ms").alias("hours"),
        "team_id",
        "start_ms",
        "end_ms",
    )
    return enrich_entries(facts, tasks)


def build_list_history(docs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each task's list id and name. A version is valid until the next one starts."""
    order_cols = ["fetched_at", "doc_pos"]
    tracked_cols = ["list_id", "list_name"]
    lookups = get_successful_lookups(docs).select("task_id", *order_cols, *tracked_cols)
    segmented = assign_streaks(lookups, ["task_id"], order_cols, tracked_cols)
    # Also assign each lookup to the previous version, whose `valid_to` is the earliest fetch time of those lookups.
    exploded = segmented.withColumn(
        "version_no", F.explode(F.array("segment_no", F.col("segment_no") - 1))
    )
    is_own_version = F.col("version_no") == F.col("segment_no")
    versions = exploded.groupBy("task_id", "version_no").agg(
        *[
            F.max(F.when(is_own_version, F.col(name))).alias(name)
            for name in tracked_cols
        ],
        F.min(F.when(is_own_version, F.col("fetched_at"))).alias("valid_from"),
        F.min(F.when(~is_own_version, F.col("fetched_at"))).alias("valid_to"),
        F.count_if(is_own_version).alias("lookups"),
    )
    return versions.filter(F.col("version_no") > 0)


def compute_hours_as_booked(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Sum hours by team, the task's project as of the entry's start time, and its current project.

    The as-of join unions lookups and entries into one timeline per task, so cost scales with the sum of their
    row counts rather than the product. Entries before a task's first lookup use that lookup's project.
    """
    lookups = get_successful_lookups(docs)
    lookup_struct = F.struct("fetched_at", "doc_pos", "list_name")
    name_struct = F.struct("list_name")
    histories = lookups.groupBy("task_id").agg(
        F.min(lookup_struct)["list_name"].alias("first_project"),
        F.max_by("list_name", "doc_pos").alias("current_project"),
        (F.min(name_struct) != F.max(name_struct)).alias("has_changed"),
    )
    # Most tasks never change project, so their entries can be pre-aggregated regardless of start time.
    at_us = F.when(F.col("has_changed"), F.col("start_ms") * 1000).alias("at_us")
    enriched_entries = skew_join(entries, histories, ["task_id"])
    entry_events = sum_time(
        enriched_entries,
        "task_id",
        at_us,
        "team_id",
        "first_project",
        "current_project",
    )
    lookup_events = lookups.groupBy(
        "task_id", F.unix_micros("fetched_at").alias("at_us")
    ).agg(F.max(lookup_struct).alias("lookup"))

    # Lookups have a null `team_id`, so they sort before entries with the same timestamp.
    events = entry_events.unionByName(lookup_events, allowMissingColumns=True)
    timeline = scan(
        events, ["task_id"], ["at_us", "team_id"], in_force=running_max_before("lookup")
    )
    as_of_project = F.when(F.isnull("in_force"), F.col("first_project")).otherwise(
        F.col("in_force.list_name")
    )
    entry_rows = timeline.filter(F.isnull("lookup"))
    return convert_to_hours(
        sum_time(
            entry_rows,
            "team_id",
            as_of_project.alias("booked_project"),
            "current_project",
        )
    )
