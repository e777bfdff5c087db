"""Jobs that refresh stored tables with refetched data.

The merge jobs initialize their table from the loaded data on the first run. Each merge is one atomic commit, so
an interrupted run leaves either the old or the new version. Merging the same responses again is idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hourloom.operators import members, refresh
from hourloom.operators.joins import skew_join
from hourloom.operators.tasks import build_list_history
from hourloom.plans.defaults import ZONE
from hourloom.plans.inputs import Inputs
from hourloom.plans.refresh.closing import close_weeks
from hourloom.plans.refresh.publishing import (
    CURRENT_TASKS,
    compute_period_changes,
    publish_reports,
)
from hourloom.scratch import materialize
from hourloom.sinks.commit_table import (
    TableSpec,
    partition_by_week,
    partition_by_week_ms,
)
from hourloom.sinks.output import Output
from hourloom.sources import payloads

CURRENT_ENTRIES = TableSpec(
    "current_entries",
    "time_id STRING, team_id STRING, user_id BIGINT, task_id STRING, description STRING, start_ms BIGINT, "
    "duration_ms BIGINT, last_run_id BIGINT",
    keys=["time_id"],
    part=partition_by_week_ms("start_ms"),
)
REFRESHED_ENTRIES = TableSpec(
    "refreshed_entries",
    "run_id BIGINT, source_pos BIGINT, team_id STRING, time_id STRING, user_id BIGINT, start_ms BIGINT, "
    "duration_ms BIGINT",
    keys=["source_pos", "run_id"],
    part=partition_by_week_ms("start_ms"),
)
WEEKLY_TOTALS = TableSpec(
    "weekly_totals",
    "user_id BIGINT, week_start DATE, total_ms BIGINT",
    keys=["week_start", "user_id"],
    part=partition_by_week("week_start"),
)


def entry_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert refetched entries by entry ID, so that late-arriving and edited entries are counted once."""
    inputs = Inputs(spark, data_dir)
    table = Output(spark, out_dir).commit_table(CURRENT_ENTRIES)
    table.create(refresh.get_latest_stored_entries(inputs.raw_entries()))
    stored_entries = table.read()
    updates = materialize(
        refresh.find_entry_updates(stored_entries, inputs.entry_responses())
    )
    # An edit may move an entry to another week partition, so look up its old row by ID and delete it.
    table.merge(
        updates,
        skew_join(stored_entries, updates.select("time_id"), ["time_id"], "left_semi"),
    )
    return table.read()


def period_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored entries for each valid response's team, users and period, propagating deletes."""
    inputs = Inputs(spark, data_dir)
    table = Output(spark, out_dir).commit_table(REFRESHED_ENTRIES)
    table.create(refresh.prepare_stored_entries(inputs.raw_entries()))
    table.merge(*compute_period_changes(table, inputs.entry_responses()))
    return table.read()


def task_dimension_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert task snapshots into the task dimension, and return it with each task's change type for this run."""
    inputs = Inputs(spark, data_dir)
    out = Output(spark, out_dir)
    snapshots = payloads.materialize_responses(inputs.task_snapshots())
    out.write_table("rejected_task_snapshots", payloads.filter_rejected(snapshots))
    table = out.commit_table(CURRENT_TASKS)
    table.create(inputs.tasks())
    changes = materialize(
        refresh.detect_task_changes(
            table.read(), payloads.extract_task_docs(snapshots, "run_id")
        )
    )
    table.merge(changes)
    change_kinds = changes.select("task_id", "change_kind")
    return (
        table.read()
        .join(change_kinds, "task_id", "left")
        .fillna({"change_kind": "unchanged"})
    )


def refetch_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries added, edited or deleted at the source between the stored fetch and each refetch."""
    inputs = Inputs(spark, data_dir)
    return refresh.refetch_differences(
        refresh.get_latest_stored_entries(inputs.raw_entries()),
        inputs.entry_responses(),
    )


def restated_weekly_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Restate the published weekly totals from refetched entries, and return the user-weeks that changed."""
    inputs = Inputs(spark, data_dir)
    stored_entries = materialize(
        refresh.get_latest_stored_entries(inputs.raw_entries()).drop("description")
    )
    updates = materialize(
        refresh.get_latest_refetched_entries(inputs.entry_responses()).drop(
            "description"
        )
    )
    table = Output(spark, out_dir).commit_table(WEEKLY_TOTALS)
    table.create(refresh.weekly_totals(stored_entries, zone))
    # Compute changes against the initial table version so that reruns are idempotent.
    restated_totals = materialize(
        refresh.compute_restated_totals(
            table.read(before=1), stored_entries, updates, zone
        )
    )
    table.merge(restated_totals)
    return refresh.build_restatement_notice(restated_totals)


def task_list_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history of each task's list and list name, with validity intervals (SCD Type 2)."""
    history = build_list_history(Inputs(spark, data_dir).read("task_docs"))
    return Output(spark, out_dir).write_table("task_list_history", history)


def roster_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the refreshed member table, and return the first-team members who joined, left or were renamed."""
    inputs = Inputs(spark, data_dir)
    stored_rosters = inputs.read("rosters")
    latest_rosters = materialize(inputs.newest_rosters())
    Output(spark, out_dir).write_table(
        "members",
        members.number_members(members.upsert_rosters(stored_rosters, latest_rosters)),
    )
    return members.diff_rosters(stored_rosters, latest_rosters)


def incremental_report_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Merge new responses into the stored tables, and reissue the weekly team reports that change."""
    return publish_reports(
        Inputs(spark, data_dir), Output(spark, out_dir).folder("published"), zone
    )


def weekly_close_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zone: str = ZONE,
    through: date | None = None,
) -> DataFrame:
    """Close each week permanently, posting late entries, edits and task moves in the week they are detected."""
    return close_weeks(Inputs(spark, data_dir), Output(spark, out_dir), zone, through)
