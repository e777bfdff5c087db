"""Incremental refresh of the published weekly team reports from incoming responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.clock import local_week
from hourloom.functions.numbers import hours
from hourloom.operators import refresh
from hourloom.operators.entries import sum_time, with_task
from hourloom.operators.joins import skew_join
from hourloom.operators.members import (
    filter_assignees,
    newest_rosters,
    number_members,
    distinct_team_users,
)
from hourloom.operators.tasks import with_project
from hourloom.plans.inputs import Inputs
from hourloom.scratch import materialize
from hourloom.session import run_concurrently
from hourloom.sinks.commit_table import (
    CommitTable,
    TableSpec,
    partition_by_hash,
    partition_by_week,
    partition_by_week_ms,
)
from hourloom.sinks.output import Output
from hourloom.sources import payloads

REPORT_KEYS = ["team_id", "week_start"]
_TASK_GROUP_KEYS = [*REPORT_KEYS, "user_id", "user_name", "task_id"]

CURRENT_TASKS = TableSpec(
    "current_tasks",
    "task_id STRING, task_name STRING, space_id STRING, folder_id STRING, list_id STRING, list_name STRING",
    keys=["task_id"],
    part=partition_by_hash("task_id"),
)
REPORTED_ENTRIES = TableSpec(
    "entries",
    "run_id BIGINT, source_pos BIGINT, team_id STRING, user_id BIGINT, user_name STRING, task_id STRING, "
    "start_ms BIGINT, duration_ms BIGINT",
    keys=["source_pos", "run_id"],
    part=partition_by_week_ms("start_ms"),
)
MEMBERS = TableSpec(
    "members",
    "account_id BIGINT, member_no INT, team_id STRING, user_id BIGINT",
    keys=["account_id", "member_no"],
)
WEEKLY_REPORTS = TableSpec(
    "reports",
    "team_id STRING, week_start DATE, user_name STRING, project STRING, duration_ms BIGINT, reissued BOOLEAN",
    keys=[*REPORT_KEYS, "user_name", "project"],
    part=partition_by_week("week_start"),
)


def compute_period_changes(
    table: CommitTable, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to insert into and delete from an entry table, reading only the affected week partitions."""
    run_scopes = refresh.get_run_scopes(responses)
    stored_entries = table.read(
        parts=table.parts_of(refresh.get_scope_days(run_scopes))
    )
    inserts = refresh.drop_superseded_entries(
        payloads.response_entries(responses, "run_id", "team_id"), run_scopes
    )
    return inserts, refresh.filter_by_run_scopes(stored_entries, run_scopes)


def _filter_reportable_entries(entries: DataFrame, zone: str) -> DataFrame:
    reportable_entries = entries.dropna(
        subset=["user_name", "task_id", "start_ms", "duration_ms"]
    )
    return reportable_entries.withColumn("week_start", local_week("start_ms", zone))


def _build_reports(
    task_totals: DataFrame, tasks: DataFrame, members: DataFrame
) -> DataFrame:
    member_totals = with_project(filter_assignees(task_totals, members), tasks).dropna(
        subset=["project"]
    )
    return sum_time(member_totals, *WEEKLY_REPORTS.keys).drop("entries")


def _keep_single_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).count().filter(F.col("count") == 1).drop("count")


def _symmetric_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows present in exactly one of the inputs. Each input must be free of duplicates."""
    return _keep_single_occurrences(old.unionByName(new))


def _semi_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    return skew_join(left, right.select(*join_keys).distinct(), join_keys, "left_semi")


def _aggregate_task_time(entries: DataFrame, zone: str) -> DataFrame:
    """Aggregate pre- and post-merge entries into each task's new total (null if none remain) and `is_edited` flag."""
    old_ms, new_ms = (
        F.sum(F.when(F.col(flag_col), F.col("duration_ms")))
        for flag_col in ("was", "remains")
    )
    task_groups = _filter_reportable_entries(entries, zone).groupBy(*_TASK_GROUP_KEYS)
    return task_groups.agg(
        new_ms.alias("duration_ms"), (~old_ms.eqNullSafe(new_ms)).alias("is_edited")
    )


def _load_responses(
    inputs: Inputs, out: Output, base_tables: list[CommitTable], version: int
) -> None:
    """Merge the responses into each base table as `version`, unless an interrupted run already committed it."""
    entries, tasks, members = base_tables

    def materialize_and_quarantine(name: str, responses: DataFrame) -> DataFrame:
        responses = payloads.materialize_responses(responses)
        out.write_table(f"rejected_{name}", payloads.filter_rejected(responses))
        return responses

    def load_entries() -> None:
        entries.merge(
            *compute_period_changes(
                entries,
                materialize_and_quarantine("entry_responses", inputs.entry_responses()),
            ),
            version,
        )

    def load_tasks() -> None:
        docs = payloads.extract_task_docs(
            materialize_and_quarantine("task_snapshots", inputs.task_snapshots()),
            "run_id",
        )
        tasks.merge(refresh.detect_task_changes(tasks.read(), docs), version=version)

    def load_members() -> None:
        responses = materialize_and_quarantine(
            "team_responses", inputs.team_responses()
        )
        latest_rosters = materialize(
            newest_rosters(
                payloads.extract_rosters(responses, "response_id", "account_id")
            )
        )
        members.merge(
            number_members(latest_rosters),
            _semi_join(members.read(), latest_rosters, "account_id"),
            version,
        )

    run_concurrently(out.spark, load_entries, load_tasks, load_members)


def _republish_changed_reports(
    out: Output, base_tables: list[CommitTable], version: int, zone: str
) -> None:
    """Recompute the reports affected by `version` of the base tables, and replace those that changed."""
    entries, tasks, members = base_tables
    reports = out.commit_table(WEEKLY_REPORTS)
    task_changes = tasks.read_across(version).filter(F.col("was") != F.col("remains"))
    moved_tasks = materialize(
        _keep_single_occurrences(task_changes.select("task_id", "list_name"))
    )
    member_changes = materialize(
        _symmetric_difference(
            *[distinct_team_users(members.read(before)) for before in (version, None)]
        )
    )
    # A task move or membership change can affect any week, while an edited entry affects only its own.
    week_partitions = None
    if moved_tasks.isEmpty() and member_changes.isEmpty():
        # Entries are partitioned by UTC week, and a local week spans two of those, so read adjacent partitions too.
        week_partitions = {
            week + offset
            for week in entries.parts_changed(version)
            for offset in (-1, 0, 1)
        }
    task_totals = materialize(
        _aggregate_task_time(entries.read_across(version, week_partitions), zone)
    )
    affected_totals = task_totals.filter("is_edited").union(
        _semi_join(task_totals, moved_tasks, "task_id")
    )
    affected_keys = materialize(
        affected_totals.union(
            _semi_join(task_totals, member_changes, "user_id", "team_id")
        )
        .select(*REPORT_KEYS)
        .distinct()
    )

    old_reports = materialize(
        _semi_join(
            reports.read(parts=reports.parts_of(affected_keys)),
            affected_keys,
            *REPORT_KEYS,
        ).drop("reissued")
    )
    remaining_totals = _semi_join(
        task_totals.dropna(subset=["duration_ms"]), affected_keys, *REPORT_KEYS
    )
    new_reports = materialize(
        _build_reports(remaining_totals, tasks.read(), members.read())
    )
    changed_keys = (
        _symmetric_difference(old_reports, new_reports).select(*REPORT_KEYS).distinct()
    )
    reissue_actions = new_reports.select(
        *REPORT_KEYS, F.lit("reissued").alias("action")
    ).distinct()
    notices = out.write_table(
        f"notices/issue={version}",
        changed_keys.join(reissue_actions, REPORT_KEYS, "left").fillna("withdrawn"),
    )
    reports.merge(
        _semi_join(new_reports, notices, *REPORT_KEYS).withColumn(
            "reissued", F.lit(True)
        ),
        _semi_join(old_reports, notices, *REPORT_KEYS),
    )


def publish_reports(inputs: Inputs, out: Output, zone: str) -> DataFrame:
    """Publish initial reports from the loaded data if none exist, apply the responses, and return all reports.

    Each run advances the entry, task, member and report tables to the same next version. Reports are committed last
    and atomically, so an interrupted run leaves them all old or all new, and a restart detects the same changes.
    `notices/issue=<version>` lists the reports that a run reissued or withdrew.
    """
    base_tables = entries, tasks, members = [
        out.commit_table(spec) for spec in (REPORTED_ENTRIES, CURRENT_TASKS, MEMBERS)
    ]
    run_concurrently(
        out.spark,
        lambda: entries.create(
            with_task(refresh.prepare_stored_entries(inputs.raw_entries()))
        ),
        lambda: tasks.create(inputs.tasks()),
        lambda: members.create(inputs.members()),
    )
    reports = out.commit_table(WEEKLY_REPORTS)
    task_totals = sum_time(
        _filter_reportable_entries(entries.read(before=1), zone), *_TASK_GROUP_KEYS
    )
    initial_reports = _build_reports(
        task_totals, tasks.read(before=1), members.read(before=1)
    )
    reports.create(initial_reports.withColumn("reissued", F.lit(False)))

    version = reports.next_version()
    _load_responses(inputs, out, base_tables, version)
    _republish_changed_reports(out, base_tables, version, zone)
    return reports.read().select(
        *WEEKLY_REPORTS.keys, hours("duration_ms").alias("hours"), "reissued"
    )
