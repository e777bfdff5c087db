"""Source tables and the derived views that most jobs use as input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.columns import ColumnOrName
from hourloom.operators.entries import (
    filter_period,
    filter_entries_with_task,
    filter_reportable_entries,
    sum_time,
    timed_entries,
)
from hourloom.operators.members import (
    filter_assignees,
    newest_rosters,
    upsert_rosters,
    select_members,
)
from hourloom.operators.refresh import NOT_LOADED_RUN_ID, refresh_raw_entries
from hourloom.operators.tasks import (
    current_tasks,
    number_documents,
    filter_referenced_tasks,
    with_project,
)
from hourloom.period import Period
from hourloom.scratch import materialize
from hourloom.sources import payloads
from hourloom.sources.tables import Tables


class Inputs(Tables):
    """Lazy views over the tables in a data directory."""

    def raw_entries(self, period: Period | None = None) -> DataFrame:
        """Return the raw entries, optionally filtered to those that start in `period`."""
        raw = self.read("time_entries")
        return filter_period(raw, period.start_ms, period.eod_ms) if period else raw

    def entries(self, period: Period | None = None) -> DataFrame:
        """Return the reportable entries."""
        return filter_reportable_entries(self.raw_entries(period))

    def timed_entries(self) -> DataFrame:
        """Return the entries that represent an interval of a user's time."""
        return timed_entries(self.raw_entries())

    def tasks(self) -> DataFrame:
        """Return the current document for each task."""
        return current_tasks(self.read("task_docs"))

    def members(self, member_no: int | None = None) -> DataFrame:
        """Return the members of each account's first team, optionally filtered by `member_no`."""
        return select_members(self.read("rosters"), member_no)

    def member_entries(self, period: Period) -> DataFrame:
        """Return the individual entries of first-team members, enriched with their project."""
        return with_project(
            filter_assignees(self.entries(period), self.members()), self.tasks()
        )

    def member_time(
        self, period: Period | None, *group_cols: ColumnOrName
    ) -> DataFrame:
        """Return first-team members' time by user name, project and `group_cols`, aggregated before any join."""
        totals = sum_time(
            self.entries(period),
            "team_id",
            "user_id",
            "user_name",
            "task_id",
            *group_cols,
        )
        return with_project(filter_assignees(totals, self.members()), self.tasks())

    def entry_responses(self) -> DataFrame:
        """Return the refetched entry responses with their validation results."""
        return payloads.check_entry_responses(self.read("entry_payloads"))

    def task_snapshots(self) -> DataFrame:
        """Return the refetched task snapshots with their validation results."""
        return payloads.validate_task_snapshots(self.read("task_payloads"))

    def team_responses(self) -> DataFrame:
        """Return the refetched roster responses with their validation results."""
        return payloads.check_team_responses(self.read("team_payloads"))

    def newest_rosters(self) -> DataFrame:
        """Return the roster from each account's latest valid response."""
        return newest_rosters(
            payloads.extract_rosters(self.team_responses(), "response_id", "account_id")
        )

    def loaded_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the raw entries, task documents and rosters as stored."""
        return self.raw_entries(), self.read("task_docs"), self.read("rosters")

    def refreshed_tables(
        self, period: Period
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return `loaded_tables` for a period, with any responses in the payload tables merged on read.

        Snapshot task documents are sorted and added only for tasks referenced in the period.
        """
        raw, docs, rosters = self.loaded_tables()
        if self.has("entry_payloads"):
            overlaps_period = (F.col("from_ms") <= period.eod_ms) & (
                F.col("to_ms") >= period.start_ms
            )
            raw = materialize(
                refresh_raw_entries(
                    self.raw_entries(period),
                    self.entry_responses().filter(overlaps_period),
                )
            )
        if self.has("task_payloads"):
            entries_with_task = filter_entries_with_task(
                filter_period(raw, period.start_ms, period.eod_ms)
            )
            snapshot_docs = filter_referenced_tasks(
                payloads.extract_task_docs(
                    self.task_snapshots(), "run_id", "fetched_at"
                ),
                entries_with_task,
            )
            docs = docs.unionByName(
                number_documents(
                    snapshot_docs, ["run_id"], first=NOT_LOADED_RUN_ID
                ).drop("run_id")
            )
        if self.has("team_payloads"):
            rosters = upsert_rosters(rosters, self.newest_rosters())
        return raw, docs, rosters
