"""Populate a data directory from the API or from saved files.

The first fetch or import creates the three tables that reports read. They may be the only copy of the raw data,
so they are never overwritten. Instead, every fetch appends its responses to the three payload tables, which feed
the refresh jobs and `Inputs.refreshed_tables`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.filesystem import exists, list_folder, touch
from hourloom.operators.entries import (
    filter_entries_with_task,
    filter_reportable_entries,
)
from hourloom.operators.joins import skew_join
from hourloom.operators.members import select_first_team, select_members_or_raise
from hourloom.operators.ordered import add_row_numbers
from hourloom.operators.tasks import number_documents
from hourloom.period import Period
from hourloom.plans.defaults import PAGE_COLUMNS
from hourloom.plans.reports.period_run import Layout, run_period_reports
from hourloom.scratch import materialize
from hourloom.session import default_settings, run_concurrently
from hourloom.sinks.output import Output
from hourloom.sources import saved_files
from hourloom.sources import service as remote
from hourloom.sources.tables import Tables
from hourloom.sources.transport import Service

# Response ID = fetch number * _IDS_PER_FETCH + the response's rank within the fetch.
_IDS_PER_FETCH = 2**32


class FetchResult(NamedTuple):
    """The data from one fetch. Each field has the schema of the stored table with the same name."""

    rosters: DataFrame
    time_entries: DataFrame
    task_docs: DataFrame


def snapshot_tasks(raw_entries: DataFrame, service: Service, out: Output) -> DataFrame:
    """Fetch every task referenced by the raw entries, overwrite the JSON task snapshot, and read it back."""
    return out.write_json(
        "snapshots/tasks",
        remote.lookup_tasks(filter_entries_with_task(raw_entries), service),
    )


def _resume_or_start_fetch(tables: Tables, fetch_key: str) -> tuple[int, str]:
    """Return the number and journal directory of the latest fetch for `fetch_key` if unfinished, else of a new one."""
    journal_root = f"{tables.data_dir}/fetches"
    existing_fetches = [
        name.split("-", 1) for name in list_folder(tables.spark, journal_root)
    ]
    fetch_no = max(
        (int(number) for number, key in existing_fetches if key == fetch_key),
        default=None,
    )
    if fetch_no is None or exists(
        tables.spark, f"{journal_root}/{fetch_no:06d}-{fetch_key}/_FINISHED"
    ):
        # Finished journals may have been expired, so check the stored IDs too to avoid reusing a fetch number.
        max_response_id = (
            tables.has("team_payloads")
            and tables.read("team_payloads").agg(F.max("response_id")).first()[0]
        )
        fetch_no = 1 + max(
            [
                0,
                (max_response_id or 0) // _IDS_PER_FETCH,
                *[int(number) for number, _ in existing_fetches],
            ]
        )
    return fetch_no, f"{journal_root}/{fetch_no:06d}-{fetch_key}"


def _assign_response_ids(responses: DataFrame, name: str, fetch_no: int) -> DataFrame:
    """Assign IDs that are deterministic across restarts, without sorting the response bodies."""
    ids = add_row_numbers(
        responses.select("path"), ["path"], name, first=fetch_no * _IDS_PER_FETCH
    )
    return responses.join(materialize(ids), "path")


def _build_task_snapshots(entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build a snapshot per entry response from the lookups of its referenced tasks, so entry count bounds its size."""
    task_keys = entries.select("run_id", F.col("task_id").alias("task_key")).distinct()
    body = F.concat(
        F.lit("{"),
        F.array_join(F.sort_array(F.collect_list("member")), ","),
        F.lit("}"),
    )
    matched_lookups = skew_join(task_keys, lookups, ["task_key"], "inner")
    return matched_lookups.groupBy("run_id").agg(
        F.max("fetched_at").alias("fetched_at"), body.alias("body")
    )


def fetch_range(
    service: Service,
    tables: Tables,
    from_ms: int,
    to_ms: int,
    member_no: int | None = None,
    accounts: DataFrame | None = None,
) -> FetchResult:
    """Fetch the rosters of `accounts`, their first teams' entries that start in the range, and the referenced tasks.

    An interrupted fetch resumes where it stopped. Once it has finished, the same range and member start a new fetch.
    """
    fetch_no, journal_dir = _resume_or_start_fetch(
        tables, f"{from_ms}_{to_ms}_member-{member_no or 'all'}"
    )
    team_responses = remote.team_responses(
        accounts or remote.get_current_account(tables.spark),
        service,
        f"{journal_dir}/teams",
    )
    try:
        rosters = materialize(remote.parse_roster_responses(team_responses))
        members = select_members_or_raise(rosters, member_no)
    except (remote.ServiceError, ValueError):
        # The journaled rosters are unusable, so mark the fetch finished to make the next attempt refetch them.
        touch(tables.spark, f"{journal_dir}/_FINISHED")
        raise

    entry_responses = _assign_response_ids(
        remote.entry_responses(
            members, from_ms, to_ms, service, f"{journal_dir}/entries"
        ),
        "run_id",
        fetch_no,
    )
    entry_pos = F.shiftleft(F.col("run_id") % _IDS_PER_FETCH, 31) + F.col("item_pos")
    raw_entries = materialize(
        remote.parse_entry_responses(entry_responses, "run_id")
        .withColumn("entry_pos", entry_pos)
        .drop("item", "item_pos")
    )
    reportable_entries = filter_reportable_entries(raw_entries)
    lookups = remote.fetch_task_responses(
        reportable_entries, service, f"{journal_dir}/tasks"
    )
    docs = number_documents(
        remote.parse_task_responses(lookups).withColumn("fetch_no", F.lit(fetch_no)),
        ["fetch_no"],
    )

    assignees = F.array_join(F.col("user_ids").cast("array<string>"), ",")
    run_concurrently(
        tables.spark,
        lambda: tables.add_missing(
            "team_payloads",
            _assign_response_ids(team_responses, "response_id", fetch_no),
        ),
        lambda: tables.add_missing(
            "entry_payloads", entry_responses.withColumn("assignees", assignees)
        ),
        lambda: tables.add_missing(
            "task_payloads", _build_task_snapshots(reportable_entries, lookups)
        ),
    )
    result = FetchResult(rosters, raw_entries.drop("run_id"), docs.drop("fetch_no"))
    for name, df in result._asdict().items():
        if not tables.has(name):
            tables.create(name, df)
    touch(tables.spark, f"{journal_dir}/_FINISHED")
    return result


def fetch_tables(
    service: Service, tables: Tables, period: Period, member_no: int | None = None
) -> DataFrame:
    """Fetch a period, including its last millisecond, for the access key's account.

    Returns the number of task lookups per outcome, since time on a task that was not found has no project.
    """
    result = fetch_range(service, tables, period.start_ms, period.last_ms, member_no)
    return result.task_docs.groupBy("outcome").agg(F.count("*").alias("tasks"))


def fetch_and_report(
    service: Service,
    tables: Tables,
    out: Output,
    period: Period,
    member_no: int | None = None,
    layout: Layout = Layout(grain="instant", page_columns=PAGE_COLUMNS),
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Run the weekly pipeline: fetch a period, store the responses, and write reports from the fetched data only."""
    rosters, raw_entries, docs = fetch_range(
        service, tables, period.start_ms, period.eod_ms, member_no, accounts
    )
    return run_period_reports(
        raw_entries, docs, rosters, out, period, member_no, layout
    )


def _compute_checksum(df: DataFrame) -> tuple:
    return tuple(
        df.agg(
            F.count("*"),
            F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")),
        ).first()
    )


def _create_missing_tables(tables: Tables, **dfs_by_name: DataFrame) -> None:
    """Create the missing tables after verifying by checksum that the existing ones match the given data."""
    for name, df in dfs_by_name.items():
        if tables.has(name) and _compute_checksum(
            tables.read(name)
        ) != _compute_checksum(df):
            raise FileExistsError(
                f"{tables.path(name)} holds other data already; choose a new data folder"
            )
    for name, df in dfs_by_name.items():
        if not tables.has(name):
            tables.create(name, df)


def restore_tables(
    entries_path: str,
    tasks_path: str,
    tables: Tables,
    teams_path: str | None = None,
    lines: bool | None = None,
) -> None:
    """Load saved snapshots or responses idempotently. Nothing is written unless all inputs are valid.

    Entries in a response are assigned to the first roster's first team, or to an empty team ID without `teams_path`.
    """
    team_id, roster_tables = "", {}
    if teams_path:
        roster_tables["rosters"] = saved_files.scan_teams(
            tables.spark, teams_path, lines
        )
        first_team = (
            select_first_team(roster_tables["rosters"])
            .filter(F.col("account_id") == 0)
            .select("team_id")
            .dropna()
            .first()
        )
        if first_team is None:
            raise ValueError(f"{teams_path} names no team")
        team_id = first_team.team_id
    # Every row is staged before it is stored, so zstd's higher compression ratio saves I/O at several steps.
    with default_settings(
        tables.spark, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        raw_entries = saved_files.scan_time_entries(
            tables.spark, entries_path, team_id, lines
        )
        docs = saved_files.scan_tasks(
            tables.spark, tasks_path, lines, by_precedence=True
        )
        _create_missing_tables(
            tables, time_entries=raw_entries, task_docs=docs, **roster_tables
        )
