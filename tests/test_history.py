"""Test time- and order-dependent logic on minimal datasets."""

import json
from datetime import UTC, datetime, timedelta

from hourloom.operators import members, refresh, tasks
from hourloom.operators.entries import filter_reportable_entries
from hourloom.plans.refresh import jobs
from hourloom.sources import payloads
from tests.builders import (
    FETCHED_AT,
    HOUR,
    doc,
    entry,
    frame,
    roster,
    collect_sorted,
    team,
    write_tables,
)

NOON = datetime(2019, 1, 7, 12, tzinfo=UTC)
NOON_MS = int(NOON.timestamp()) * 1000


def run(run_id, from_ms, to_ms, start_times, status=200):
    body = json.dumps(
        {
            "data": [
                {"id": f"r{start}", "start": start, "user": {"id": 1}}
                for start in start_times
            ]
        }
    )
    scope = {"team_id": "T1", "from_ms": from_ms, "to_ms": to_ms, "assignees": "1"}
    return {
        "run_id": run_id,
        **scope,
        "fetched_at": FETCHED_AT,
        "http_status": status,
        "body": body,
    }


def test_entries_join_latest_task_version_as_of_start_time(cluster_like):
    versions = [
        ("First", -1),
        ("Replaced", 0),
        ("At noon", 0),
        (None, 1),
        ("Today", 2 * HOUR * 1000),
    ]
    docs = [
        doc(n, "t1", name, fetched_at=NOON + timedelta(microseconds=offset_us))
        for n, (name, offset_us) in enumerate(versions)
    ]
    raw_df = frame(
        cluster_like,
        "time_entries",
        [entry(n, NOON_MS + n - 2, n * HOUR) for n in (1, 2, 3)],
    )
    result_df = tasks.compute_hours_as_booked(
        filter_reportable_entries(raw_df), frame(cluster_like, "task_docs", docs)
    )
    assert collect_sorted(result_df, "booked_project", "current_project", "hours") == [
        (None, "Today", 3.0),
        ("At noon", "Today", 2.0),
        ("First", "Today", 1.0),
    ]


def test_each_run_overwrites_only_its_own_scope(spark, tmp_path):
    existing_entries = [
        entry(1, 9),
        entry(2, 10),
        entry(3, 20, user=(2, "Bo")),
        entry(4, 45),
        entry(5, 60),
    ]
    runs = [
        run(1, 10, 30, [5, 15, 15, 25]),
        run(2, 20, 40, [35]),
        run(3, 41, 50, []),
        run(4, 0, 99, [], status=500),
    ]
    refreshed_df = jobs.period_refresh(
        spark,
        write_tables(tmp_path, time_entries=existing_entries, entry_payloads=runs),
    )
    assert collect_sorted(refreshed_df, "run_id", "start_ms") == [
        (None, 9),
        (None, 20),
        (None, 60),
        (1, 15),
        (1, 15),
        (2, 35),
    ]


def test_failed_fetch_is_recovered_only_by_later_success_of_same_request(cluster_like):
    statuses = [200, None, 429, 200, 200, 500]
    runs = [run(n, 0, 9, [], status) for n, status in enumerate(statuses)] + [
        run(9, 0, 10, [])
    ]
    failed_df = refresh.find_failed_fetches(
        payloads.check_entry_responses(frame(cluster_like, "entry_payloads", runs))
    )
    assert collect_sorted(failed_df, "run_id", "recovered_by") == [
        (1, 3),
        (2, 3),
        (5, None),
    ]


def test_failed_roster_response_does_not_remove_members(spark, tmp_path):
    rosters = [roster(n, team("T1", (1, "Ana"), (2, "Bo"))) for n in (1, 2)]
    updated_body = json.dumps({"teams": [team("T1", (1, "Ana B"), (3, "Cy"))]})
    response_bodies = [(1, updated_body), (1, '{"teams": ['), (2, '{"err": "made up"}')]
    responses = [
        {
            "response_id": n,
            "account_id": account_id,
            "fetched_at": FETCHED_AT,
            "http_status": 200,
            "body": body,
        }
        for n, (account_id, body) in enumerate(response_bodies)
    ]
    input_dir = write_tables(
        tmp_path / "data", rosters=rosters, team_payloads=responses
    )
    changes_df = jobs.roster_changes(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted(changes_df, "user_id", "change_kind") == [
        (1, "renamed"),
        (2, "left"),
        (3, "joined"),
    ]
    members_df = spark.read.parquet(str(tmp_path / "out" / "members"))
    assert collect_sorted(members_df, "account_id", "user_name") == [
        (1, "Ana B"),
        (1, "Cy"),
        (2, "Ana"),
        (2, "Bo"),
    ]


def test_assignee_lists_preserve_order_and_duplicates_but_skip_nulls(spark):
    rosters_df = frame(
        spark,
        "rosters",
        [roster(1, team("T1", (9, "Bo"), (None, "No id"), (3, "Ana"), (9, "Bo")))],
    )
    assert collect_sorted(
        members.build_assignee_lists(rosters_df).drop("account_id")
    ) == [
        (members.ALL_MEMBERS, "9,3,9", 3),
        (1, "9", 1),
        (2, "", 0),
        (3, "3", 1),
        (4, "9", 1),
    ]
