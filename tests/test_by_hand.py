"""Check job results and side outputs against hand-computed values for seven synthetic entries."""

import json
from datetime import UTC, date, datetime

import pytest

from hourloom.plans.catalog import get_all_jobs
from hourloom.sinks.commit_table import CommitTable
from hourloom.streaming.requests import REFUSED_REQUESTS
from tests.builders import (
    FETCHED_AT,
    HOUR,
    ZONE,
    at,
    doc,
    entry,
    response,
    roster,
    collect_sorted,
    team,
    write_tables,
)

JOBS = get_all_jobs()
ANA, BO = (1, "Ana"), (2, "Bo")
JAN, FEB = date(2019, 1, 1), date(2019, 2, 1)
JAN_7 = date(2019, 1, 7)
JAN_14 = date(2019, 1, 14)
FEB_4 = date(2019, 2, 4)
LAST_SECOND = "2019-02-04 23:59:59.500"


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    request_defaults = {
        "account_id": 1,
        "requested_at": datetime(2019, 1, 14, tzinfo=UTC),
        "time_zone": ZONE,
        "lang": "en",
    }
    refetched = [entry(1, "2019-01-07 09:00", 3 * HOUR), entry(9, "2019-01-07 15:00")]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        time_entries=[
            entry(1, "2019-01-07 09:00", 2 * HOUR),
            entry(2, "2019-01-07 10:00", task_id="t2", time_end=None),
            entry(3, "2019-01-14 09:00", 3 * HOUR),
            entry(4, "2019-01-14 09:00", time_id="e3"),
            entry(5, "2019-02-04 09:00", 4 * HOUR, BO, "t3"),
            entry(6, "2019-01-15 09:00", task="0"),
            entry(7, LAST_SECOND, user=BO, task_id="t9"),
        ],
        task_docs=[
            doc(1, "t1", "Alpha", "l1"),
            doc(2, "t2", "Beta", "l2"),
            doc(3, "t3", "Alpha", "l3"),
        ],
        rosters=[roster(1, team("T1", ANA, BO))],
        report_requests=[
            {
                "request_id": 1,
                "start_text": "2019-01-07",
                "end_text": "2019-01-13",
                "member_choice": "1",
                **request_defaults,
            },
            {
                "request_id": 2,
                "start_text": "2019-01-13",
                "end_text": "2019-01-07",
                **request_defaults,
            },
        ],
        entry_payloads=[
            response(1, "2019-01-07", refetched),
            response(2, "2019-01-07", []) | {"body": '{"data": ['},
        ],
        task_payloads=[
            {
                "run_id": 1,
                "fetched_at": FETCHED_AT,
                "body": json.dumps({"t1": {"id": "t1", "list": {"name": "Gamma"}}}),
            },
            {"run_id": 3, "fetched_at": FETCHED_AT, "body": '{"t3": {"id": "t3"'},
        ],
        team_payloads=[
            {
                "response_id": 1,
                "account_id": 1,
                "fetched_at": FETCHED_AT,
                "http_status": 500,
                "body": '{"teams": []}',
            },
            {
                "response_id": 2,
                "account_id": 7,
                "fetched_at": FETCHED_AT,
                "http_status": 200,
                "body": '{"teams": []}',
            },
        ],
    )


def fetch_delay_ms(start):
    return at("2019-03-10", "UTC") - at(start)


EXPECTED_RESULTS = {
    "user_totals": [("Ana", 4, 7 * HOUR, 7.0), ("Bo", 2, 5 * HOUR, 5.0)],
    "project_hours": [
        ("Ana", "Alpha", 6.0),
        ("Ana", "Beta", 1.0),
        ("Bo", "Alpha", 4.0),
    ],
    "archived_run_replay": [(1, "Ana", "Gamma", "Design", 2, 4.0)],
    "report_file_names": [
        (1, "Ana", "tasks", "Ana - tasks Jan 07 - Jan 13.csv", False),
        (1, "Ana", "timesheet", "Ana - timesheet Jan 07 - Jan 13.csv", False),
    ],
    "requested_reports_batch": [
        (1, "Ana", "Alpha", 2.0, 2 / 3),
        (1, "Ana", "Beta", 1.0, 1 / 3),
    ],
    "stale_reports": [(1, "Ana", 0.0, 2, 3.0)],
    "refetch_differences": [
        (1, "e1", "edited", 2 * HOUR, 3 * HOUR),
        (1, "e2", "removed", HOUR, None),
        (1, "e9", "added", None, HOUR),
    ],
    "incremental_report_run": [
        ("T1", JAN_7, "Ana", "Gamma", 4.0, True),
        ("T1", JAN_14, "Ana", "Gamma", 4.0, True),
        ("T1", FEB_4, "Bo", "Alpha", 4.0, False),
    ],
    "project_weekly_statement": [
        ("T1", "Alpha", JAN_7, 2.0, 1, 1, 2.0),
        ("T1", "Alpha", JAN_14, 4.0, 1, 1, 6.0),
        ("T1", "Alpha", FEB_4, 4.0, 1, 1, 10.0),
        ("T1", "Beta", JAN_7, 1.0, 1, 1, 1.0),
    ],
    "dashboard_weekly_indicators": [
        ("T1", JAN_7, 2, 1, 2, 3.0, 3.0, 0.0, None),
        ("T1", JAN_14, 2, 1, 1, 4.0, 4.0, 3.0, 1 / 3),
        ("T1", FEB_4, 2, 1, 1, 5.0, 5.0, 0.0, None),
    ],
    "hierarchy_rollup": [
        ("all", None, None, None, 6, 2, 12.0),
        ("folder", None, None, None, 1, 1, 1.0),
        ("folder", "s1", "f1", None, 5, 2, 11.0),
        ("list", None, None, None, 1, 1, 1.0),
        ("list", "s1", "f1", "l1", 3, 1, 6.0),
        ("list", "s1", "f1", "l2", 1, 1, 1.0),
        ("list", "s1", "f1", "l3", 1, 1, 4.0),
        ("space", None, None, None, 1, 1, 1.0),
        ("space", "s1", None, None, 5, 2, 11.0),
    ],
    "top_tasks_per_project": [
        ("T1", "Alpha", 1, "t1", "Design", 6.0, 0.6),
        ("T1", "Alpha", 2, "t3", "Design", 4.0, 0.4),
        ("T1", "Beta", 1, "t2", "Design", 1.0, 1.0),
    ],
    "project_staffing": [
        ("T1", "Alpha", JAN, 1, 1, 0, 1, 1.0),
        ("T1", "Alpha", FEB, 1, 1, 0, 2, 1.0),
        ("T1", "Beta", JAN, 1, 1, 0, 1, 1.0),
    ],
    "hour_of_week_heatmap": [
        ("T1", 1, 9, 4, 10.0, 4 / 6),
        ("T1", 1, 10, 1, 1.0, 1 / 6),
        ("T1", 1, 23, 1, 1.0, 1 / 6),
    ],
    "project_switches": [
        (1, JAN_7, 2, 2, 1, 2.0),
        (1, JAN_14, 2, 1, 0, 4.0),
        (2, FEB_4, 1, 1, 0, 4.0),
    ],
    "booking_gaps": [(1, date(2019, 1, 8), date(2019, 1, 11), 4)],
    "overlapping_entries": [(2, 1, 1, HOUR), (4, 1, 3, HOUR)],
    "peak_concurrent_timers": [
        ("T1", JAN_7, 2, at("2019-01-07 10:00")),
        ("T1", JAN_14, 2, at("2019-01-14 09:00")),
        ("T1", date(2019, 1, 15), 1, at("2019-01-15 09:00")),
        ("T1", FEB_4, 1, at("2019-02-04 09:00")),
    ],
    "unreported_time_reconciliation": [
        ("T1", "blocked", 1, 1.0),
        ("T1", "no_document", 1, 1.0),
        ("T1", "reported", 5, 11.0),
    ],
    "period_gap_entries": [(7, "T1", 2, FEB_4, at(LAST_SECOND), 1.0)],
    "task_lookup_retry_list": [("t9", 1, 0, None, None, "never_asked", 1.0)],
    "namesake_collisions": [
        ("project", "Alpha", "l1", 2, 6.0),
        ("project", "Alpha", "l3", 2, 4.0),
    ],
    "duplicate_entries": [("e3", 2, 2, 3, 4, 3.0)],
    "duration_mismatches": [(2, "e2", 1, "no_end", HOUR, None)],
    "late_entry_profile": [
        (
            "T1",
            JAN,
            4,
            4,
            fetch_delay_ms("2019-01-14 09:00"),
            fetch_delay_ms("2019-01-07 09:00"),
            fetch_delay_ms("2019-01-07 09:00"),
        ),
        (
            "T1",
            FEB,
            2,
            2,
            fetch_delay_ms(LAST_SECOND),
            fetch_delay_ms("2019-02-04 09:00"),
            fetch_delay_ms("2019-02-04 09:00"),
        ),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, data, name):
    assert collect_sorted(JOBS[name](spark, data)) == EXPECTED_RESULTS[name]


def test_extract_counts_and_approx_heavy_tasks(spark, data):
    assert collect_sorted(JOBS["extract_counts"](spark, data).drop("fetched_at")) == [
        ("T1", 7, 1, 4)
    ]
    heavy_tasks = collect_sorted(JOBS["approx_heavy_tasks"](spark, data))
    assert [row[1:3] for row in heavy_tasks] == [
        ("t1", 3),
        ("t2", 1),
        ("t3", 1),
        ("t9", 1),
    ]


def test_rolling_workload_and_missing_timesheets(spark, data):
    rolling_df = JOBS["rolling_workload"](spark, data).filter(
        "user_id = 1 AND work_date IN ('2019-01-13', '2019-01-14')"
    )
    assert collect_sorted(rolling_df) == [
        (1, date(2019, 1, 13), 0.0, 3.0, 3.0),
        (1, JAN_14, 4.0, 4.0, 7.0),
    ]
    missing_df = JOBS["missing_timesheets"](spark, data).filter(
        "week_start IN ('2019-01-14', '2019-02-04')"
    )
    assert collect_sorted(missing_df) == [
        ("T1", 1, FEB_4, JAN_14),
        ("T1", 2, JAN_14, None),
    ]


def test_duration_outliers_exceed_q3_plus_three_iqr(spark, tmp_path):
    rows = [
        entry(n, "2019-01-07 09:00", ms)
        for n, ms in enumerate([10] * 9 + [20] * 9 + [50, 51])
    ]
    assert collect_sorted(
        JOBS["duration_outliers"](spark, write_tables(tmp_path, time_entries=rows))
    ) == [(19, 1, 51, 10, 20)]


TRUNCATED_SNAPSHOT = (
    "rejected_task_snapshots",
    "run_id body reason",
    [(3, '{"t3": {"id": "t3"', "malformed")],
)
REVERSED_REQUEST = (
    "refused_requests",
    "request_id start_text verdict",
    [(2, "2019-01-13", "reversed")],
)
EXPECTED_QUARANTINE = {
    "ingest_entry_payloads": (
        "rejected_entry_responses",
        "run_id body reason",
        [(2, '{"data": [', "malformed")],
    ),
    "ingest_task_payloads": TRUNCATED_SNAPSHOT,
    "ingest_team_payloads": (
        "rejected_team_responses",
        "response_id reason",
        [(1, "http_error"), (2, "no_team")],
    ),
    "task_dimension_upsert": TRUNCATED_SNAPSHOT,
    "request_validation": REVERSED_REQUEST,
    "requested_reports_batch": REVERSED_REQUEST,
    "requested_timesheets_batch": REVERSED_REQUEST,
    "archived_run_replay": (
        "unusable_run_documents",
        "run_id document reason",
        [
            (2, "entries", "malformed"),
            (2, "tasks", "missing"),
            (3, "tasks", "malformed"),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_QUARANTINE)
def test_job_quarantines_invalid_records(spark, data, tmp_path, name):
    table, columns, expected = EXPECTED_QUARANTINE[name]
    JOBS[name](spark, data, str(tmp_path))
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / table)), *columns.split())
        == expected
    )


def test_request_stream_logs_rejected_requests(spark, data, tmp_path):
    assert collect_sorted(
        JOBS["stream_report_requests"](spark, data, str(tmp_path))
    ) == [(1, "Ana", 2, 3.0)]
    assert (
        collect_sorted(
            CommitTable(spark, str(tmp_path), REFUSED_REQUESTS).read(),
            *REVERSED_REQUEST[1].split(),
        )
        == REVERSED_REQUEST[2]
    )


def read_csv_lines(directory):
    return [
        line
        for path in sorted(directory.glob("*.csv"))
        for line in path.read_text().splitlines()
    ]


def test_weekly_statement_csv_contents(spark, data, tmp_path):
    JOBS["project_weekly_statement"](spark, data, str(tmp_path))
    assert read_csv_lines(tmp_path / "weekly_statements" / "week_start=2019-01-07") == [
        "team_id,project,hours,people,tasks,hours_to_date",
        "T1,Alpha,2.0,1,1,2.0",
        "T1,Beta,1.0,1,1,1.0",
    ]


def test_monthly_csv_has_blank_cells_and_ends_with_totals(spark, data, tmp_path):
    def format_day_cells(default, hours_by_day):
        return ",".join(hours_by_day.get(day, default) for day in range(1, 32))

    JOBS["monthly_timesheet_export"](spark, data, str(tmp_path))
    assert read_csv_lines(tmp_path / "monthly_timesheets" / "month_start=2019-01-01")[
        1:
    ] == [
        f"Ana,Alpha,false,{format_day_cells('', {7: '2.0', 14: '4.0'})},6.0",
        f"Ana,Beta,false,{format_day_cells('', {7: '1.0'})},1.0",
        f"Ana,Total,true,{format_day_cells('0.0', {7: '3.0', 14: '4.0'})},7.0",
    ]
    february_lines = read_csv_lines(
        tmp_path / "monthly_timesheets" / "month_start=2019-02-01"
    )
    assert (
        february_lines[-1]
        == f"Bo,Total,true,{format_day_cells('0.0', {4: '4.0', 29: '', 30: '', 31: ''})},4.0"
    )
