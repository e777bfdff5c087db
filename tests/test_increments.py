"""Check that periodic jobs run incrementally, recover from interruptions and are idempotent."""

from datetime import UTC, date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from hourloom.plans.catalog import get_all_jobs
from hourloom.plans.refresh.publishing import WEEKLY_REPORTS
from hourloom.sinks import commit_table
from hourloom.sinks.commit_table import CommitTable, TableSpec
from tests.builders import (
    DAY,
    HOUR,
    add_file,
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
JAN_7, JAN_14, JAN_21 = (date(2019, 1, day) for day in (7, 14, 21))
WEEKLY_ENTRIES = [entry(n, at("2019-01-07 09:00") + 7 * n * DAY) for n in range(3)]
LOOKUP_TABLES = {
    "task_docs": [doc(1, "t1")],
    "rosters": [roster(1, team("T1", (1, "Ana")))],
}


@pytest.fixture
def opened(monkeypatch):
    """Record the commit table folders scanned during the test."""
    scanned_folders = []
    original_scan = CommitTable._scan

    def record_scan(table, folders):
        folders = list(folders)
        scanned_folders.extend(folders)
        return original_scan(table, folders)

    monkeypatch.setattr(CommitTable, "_scan", record_scan)
    return scanned_folders


@pytest.fixture
def entry_scans(monkeypatch):
    """Record the filters pushed down to each `time_entries` scan that feeds a write."""
    filters = []
    original_init = DataFrameWriter.__init__

    def record_pushed_filters(writer, df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in (leaves.apply(n) for n in range(leaves.size())):
            if leaf.nodeName().startswith(
                "Scan parquet"
            ) and "time_entries.parquet" in str(leaf.relation().location()):
                filters.append(leaf.metadata().apply("PushedFilters"))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_pushed_filters)
    return filters


def is_bounded(filters):
    return (
        "GreaterThanOrEqual(time_start," in filters
        and "LessThanOrEqual(time_start," in filters
    )


def test_weekly_run_scans_its_period_once(spark, sample_dir, entry_scans):
    JOBS["timesheet_report"](spark, sample_dir)
    assert list(map(is_bounded, entry_scans)) == [True]


@pytest.mark.parametrize(
    "name", ["requested_reports_batch", "requested_timesheets_batch", "stale_reports"]
)
def test_request_jobs_push_down_time_range_filters(
    spark, sample_dir, entry_scans, name
):
    JOBS[name](spark, sample_dir).write.save(format="noop", mode="append")
    assert set(map(is_bounded, entry_scans)) == {True}


def test_resumed_backfill_skips_completed_weeks(spark, tmp_path, entry_scans):
    input_dir = write_tables(
        tmp_path / "data",
        time_entries=[*WEEKLY_ENTRIES, entry(9, "2019-07-01 09:00")],
        **LOOKUP_TABLES,
    )
    assert (
        JOBS["weekly_report_backfill"](
            spark, input_dir, str(tmp_path), max_steps=1
        ).count()
        == 3
    )
    entry_scans.clear()
    assert JOBS["weekly_report_backfill"](spark, input_dir, str(tmp_path)).count() == 4
    assert entry_scans and all(
        f"GreaterThanOrEqual(time_start,{at('2019-07-01')})" in scan
        for scan in entry_scans
    )


def test_refreshing_one_week_reads_only_that_week(spark, tmp_path, opened, monkeypatch):
    input_dir = write_tables(
        tmp_path / "data",
        time_entries=WEEKLY_ENTRIES,
        entry_payloads=[response(1, "2019-01-14", [])],
    )
    monkeypatch.setattr(CommitTable, "merge", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        JOBS["period_refresh"](spark, input_dir, str(tmp_path))
    scanned_df = spark.read.parquet(
        *[str(tmp_path / "refreshed_entries" / folder) for folder in opened]
    )
    assert collect_sorted(scanned_df, "time_id") == [("e1",)]


@pytest.mark.parametrize(
    "name", ["stream_daily_timesheet", "stream_work_sessions", "stream_weekly_overtime"]
)
def test_micro_batch_does_not_scan_earlier_weeks(spark, tmp_path, opened, name):
    for rows in (WEEKLY_ENTRIES[:2], WEEKLY_ENTRIES[2:]):
        opened.clear()
        result_df = JOBS[name](
            spark,
            write_tables(tmp_path / "data", time_entries=rows, **LOOKUP_TABLES),
            str(tmp_path),
        )
    assert len(opened) == len(result_df.inputFiles())


@pytest.mark.parametrize("keys", [[], ["n"]])
def test_listing_and_file_counts_stay_bounded_as_commits_accumulate(
    spark, tmp_path, monkeypatch, keys
):
    list_folder_spy = Mock(side_effect=commit_table.list_folder)
    monkeypatch.setattr(commit_table, "list_folder", list_folder_spy)
    table = CommitTable(
        spark,
        str(tmp_path),
        TableSpec("numbers", "n BIGINT", keys, part="n % 2"),
        compact_every=3,
    )
    for version in range(12):
        list_folder_spy.reset_mock()
        (table.merge if keys else table.append)(
            spark.range(2 * version, 2 * version + 2).toDF("n")
        )
        assert (
            len(table.read(parts={0}).inputFiles()) <= 3
            and list_folder_spy.call_count <= 2
        )
    assert collect_sorted(table.read()) == [(n,) for n in range(24)]


def test_publishing_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    updated_entry = entry(1, "2019-01-14 09:00", 2 * HOUR)
    runs = [
        response(1, "2019-01-07", WEEKLY_ENTRIES[:1]),
        response(2, "2019-01-14", [updated_entry]),
        response(3, "2019-01-21", []),
    ]
    runs.append(response(4, "2019-01-07", []) | {"http_status": 500})
    input_dir = write_tables(
        tmp_path / "data",
        time_entries=WEEKLY_ENTRIES,
        entry_payloads=runs,
        **LOOKUP_TABLES,
    )
    published_dir = tmp_path / "published"
    original_create_file = commit_table.create_file

    def fail_on_reports_commit(session, path, content):
        if path.endswith("reports/versions/000000000001.json"):
            raise InterruptedError
        original_create_file(session, path, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(commit_table, "create_file", fail_on_reports_commit)
        JOBS["incremental_report_run"](spark, input_dir, str(tmp_path))
    assert (
        collect_sorted(
            CommitTable(spark, str(published_dir), WEEKLY_REPORTS).read(), "duration_ms"
        )
        == [(HOUR,)] * 3
    )

    for _ in range(2):
        reports_df = JOBS["incremental_report_run"](spark, input_dir, str(tmp_path))
        assert collect_sorted(reports_df, "week_start", "hours", "reissued") == [
            (JAN_7, 1.0, False),
            (JAN_14, 2.0, True),
        ]
    notices_df = spark.read.parquet(str(published_dir / "notices"))
    assert collect_sorted(notices_df) == [
        ("T1", JAN_14, "reissued", 1),
        ("T1", JAN_21, "withdrawn", 1),
    ]
    assert collect_sorted(
        spark.read.parquet(str(published_dir / "rejected_entry_responses")), "run_id"
    ) == [(4,)]


def test_closed_weeks_are_immutable(spark, tmp_path):
    def fetched_on(day):
        return {"fetched_at": datetime(2019, 1, day, 12, tzinfo=UTC)}

    def run_weekly_close(**options):
        ledger_df = JOBS["weekly_close_ledger"](
            spark, input_dir, str(tmp_path), **options
        )
        return collect_sorted(
            ledger_df, "close_week", "project", "posted_hours", "balance_hours"
        )

    start = "2019-01-07 09:00"
    entry_versions = [
        entry(1, start, 2 * HOUR, **fetched_on(8)),
        entry(2, start, 3 * HOUR, time_id="e1", **fetched_on(15)),
    ]
    task_versions = [
        doc(1, "t1", "Alpha", **fetched_on(8)),
        doc(2, "t1", "Beta", **fetched_on(16)),
    ]
    input_dir = write_tables(
        tmp_path / "data", time_entries=entry_versions, task_docs=task_versions
    )
    after_first_close = [(JAN_7, "Alpha", 2.0, 2.0)]
    after_second_close = [
        *after_first_close,
        (JAN_14, "Alpha", -2.0, 0.0),
        (JAN_14, "Beta", 3.0, 3.0),
    ]
    assert run_weekly_close(through=date(2019, 1, 13)) == after_first_close
    assert run_weekly_close() == after_second_close
    add_file(input_dir, "time_entries", [entry(3, start, **fetched_on(9))])
    assert run_weekly_close() == after_second_close
    assert run_weekly_close(through=JAN_21) == [
        *after_second_close,
        (JAN_21, "Beta", 1.0, 4.0),
    ]
