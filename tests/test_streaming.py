"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hourloom.filesystem import list_folder
from hourloom.plans.catalog import get_job_sql
from hourloom.plans.inputs import Inputs
from hourloom.plans.live import jobs as live
from hourloom.scratch import get_shared_dir
from hourloom.sinks.commit_table import CommitTable
from hourloom.sources.payloads import filter_rejected
from hourloom.streaming.entries import REJECTED_RESPONSES
from hourloom.streaming.people import OVERTIME_ALERTS
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    HOUR,
    MINUTE,
    add_file,
    at,
    doc,
    entry,
    collect_sorted,
    write_tables,
)
from tests.comparison import assert_matches_sql

STREAMED_TABLES = {
    live.stream_entry_ingest: ["entry_payloads"],
    live.stream_latest_entries: ["time_entries"],
    live.stream_daily_timesheet: ["time_entries"],
    live.stream_project_totals: ["time_entries", "task_docs"],
    live.stream_work_sessions: ["time_entries"],
    live.stream_weekly_overtime: ["time_entries"],
    live.stream_report_requests: ["report_requests"],
}


def stop_after_first_commit(patch):
    original_commit = CommitTable._commit

    def commit_then_raise(*args):
        original_commit(*args)
        raise InterruptedError("stopped by the test")

    patch.setattr(CommitTable, "_commit", commit_then_raise)


@pytest.mark.parametrize("job", STREAMED_TABLES)
@pytest.mark.parametrize("compacts", [False, True])
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    spark, tmp_path, monkeypatch, job, compacts
):
    monkeypatch.setattr(CommitTable, "_worth_compacting", lambda *_: compacts)
    tables = generate_edge_case_tables(seed=2)
    stream_inputs = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = str(tmp_path / "out")
    for rows in stream_inputs.values():
        random.Random(0).shuffle(rows)

    for batch_index in range(3):
        for name, rows in stream_inputs.items():
            add_file(data_dir, name, rows[batch_index::3])
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped by the test"
            ):
                stop_after_first_commit(patch)
                job(spark, data_dir, output_dir)
        else:
            result_df = job(spark, data_dir, output_dir)
    assert assert_matches_sql(result_df, get_job_sql(job), data_dir) > 0

    if job is live.stream_weekly_overtime:
        alerts_df = CommitTable(spark, output_dir, OVERTIME_ALERTS).read()
        assert collect_sorted(alerts_df, "user_id", "week_start") == collect_sorted(
            result_df, "user_id", "week_start"
        )
    if job is live.stream_entry_ingest:
        quarantine_df = CommitTable(spark, output_dir, REJECTED_RESPONSES).read()
        assert collect_sorted(quarantine_df) == collect_sorted(
            filter_rejected(Inputs(spark, data_dir).entry_responses())
        )


def run_job_with_tables(spark, job, folder: Path, **tables):
    return job(spark, write_tables(folder / "data", **tables), str(folder / "out"))


def test_late_entry_merges_two_sessions(spark, tmp_path):
    initial_entries = [
        entry(1, "2019-01-07 08:00"),
        entry(2, "2019-01-07 11:00"),
        entry(3, "2019-01-07 12:30:00.001"),
    ]
    assert (
        run_job_with_tables(
            spark, live.stream_work_sessions, tmp_path, time_entries=initial_entries
        ).count()
        == 3
    )
    merged_df = run_job_with_tables(
        spark,
        live.stream_work_sessions,
        tmp_path,
        time_entries=[entry(4, "2019-01-07 09:30")],
    )
    assert collect_sorted(merged_df, "start_ms", "end_ms", "entries") == [
        (at("2019-01-07 08:00"), at("2019-01-07 12:00"), 3),
        (at("2019-01-07 12:30") + 1, at("2019-01-07 13:30") + 1, 1),
    ]


def test_late_entry_updates_threshold_crossing_time_without_duplicate_alert(
    spark, tmp_path
):
    batches = [
        (entry(1, "2019-01-08 00:00", 40 * HOUR), []),
        (entry(2, "2019-01-11 08:00", 30 * MINUTE), [(40.5, at("2019-01-11 08:00"))]),
        (entry(3, "2019-01-07 08:00", 30 * MINUTE), [(41.0, at("2019-01-08 00:00"))]),
    ]
    for row, expected in batches:
        result_df = run_job_with_tables(
            spark, live.stream_weekly_overtime, tmp_path, time_entries=[row]
        )
        assert collect_sorted(result_df, "hours", "crossed_ms") == expected
    alerts_table = CommitTable(spark, str(tmp_path / "out"), OVERTIME_ALERTS)
    assert collect_sorted(alerts_table.read(), "hours") == [(40.5,)]


def test_project_totals_attribute_hours_to_latest_task_list(spark, tmp_path):
    batches = [
        ({"time_entries": [entry(1, "2019-01-07 08:00")]}, None),
        ({"task_docs": [doc(5, "t1", list_id="first")]}, "first"),
        ({"task_docs": [doc(9, "t1", list_id="second")]}, "second"),
        ({"task_docs": [doc(7, "t1", list_id="outdated")]}, "second"),
    ]
    for tables, list_id in batches:
        assert collect_sorted(
            run_job_with_tables(spark, live.stream_project_totals, tmp_path, **tables)
        ) == [(list_id, 1, 1, 1.0)]


def test_stream_processes_file_with_old_mtime_and_cleans_up_scratch_files(
    spark, tmp_path
):
    initial_scratch_listing = list_folder(spark, get_shared_dir(spark))
    run_job_with_tables(
        spark,
        live.stream_work_sessions,
        tmp_path,
        time_entries=[entry(1, "2019-01-07 08:00")],
    )
    add_file(tmp_path / "data", "time_entries", [entry(2, "2019-01-08 08:00")])
    os.utime(
        max((tmp_path / "data" / "time_entries.parquet").iterdir()), (10**9, 10**9)
    )
    assert run_job_with_tables(spark, live.stream_work_sessions, tmp_path).count() == 2
    assert list_folder(spark, get_shared_dir(spark)) == initial_scratch_listing


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", time_entries=[entry(1, "2019-01-07 08:00", -HOUR)]
    )
    add_file(
        tmp_path / "later", "time_entries", [entry(2, "2019-01-07 08:00", time_id="e1")]
    )
    (update_file,) = (tmp_path / "later").rglob("part-*")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live.stream_latest_entries,
            spark,
            data_dir,
            str(tmp_path / "out"),
            "100 milliseconds",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            Path(data_dir, "time_entries.parquet", "later.parquet").hardlink_to(
                update_file
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted(future.result(), "time_id", "running", "deliveries") == [
        ("e1", False, 2)
    ]
