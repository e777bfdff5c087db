"""Tests for sinks: lossless round trips, safe overwrites, atomic commits and idempotent merges."""

from datetime import date
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hourloom import Period
from hourloom.operators.dashboard import totals_by_hour_of_week
from hourloom.operators.refresh import weekly_totals
from hourloom.plans.catalog import get_job_sql
from hourloom.plans.dashboard.jobs import hour_of_week_heatmap
from hourloom.plans.loading import jobs as loading
from hourloom.plans.refresh import jobs as refresh
from hourloom.plans.reports import jobs as reports
from hourloom.scratch import get_shared_dir
from hourloom.sinks import person_files
from hourloom.sinks.commit_table import CommitTable, TableSpec
from hourloom.sinks.output import Output
from tests.awkward_data import NAMES
from tests.builders import (
    ZONE,
    at,
    doc,
    entry,
    roster,
    collect_sorted,
    team,
    write_tables,
)
from tests.comparison import assert_matches_sql

KEY_VALUE_SCHEMA = "key STRING, value INT"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [name for name in NAMES if name is not None] + [
        "\n",
        "\r",
        " ",
        '"',
        ",",
        "﻿a",
        "a\0b",
        '\\"',
        "\t",
    ]
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)],
        "first STRING, n INT, last STRING",
    )
    output = Output(spark, str(tmp_path))
    output.write_csv("report", df)
    assert collect_sorted(output.read_csv("report", df.schema)) == collect_sorted(df)


def test_files_sorted_by_name_preserve_row_order(cluster_like, awkward_dir, tmp_path):
    row_count = reports.ordered_task_hours(
        cluster_like, awkward_dir, str(tmp_path)
    ).count()
    files = sorted(
        path.name for path in (tmp_path / "ordered_task_hours").glob("*.csv")
    )
    output = Output(cluster_like, str(tmp_path))
    schema = "pos BIGINT, name STRING, project STRING, task STRING, h DOUBLE"
    positions = [
        row.pos
        for name in files
        for row in output.read_csv(f"ordered_task_hours/{name}", schema).collect()
    ]
    assert len(files) > 1
    assert positions == list(range(1, row_count + 1))


def test_snapshot_fully_overwrites_previous_snapshot(spark, awkward_dir, tmp_path):
    loading.snapshot_time_entries(spark, awkward_dir, str(tmp_path / "out"))
    new_data_dir = write_tables(
        tmp_path / "later", time_entries=[entry(1, "2019-01-07 09:00")]
    )
    assert collect_sorted(
        loading.snapshot_time_entries(spark, new_data_dir, str(tmp_path / "out")),
        "time_id",
    ) == [("e1",)]


def test_write_table_refuses_to_overwrite_externally_written_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "report"))
    with pytest.raises(FileExistsError):
        Output(spark, str(tmp_path)).write_table("report", spark.range(1))
    assert spark.read.parquet(str(tmp_path / "report")).count() == 3


def test_write_table_refuses_to_overwrite_output_with_extra_files(spark, tmp_path):
    Output(spark, str(tmp_path)).write_table("report", spark.range(1))
    (tmp_path / "report" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Output(spark, str(tmp_path)).write_table("report", spark.range(1))
    assert (tmp_path / "report" / "notes.txt").exists()


def test_large_report_is_split_across_files_in_row_order(spark, tmp_path):
    row_counts = {"Ana": 100, "Shared": 700, "Zoe": 100}
    rows = [
        (name, n, "Alpha", "Design", 1.0)
        for name, count in row_counts.items()
        for n in reversed(range(count))
    ]
    schema = (
        "user_name STRING, row_index BIGINT, project STRING, task STRING, hours DOUBLE"
    )
    person_files.write_task_reports(
        Output(spark, str(tmp_path)), spark.createDataFrame(rows, schema)
    )
    for name, count in row_counts.items():
        files = sorted(tmp_path.glob(f"tasks/person={name}-*/*.csv"))
        lines = [line for path in files for line in path.read_text().splitlines()[1:]]
        assert (len(files) > 1) == (count > 100)
        assert lines == [f"{n},Alpha,Design,1.0" for n in range(count)]


def test_instant_cells_are_written_ascending_with_totals_last(spark, tmp_path):
    start_times = [at("2019-01-07 10:00"), at("2019-01-07 09:00")]
    data_dir = write_tables(
        tmp_path / "data",
        time_entries=[entry(n, start) for n, start in enumerate(start_times)],
        task_docs=[doc(1, "t1", "Total")],
        rosters=[roster(1, team("T1", (1, "Ana")))],
    )
    reports.timesheet_by_start_instant(
        spark, data_dir, str(tmp_path / "out"), Period.parse("2019-01-07", "2019-01-07")
    )
    (path,) = tmp_path.rglob("instant_cells/*/*.csv")
    assert [
        line.split(",")[:3]
        for line in path.read_text().replace("2019-01-07 ", "").splitlines()[1:]
    ] == [
        *[["Total", "false", time] for time in ("09:00:00", "10:00:00", "Total")],
        *[
            ["Total", "true", time]
            for time in ("00:00:00", "09:00:00", "10:00:00", "Total")
        ],
    ]


def test_accepted_and_quarantined_rows_cover_all_input_rows(
    spark, awkward_dir, tmp_path
):
    rejected_df = loading.entry_quarantine(spark, awkward_dir, str(tmp_path))
    raw_df = spark.read.parquet(f"{awkward_dir}/time_entries.parquet")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "validated_entries")), *raw_df.columns
    ) == collect_sorted(raw_df)
    counts = collect_sorted(
        spark.read.parquet(str(tmp_path / "validation_counts")).dropna(),
        "reason",
        "count",
    )
    assert counts == collect_sorted(rejected_df.groupBy("reason").count())


def test_validation_raises_on_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"entry_pos": ["1"]}), tmp_path / "time_entries.parquet")
    with pytest.raises(
        ValueError, match="entry_pos is string, expected bigint; team_id is missing"
    ):
        loading.entry_quarantine(spark, str(tmp_path))


def test_merges_deletes_and_compaction(spark, tmp_path):
    table = CommitTable(
        spark,
        str(tmp_path),
        TableSpec("pairs", KEY_VALUE_SCHEMA, ["key"]),
        compact_every=3,
    )
    batches = [
        ({"a": 1, None: 2}, []),
        ({"b": 3}, ["a"]),
        ({None: 4, "b": None}, ["b"]),
        ({"a": 5}, []),
        ({}, [None, "z"]),
    ]
    expected_states = [{}]
    for upserts, deletes in batches:
        deletes_df = spark.createDataFrame([(key,) for key in deletes], "key STRING")
        table.merge(
            spark.createDataFrame(list(upserts.items()), KEY_VALUE_SCHEMA), deletes_df
        )
        expected_states.append(
            {
                key: value
                for key, value in expected_states[-1].items()
                if key not in deletes
            }
            | upserts
        )
    assert len(table.read().inputFiles()) == 3
    for version, expected in enumerate(expected_states):
        actual = table.read(before=version).collect()
        assert dict(actual) == expected and len(actual) == len(expected)


def test_failed_or_replayed_commit_leaves_table_unchanged(spark, tmp_path):
    table = CommitTable(
        spark, str(tmp_path), TableSpec("pairs", KEY_VALUE_SCHEMA, ["key"])
    )
    table.create(spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA))
    updates_df = spark.createDataFrame([("a", 2)], KEY_VALUE_SCHEMA)
    with pytest.raises(PySparkException):
        table.merge(
            updates_df.withColumn("value", F.raise_error("stopped").cast("int"))
        )
    (tmp_path / "pairs" / "000000000001-full-unfinished").mkdir()
    pq.write_table(
        updates_df.toArrow(),
        tmp_path / "pairs" / "000000000001-full-unfinished" / "part-0.parquet",
    )
    table.merge(updates_df, version=0)
    assert collect_sorted(table.read()) == [("a", 1)]
    table.merge(updates_df)
    assert collect_sorted(table.read()) == [("a", 2)]
    with pytest.raises(ValueError, match="past version 0"):
        table.merge(updates_df, version=0)


@pytest.mark.parametrize(
    "job", [refresh.entry_upsert, refresh.period_refresh, refresh.restated_weekly_hours]
)
def test_merge_jobs_are_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), get_job_sql(job), awkward_dir
    )


def test_restated_totals_match_totals_recomputed_from_upserted_entries(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        refresh.restated_weekly_hours(spark, awkward_dir, str(tmp_path))
    table = CommitTable(spark, str(tmp_path), refresh.WEEKLY_TOTALS)
    recomputed_df = weekly_totals(refresh.entry_upsert(spark, awkward_dir), ZONE)
    assert collect_sorted(table.read().filter("total_ms != 0")) == collect_sorted(
        recomputed_df.filter("total_ms != 0")
    )


def test_task_dimension_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        collect_sorted(refresh.task_dimension_upsert(spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert second_run == [(*row[:-1], "unchanged") for row in first_run]


def test_backfill_skips_committed_weeks_and_reprocesses_uncommitted_weeks(
    spark, sample_dir, tmp_path, monkeypatch
):
    job = reports.weekly_report_backfill
    table_dir = tmp_path / "weekly_reports"
    job(spark, sample_dir, str(tmp_path), max_steps=1)
    committed_files = set(table_dir.rglob("*.parquet"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitTable, "append", Mock(side_effect=InterruptedError))
        job(spark, sample_dir, str(tmp_path))
    uncommitted_files = set(table_dir.rglob("*.parquet")) - committed_files

    assert_matches_sql(
        job(spark, sample_dir, str(tmp_path)), get_job_sql(job), sample_dir
    )
    assert uncommitted_files and not any(path.exists() for path in uncommitted_files)
    assert all(path.exists() for path in committed_files)


def test_fact_table_date_filter_uses_partition_pruning(spark, awkward_dir, capsys):
    loading.entry_facts_table(spark, awkward_dir).filter(
        F.col("work_date") >= date(2019, 3, 1)
    ).explain("formatted")
    (line,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert "2019-03-01" in line


def test_operators_run_on_the_stored_fact_table(spark, awkward_dir, tmp_path):
    loading.entry_facts_table(spark, awkward_dir, str(tmp_path))
    facts_df = spark.read.parquet(str(tmp_path / "entry_facts"))
    assert_matches_sql(
        totals_by_hour_of_week(facts_df, ZONE),
        get_job_sql(hour_of_week_heatmap),
        awkward_dir,
    )


def mock_session_without_checkpoint_dir(master):
    return Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        },
        **{"conf.get.return_value": None},
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session_without_checkpoint_dir(master))


def test_local_session_defaults_to_temp_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()
