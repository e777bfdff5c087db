"""Tests that per-person reports are written and read without a Spark task, process or file rename per person."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hourloom import Period
from hourloom.plans.reports import jobs as reports
from hourloom.sinks import person_files
from hourloom.sinks.output import Output
from tests.awkward_data import NAMES
from tests.builders import (
    doc,
    entry,
    roster,
    collect_sorted,
    session_settings,
    team,
    write_tables,
)

DAY = Period.parse("2019-01-07", "2019-01-07")


def read_csv_bytes_by_dir(root_dir):
    return {
        str(path.parent.relative_to(root_dir)): path.read_bytes()
        for path in root_dir.rglob("*.csv")
    }


def people(spark, *names):
    return spark.createDataFrame(
        [(name, name.upper()) for name in names], "person STRING, text STRING"
    ).coalesce(1)


@pytest.fixture
def one_entry(tmp_path):
    lookup_tables = {
        "task_docs": [doc(1, "t1")],
        "rosters": [roster(1, team("T1", (1, "Ana")))],
    }
    return write_tables(
        tmp_path / "data", time_entries=[entry(1, "2019-01-07 09:00")], **lookup_tables
    )


@pytest.fixture
def committed_by(monkeypatch):
    """Spy on DataFrameWriter.partitionBy and return a callable that reports the partition columns used."""
    spy = Mock(side_effect=DataFrameWriter.partitionBy)
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda *args: spy(*args))
    return lambda: {column for call in spy.call_args_list for column in call.args[1:]}


def test_write_csv_folders_matches_spark_writer_byte_for_byte(spark, tmp_path):
    texts = [
        *NAMES,
        None,
        "",
        "\n",
        "\r",
        " ",
        '"',
        ",",
        "#a",
        "﻿a",
        "a\0b",
        '\\"',
        "\t",
    ]
    rows = [
        (f"p{n // 5}", text, n / 3e7 if n % 4 else None, text)
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "person STRING, first STRING, `2019-01-07` DOUBLE, last STRING"
    ).coalesce(1)
    output = Output(spark, str(tmp_path / "a b%20c"))
    output.write_csv("expected", df, ["person"])
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        output.write_csv_folders("found", df, ["person"])
    assert (
        read_csv_bytes_by_dir(tmp_path / "a b%20c" / "found")
        == read_csv_bytes_by_dir(tmp_path / "a b%20c" / "expected")
        != {}
    )


def test_report_overwrite_is_atomic(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.write_csv_folders("report", people(spark, "a", "b"), ["person"])
    failing_df = people(spark, "c").withColumn(
        "text", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(PySparkException):
        output.write_csv_folders("report", failing_df, ["person"])
    assert read_csv_bytes_by_dir(tmp_path) == {
        "report/person=a": b"text\nA\n",
        "report/person=b": b"text\nB\n",
    }
    output.write_csv_folders("report", people(spark, "c"), ["person"])
    assert read_csv_bytes_by_dir(tmp_path) == {"report/person=c": b"text\nC\n"}

    (tmp_path / "report" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        output.write_csv_folders("report", people(spark, "d"), ["person"])


def test_hadoop_only_filesystem_output_matches_local_output(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.reports.link./out", tmp_path.as_uri()
    )
    for output in (
        Output(spark, "viewfs://reports/out/remote"),
        Output(spark, str(tmp_path / "mounted")),
    ):
        output.write_csv_folders("cells", people(spark, "b", "a"), ["person"])
        output.write_line_folders("lines", people(spark, "b", "a"), ["person"])
    assert (
        read_csv_bytes_by_dir(tmp_path / "remote")
        == read_csv_bytes_by_dir(tmp_path / "mounted")
        != {}
    )


def test_instant_grain_report_avoids_per_person_partition_commits(
    spark, one_entry, tmp_path, committed_by
):
    reports.timesheet_report(spark, one_entry, str(tmp_path), DAY, grain="instant")
    assert (
        len(
            [
                *tmp_path.rglob("instant_sheets/*/page=0/*.csv"),
                *tmp_path.rglob("tasks/*/*.csv"),
            ]
        )
        == 2
    )
    assert "person" not in committed_by()


def test_instant_cells_avoid_per_person_partition_commits(
    spark, one_entry, tmp_path, committed_by
):
    reports.timesheet_by_start_instant(spark, one_entry, str(tmp_path), DAY)
    (path,) = tmp_path.rglob("instant_cells/*/*.csv")
    assert path.read_text().splitlines()[-1] == "Total,true,Total,,1.0"
    assert "person" not in committed_by()


def test_daily_timesheets_avoid_per_person_partition_commits(
    spark, one_entry, tmp_path, committed_by
):
    reports.timesheet_report(spark, one_entry, str(tmp_path), DAY)
    (path,) = tmp_path.rglob("timesheets/*/*.csv")
    assert (
        path.read_text()
        == "project,is_total,2019-01-07,total\nAlpha,false,1.0,1.0\nTotal,true,1.0,1.0\n"
    )
    assert "person" not in committed_by()


def test_read_task_reports_bounds_partition_count_for_many_people(spark, tmp_path):
    max_partitions = 4 * spark.sparkContext.defaultParallelism
    output = Output(spark, str(tmp_path))
    exprs = [
        "concat('/person=', id) AS user_name",
        "0L AS row_index",
        "'' AS project",
        "'a' AS task",
        "1D AS hours",
    ]
    df = spark.range(3 * max_partitions).selectExpr(*exprs)
    person_files.write_people_index(output, df, DAY)
    person_files.write_task_reports(output, df)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        actual_df = person_files.read_task_reports(output)
        assert actual_df.rdd.getNumPartitions() <= max_partitions
        assert collect_sorted(actual_df, *df.columns) == collect_sorted(df)
