"""End-to-end tests from saved JSON files to reports, using one synthetic week small enough to verify by hand."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from hourloom import Period
from hourloom.cli import main
from hourloom.plans.catalog import get_all_jobs
from hourloom.plans.loading import jobs as loading
from hourloom.plans.reports import jobs as reports
from tests.builders import HOUR, MINUTE, at, collect_sorted, team

WEEK = Period.parse("2021-09-06", "2021-9-10")
ANA = (101, "Ana")
JOAO = (102, "João/QA")
ZERO = (103, "Zero")
IDLE = (104, "Idle")
OTHER = (201, "Other")
SUPPORT = "Maintenance and support"

PROJECTS = {"t1": "Alpha", "t2": "Alpha", "t3": SUPPORT, "t4": "Alpha", "t5": "Unused"}
ENTRIES = [
    (ANA, ("t1", "Design"), "2021-09-06 09:00", 2 * HOUR),
    (ANA, ("t1", "Design"), "2021-09-06 14:00", 90 * MINUTE),
    (ANA, ("t2", 'Review, "final"'), "2021-09-08 23:30", HOUR),
    (ANA, ("t3", "Patch"), "2021-09-10 10:00", 15 * MINUTE),
    (ANA, None, "2021-09-07 09:00", HOUR),
    (ANA, ("t4", "Design"), "2021-09-10 11:00", 15 * MINUTE),
    (JOAO, ("t1", "Design"), "2021-09-06 00:00", HOUR),
    (JOAO, ("t1", "Design"), "2021-09-05 23:59:59.999", HOUR),
    (JOAO, ("t1", "Design"), "2021-09-10 23:59:59.000", 30 * MINUTE),
    (JOAO, ("t1", "Design"), "2021-09-10 23:59:59.001", 30 * MINUTE),
    (JOAO, ("t9", "Orphan"), "2021-09-07 10:00", 30 * MINUTE),
    (JOAO, ("t1", "Design"), "2021-09-07 11:00", "soon"),
    (ZERO, ("t1", "Design v2"), "2021-09-09 08:00", 0),
    (OTHER, ("t3", "Patch"), "2021-09-06 09:00", HOUR),
    (IDLE, ("t3", "Patch"), None, HOUR),
    (OTHER, ("t3", "Patch"), None, HOUR),
]


@pytest.fixture(scope="module")
def week_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("week")
    documents = {
        "teams": {"teams": [team("T1", ANA, JOAO, ZERO, IDLE), team("T0", OTHER)]},
        "tasks": {
            key: {"id": key, "list": {"id": f"list-{key}", "name": name}}
            for key, name in PROJECTS.items()
        },
        "entries": {
            "data": [
                {
                    "id": f"e{n}",
                    "task": {"id": task[0], "name": task[1]} if task else "0",
                    "start": str(at(start)) if start else "NaN",
                    "duration": duration,
                    "user": {"id": user[0], "username": user[1]},
                }
                for n, (user, task, start, duration) in enumerate(ENTRIES)
            ]
        },
    }
    options = []
    for name, document in documents.items():
        (base_dir / f"{name}.json").write_text(json.dumps(document, indent=2))
        options += [f"--{name}", str(base_dir / f"{name}.json")]
    assert main(["import", "--data", str(base_dir / "tables"), *options]) == 0
    return str(base_dir / "tables")


@pytest.fixture(scope="module")
def written(week_dir, tmp_path_factory):
    out = tmp_path_factory.mktemp("reports")
    assert (
        main(
            [
                "report",
                "--data",
                week_dir,
                "--out",
                str(out),
                "--start",
                "2021-09-06",
                "--end",
                "2021-09-10",
            ]
        )
        == 0
    )
    return out / "periods" / "2021-09-06_2021-09-10"


def read_csv(directory: Path) -> list[list[str]]:
    (path,) = directory.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def get_report_partition_dir(period_dir: Path, report: str, user_name: str) -> Path:
    (person_key,) = [
        row[0] for row in read_csv(period_dir / "people") if row[1] == user_name
    ]
    return period_dir / report / f"person={person_key}"


def test_project_shares(spark, week_dir):
    assert collect_sorted(reports.project_share_report(spark, week_dir, WEEK)) == [
        ("Ana", "Alpha", 4.75, 0.95),
        ("Ana", SUPPORT, 0.25, 0.05),
        ("João/QA", "Alpha", 1.5, 0.75),
        ("Zero", "Alpha", 0.0, None),
    ]


def test_task_deduplication_keeps_latest_name(spark, week_dir):
    tasks_df = loading.distinct_tasks(spark, week_dir)
    assert collect_sorted(tasks_df, "task_id", "task_name", "names")[0] == (
        "t1",
        "Design v2",
        2,
    )


def test_timesheet_file(written):
    assert read_csv(get_report_partition_dir(written, "timesheets", "Ana")) == [
        [
            "project",
            "is_total",
            "2021-09-06",
            "2021-09-07",
            "2021-09-08",
            "2021-09-09",
            "2021-09-10",
            "total",
        ],
        ["Alpha", "false", "3.5", "", "1.0", "", "0.25", "4.75"],
        [SUPPORT, "false", "", "", "", "", "0.25", "0.25"],
        ["Total", "true", "3.5", "0.0", "1.0", "0.0", "0.5", "5.0"],
    ]


def test_task_file(written):
    assert read_csv(get_report_partition_dir(written, "tasks", "Ana")) == [
        ["index", "Project", "Task", "hours"],
        ["0", "Alpha", "Design", "3.75"],
        ["1", "Alpha", 'Review, "final"', "1.0"],
        ["2", SUPPORT, "Patch", "0.25"],
    ]


def test_people_index_lists_report_filenames(written):
    index = read_csv(written / "people")
    assert [row[1] for row in index[1:]] == ["Ana", "João/QA", "Zero"]
    assert index[2][2:] == [
        "João/QA - tarefas Sep 06 - Sep 10.csv",
        "João/QA - timesheet Sep 06 - Sep 10.csv",
    ]


def test_summary_file(written):
    assert "".join(
        path.read_text() for path in sorted((written / "summaries").glob("*.txt"))
    ).splitlines() == [
        ">>>>>>>> ANA",
        "### Alpha                |  4.8 hrs | 95.00%",
        "### Maintenance and support |  0.2 hrs |  5.00%",
        ">>>>>>>> JOÃO/QA",
        "### Alpha                |  1.5 hrs | 75.00%",
        ">>>>>>>> ZERO",
        "### Alpha                |  0.0 hrs |   nan%",
    ]


def test_snapshots_and_quarantine(spark, written):
    entries_df = spark.read.json(str(written / "snapshots" / "time_entries"))
    assert {row.time_id for row in entries_df.collect()} == {
        f"e{n}" for n in (0, 1, 2, 3, 4, 5, 6, 8, 10, 11, 12)
    }
    tasks_df = spark.read.json(str(written / "snapshots" / "tasks"))
    assert collect_sorted(tasks_df, "task_id") == [(f"t{n}",) for n in (1, 2, 3, 4)]
    quarantine_df = spark.read.parquet(str(written / "quarantine"))
    assert collect_sorted(quarantine_df, "time_id", "reason") == [
        ("e11", "bad_duration")
    ]


def test_global_quarantine_includes_undated_entry(spark, week_dir):
    assert ("e14", "bad_start") in collect_sorted(
        loading.entry_quarantine(spark, week_dir), "time_id", "reason"
    )


def test_restored_snapshots_produce_identical_reports(
    spark, week_dir, written, tmp_path
):
    paths = {
        "teams": Path(week_dir).with_name("teams.json"),
        "entries": written / "snapshots" / "time_entries",
    }
    options = [
        f"--{name}={path}"
        for name, path in {**paths, "tasks": written / "snapshots" / "tasks"}.items()
    ]
    assert main(["import", "--data", str(tmp_path), *options]) == 0
    files = sorted(tmp_path.rglob("*"))
    assert main(["import", "--data", str(tmp_path), *options]) == 0
    assert sorted(tmp_path.rglob("*")) == files
    assert main(["import", "--data", week_dir, *options]) == 1
    original_df, restored_df = (
        reports.timesheet_report(spark, path, period=WEEK)
        for path in (week_dir, str(tmp_path))
    )
    assert collect_sorted(restored_df) == collect_sorted(original_df)


def test_import_rejects_wrong_snapshot_type(written, tmp_path, capsys):
    entries_dir, tasks_dir = (
        written / "snapshots" / name for name in ("time_entries", "tasks")
    )
    for snapshot_dir, expected_error in [
        (entries_dir, "unknown_layout"),
        (tasks_dir, "no_data"),
    ]:
        assert (
            main(
                [
                    "import",
                    "--data",
                    str(tmp_path),
                    f"--entries={snapshot_dir}",
                    f"--tasks={snapshot_dir}",
                ]
            )
            == 1
        )
        assert expected_error in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_rerun_overwrites_only_selected_period_and_member(spark, week_dir, written):
    files_before = sorted(written.rglob("*"))
    for _ in range(2):
        timesheets_df = reports.timesheet_report(
            spark, week_dir, str(written.parents[1]), WEEK, member_no=2
        )
    assert collect_sorted(timesheets_df) == [
        ("João/QA", "Alpha", False, 1.0, None, None, None, 0.5, 1.5),
        ("João/QA", "Total", True, 1.0, 0.0, 0.0, 0.0, 0.5, 1.5),
    ]
    assert (
        len(list(written.with_name(f"{WEEK}_member-2").glob("timesheets/*/*.csv"))) == 1
    )
    assert sorted(written.rglob("*")) == files_before


def test_long_period_requires_explicit_date_headings(spark, week_dir):
    long_period = Period.parse("2019-01-01", "2021-09-30")
    with pytest.raises(ValueError, match="headings by date"):
        reports.timesheet_report(spark, week_dir, period=long_period)
    timesheets_df = reports.timesheet_report(
        spark, week_dir, period=long_period, headings="date"
    )
    assert collect_sorted(timesheets_df.filter("is_total"), "2021-09-05", "total") == [
        (0.0, 0.0),
        (0.0, 5.0),
        (1.0, 3.0),
    ]


def test_english_report_period_starts_one_millisecond_early(spark, week_dir, tmp_path):
    assert collect_sorted(
        reports.member_task_report_english(
            spark, week_dir, str(tmp_path), WEEK, member_no=2
        )
    ) == [(0, "João/QA", "Alpha", "Design", 2.5, "João/QA - tasks Sep 06 - Sep 10.csv")]


def test_lists_accounts_without_selected_member(spark, week_dir, tmp_path):
    assert reports.member_task_report_english(
        spark, week_dir, str(tmp_path), WEEK, member_no=5
    ).isEmpty()
    (accounts_dir,) = tmp_path.rglob("accounts_without_member")
    assert collect_sorted(spark.read.parquet(str(accounts_dir))) == [(0, "T1")]


def test_single_member_timesheet_at_instant_grain(week_dir, tmp_path):
    options = "--start 2021-09-06 --end 2021-09-10 --member 2 --grain instant".split()
    assert main(["report", "--data", week_dir, "--out", str(tmp_path), *options]) == 0
    partition_dir = get_report_partition_dir(
        tmp_path / "periods" / f"{WEEK}_member-2", "instant_sheets", "João/QA"
    )
    midnights = [f"2021-09-{day:02d} 00:00:00-03:00" for day in range(6, 11)]
    assert read_csv(partition_dir / "page=0") == [
        ["project", "is_total", *midnights, "2021-09-10 23:59:59-03:00", "Total"],
        ["Alpha", "false", "1.0", "", "", "", "", "0.5", "1.5"],
        ["Total", "true", "1.0", "0.0", "0.0", "0.0", "0.0", "0.5", "1.5"],
    ]


def test_run_command_saves_job_result(spark, week_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "hours_split_at_midnight",
                "--data",
                week_dir,
                "--out",
                str(tmp_path),
                "--zone",
                "UTC",
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(
        str(tmp_path / "results" / "hours_split_at_midnight")
    )
    assert (101, date(2021, 9, 9), 1.0, 1.0) in collect_sorted(result_df)


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (["report", "--start", "2021-09-10", "--end", "2021-09-06"], "reversed"),
        (["report", "--start", "06/09/2021"], "not a year-month-day date"),
        (["report", "--start", "2021-09-06", "--zone", "BRT"], "not an IANA time zone"),
        (["report", "--start", "2021-09-06", "--member", "0"], "numbered from 1"),
        (["report", "--start", "2021-09-06", "--member", "5"], "member number 5"),
        (["run", "project_share_report", "--end", "2021-09-06"], "needs --start"),
        (["run", "project_share_report", "--zone", "utc"], "not an IANA time zone"),
        (
            [
                "run",
                "weekly_hours_forecast",
                "--start",
                "2021-09-07",
                "--end",
                "2021-09-12",
            ],
            "whole weeks",
        ),
        (["run", "user_totals", "--member", "1"], "takes no member_no"),
    ],
)
def test_rejects_invalid_arguments_before_writing_output(
    week_dir, tmp_path, capsys, command, complaint
):
    assert main([*command, "--data", week_dir, "--out", str(tmp_path)]) == 1
    assert complaint in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_list_command_and_readme_include_every_job(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert not [
        name
        for name in get_all_jobs()
        if name not in listing or f"`{name}`" not in readme
    ]
