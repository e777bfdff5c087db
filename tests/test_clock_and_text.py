"""Check local day bounds across DST transitions and number formatting against the Python equivalents."""

import random
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from hourloom import Period
from hourloom.functions import clock, text
from hourloom.operators import requests
from hourloom.operators.tasks import current_tasks
from tests.builders import (
    FETCHED_AT,
    HOUR,
    at,
    doc,
    entry,
    frame,
    roster,
    collect_sorted,
    team,
)


@pytest.mark.parametrize(
    ("day", "bounds"),
    [
        ("2018-11-04", (1541300400000, 1541383199000, 1541383199999)),
        ("2019-2-16", (1550282400000, 1550368799000, 1550372399999)),
    ],
)
def test_period_bounds_on_dst_transition_days(day, bounds):
    period = Period.parse(day, day)
    assert (period.start_ms, period.eod_ms, period.last_ms) == bounds


def test_period_end_defaults_to_today():
    zone = "Pacific/Kiritimati"
    before = datetime.now(ZoneInfo(zone)).date()
    assert (
        before
        <= Period.parse("2020-1-1", "", zone).end
        <= datetime.now(ZoneInfo(zone)).date()
    )


def test_column_bounds_match_period_for_every_day_of_year(spark):
    zones = [
        "America/Sao_Paulo",
        "America/Havana",
        "Australia/Lord_Howe",
        "Asia/Kathmandu",
        "UTC",
    ]
    days = [
        (zone, date(2018, 6, 1) + timedelta(days=n))
        for zone in zones
        for n in range(365)
    ]
    bound_cols = [
        bound_fn("day", F.col("zone"))
        for bound_fn in (clock.day_start_ms, clock.day_eod_ms, clock.day_last_ms)
    ]
    df = spark.createDataFrame(days, "zone STRING, day DATE").select(
        "zone", "day", clock.day_label("day"), *bound_cols
    )
    for zone, day, label, *actual_bounds in df.collect():
        period = Period(day, day, zone)
        assert [label, *actual_bounds] == [
            f"{day:%b %d}",
            period.start_ms,
            period.eod_ms,
            period.last_ms,
        ]


def test_parse_zone_accepts_only_exact_iana_names(spark):
    valid_names = [
        "UTC",
        "Etc/GMT+3",
        "America/Argentina/Buenos_Aires",
        "US/Eastern",
        "EST",
        "ROC",
    ]
    invalid_names = [
        None,
        "",
        "utc",
        " UTC",
        "+03:00",
        "UTC+3",
        "Z",
        "PST",
        "America/Sao Paulo",
        "SystemV/EST5",
        "Factory",
    ]
    names_df = spark.createDataFrame(
        [(name,) for name in valid_names + invalid_names], "name STRING"
    )
    assert {
        row.name
        for row in names_df.filter(clock.parse_zone("name").isNotNull()).collect()
    } == set(valid_names)


def test_requests_use_correct_local_date_when_dst_ends_just_after_midnight(spark):
    zone = "America/St_Johns"
    midnight = at("2006-10-29 00:00", zone)
    raw_df = frame(
        spark,
        "time_entries",
        [entry(1, midnight + 59_999), entry(2, midnight + 60_000, 2 * HOUR)],
    )
    rosters_df = frame(spark, "rosters", [roster(1, team("T1", (1, "Ana")))])
    request_fields = {
        "start_text": "2006-10-28",
        "end_text": "2006-10-29",
        "time_zone": zone,
    }
    requests_df = frame(
        spark,
        "report_requests",
        [
            {
                "request_id": 1,
                "account_id": 1,
                "requested_at": FETCHED_AT,
                **request_fields,
            }
        ],
    )
    valid_df = requests.filter_valid_requests(
        requests.validate_requests(requests_df, rosters_df)
    )
    cells_df = requests.requested_timesheets(
        valid_df,
        rosters_df,
        raw_df,
        current_tasks(frame(spark, "task_docs", [doc(1, "t1")])),
    )
    assert collect_sorted(cells_df.dropna(), "work_date", "hours") == [
        (date(2006, 10, 28), 2.0),
        (date(2006, 10, 29), 1.0),
    ]


def test_summary_lines_round_and_pad_like_python(spark):
    rng = random.Random(0)
    values = [0.25, 0.35, -0.04, -0.0, 1234.55, 0.00005, 1e9] + [
        rng.randrange(-4000, 4000) / 800 for _ in range(2000)
    ]
    cases = [(rng.choice(["🚀 launch", "", "x" * 25]), value, 25.0) for value in values]
    df = spark.createDataFrame(cases, "project STRING, hours DOUBLE, total DOUBLE")
    lines = [
        line
        for (line,) in df.select(
            text.format_summary_line("project", "hours", "total")
        ).collect()
    ]
    assert lines == [
        f"### {project:20} | {hours:4.1f} hrs | {hours / total:6.2%}"
        for project, hours, total in cases
    ]


def test_summary_percentage_is_inf_or_nan_when_total_is_zero(spark):
    df = spark.createDataFrame([(1.0,), (-1.0,), (0.0,)], "hours DOUBLE")
    lines = df.select(
        text.format_summary_line(F.lit("Alpha"), "hours", F.lit(0.0))
    ).collect()
    assert [line[-8:] for (line,) in lines] == ["|   inf%", "|  -inf%", "|   nan%"]


def test_user_folder_names_are_unique_and_path_safe(spark):
    names = [
        "Ana",
        "ana",
        "Ana/",
        "../Ana",
        "",
        " ",
        "é",
        "é",
        "x" * 999,
        "x" * 1000,
        "a=b",
    ]
    df = spark.createDataFrame([(name,) for name in names], "name STRING")
    folders = [
        folder for (folder,) in df.select(text.user_folder_name("name")).collect()
    ]
    assert len({folder.lower() for folder in folders}) == len(names)
    assert all(
        len(folder) < 100 and folder.isascii() and not set(folder) & set("./= ")
        for folder in folders
    )
