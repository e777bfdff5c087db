"""Test API ingestion against an in-memory fake service. The data and API key are synthetic."""

import io
import json
import sys
import urllib.error
import urllib.request
from dataclasses import dataclass, field
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import parse_qs, unquote, urlsplit

import pytest
from pyspark import TaskContext, cloudpickle

from hourloom import Period, Tables, cli
from hourloom.plans.loading.acquire import fetch_tables
from hourloom.plans.reports.jobs import project_share_report, timesheet_report
from hourloom.sources.schemas import TABLES
from hourloom.sources.service import ServiceError, extract_time_entries, lookup_tasks
from hourloom.sources.transport import HttpsTransport, Response, Service
from tests.builders import HOUR, at, collect_sorted, team

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEAM = "T 1/é"
FAKE_API_KEY = "not-a-real-key"


@dataclass
class FakeService:
    starts: list[tuple[int, int]] = field(default_factory=list)
    teams: list[dict] = field(default_factory=list)
    includes_bounds: bool = True
    most_entries: int = 10**6

    def get(self, path, max_bytes=None):
        url = urlsplit(path)
        parts = [unquote(part) for part in url.path.split("/")]
        if parts == ["team"]:
            return Response(200, json.dumps({"teams": self.teams}))
        if parts[0] == "task":
            success = Response(
                200, json.dumps({"id": parts[1], "list": {"id": "l1", "name": "Alpha"}})
            )
            failures = {
                "gone": Response(404),
                "locked": Response(403, '{"err": "no"}'),
                "lost": Response(None),
            }
            return failures.get(parts[1], success)
        query = {name: values[0] for name, values in parse_qs(url.query).items()}
        margin = 0 if self.includes_bounds else 1
        task = {"id": "a/b c+"}
        items = [
            {
                "id": n,
                "task": task,
                "start": start,
                "duration": HOUR,
                "user": {"id": user, "username": user},
            }
            for n, (user, start) in enumerate(self.starts)
            if parts[1] == TEAM
            and str(user) in query["assignee"].split(",")
            and int(query["start_date"]) + margin
            <= start
            <= int(query["end_date"]) - margin
        ]
        body = json.dumps({"data": items})
        is_too_large = len(items) > self.most_entries or len(body) > (
            max_bytes or len(body)
        )
        return Response(413) if is_too_large else Response(200, body)


@dataclass
class RequestLoggingService:
    """Log every request to a file and simulate a missing response for paths containing `failing`."""

    service: FakeService
    log: Path
    failing: str | None = None

    def get(self, path, max_bytes=None):
        with self.log.open("a") as log_file:
            log_file.write(f"{path}\n")
        return (
            Response(None)
            if self.failing and self.failing in path
            else self.service.get(path, max_bytes)
        )


@dataclass
class ScriptedService:
    answers: list[Response]
    calls: int = 0

    def get(self, path, max_bytes=None):
        self.calls += 1
        return self.answers[min(self.calls, len(self.answers)) - 1]


def create_users_df(spark, *user_ids):
    return spark.createDataFrame(
        [(TEAM, user_id) for user_id in user_ids], "team_id STRING, user_id BIGINT"
    )


@pytest.mark.parametrize(
    "quirks", [{}, {"includes_bounds": False}, {"most_entries": 4}]
)
def test_extracts_each_entry_once_regardless_of_request_splitting(spark, quirks):
    starts = [(user, start) for user in range(1, 7) for start in range(95, 160, user)]
    service = Service(FakeService(starts, **quirks), connections=3)
    raw_df = extract_time_entries(
        create_users_df(spark, 1, 2, 2, 3, 4, 5, None),
        100,
        150,
        service,
        batch_users=2,
        slice_ms=20,
    )
    expected = sorted(
        (user, str(start))
        for user, start in starts
        if user <= 5 and 100 <= start <= 150
    )
    assert collect_sorted(raw_df, "assignee.id", "time_start") == expected


def test_oversized_response_is_fetched_in_full_when_request_cannot_be_split(spark):
    service = Service(FakeService([(1, 100)] * 500 + [(2, 101)]), split_bytes=1000)
    raw_df = extract_time_entries(
        create_users_df(spark, 1, 2), 100, 102, service, slice_ms=1
    )
    assert sorted(
        int(time_id) for (time_id,) in collect_sorted(raw_df, "time_id")
    ) == list(range(501))
    assert collect_sorted(raw_df.filter("assignee.id = 1"), "item_pos") == [
        (n,) for n in range(500)
    ]


def test_restart_skips_completed_requests(spark, tmp_path):
    def extract(log_name, failing=None):
        transport = RequestLoggingService(
            FakeService([(1, start) for start in range(100, 200)]),
            tmp_path / log_name,
            failing,
        )
        service = Service(transport, connections=2, attempts=1, requests_per_task=2)
        return extract_time_entries(
            create_users_df(spark, 1),
            100,
            199,
            service,
            journal=str(tmp_path / "journal"),
            slice_ms=10,
        )

    with pytest.raises(ServiceError, match="start_date=149"):
        extract("first", failing="start_date=149")
    assert collect_sorted(extract("second"), "time_start") == [
        (str(start),) for start in range(100, 200)
    ]
    first_log, second_log = (
        (tmp_path / log_name).read_text().split() for log_name in ("first", "second")
    )
    assert len(first_log + second_log) == 11 and [
        "start_date=149" in path for path in set(first_log) & set(second_log)
    ] == [True]


def test_spark_task_retry_does_not_duplicate_entries(spark):
    class FailOnceService(FakeService):
        calls = 0

        def get(self, path, max_bytes=None):
            self.calls += 1
            if self.calls == 3 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("ended by the test")
            return super().get(path)

    service = Service(
        FailOnceService([(1, start) for start in range(100, 200)]), connections=2
    )
    raw_df = extract_time_entries(
        create_users_df(spark, 1), 100, 199, service, slice_ms=10
    )
    assert collect_sorted(raw_df, "time_start") == [
        (str(start),) for start in range(100, 200)
    ]


@pytest.mark.parametrize(
    "answer",
    [Response(None), Response(401), Response(413), Response(200, '{"err": "x"}')],
)
def test_persistent_failure_raises_service_error(spark, answer):
    with pytest.raises(ServiceError):
        extract_time_entries(
            create_users_df(spark, 1),
            0,
            3,
            Service(ScriptedService([answer]), first_wait_seconds=0),
        )


def test_retries_transient_failures_but_not_auth_errors():
    success = Response(200, '{"data": []}')
    flaky = ScriptedService(
        [
            Response(None),
            Response(429),
            Response(200, '{"data": ['),
            Response(200, "{}"),
            success,
        ]
    )
    assert Service(flaky, attempts=9, first_wait_seconds=0).get("path", "data") == (
        success,
        True,
    )
    unauthorized = ScriptedService([Response(401), success])
    assert Service(unauthorized, first_wait_seconds=0).get("path", "data") == (
        Response(401),
        True,
    )
    assert (flaky.calls, unauthorized.calls) == (5, 1)


def test_failed_lookups_are_retained_in_output(spark):
    task_ids_df = spark.createDataFrame(
        [(i,) for i in ["a/b c+", "a/b c+", "gone", "locked", "lost", None]],
        "task_id STRING",
    )
    docs_df = lookup_tasks(task_ids_df, Service(FakeService(), first_wait_seconds=0))
    assert collect_sorted(
        docs_df, "task_key", "outcome", "task_id", "err", "http_status"
    ) == [
        ("a/b c+", "found", "a/b c+", None, 200),
        ("gone", "unknown", None, None, 404),
        ("locked", "failed", None, "no", 403),
        ("lost", "failed", None, None, None),
    ]


def test_fetch_fails_until_account_has_a_team(spark, tmp_path):
    fetch_args = (
        Tables(spark, str(tmp_path)),
        Period.parse("2019-01-07", "2019-01-13"),
    )
    with pytest.raises(ServiceError, match="no team"):
        fetch_tables(Service(FakeService()), *fetch_args)
    assert (
        fetch_tables(
            Service(FakeService(teams=[team(TEAM, (1, "1"))])), *fetch_args
        ).collect()
        == []
    )


def test_fetch_interrupted_after_appends_resumes_without_duplicates(
    spark, tmp_path, monkeypatch
):
    transport = RequestLoggingService(
        FakeService([(1, at("2019-01-07 09:00"))], [team(TEAM, (1, "1"))]),
        tmp_path / "log",
    )
    tables = Tables(spark, str(tmp_path))
    period = Period.parse("2019-01-07", "2019-01-13")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Tables, "create", Mock(side_effect=InterruptedError))
        fetch_tables(Service(transport, connections=1), tables, period)
    fetch_tables(Service(transport, connections=1), tables, period)
    assert [
        tables.read(name).count() for name in TABLES if name != "report_requests"
    ] == [1] * 6
    assert len(transport.log.read_text().split()) == 3


def test_fetch_and_report_end_to_end(spark, tmp_path):
    period = Period.parse("2019-01-07", "2019-01-13")
    monday = at("2019-01-07 09:00")
    starts = [
        (1, monday),
        (2, monday),
        (2, at("2019-01-13 23:00")),
        (2, period.last_ms + 1),
    ]
    service = Service(
        FakeService(starts, [team(TEAM, (1, "1"), (2, "2")), team("other", (3, "3"))])
    )
    assert collect_sorted(
        fetch_tables(service, Tables(spark, str(tmp_path)), period, member_no=2)
    ) == [("found", 1)]
    assert collect_sorted(project_share_report(spark, str(tmp_path), period)) == [
        ("2", "Alpha", 2.0, 1.0)
    ]


def test_incremental_weekly_loads_into_same_directory(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    teams = [team(TEAM, (1, "1"))]
    first_week = Period.parse("2019-01-07", "2019-01-13")
    second_week = Period.parse("2019-01-14", "2019-01-20")
    starts = [(1, at(f"2019-01-{day} 09:00")) for day in (10, 11, 12, 15)]
    # Before the first week is fetched again, one of its entries is deleted at the source.
    for period, source_starts in [
        (first_week, starts),
        (second_week, starts),
        (first_week, starts[1:]),
    ]:
        fetch_tables(
            Service(FakeService(source_starts, teams), connections=1), tables, period
        )
    assert [
        tables.read(f"{kind}_payloads").count() for kind in ("team", "entry", "task")
    ] == [3, 3, 3]
    for period, total in [(first_week, 2.0), (second_week, 1.0)]:
        timesheets_df = timesheet_report(
            spark, str(tmp_path), period=period, refreshed=True
        )
        assert collect_sorted(timesheets_df, "project", "total") == [
            ("Alpha", total),
            ("Total", total),
        ]


def test_weekly_command_fetches_and_reports(spark, tmp_path, monkeypatch):
    service = FakeService([(1, at("2019-01-07 09:00"))], [team(TEAM, (1, "1"))])
    monkeypatch.setattr(cli, "_service", lambda _: Service(service, connections=1))
    dir_args = ["--data", str(tmp_path / "tables"), "--out", str(tmp_path)]
    assert (
        cli.main(
            [
                "weekly",
                *dir_args,
                *"--url https://service.example --start 2019-1-7 --end 2019-1-7".split(),
            ]
        )
        == 0
    )
    (timesheet_path,) = tmp_path.glob("periods/*/timesheets/*/*.csv")
    assert timesheet_path.read_text().split()[1:] == [
        "Alpha,false,1.0,1.0",
        "Total,true,1.0,1.0",
    ]


def test_fetch_command_forwards_options(spark, monkeypatch):
    mock_fetch = Mock()
    monkeypatch.setattr(cli, "fetch_tables", mock_fetch)
    options = (
        "--url https://service.example --key-variable KEY --connections 2 --member 3"
    )
    assert (
        cli.main(
            f"fetch --data tables --start 2019-1-7 --end 2019-1-13 --zone UTC {options}".split()
        )
        == 0
    )
    service = Service(
        HttpsTransport("https://service.example", key_variable="KEY"), connections=2
    )
    mock_fetch.assert_called_once_with(
        service,
        Tables(spark, "tables"),
        Period.parse("2019-1-7", "2019-1-13", "UTC"),
        3,
    )


@pytest.fixture
def https(monkeypatch):
    """Return an HttpsTransport with `urlopen` stubbed, its recorded requests, and a queue of mock outcomes."""
    requests, outcomes = [], []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        response = io.BytesIO(outcome)
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv(HttpsTransport.key_variable, FAKE_API_KEY)
    return HttpsTransport("https://service.example/v2/"), requests, outcomes


def test_https_transport_handles_responses_and_errors(https):
    transport, requests, outcomes = https
    rate_limit_error = urllib.error.HTTPError(
        "", 429, "", {}, io.BytesIO(b"please slow down")
    )
    outcomes += [b"{}", b"x" * 11, rate_limit_error, TimeoutError(), b"x" * 2**25]
    responses = [transport.get("team", max_bytes=10) for _ in range(4)]
    assert responses == [
        (200, "{}"),
        (413, None),
        (429, "please slow down"),
        (None, None),
    ]
    assert len(transport.get("team").body) == 2**25
    assert requests[0].full_url == "https://service.example/v2/team"


def test_api_key_is_not_leaked(https):
    transport, requests, outcomes = https
    outcomes.append(b"{}")
    transport.get("team")
    assert requests[0].unredirected_hdrs == {"Authorization": FAKE_API_KEY}
    assert FAKE_API_KEY not in repr(transport)
    assert FAKE_API_KEY.encode() not in cloudpickle.dumps(Service(transport))
    with pytest.raises(ValueError, match="https"):
        HttpsTransport("http://service.example")


@dataclass
class ForbiddenService:
    bodies: dict

    def get(self, path, max_bytes=None):
        return Response(403, self.bodies[path.removeprefix("task/")])


def test_forbidden_lookup_keeps_response_fields_but_is_marked_failed(spark):
    bodies = {
        "detailed": json.dumps(
            {
                "id": "x",
                "space": {"id": 7},
                "list": {"id": "l", "name": 'A "b"'},
                "err": "locked",
            }
        ),
        "empty": None,
        "page": "<html>",
        "torn": '{"list": {"name": "A"}, "err": "lo',
    }
    task_ids_df = spark.createDataFrame([(key,) for key in bodies], "task_id STRING")
    docs_df = lookup_tasks(
        task_ids_df, Service(ForbiddenService(bodies), connections=1)
    )
    assert collect_sorted(
        docs_df,
        "task_key",
        "outcome",
        "task_id",
        "task_space.id",
        "task_list.name",
        "err",
        "http_status",
    ) == [
        ("detailed", "failed", None, "7", 'A "b"', "locked", 403),
        *[
            (key, "failed", None, None, None, None, 403)
            for key in ("empty", "page", "torn")
        ],
    ]
