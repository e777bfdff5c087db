"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from hourloom.functions.text import TASK_KINDS
from hourloom.period import DEFAULT_ZONE, Period, validate_zone
from hourloom.plans.catalog import JOB_GROUPS, Job, get_all_jobs, get_group_jobs
from hourloom.plans.loading.acquire import (
    fetch_and_report,
    fetch_tables,
    restore_tables,
)
from hourloom.plans.reports.period_run import GRAINS, Layout
from hourloom.scratch import scratch_scope
from hourloom.session import build_session
from hourloom.sinks.output import Output
from hourloom.sources.service import ServiceError
from hourloom.sources.tables import Tables
from hourloom.sources.transport import HttpsTransport, Service

_JOB_OPTIONS = (
    "member_no",
    "lang",
    "grain",
    "headings",
    "page_columns",
    "refreshed",
    "every",
    "max_steps",
    "through",
)


@contextmanager
def _session() -> Iterator[SparkSession]:
    spark = build_session()
    with scratch_scope(spark):
        yield spark


def _parse_period(args: argparse.Namespace) -> Period:
    return Period.parse(args.start, args.end, args.zone or DEFAULT_ZONE)


def _list_jobs(_: argparse.Namespace) -> None:
    for group in JOB_GROUPS:
        print(f"{group}:")
        for name, job in get_group_jobs(group).items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")


def _build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, object]:
    """Convert CLI options to the job's keyword arguments, raising ValueError for any the job does not accept."""
    parameters = inspect.signature(job).parameters
    options = {name: getattr(args, name, None) for name in _JOB_OPTIONS}
    if args.start:
        options["period"] = _parse_period(args)
    elif args.end:
        raise ValueError("--end needs --start")
    elif args.zone and "period" in parameters:
        options["period"] = replace(parameters["period"].default, zone=args.zone)
    elif args.zone:
        options["zone"] = validate_zone(args.zone)
    kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := sorted(kwargs.keys() - parameters.keys()):
        raise ValueError(f"{job.__name__} takes no {' or '.join(unsupported)}")
    return kwargs


def _run_job(args: argparse.Namespace) -> None:
    job = get_all_jobs()[args.job]
    options = _build_job_kwargs(job, args)
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = args.out
    with _session() as spark:
        result = job(spark, args.data, **options)
        if args.save:
            result = Output(spark, args.out).write_table(f"results/{args.job}", result)
        if args.show:
            result.show(args.show, truncate=False)


def _service(args: argparse.Namespace) -> Service:
    return Service(
        HttpsTransport(args.url, args.key_variable, args.user_agent), args.connections
    )


def _fetch(args: argparse.Namespace) -> None:
    service = _service(args)
    period = _parse_period(args)
    with _session() as spark:
        fetch_tables(service, Tables(spark, args.data), period, args.member_no).show()


def _weekly(args: argparse.Namespace) -> None:
    service = _service(args)
    period = _parse_period(args)
    layout = Layout(
        args.lang or Layout.lang, args.grain or Layout.grain, args.page_columns
    )
    with _session() as spark:
        tables = Tables(spark, args.data)
        out = Output(spark, args.out).folder("periods")
        fetch_and_report(service, tables, out, period, args.member_no, layout).show(
            args.show, truncate=False
        )


def _import(args: argparse.Namespace) -> None:
    with _session() as spark:
        restore_tables(
            args.entries, args.tasks, Tables(spark, args.data), args.teams, args.lines
        )


def _add_selection_args(parser: argparse.ArgumentParser, needs_period: bool) -> None:
    parser.add_argument("--data", required=True, help="the folder of the stored tables")
    parser.add_argument(
        "--start", required=needs_period, help="the first day, as year-month-day"
    )
    parser.add_argument("--end", help="the last day (default: today)")
    parser.add_argument(
        "--zone", help=f"the IANA zone of the days (default: {DEFAULT_ZONE})"
    )
    parser.add_argument(
        "--member", dest="member_no", type=int, help="a number from the job member_menu"
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="the folder for the results")
    parser.add_argument(
        "--lang",
        choices=sorted(TASK_KINDS),
        help="the language of report names (default: pt)",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print (default: 20)"
    )
    parser.add_argument(
        "--grain",
        choices=GRAINS,
        help="what a timesheet has a column for (default: day)",
    )
    parser.add_argument(
        "--page-columns",
        type=int,
        help="cut sheets by instant into pages of so many columns",
    )


def _add_service_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="the root of the service's API")
    parser.add_argument(
        "--key-variable",
        default=HttpsTransport.key_variable,
        help="the variable with the access key",
    )
    parser.add_argument("--user-agent", default=HttpsTransport.user_agent)
    parser.add_argument(
        "--connections",
        type=int,
        default=Service.connections,
        help="most requests at once",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hourloom", description="Timesheet reports on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    report = subparsers.add_parser(
        "report", help="write every person's reports for a period"
    )
    _add_selection_args(report, needs_period=True)
    _add_output_args(report)
    report.add_argument(
        "--as-loaded",
        dest="refreshed",
        action="store_false",
        help="ignore the payload tables",
    )
    report.set_defaults(
        action=_run_job, job="timesheet_report", save=False, headings="date"
    )

    run = subparsers.add_parser(
        "run", help="run any job and save its result under OUT/results"
    )
    run.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    _add_selection_args(run, needs_period=False)
    _add_output_args(run)
    run.add_argument(
        "--no-save",
        dest="save",
        action="store_false",
        help="keep only what the job itself writes",
    )
    run.add_argument(
        "--every", help="keep a stream running with this interval, such as '5 minutes'"
    )
    run.add_argument(
        "--max-steps", type=int, help="end a backfill after this many steps"
    )
    run.add_argument(
        "--headings",
        choices=("weekday", "date"),
        help="how the result names a timesheet's days",
    )
    run.add_argument(
        "--through",
        type=date.fromisoformat,
        help="a day of the last week to close in the ledger",
    )
    run.set_defaults(action=_run_job)

    fetch = subparsers.add_parser(
        "fetch", help="add a period from the service to a data folder"
    )
    _add_selection_args(fetch, needs_period=True)
    _add_service_args(fetch)
    fetch.set_defaults(action=_fetch)

    weekly = subparsers.add_parser(
        "weekly", help="fetch a period and write its reports in one go"
    )
    _add_selection_args(weekly, needs_period=True)
    _add_service_args(weekly)
    _add_output_args(weekly)
    weekly.set_defaults(action=_weekly)

    load = subparsers.add_parser(
        "import", help="fill a new data folder from JSON snapshots or saved responses"
    )
    load.add_argument("--data", required=True, help="the folder of the stored tables")
    for name in ("teams", "entries", "tasks"):
        load.add_argument(
            f"--{name}",
            required=name != "teams",
            help=f"a file, folder or pattern with the {name}",
        )
    load.add_argument(
        "--lines",
        action=argparse.BooleanOptionalAction,
        help="whether files have a document per line",
    )
    load.set_defaults(action=_import)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except (ValueError, FileExistsError, AnalysisException, ServiceError) as error:
        print(f"hourloom: {error}", file=sys.stderr)
        return 1
    return 0
