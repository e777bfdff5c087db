"""Jobs that read stored tables as streams.

Each run processes the files that have arrived since the last run with the same `out_dir`, and returns the
result table. If `every` is set to a trigger interval such as "5 minutes", the job keeps running instead.
Static (non-streaming) inputs are read as of job start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourloom.plans.defaults import ZONE
from hourloom.plans.inputs import Inputs
from hourloom.sinks.output import Output
from hourloom.streaming import entries, people, requests, totals


def stream_entry_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich entries from incoming responses with their project and append them to a table exactly once."""
    inputs = Inputs(spark, data_dir)
    return entries.ingest_responses(
        inputs.stream("entry_payloads"), inputs.tasks(), Output(spark, out_dir), every
    )


def stream_latest_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each entry as duplicates, edits and stopped timers arrive."""
    return entries.upsert_latest_entries(
        Inputs(spark, data_dir).stream("time_entries"), Output(spark, out_dir), every
    )


def stream_daily_timesheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    zone: str = ZONE,
) -> DataFrame:
    """Incrementally update daily hours per user and project."""
    inputs = Inputs(spark, data_dir)
    return totals.maintain_daily_timesheet(
        inputs.stream("time_entries"),
        inputs.tasks(),
        Output(spark, out_dir),
        zone,
        every,
    )


def stream_project_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update hours per list, reattributing a task's hours when its document arrives or changes."""
    inputs = Inputs(spark, data_dir)
    return totals.maintain_list_totals(
        inputs.stream("time_entries"),
        inputs.stream("task_docs"),
        Output(spark, out_dir),
        every,
    )


def stream_work_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each user's incoming entries, ending a session after a gap of more than 30 minutes."""
    return people.maintain_work_sessions(
        Inputs(spark, data_dir).stream("time_entries"), Output(spark, out_dir), every
    )


def stream_weekly_overtime(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    zone: str = ZONE,
) -> DataFrame:
    """Emit an alert as soon as a user's tracked time in a week exceeds 40 hours."""
    return people.monitor_overtime(
        Inputs(spark, data_dir).stream("time_entries"),
        Output(spark, out_dir),
        zone,
        every,
    )


def stream_report_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Serve each incoming report request once with the totals for the requested users."""
    inputs = Inputs(spark, data_dir)
    out = Output(spark, out_dir)
    return requests.serve_requests(
        inputs.stream("report_requests"),
        inputs.read("rosters"),
        inputs.raw_entries(),
        out,
        every,
    )
