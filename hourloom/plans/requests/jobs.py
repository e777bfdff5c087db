"""Jobs that process the report request queue. Redelivered requests are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourloom.operators import members, requests
from hourloom.plans.inputs import Inputs
from hourloom.scratch import materialize
from hourloom.sinks.output import Output


def _load_validated_requests(
    inputs: Inputs, quarantine: Output | None = None
) -> DataFrame:
    validated_df = requests.validate_requests(
        inputs.read("report_requests"), inputs.read("rosters")
    )
    if quarantine:
        validated_df = materialize(validated_df)
        quarantine.write_table(
            "refused_requests", requests.refused_requests(validated_df)
        )
    return validated_df


def _load_valid_requests(inputs: Inputs, quarantine: Output | None = None) -> DataFrame:
    return requests.filter_valid_requests(_load_validated_requests(inputs, quarantine))


def member_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered members of each account's first team, for whom a report can be requested."""
    return Inputs(spark, data_dir).members()


def roster_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all rosters to one row per team member entry, with its position."""
    return members.flatten_members(
        Inputs(spark, data_dir).read("rosters"), "account_id"
    )


def request_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each request's validation result and write rejected requests to a quarantine table."""
    return _load_validated_requests(
        Inputs(spark, data_dir), Output(spark, out_dir)
    ).select("request_id", "account_id", "verdict")


def request_assignee_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's team and comma-separated user IDs, in the format the API expects."""
    inputs = Inputs(spark, data_dir)
    return requests.get_request_assignees(
        _load_valid_requests(inputs), inputs.read("rosters")
    )


def request_period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid request's input dates to epoch millisecond bounds and labels in its time zone."""
    return requests.compute_period_bounds(_load_valid_requests(Inputs(spark, data_dir)))


def request_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid request and local day, with the day's start time and duration."""
    return requests.build_period_calendar(_load_valid_requests(Inputs(spark, data_dir)))


def report_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's report file names, flagging those that a later request would overwrite."""
    inputs = Inputs(spark, data_dir)
    return requests.build_report_file_names(
        _load_valid_requests(inputs), inputs.read("rosters")
    )


def requested_reports_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute hours and share per project for all valid requests in one batch and write them to a table."""
    inputs = Inputs(spark, data_dir)
    out = Output(spark, out_dir)
    shares_df = requests.compute_request_shares(
        _load_valid_requests(inputs, out),
        inputs.read("rosters"),
        inputs.raw_entries(),
        inputs.tasks(),
    )
    return out.write_table("requested_reports", shares_df)


def requested_timesheets_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily timesheet cells and totals for all valid requests in one batch and write them to a table."""
    inputs = Inputs(spark, data_dir)
    out = Output(spark, out_dir)
    cells_df = requests.requested_timesheets(
        _load_valid_requests(inputs, out),
        inputs.read("rosters"),
        inputs.raw_entries(),
        inputs.tasks(),
    )
    return out.write_table("requested_timesheets", cells_df)


def stale_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that must be regenerated because entries for their period arrived after the request."""
    inputs = Inputs(spark, data_dir)
    return requests.stale_reports(
        _load_valid_requests(inputs), inputs.read("rosters"), inputs.raw_entries()
    )
