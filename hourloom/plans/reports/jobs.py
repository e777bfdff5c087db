"""Jobs that generate per-user reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.functions.clock import local_date
from hourloom.functions.text import TASK_KINDS
from hourloom.operators import reports, timesheet
from hourloom.operators.entries import (
    filter_period,
    filter_reportable_entries,
    sum_time,
)
from hourloom.operators.joins import skew_join
from hourloom.operators.members import find_accounts_missing_member
from hourloom.operators.sheet_text import format_instant_sheet_lines
from hourloom.operators.tasks import aggregate_project_time, with_project
from hourloom.period import Period
from hourloom.plans.defaults import BILLING_PERIOD, PAGE_COLUMNS, REPORT_WEEK, ZONE
from hourloom.plans.inputs import Inputs
from hourloom.plans.reports.backfill import backfill_weekly_reports
from hourloom.plans.reports.period_run import Layout, run_period_reports
from hourloom.scratch import materialize
from hourloom.sinks import person_files
from hourloom.sinks.output import Output, sort_for_output
from hourloom.sources import payloads

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def timesheet_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = REPORT_WEEK,
    member_no: int | None = None,
    lang: str = "pt",
    grain: str = "day",
    headings: str = "weekday",
    page_columns: int | None = None,
    refreshed: bool = False,
) -> DataFrame:
    """Run the weekly job: write every user's reports and return the timesheets.

    `grain` is `day` or `instant`. `headings` names the returned day columns by `weekday` or by `date`; the files
    always use dates. `refreshed` also includes responses that have been fetched but not yet loaded.
    """
    layout = Layout(lang, grain, page_columns)
    by_weekday = (grain, headings) == ("day", "weekday")
    if by_weekday and len(period.days) > len(WEEKDAYS):
        raise ValueError("a period longer than a week needs headings by date")
    inputs = Inputs(spark, data_dir)
    raw_df, docs_df, rosters_df = (
        inputs.refreshed_tables(period) if refreshed else inputs.loaded_tables()
    )
    timesheets_df = run_period_reports(
        raw_df,
        docs_df,
        rosters_df,
        Output(spark, out_dir).folder("periods"),
        period,
        member_no,
        layout,
    )
    return timesheets_df.withColumnsRenamed(
        {day.isoformat(): WEEKDAYS[day.weekday()] for day in period.days if by_weekday}
    )


def timesheet_by_day(
    spark: SparkSession, data_dir: str, period: Period = BILLING_PERIOD
) -> DataFrame:
    """Return every member's daily timesheet in long format, for periods too long for one column per day.

    A null project or date marks a total, and days without entries have a total of 0.
    """
    time_df = Inputs(spark, data_dir).member_time(
        period, local_date("start_ms", period.zone).alias("work_date")
    )
    return timesheet.build_daily_cells(time_df, period)


def timesheet_by_start_instant(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = BILLING_PERIOD,
) -> DataFrame:
    """Write and return every member's timesheet cells by exact start instant, including each midnight and totals."""
    out = Output(spark, out_dir).folder(f"instant_timesheets/{period}")
    cells_df = materialize(
        timesheet.instant_cells(Inputs(spark, data_dir).member_entries(period), period)
    )
    person_files.write_people_index(out, cells_df, period)
    person_files.write_instant_cells(out, cells_df, period.zone)
    return cells_df


def instant_sheet_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = BILLING_PERIOD,
    page_columns: int | None = PAGE_COLUMNS,
) -> DataFrame:
    """Write every member's timesheet as CSV with a column per start instant, and return its lines."""
    out = Output(spark, out_dir).folder(f"instant_timesheets/{period}")
    cells_df = materialize(
        timesheet.instant_cells(Inputs(spark, data_dir).member_entries(period), period)
    )
    lines_df = materialize(
        format_instant_sheet_lines(cells_df, period.zone, page_columns)
    )
    person_files.write_people_index(out, lines_df, period)
    person_files.write_instant_sheets(out, lines_df)
    return lines_df


def task_report_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = BILLING_PERIOD,
    lang: str = "pt",
) -> DataFrame:
    """Write each member's hours per project and task as CSV with row numbers, and read the files back."""
    out = Output(spark, out_dir).folder(f"task_reports/{period}")
    time_df = Inputs(spark, data_dir).member_time(period, "task_name")
    report_df = materialize(
        reports.index_task_rows(reports.aggregate_task_hours(time_df))
    )
    person_files.write_people_index(out, report_df, period, lang)
    person_files.write_task_reports(out, report_df)
    return person_files.read_task_reports(out)


def monthly_timesheet_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Write all users' timesheets as CSV partitioned by month, and read the files back."""
    inputs = Inputs(spark, data_dir)
    out = Output(spark, out_dir)
    time_df = aggregate_project_time(
        inputs.entries(),
        inputs.tasks(),
        "user_name",
        local_date("start_ms", zone).alias("work_date"),
    )
    timesheets_df = timesheet.monthly_timesheets(time_df)
    sorted_df = sort_for_output(
        timesheets_df, "month_start", "user_name", "is_total", "project"
    )
    out.write_csv("monthly_timesheets", sorted_df, partition_by=["month_start"])
    return out.read_csv("monthly_timesheets", timesheets_df.schema).select(
        *timesheets_df.columns
    )


def member_task_report_english(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = BILLING_PERIOD,
    member_no: int = 1,
) -> DataFrame:
    """Write the English task report for member `member_no` of each account, and list accounts lacking that member.

    The English report's period starts one millisecond before midnight.
    """
    inputs = Inputs(spark, data_dir)
    members_df = inputs.members(member_no).select("account_id", "team_id", "user_id")
    entries_df = filter_reportable_entries(
        filter_period(inputs.raw_entries(), period.start_ms - 1, period.eod_ms)
    )
    task_time_df = sum_time(
        entries_df, "team_id", "user_id", "user_name", "task_id", "task_name"
    )
    member_time_df = with_project(
        skew_join(task_time_df, members_df, ["user_id", "team_id"], "inner"),
        inputs.tasks(),
    )
    file_name = person_files.period_report_name(F.lit(TASK_KINDS["en"]), period)
    report_df = materialize(
        reports.aggregate_task_hours(member_time_df, "account_id").withColumn(
            "file_name", file_name
        )
    )

    out = Output(spark, out_dir).folder(
        f"member_task_reports/{period}_member-{member_no}"
    )
    out.write_csv(
        "tasks",
        sort_for_output(report_df, "account_id", "user_name", "project", "task"),
    )
    out.write_table(
        "accounts_without_member",
        find_accounts_missing_member(inputs.read("rosters"), member_no),
    )
    return report_df


def project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours per user and project over the full history, including non-members."""
    inputs = Inputs(spark, data_dir)
    return reports.project_hours(
        aggregate_project_time(inputs.entries(), inputs.tasks(), "user_name")
    )


def project_share_report(
    spark: SparkSession, data_dir: str, period: Period = BILLING_PERIOD
) -> DataFrame:
    """Return each member's share of hours per project for the period."""
    return reports.compute_project_shares(Inputs(spark, data_dir).member_time(period))


def project_summary_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return every user's hours and share per project as fixed-width lines of text."""
    inputs = Inputs(spark, data_dir)
    lines_df = materialize(
        reports.format_summary_lines(
            aggregate_project_time(inputs.entries(), inputs.tasks(), "user_name")
        )
    )
    person_files.write_summaries(Output(spark, out_dir), lines_df)
    return lines_df


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total logged time per user name over the full history."""
    return reports.user_totals(Inputs(spark, data_dir).entries())


def ordered_task_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row-numbered task report for all users, as CSV files whose names sort in report order."""
    inputs = Inputs(spark, data_dir)
    time_df = aggregate_project_time(
        inputs.entries(), inputs.tasks(), "user_name", "task_name"
    )
    report_df = materialize(
        reports.number_report_rows(reports.aggregate_task_hours(time_df))
    )
    Output(spark, out_dir).write_csv(
        "ordered_task_hours", sort_for_output(report_df, "report_pos")
    )
    return report_df


def weekly_report_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zone: str = ZONE,
    max_steps: int | None = None,
) -> DataFrame:
    """Backfill members' weekly project shares over the full history, resuming where the previous run stopped."""
    return backfill_weekly_reports(
        Inputs(spark, data_dir), Output(spark, out_dir), zone, max_steps
    )


def archived_run_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each run's task report from its archived entry and task payloads; record invalid or missing ones."""
    inputs = Inputs(spark, data_dir)
    responses_df = inputs.entry_responses()
    snapshots_df = inputs.task_snapshots()
    missing_snapshots_df = inputs.read("entry_payloads").join(
        inputs.read("task_payloads"), "run_id", "left_anti"
    )
    unusable_df = (
        payloads.filter_rejected(responses_df)
        .select("run_id", F.lit("entries").alias("document"), "reason")
        .union(
            payloads.filter_rejected(snapshots_df).select(
                "run_id", F.lit("tasks"), "reason"
            )
        )
        .union(missing_snapshots_df.select("run_id", F.lit("tasks"), F.lit("missing")))
    )
    Output(spark, out_dir).write_table("unusable_run_documents", unusable_df)
    return reports.replay_task_hours(
        payloads.response_entries(responses_df, "run_id"),
        payloads.extract_task_docs(snapshots_df, "run_id"),
    )
