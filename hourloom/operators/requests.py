"""Validate report requests and process any number of them in a single query plan.

Each request has its own period, time zone and member selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions import clock
from hourloom.functions.columns import with_column_no_pushdown
from hourloom.functions.numbers import MINUTE_MS, hours_or_zero, parse_integer
from hourloom.functions.text import TIMESHEET_KIND, report_file_name, task_report_kind
from hourloom.operators.entries import (
    filter_period,
    convert_to_hours,
    filter_reportable_entries,
    sum_time,
)
from hourloom.operators.joins import range_join, skew_join, with_group_aggregates
from hourloom.operators.members import (
    ALL_MEMBERS,
    build_assignee_lists,
    select_first_team,
    values_by_member_no,
)
from hourloom.operators.reports import compute_project_shares
from hourloom.operators.tasks import with_project
from hourloom.operators.timesheet import build_timesheet_cells
from hourloom.scratch import materialize

VALID = "valid"

_QUARTER_HOUR_MS = 15 * MINUTE_MS


def _is_blank(column: str) -> Column:
    return F.coalesce(column, F.lit("")) == ""


def validate_requests(requests: DataFrame, rosters: DataFrame) -> DataFrame:
    """Deduplicate requests and add a `verdict`: `valid`, or the first validation error.

    Also adds the resolved `zone`, `first_day`, `last_day`, `member_no` and `team_id`. A blank end date
    defaults to the request date, and a blank member choice defaults to `ALL_MEMBERS`.
    """
    teams = select_first_team(rosters).select(
        "account_id", "team_id", F.array_size("members").alias("team_size")
    )
    request_date = clock.local_date(F.unix_millis("requested_at"), F.col("zone"))
    is_all_members = _is_blank("member_choice")
    with_zone = with_column_no_pushdown(
        skew_join(requests.distinct(), teams, ["account_id"]),
        "zone",
        clock.parse_zone("time_zone"),
    )
    parsed = with_zone.withColumns(
        {
            "first_day": clock.parse_day("start_text"),
            "last_day": F.when(_is_blank("end_text"), request_date).otherwise(
                clock.parse_day("end_text")
            ),
            "member_no": F.when(is_all_members, ALL_MEMBERS).otherwise(
                parse_integer("member_choice")
            ),
        }
    )
    verdict = (
        F.when(F.col("zone").isNull(), "bad_zone")
        .when(F.col("first_day").isNull(), "bad_start")
        .when(F.col("last_day").isNull(), "bad_end")
        .when(F.col("first_day") > F.col("last_day"), "reversed")
        .when(F.col("team_id").isNull(), "no_team")
        .when(is_all_members | F.col("member_no").between(1, F.col("team_size")), VALID)
        .otherwise("bad_member")
    )
    return parsed.withColumn("verdict", verdict).drop("team_size")


def refused_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their original input columns and `verdict`."""
    return validated_requests.filter(F.col("verdict") != VALID).drop(
        "team_id", "zone", "first_day", "last_day", "member_no"
    )


def filter_valid_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the valid requests, adding `from_ms` and `to_ms` as bounds on entry start times."""
    zone = F.col("zone")
    return validated_requests.filter(F.col("verdict") == VALID).withColumns(
        {
            "from_ms": clock.day_start_ms("first_day", zone),
            "to_ms": clock.day_eod_ms("last_day", zone),
        }
    )


def compute_period_bounds(valid_requests: DataFrame) -> DataFrame:
    """Return each request's period bounds in epoch milliseconds, end date string and short date labels."""
    return valid_requests.select(
        "request_id",
        F.col("from_ms").alias("start_ms"),
        F.col("to_ms").alias("eod_ms"),
        clock.day_last_ms("last_day", F.col("zone")).alias("last_ms"),
        F.col("last_day").cast("string").alias("end_date"),
        clock.day_label("first_day").alias("start_label"),
        clock.day_label("last_day").alias("end_label"),
    )


def build_period_calendar(valid_requests: DataFrame) -> DataFrame:
    """Return one row per request and local date, with the day's start time and length in milliseconds."""
    days = valid_requests.withColumn(
        "work_date", F.explode(clock.calendar_days("first_day", "last_day"))
    )
    midnight_ms = clock.day_start_ms("work_date", F.col("zone"))
    length_ms = clock.day_last_ms("work_date", F.col("zone")) + 1 - midnight_ms
    return days.select(
        "request_id",
        "work_date",
        midnight_ms.alias("midnight_ms"),
        length_ms.alias("day_length_ms"),
    )


def get_request_assignees(valid_requests: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return the team id and comma-separated user ids to query the service with for each request."""
    joined = skew_join(
        valid_requests, build_assignee_lists(rosters), ["account_id", "member_no"]
    )
    assignee_lists = joined.select(
        "request_id", "team_id", "assignees", "assignee_count"
    )
    return assignee_lists.fillna({"assignees": "", "assignee_count": 0})


def build_report_file_names(valid_requests: DataFrame, rosters: DataFrame) -> DataFrame:
    """Build each request's candidate file names, flagging those reused by a later request of the same account."""
    request_users = skew_join(
        valid_requests,
        values_by_member_no(rosters, "user_name"),
        ["account_id", "member_no"],
        "inner",
    )
    files = request_users.withColumn(
        "kind", F.explode(F.array(F.lit(TIMESHEET_KIND), task_report_kind("lang")))
    ).select(
        "account_id",
        "request_id",
        "user_name",
        "kind",
        report_file_name("user_name", "kind", "first_day", "last_day").alias(
            "file_name"
        ),
    )
    return (
        with_group_aggregates(
            files, ["account_id", "file_name"], last_request=F.max("request_id")
        )
        .withColumn("overwritten", F.col("request_id") < F.col("last_request"))
        .drop("account_id", "last_request")
    )


def _time_bucket_start_ms() -> Column:
    """Round `start_ms` down to a time bucket that never spans a period or date boundary in any time zone.

    Since 2000, all UTC offsets are multiples of 15 minutes. A period therefore starts on a quarter hour and
    ends at the last whole second of one. The local date changes on a quarter hour or, where clocks were set
    back at 00:01, one minute after it.
    """
    offset = F.pmod("start_ms", F.lit(_QUARTER_HOUR_MS))
    after_eod_offset = _QUARTER_HOUR_MS - 999
    bucket_offset = (
        F.when(offset >= after_eod_offset, after_eod_offset)
        .when(offset >= MINUTE_MS, MINUTE_MS)
        .otherwise(0)
    )
    return F.col("start_ms") - offset + bucket_offset


def _filter_requested_entries(
    raw_entries: DataFrame, request_users: DataFrame
) -> DataFrame:
    """Return reportable entries, reading only the requested time range and parsing only the requested users' rows."""
    from_ms, to_ms = request_users.agg(F.min("from_ms"), F.max("to_ms")).first()
    entries_in_range = filter_period(raw_entries, from_ms or 0, to_ms or 0).withColumn(
        "user_id", F.col("assignee.id")
    )
    users = request_users.select("user_id", "team_id").distinct()
    return filter_reportable_entries(
        skew_join(entries_in_range, users, ["user_id", "team_id"], "left_semi")
    )


def aggregate_requested_time(
    valid_requests: DataFrame,
    rosters: DataFrame,
    raw_entries: DataFrame,
    tasks: DataFrame | None = None,
    detail: Sequence[str] = (),
    by_day: bool = False,
) -> DataFrame:
    """Aggregate the time each request covers by member, user name, `detail` columns and optionally `work_date`.

    If `tasks` is given, also group by project. Both sides are reduced before the range join: entries are
    pre-aggregated per time bucket, and requests are deduplicated by member and period. This avoids join fan-out
    for users with many entries and teams with many requests.
    """
    request_users = skew_join(
        valid_requests,
        values_by_member_no(rosters, "user_id"),
        ["account_id", "member_no"],
        "inner",
    )
    query_keys = ["user_id", "team_id", "from_ms", "to_ms", "zone"]
    request_users = materialize(
        request_users.select(
            "request_id", "requested_at", "first_day", "last_day", *query_keys
        )
    )

    entries = _filter_requested_entries(raw_entries, request_users).filter(
        F.col("user_name").isNotNull()
    )
    if tasks is not None:
        entries = with_project(entries, tasks)
        detail = [*detail, "project"]
    buckets = sum_time(
        entries,
        "team_id",
        "user_id",
        "user_name",
        *detail,
        _time_bucket_start_ms().alias("start_ms"),
    )
    matched = range_join(
        buckets, request_users.select(*query_keys).distinct(), ["user_id", "team_id"]
    )
    date_cols = (
        [clock.local_date("start_ms", F.col("zone")).alias("work_date")]
        if by_day
        else []
    )
    return skew_join(
        sum_time(matched, *query_keys, "user_name", *detail, *date_cols),
        request_users,
        query_keys,
        "inner",
    )


def compute_request_totals(
    valid_requests: DataFrame, rosters: DataFrame, raw_entries: DataFrame
) -> DataFrame:
    """Return the entry count and total hours per request and user."""
    return convert_to_hours(
        sum_time(
            aggregate_requested_time(valid_requests, rosters, raw_entries),
            "request_id",
            "user_name",
        )
    )


def compute_request_shares(
    valid_requests: DataFrame,
    rosters: DataFrame,
    raw_entries: DataFrame,
    tasks: DataFrame,
) -> DataFrame:
    """Return each project's hours and share of the total per request and user."""
    return compute_project_shares(
        aggregate_requested_time(valid_requests, rosters, raw_entries, tasks),
        "request_id",
    )


def requested_timesheets(
    valid_requests: DataFrame,
    rosters: DataFrame,
    raw_entries: DataFrame,
    tasks: DataFrame,
) -> DataFrame:
    """Build a long-format daily timesheet per request and user, in the request's time zone."""
    daily_totals = aggregate_requested_time(
        valid_requests, rosters, raw_entries, tasks, by_day=True
    )
    sheet_keys = ["request_id", "user_name", "first_day", "last_day"]
    cells = build_timesheet_cells(
        daily_totals,
        sheet_keys,
        "work_date",
        clock.calendar_days("first_day", "last_day"),
    )
    return cells.drop("first_day", "last_day")


def stale_reports(
    valid_requests: DataFrame, rosters: DataFrame, raw_entries: DataFrame
) -> DataFrame:
    """Summarize late-arriving entries per request and user: those in its period but fetched after it was made."""
    requested_time = aggregate_requested_time(
        valid_requests, rosters, raw_entries, detail=["fetched_at"]
    )
    is_late = F.col("fetched_at") > F.col("requested_at")
    reports = requested_time.groupBy("request_id", "user_name").agg(
        hours_or_zero(F.sum(F.when(~is_late, F.col("duration_ms")))).alias(
            "reported_hours"
        ),
        F.sum(F.when(is_late, F.col("entries"))).alias("late_entries"),
        hours_or_zero(F.sum(F.when(is_late, F.col("duration_ms")))).alias("late_hours"),
    )
    return reports.filter(F.col("late_entries") > 0)
