"""Analyze how each user's work is distributed over time.

`entries` are reportable entries. `timed_entries` cover the half-open interval [`start_ms`, `end_ms`).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.clock import (
    calendar_days,
    day_last_ms,
    day_start_ms,
    local_date,
    local_week,
)
from hourloom.functions.numbers import HOUR_MS, MINUTE_MS, hours, hours_or_zero
from hourloom.operators.entries import filter_period, sum_time, with_times
from hourloom.operators.members import distinct_team_users
from hourloom.operators.ordered import (
    running_max_before,
    scan,
    assign_segments,
    assign_streaks,
    running_sum_before,
)
from hourloom.period import Period

SESSION_GAP_MS = 30 * MINUTE_MS
WEEKLY_LIMIT_MS = 40 * HOUR_MS


def rolling_workload(
    entries: DataFrame, period: Period, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute hours and rolling sums over `window_sizes` days for each day of the period and user with any entry."""
    lookback_start = F.lit(period.start - timedelta(days=max(window_sizes) - 1))
    day = local_date("start_ms", period.zone)
    day_in_range = F.when(day.between(lookback_start, F.lit(period.end)), day).alias(
        "day"
    )
    daily_totals = (
        entries.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", day_in_range)
        .agg(F.sum("duration_ms").alias("ms"))
    )
    # Each user's map and window partition hold at most one value per day of the period and its lookback.
    map_entry = F.when(F.col("day").isNotNull(), F.struct("day", "ms"))
    users = daily_totals.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("booked")
    )
    series = users.withColumn(
        "work_date", F.explode(calendar_days(lookback_start, F.lit(period.end)))
    ).select(
        "user_id", "work_date", F.try_element_at("booked", "work_date").alias("ms")
    )
    window = Window.partitionBy("user_id").orderBy("work_date")
    rolling_sums = [
        hours_or_zero(F.sum("ms").over(window.rowsBetween(1 - n, 0))).alias(
            f"hours_{n}d"
        )
        for n in window_sizes
    ]
    workload = series.select(
        "user_id", "work_date", hours_or_zero("ms").alias("hours"), *rolling_sums
    )
    return workload.filter(F.col("work_date") >= period.start)


def split_at_midnight(timed_entries: DataFrame, zone: str) -> DataFrame:
    """Sum hours per user and day, both split at midnight (`split_hours`) and by start date (`booked_hours`)."""
    days = calendar_days(
        local_date("start_ms", zone), local_date(F.col("end_ms") - 1, zone)
    )
    entry_days = timed_entries.select(
        "user_id",
        "start_ms",
        "end_ms",
        "duration_ms",
        F.posexplode(days).alias("n", "work_date"),
    )
    day_end = day_last_ms("work_date", zone) + 1
    overlap_ms = F.least("end_ms", day_end) - F.greatest(
        "start_ms", day_start_ms("work_date", zone)
    )
    return entry_days.groupBy("user_id", "work_date").agg(
        hours(F.sum(overlap_ms)).alias("split_hours"),
        hours_or_zero(F.sum(F.when(F.col("n") == 0, F.col("duration_ms")))).alias(
            "booked_hours"
        ),
    )


def project_switches(project_entries: DataFrame, zone: str) -> DataFrame:
    """Compute distinct projects, project switches and the longest single-project streak per user and day."""
    day_keys = ["user_id", "work_date"]
    order_cols = ["start_ms", "entry_pos"]
    dated_entries = project_entries.filter(
        F.col("user_id").isNotNull() & F.col("project").isNotNull()
    ).select(
        "user_id",
        local_date("start_ms", zone).alias("work_date"),
        *order_cols,
        "project",
        "duration_ms",
    )
    streaks = sum_time(
        assign_streaks(dated_entries, day_keys, order_cols, ["project"]),
        *day_keys,
        "segment_no",
        "project",
    )
    return streaks.groupBy(*day_keys).agg(
        F.sum("entries").alias("entries"),
        F.count_distinct("project").alias("projects"),
        (F.count("*") - 1).alias("switches"),
        hours(F.max("duration_ms")).alias("longest_stretch_hours"),
    )


def find_missing_weeks(
    raw_entries: DataFrame, members: DataFrame, period: Period
) -> DataFrame:
    """Find the full weeks overlapping the period in which a member started no entry of any kind in their team."""
    first_monday = period.start - timedelta(days=period.start.weekday())
    full_weeks = Period(
        first_monday, period.end + timedelta(days=6 - period.end.weekday()), period.zone
    )
    active_weeks = (
        with_times(filter_period(raw_entries, full_weeks.start_ms, full_weeks.last_ms))
        .groupBy("team_id", "user_id")
        .agg(F.collect_set(local_week("start_ms", period.zone)).alias("booked"))
    )
    week_starts = F.sequence(
        F.lit(full_weeks.start), F.lit(full_weeks.end), F.expr("INTERVAL 7 DAY")
    )
    missing_week = F.explode(
        F.coalesce(F.array_except(week_starts, "booked"), week_starts)
    )
    prior_active_weeks = F.filter("booked", lambda week: week < F.col("week_start"))
    return (
        distinct_team_users(members)
        .join(active_weeks, ["user_id", "team_id"], "left")
        .withColumn("week_start", missing_week)
        .select(
            "team_id",
            "user_id",
            "week_start",
            F.array_max(prior_active_weeks).alias("last_booked_week"),
        )
    )


def booking_gaps(
    timed_entries: DataFrame, zone: str, min_gap_days: int = 3
) -> DataFrame:
    """Find gaps of at least `min_gap_days` working days (Monday to Friday) between a user's booked working days."""
    active_days = timed_entries.select(
        "user_id", local_date("start_ms", zone).alias("day")
    ).distinct()
    # Dates are deduplicated per user, so each window partition holds at most one row per calendar day.
    day_pairs = active_days.filter(F.weekday("day") < 5).withColumn(
        "day_before", F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    )
    weekend_count = (
        F.datediff(F.trunc("day", "week"), F.trunc("day_before", "week")) / 7
    ).cast("long")
    gaps = day_pairs.select(
        "user_id",
        F.date_add(
            "day_before", F.when(F.weekday("day_before") == 4, 3).otherwise(1)
        ).alias("gap_start"),
        F.date_sub("day", F.when(F.weekday("day") == 0, 3).otherwise(1)).alias(
            "gap_end"
        ),
        (F.datediff("day", "day_before") - 2 * weekend_count - 1).alias("working_days"),
    )
    return gaps.filter(F.col("working_days") >= min_gap_days)


def overlapping_entries(timed_entries: DataFrame) -> DataFrame:
    """Find entries that overlap an earlier entry of the same user. `covered_by` is the earlier entry that ends last."""
    end_sort_key = F.struct("end_ms", F.bitwise_not("entry_pos").alias("lowest_first"))
    intervals = timed_entries.select("user_id", "start_ms", "entry_pos", "end_ms")
    scanned = scan(
        intervals,
        ["user_id"],
        ["start_ms", "entry_pos"],
        cover=running_max_before(end_sort_key),
    )
    return scanned.filter(F.col("start_ms") < F.col("cover.end_ms")).select(
        "entry_pos",
        "user_id",
        F.bitwise_not("cover.lowest_first").alias("covered_by"),
        (F.least("end_ms", "cover.end_ms") - F.col("start_ms")).alias("overlap_ms"),
    )


def peak_timers(timed_entries: DataFrame, zone: str) -> DataFrame:
    """Compute peak concurrent entries per team and day, measured at entry starts, and when the peak first occurs."""
    events = F.stack(F.lit(2), "start_ms", F.lit(1), "end_ms", F.lit(-1)).alias(
        "at_ms", "step"
    )
    # At equal timestamps, ends sort before starts, so the last start has the true count and earlier ones undercount.
    order_cols = ["at_ms", "step", "entry_pos"]
    sweep = scan(
        timed_entries.select("team_id", "entry_pos", events),
        ["team_id"],
        order_cols,
        running_before=running_sum_before("step"),
    )
    start_events = sweep.filter(F.col("step") == 1)
    concurrency = F.col("running_before") + 1
    return start_events.groupBy(
        "team_id", local_date("at_ms", zone).alias("work_date")
    ).agg(
        F.max(concurrency).alias("peak_timers"),
        F.min_by("at_ms", F.struct(-concurrency, "at_ms")).alias("peak_ms"),
    )


def entries_to_sessions(timed_entries: DataFrame) -> DataFrame:
    """Convert each entry to a single-entry session, as input for `merge_sessions`."""
    return timed_entries.select(
        "user_id",
        "start_ms",
        "end_ms",
        F.lit(1).cast("long").alias("entries"),
        F.col("duration_ms").alias("booked_ms"),
    )


def merge_sessions(sessions: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge each user's sessions that overlap or are at most `gap_ms` apart.

    The output has the same schema as the input, so stored sessions can be merged incrementally with new entries.
    """
    distinct_starts = sessions.groupBy("user_id", "start_ms").agg(
        F.max("end_ms").alias("end_ms"),
        F.sum("entries").alias("entries"),
        F.sum("booked_ms").alias("booked_ms"),
    )
    is_new_session = F.isnull("reach") | (F.col("start_ms") > F.col("reach") + gap_ms)
    segmented = assign_segments(
        distinct_starts,
        ["user_id"],
        ["start_ms"],
        is_new_session,
        reach=running_max_before("end_ms"),
    )
    return (
        segmented.groupBy("user_id", "segment_no")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("entries").alias("entries"),
            F.sum("booked_ms").alias("booked_ms"),
        )
        .drop("segment_no")
    )


def weekly_bookings(timed_entries: DataFrame, zone: str) -> DataFrame:
    """Select each entry's user, week, start time and duration, as input for `find_overtime_crossings`."""
    return timed_entries.select(
        "user_id",
        local_week("start_ms", zone).alias("week_start"),
        "start_ms",
        "duration_ms",
    )


def find_overtime_crossings(
    bookings: DataFrame, limit_ms: int = WEEKLY_LIMIT_MS
) -> DataFrame:
    """Find user-weeks over `limit_ms`, with the start time (`crossed_ms`) where the running total first exceeds it."""
    week_keys = ["user_id", "week_start"]
    totals_by_start = bookings.groupBy(*week_keys, "start_ms").agg(
        F.sum("duration_ms").alias("ms")
    )
    running_totals = scan(
        totals_by_start, week_keys, ["start_ms"], earlier_ms=running_sum_before("ms")
    )
    over_limit = running_totals.filter(F.col("earlier_ms") + F.col("ms") > limit_ms)
    return over_limit.groupBy(*week_keys).agg(F.min("start_ms").alias("crossed_ms"))
