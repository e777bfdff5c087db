"""Build timesheets with projects as rows, dates or timestamps as columns, and row and column totals.

The `booked` input has the `sheet_keys` columns that identify a row's timesheet, a time column (`time_col`),
`project` and `duration_ms`. An entry's full duration is attributed to its start time. Time without a project
is excluded from all cells and totals, but its user still gets a timesheet.

The long format has a fixed schema for any period and grain, with null meaning "all projects" or "all
times". The wide format requires a known list of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.clock import calendar_days, day_start_ms
from hourloom.functions.numbers import hours
from hourloom.period import Period

TOTAL_LABEL = "Total"


def aggregate_timesheet_totals(
    booked: DataFrame, sheet_keys: Sequence[str], time_col: str
) -> DataFrame:
    """Sum milliseconds into long-format cells, project subtotals, time subtotals and a grand total per sheet."""
    has_project = F.col("project").isNotNull()
    cells = booked.select(
        *sheet_keys,
        "project",
        F.when(has_project, F.col(time_col)).alias(time_col),
        F.when(has_project, F.col("duration_ms")).otherwise(0).alias("duration_ms"),
    )
    grouping_sets = [
        [*sheet_keys, "project", time_col],
        [*sheet_keys, "project"],
        [*sheet_keys, time_col],
        [*sheet_keys],
    ]
    is_value_or_total = [
        F.col(name).isNotNull() | (F.grouping(name) == 1)
        for name in ("project", time_col)
    ]
    return (
        cells.groupingSets(grouping_sets, *sheet_keys, "project", time_col)
        .agg(
            F.sum("duration_ms").alias("duration_ms"),
            (is_value_or_total[0] & is_value_or_total[1]).alias("is_shown"),
        )
        .filter("is_shown")
        .drop("is_shown")
    )


def fill_missing_dates(
    totals: DataFrame, sheet_keys: Sequence[str], time_col: str, calendar: Column
) -> DataFrame:
    """Ensure every sheet has a time subtotal for each value in the `calendar` array, filling gaps with 0.

    The zero rows are exploded from each sheet's single grand total row, which avoids joining users to the calendar.
    """
    is_grand_total = F.col("project").isNull() & F.col(time_col).isNull()
    time_values = F.when(
        is_grand_total, F.concat(F.array(time_col), calendar)
    ).otherwise(F.array(time_col))
    exploded = totals.select(
        *sheet_keys,
        "project",
        F.posexplode(time_values).alias("copy", time_col),
        "duration_ms",
    )
    duration_or_zero = F.when(F.col("copy") == 0, F.col("duration_ms")).otherwise(0)
    return exploded.groupBy(*sheet_keys, "project", time_col).agg(
        F.sum(duration_or_zero).alias("duration_ms")
    )


def build_timesheet_cells(
    booked: DataFrame, sheet_keys: Sequence[str], time_col: str, calendar: Column
) -> DataFrame:
    """Build long-format timesheets in hours, filling gaps from `calendar`. Rows with a null `user_name` are dropped."""
    totals = aggregate_timesheet_totals(
        booked.filter(F.col("user_name").isNotNull()), sheet_keys, time_col
    )
    filled = fill_missing_dates(totals, sheet_keys, time_col, calendar)
    return filled.select(
        *sheet_keys, "project", time_col, hours("duration_ms").alias("hours")
    )


def build_daily_cells(booked: DataFrame, period: Period) -> DataFrame:
    """Build each user's long-format timesheet by `work_date`, including every day of the period."""
    days = calendar_days(F.lit(period.start), F.lit(period.end))
    return build_timesheet_cells(booked, ["user_name"], "work_date", days)


def instant_cells(booked: DataFrame, period: Period) -> DataFrame:
    """Build each user's long-format timesheet by exact `start_ms`, including the start of every day of the period."""
    days = calendar_days(F.lit(period.start), F.lit(period.end))
    day_starts = F.transform(days, lambda day: day_start_ms(day, period.zone))
    return build_timesheet_cells(booked, ["user_name"], "start_ms", day_starts)


def _build_timesheet_lines(
    booked: DataFrame, sheet_keys: Sequence[str], column_index: Column, num_columns: int
) -> DataFrame:
    """Build one row per project plus a total row, each with a `cells` array of `num_columns` values and their total."""
    rows = booked.filter(F.col("user_name").isNotNull()).withColumn(
        "place", column_index
    )
    cell = F.struct(F.coalesce("place", F.lit(num_columns)), hours("duration_ms"))
    grouped = aggregate_timesheet_totals(rows, sheet_keys, "place").groupBy(
        *sheet_keys, "project"
    )
    lines = grouped.agg(
        F.isnull("project").alias("is_total"),
        F.map_from_entries(F.collect_list(cell)).alias("cells"),
    )
    fill_value = F.when(F.col("is_total"), 0.0)
    cells = F.transform(
        F.sequence(F.lit(0), F.lit(num_columns)),
        lambda n: F.coalesce(F.col("cells")[n], fill_value),
    )
    return lines.withColumn("cells", cells).fillna({"project": TOTAL_LABEL})


def _expand_cells_to_columns(lines: DataFrame, headings: Sequence[str]) -> DataFrame:
    # Use SQL expression strings so that thousands of columns can be passed to Spark in a single call.
    column_exprs = [
        f"cells[{n}] AS `{name}`" for n, name in enumerate([*headings, "total"])
    ]
    return lines.selectExpr(*lines.drop("cells").columns, *column_exprs)


def pivot_timesheet(
    booked: DataFrame,
    sheet_keys: Sequence[str],
    column_index: Column,
    headings: Sequence[str],
) -> DataFrame:
    """Pivot to wide format, with one hours column per heading plus `total`.

    `column_index` is each row's 0-based index into `headings`. Empty cells are null, except in the sheet's
    total row, where they are 0. `is_total` distinguishes that row from a project named "Total". Cells are
    aggregated in long format before pivoting, so the cost per entry is independent of the number of headings.
    """
    return _expand_cells_to_columns(
        _build_timesheet_lines(booked, sheet_keys, column_index, len(headings)),
        headings,
    )


def period_lines(booked: DataFrame, period: Period) -> DataFrame:
    """Return the `build_period_timesheets` rows with a single `cells` array, which is cheaper to store and sort."""
    return _build_timesheet_lines(
        booked,
        ["user_name"],
        F.datediff("work_date", F.lit(period.start)),
        len(period.days),
    )


def expand_days_to_columns(lines: DataFrame, period: Period) -> DataFrame:
    """Expand the `cells` array from `period_lines` into one column per ISO date, plus `total`."""
    return _expand_cells_to_columns(lines, [day.isoformat() for day in period.days])


def build_period_timesheets(booked: DataFrame, period: Period) -> DataFrame:
    """Build each user's wide-format timesheet by `work_date`, with the period's ISO dates as column names."""
    return expand_days_to_columns(period_lines(booked, period), period)


def monthly_timesheets(booked: DataFrame) -> DataFrame:
    """Pivot `work_date` into columns `d01` to `d31`, with one timesheet per user and month that has project time."""
    by_month = booked.filter(F.col("project").isNotNull()).withColumn(
        "month_start", F.trunc("work_date", "month")
    )
    headings = [f"d{n:02d}" for n in range(1, 32)]
    sheets = pivot_timesheet(
        by_month, ["user_name", "month_start"], F.dayofmonth("work_date") - 1, headings
    )
    days_in_month = F.dayofmonth(F.last_day("month_start"))
    return sheets.withColumns(
        {f"d{n}": F.when(days_in_month >= n, F.col(f"d{n}")) for n in (29, 30, 31)}
    )
