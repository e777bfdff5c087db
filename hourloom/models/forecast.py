"""Forecast each user's weekly hours.

Leave and forgotten timers make weekly hours noisy, so the forecast uses the median of the user's weeks since
their first booking, which minimises absolute error. The median is scaled by a factor that depends on how long
the user has been idle. These factors are fitted by backtesting the same forecast on earlier weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.clock import local_date
from hourloom.functions.numbers import hours
from hourloom.period import Period
from hourloom.scratch import materialize

# Idle periods of this many weeks or more share one factor. Factors are grid-searched from 0 to 1.5 in steps of 0.05.
MAX_IDLE_WEEKS = 3
_FACTOR_STEPS = 20


def _median(values: Column) -> Column:
    ordered = F.array_sort(values)
    size = F.array_size(values)
    return (
        F.get(ordered, F.floor((size - 1) / 2).cast("int"))
        + F.get(ordered, F.floor(size / 2).cast("int"))
    ) / 2


def _booked_in_week(week: Column) -> Column:
    return F.coalesce(F.try_element_at("booked", week), F.lit(0.0))


def _features_at_origins(user_hours: DataFrame, origins: Column) -> DataFrame:
    """Compute each user's median hours (`level`) and `idle` weeks as of each forecast `origin` after their first week."""
    user_origins = user_hours.withColumn("origin", F.explode(origins)).filter(
        F.col("origin") > F.col("first_week")
    )
    last_week = F.array_max(
        F.filter(F.map_keys("booked"), lambda week: week < F.col("origin"))
    )
    level = _median(
        F.transform(F.sequence("first_week", F.col("origin") - 1), _booked_in_week)
    )
    return user_origins.withColumns(
        {
            "level": level,
            "idle": F.least(F.col("origin") - 1 - last_week, F.lit(MAX_IDLE_WEEKS)),
        }
    )


def _fit_idle_factors(
    user_hours: DataFrame, history_weeks: int, horizon: int
) -> list[float]:
    """Return the factor with the lowest backtest error for 0 to MAX_IDLE_WEEKS idle weeks, or 1 where there is no data."""
    weeks = F.sequence(
        "origin", F.least(F.col("origin") + horizon - 1, F.lit(history_weeks - 1))
    )
    backtest = _features_at_origins(
        user_hours, F.sequence(F.lit(0), F.lit(history_weeks - 1))
    ).withColumn("week", F.explode(weeks))
    steps = F.explode(F.sequence(F.lit(0), F.lit(_FACTOR_STEPS * 3 // 2)))
    grid = backtest.select(
        "idle", "level", _booked_in_week(F.col("week")).alias("actual")
    ).withColumn("step", steps)
    # Sum errors as decimals so that summation order cannot affect tie-breaking.
    error = F.abs(
        F.col("level") * F.col("step") / _FACTOR_STEPS - F.col("actual")
    ).cast("decimal(28,6)")
    errors = grid.groupBy("idle", "step").agg(F.sum(error).alias("error"))
    best_step = F.min_by(
        "step", F.struct("error", F.abs(F.col("step") - _FACTOR_STEPS), "step")
    )
    step_by_idle_weeks = dict(errors.groupBy("idle").agg(best_step).collect())
    return [
        step_by_idle_weeks.get(idle_weeks, _FACTOR_STEPS) / _FACTOR_STEPS
        for idle_weeks in range(MAX_IDLE_WEEKS + 1)
    ]


def forecast_weeks(entries: DataFrame, history: Period, horizon: int = 4) -> DataFrame:
    """Return `forecast_hours` for the `horizon` weeks after `history`, for every user who booked time during it.

    Also includes `actual_hours` (booked so far in each week) and `last_hours` (booked in the last week of `history`).
    """
    if history.start.weekday() != 0 or history.end.weekday() != 6:
        raise ValueError(
            "the history must be whole weeks, from a Monday through a Sunday"
        )
    history_weeks = len(history.days) // 7
    week = F.floor(
        F.datediff(local_date("start_ms", history.zone), F.lit(history.start)) / 7
    ).cast("int")
    weekly_hours = (
        entries.groupBy("user_id", week.alias("week"))
        .agg(hours(F.sum("duration_ms")).alias("hours"))
        .filter(F.col("week").between(0, history_weeks + horizon - 1))
    )
    # Each user's map is bounded: at most one value per week of the history and the horizon.
    user_hours = weekly_hours.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "hours"))).alias("booked"),
        F.min("week").alias("first_week"),
    )
    user_hours = materialize(user_hours)
    idle_factor = F.get(
        F.lit(_fit_idle_factors(user_hours, history_weeks, horizon)), F.col("idle")
    )
    features = _features_at_origins(user_hours, F.array(F.lit(history_weeks)))
    return features.withColumn(
        "week",
        F.explode(F.sequence(F.lit(history_weeks), F.lit(history_weeks + horizon - 1))),
    ).select(
        "user_id",
        F.date_add(F.lit(history.start), F.col("week") * 7).alias("week_start"),
        _booked_in_week(F.col("week")).alias("actual_hours"),
        (F.col("level") * idle_factor).alias("forecast_hours"),
        _booked_in_week(F.lit(history_weeks - 1)).alias("last_hours"),
    )


def evaluate(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of a naive baseline that repeats the last observed week."""
    return forecasts.agg(
        F.count("*").alias("person_weeks"),
        F.avg(F.abs(F.col("forecast_hours") - F.col("actual_hours"))).alias(
            "error_hours"
        ),
        F.avg(F.abs(F.col("last_hours") - F.col("actual_hours"))).alias(
            "baseline_error_hours"
        ),
    )
