"""Parse, validate and filter raw time entries.

`raw` is a DataFrame with the `time_entries` schema. Typed columns are added alongside the raw ones, and Spark
prunes any that a job does not use. Everything except the aggregations also supports streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.columns import ColumnOrName
from hourloom.functions.json_values import decode, with_json_object
from hourloom.functions.numbers import (
    MAX_INTEGER_DIGITS,
    hours,
    is_integer,
    parse_integer,
)
from hourloom.sources.schemas import BLOCKED_TASK, ID_AND_NAME

# Fast path: most tasks have exactly this form, without escapes. The regex takes a third of the JSON parser's time.
_SIMPLE_TASK_PATTERN = r'\A\{"id":"([^"\\\x00-\x1f]++)","name":"[^"\\\x00-\x1f]*+"\}\z'


def with_times(raw: DataFrame) -> DataFrame:
    """Add `start_ms`, `end_ms` and `duration_ms` (null if not valid integers), `user_id` and `user_name`."""
    return _with_typed_columns(
        raw, parse_integer("time_start"), parse_integer("time_duration")
    )


def filter_complete_entries(raw: DataFrame) -> DataFrame:
    """Keep rows with a valid start and duration and add the `with_times` columns. Casts suffice after the filter."""
    complete = raw.filter(is_integer("time_start") & is_integer("time_duration"))
    return _with_typed_columns(
        complete,
        F.col("time_start").try_cast("long"),
        F.col("time_duration").try_cast("long"),
    )


def _with_typed_columns(
    raw: DataFrame, start_ms: Column, duration_ms: Column
) -> DataFrame:
    return raw.withColumns(
        {
            "start_ms": start_ms,
            "end_ms": parse_integer("time_end"),
            "duration_ms": duration_ms,
            "user_id": F.col("assignee.id"),
            "user_name": F.col("assignee.username"),
        }
    )


def with_task(raw: DataFrame) -> DataFrame:
    """Add `task_id` and `task_name`, both null unless `task` is a well-formed JSON object."""
    extracted = raw.withColumn(
        "_plain_id", F.regexp_extract("task", _SIMPLE_TASK_PATTERN, 1)
    )
    is_simple = F.col("_plain_id") != ""
    simple_name = F.substring_index(F.substring_index("task", '"', -2), '"', 1)
    parsed_task = decode("_task", ID_AND_NAME)
    return (
        with_json_object(extracted, "_task", F.when(~is_simple, F.col("task")))
        .withColumns(
            {
                "task_id": F.when(is_simple, F.col("_plain_id")).otherwise(
                    parsed_task["id"]
                ),
                "task_name": F.when(is_simple, simple_name).otherwise(
                    parsed_task["name"]
                ),
            }
        )
        .drop("_plain_id", "_task")
    )


def flatten_entries(raw: DataFrame) -> DataFrame:
    """Add all typed columns without filtering any rows."""
    return with_task(with_times(raw))


def drop_blocked(raw: DataFrame) -> DataFrame:
    """Drop entries whose task is null or not accessible to the account."""
    return raw.filter(F.col("task") != BLOCKED_TASK)


def filter_entries_with_task(raw: DataFrame) -> DataFrame:
    """Keep the raw rows that have a task id, without validating their time fields."""
    return with_task(drop_blocked(raw)).filter(F.col("task_id").isNotNull())


def filter_reportable_entries(raw: DataFrame) -> DataFrame:
    """Keep the entries used in reports: those with a task id, a start and a duration.

    Duplicate deliveries and negative durations (running timers) are retained.
    """
    return filter_entries_with_task(filter_complete_entries(raw))


def timed_entries(raw: DataFrame) -> DataFrame:
    """Return entries with a user id, a start and a positive duration, regardless of task.

    `end_ms` is recomputed as start plus duration.
    """
    entries = filter_complete_entries(raw).filter(
        F.col("user_id").isNotNull() & (F.col("duration_ms") > 0)
    )
    return entries.withColumn("end_ms", F.col("start_ms") + F.col("duration_ms"))


def rejection_reason() -> Column:
    """Return the reason a row of `flatten_entries` is not reportable, or null for a reportable row."""
    return (
        F.when(F.col("task") == BLOCKED_TASK, "blocked")
        .when(F.col("task").isNull(), "no_task")
        .when(F.col("task_id").isNull(), "bad_task")
        .when(F.col("start_ms").isNull(), "bad_start")
        .when(F.col("duration_ms").isNull(), "bad_duration")
    )


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Add the rejection `reason` to the otherwise unchanged raw rows. It is null for reportable rows."""
    return flatten_entries(raw).select(*raw.columns, rejection_reason().alias("reason"))


def filter_period(raw: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Keep the entries that start between `from_ms` and `to_ms`, inclusive."""
    if from_ms >= 0 and len(str(from_ms)) == len(str(to_ms)) == MAX_INTEGER_DIGITS:
        # Equal-width digit strings sort numerically, and a string filter is pushed down to skip Parquet row groups.
        has_full_width = is_integer("time_start") & (
            F.octet_length("time_start") == MAX_INTEGER_DIGITS
        )
        return raw.filter(
            F.col("time_start").between(str(from_ms), str(to_ms)) & has_full_width
        )
    return raw.filter(parse_integer("time_start").between(from_ms, to_ms))


def sum_time(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Total `entries` and `duration_ms` per group. Accepts individual entries or this function's own output."""
    entry_count = F.sum("entries") if "entries" in df.columns else F.count("*")
    return df.groupBy(*keys).agg(
        entry_count.alias("entries"), F.sum("duration_ms").alias("duration_ms")
    )


def convert_to_hours(totals: DataFrame) -> DataFrame:
    """Replace the `duration_ms` column with `hours`."""
    return totals.withColumn("hours", hours("duration_ms")).drop("duration_ms")


def deduplicate_tasks(raw: DataFrame) -> DataFrame:
    """Return one row per task id with its latest name and its counts of distinct `names` and of `entries`."""
    name_stats = (
        filter_entries_with_task(raw)
        .groupBy("task_id", "task_name")
        .agg(F.max("entry_pos").alias("last_pos"), F.count("*").alias("entries"))
    )
    return name_stats.groupBy("task_id").agg(
        F.max_by("task_name", "last_pos").alias("task_name"),
        F.count("task_name").alias("names"),
        F.sum("entries").alias("entries"),
    )


def extract_counts(raw: DataFrame) -> DataFrame:
    """Count the delivered entries, blocked entries and distinct tasks to look up for each fetch."""
    return (
        with_task(raw)
        .groupBy("team_id", "fetched_at")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("task") == BLOCKED_TASK).alias("blocked"),
            F.count_distinct("task_id").alias("tasks"),
        )
    )
