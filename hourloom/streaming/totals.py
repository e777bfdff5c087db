"""Streaming jobs that maintain the dashboard's aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.clock import local_date
from hourloom.operators.entries import (
    convert_to_hours,
    filter_reportable_entries,
    sum_time,
)
from hourloom.operators.tasks import get_successful_lookups, aggregate_project_time
from hourloom.scratch import materialize
from hourloom.sinks.commit_table import TableSpec, partition_by_hash, partition_by_week
from hourloom.sinks.output import Output
from hourloom.streaming.runner import (
    compute_updated_totals,
    run_stream,
    read_affected_rows,
)

DAILY_TIMESHEET = TableSpec(
    "daily_timesheet",
    "user_name STRING, project STRING, work_date DATE, entries BIGINT, duration_ms BIGINT",
    keys=["work_date", "user_name", "project"],
    part=partition_by_week("work_date"),
)
TASK_TOTALS = TableSpec(
    "task_totals",
    "task_id STRING, doc_pos BIGINT, list_id STRING, entries BIGINT, duration_ms BIGINT",
    keys=["task_id"],
    part=partition_by_hash("task_id"),
)
LIST_TOTALS = TableSpec(
    "list_totals",
    "list_id STRING, tasks BIGINT, entries BIGINT, duration_ms BIGINT",
    keys=["list_id"],
)


def maintain_daily_timesheet(
    raw: DataFrame,
    tasks: DataFrame,
    out: Output,
    zone: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain entry counts and hours per user, project and local date, including arbitrarily late entries."""
    table = out.commit_table(DAILY_TIMESHEET)
    entries = (
        filter_reportable_entries(raw)
        .filter(F.col("user_name").isNotNull())
        .select(
            "user_name",
            "task_id",
            local_date("start_ms", zone).alias("work_date"),
            "duration_ms",
        )
    )
    projects = materialize(tasks.select("task_id", "list_name"))

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        project_time = aggregate_project_time(
            batch, projects, "user_name", "work_date"
        ).filter(F.col("project").isNotNull())
        increments = materialize(sum_time(project_time, *table.keys))
        table.merge(
            compute_updated_totals(table, increments, batch_id), version=batch_id
        )

    run_stream(entries, handle_batch, out, "daily_timesheet", trigger_interval)
    return convert_to_hours(table.read())


def _aggregate_by_task(events: DataFrame) -> DataFrame:
    return events.groupBy("task_id").agg(
        F.max("doc_pos").alias("doc_pos"),
        F.max_by("list_id", "doc_pos").alias("list_id"),
        F.sum("entries").alias("entries"),
        F.sum("duration_ms").alias("duration_ms"),
    )


def _compute_list_deltas(tasks: DataFrame, sign: int) -> DataFrame:
    return tasks.filter(F.col("entries") > 0).select(
        "list_id",
        F.lit(sign).cast("long").alias("tasks"),
        (sign * F.col("entries")).alias("entries"),
        (sign * F.col("duration_ms")).alias("duration_ms"),
    )


def maintain_list_totals(
    raw: DataFrame, docs: DataFrame, out: Output, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain task counts, entry counts and hours per list from the entry and task lookup streams.

    A task-level table stores each task's totals and current list. When either changes, the old totals are
    retracted from the old list and the new totals are added to the new list, so entries are never re-read.
    """
    task_table = out.commit_table(TASK_TOTALS)
    list_table = out.commit_table(LIST_TOTALS)
    bookings = filter_reportable_entries(raw).select(
        "task_id", F.lit(1).alias("entries"), "duration_ms"
    )
    lookups = get_successful_lookups(docs).select("task_id", "doc_pos", "list_id")

    def handle_batch(events: DataFrame, batch_id: int) -> None:
        incoming = materialize(_aggregate_by_task(events))
        existing = materialize(read_affected_rows(task_table, incoming, batch_id))
        updated = _aggregate_by_task(existing.unionByName(incoming))
        task_table.merge(updated, version=batch_id)
        totals = materialize(
            compute_updated_totals(
                list_table,
                _compute_list_deltas(updated, 1).union(
                    _compute_list_deltas(existing, -1)
                ),
                batch_id,
            )
        )
        is_empty = F.col("tasks") == 0
        list_table.merge(totals.filter(~is_empty), totals.filter(is_empty), batch_id)

    run_stream(
        bookings.unionByName(lookups, allowMissingColumns=True),
        handle_batch,
        out,
        "list_totals",
        trigger_interval,
    )
    return convert_to_hours(list_table.read())
