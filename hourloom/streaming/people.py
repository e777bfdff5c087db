"""Streaming jobs that track working time per user.

State is stored in tables instead of per-key streaming state to avoid skew: a stateful function gets all of
a key's rows in one task, and a shared login can account for a large share of a batch.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.numbers import hours
from hourloom.operators import workload
from hourloom.operators.entries import timed_entries
from hourloom.operators.joins import skew_join
from hourloom.scratch import materialize
from hourloom.sinks.commit_table import (
    TableSpec,
    partition_by_week,
    partition_by_week_ms,
)
from hourloom.sinks.output import Output
from hourloom.streaming.runner import (
    compute_updated_totals,
    run_stream,
    read_affected_rows,
)

WORK_SESSIONS = TableSpec(
    "work_sessions",
    "user_id BIGINT, start_ms BIGINT, end_ms BIGINT, entries BIGINT, booked_ms BIGINT",
    keys=["user_id", "start_ms"],
    part=partition_by_week_ms("end_ms"),
)
WEEKLY_TIME = TableSpec(
    "weekly_time",
    "user_id BIGINT, week_start DATE, duration_ms BIGINT",
    keys=["week_start", "user_id"],
    part=partition_by_week("week_start"),
)
WEEKLY_BOOKINGS = TableSpec(
    "weekly_bookings",
    "user_id BIGINT, week_start DATE, start_ms BIGINT, duration_ms BIGINT",
    part=WEEKLY_TIME.part,
)
WEEKLY_OVERTIME = WEEKLY_TIME._replace(
    name="weekly_overtime",
    schema="user_id BIGINT, week_start DATE, hours DOUBLE, crossed_ms BIGINT",
)
OVERTIME_ALERTS = TableSpec("overtime_alerts", WEEKLY_OVERTIME.schema)


def maintain_work_sessions(
    raw: DataFrame,
    out: Output,
    trigger_interval: str | None = None,
    gap_ms: int = workload.SESSION_GAP_MS,
) -> DataFrame:
    """Incrementally sessionize each user's entries. A late entry may extend a session or merge several."""
    table = out.commit_table(WORK_SESSIONS)

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch)
        time_bounds = incoming.groupBy("user_id").agg(
            (F.min("start_ms") - gap_ms).alias("from_ms"),
            (F.max("end_ms") + gap_ms).alias("to_ms"),
        )
        overlaps_bounds = (F.col("end_ms") >= F.col("from_ms")) & (
            F.col("start_ms") <= F.col("to_ms")
        )
        # Sessions are partitioned by end time, so weeks before the batch's lower bound can be pruned.
        start_partitions = table.parts_of(
            time_bounds.select(F.col("from_ms").alias("end_ms"))
        )
        candidates = table.read(
            batch_id, range(min(start_partitions, default=sys.maxsize), sys.maxsize)
        )
        affected = materialize(
            skew_join(
                candidates, time_bounds, ["user_id"], "left_semi", overlaps_bounds
            )
        )
        table.merge(
            workload.merge_sessions(affected.unionByName(incoming), gap_ms),
            affected,
            batch_id,
        )

    run_stream(
        workload.entries_to_sessions(timed_entries(raw)),
        handle_batch,
        out,
        "work_sessions",
        trigger_interval,
    )
    return table.read()


def monitor_overtime(
    raw: DataFrame,
    out: Output,
    zone: str,
    trigger_interval: str | None = None,
    limit_ms: int = workload.WEEKLY_LIMIT_MS,
) -> DataFrame:
    """Track user-weeks over the limit, appending each to `overtime_alerts` once, when it first exceeds the limit."""
    bookings_table = out.commit_table(WEEKLY_BOOKINGS)
    totals_table = out.commit_table(WEEKLY_TIME)
    overtime_table = out.commit_table(WEEKLY_OVERTIME)
    alerts_table = out.commit_table(OVERTIME_ALERTS)
    join_keys = totals_table.keys

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch)
        totals = materialize(
            compute_updated_totals(totals_table, incoming.drop("start_ms"), batch_id)
        )
        prior_crossings = read_affected_rows(overtime_table, totals, batch_id).select(
            *join_keys, F.col("crossed_ms").alias("crossed_before")
        )
        over_limit = materialize(
            skew_join(
                totals.filter(F.col("duration_ms") > limit_ms),
                prior_crossings,
                join_keys,
            )
        )

        # Added time can only move a limit crossing earlier, so bookings after a known crossing need no re-sorting.
        history = read_affected_rows(
            bookings_table, over_limit, batch_id, join_keys
        ).unionByName(incoming)
        is_candidate = F.isnull("crossed_before") | (
            F.col("start_ms") <= F.col("crossed_before")
        )
        candidates = skew_join(
            history,
            over_limit.drop("duration_ms"),
            join_keys,
            "left_semi",
            is_candidate,
        )
        crossings = workload.find_overtime_crossings(candidates, limit_ms)
        updated = materialize(
            over_limit.join(crossings, join_keys).withColumn(
                "hours", hours("duration_ms")
            )
        )

        alerts_table.append(updated.filter(F.isnull("crossed_before")), batch_id)
        overtime_table.merge(updated, version=batch_id)
        totals_table.merge(totals, version=batch_id)
        bookings_table.append(incoming, batch_id)

    run_stream(
        workload.weekly_bookings(timed_entries(raw), zone),
        handle_batch,
        out,
        "weekly_overtime",
        trigger_interval,
    )
    return overtime_table.read()
