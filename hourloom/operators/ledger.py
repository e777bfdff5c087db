"""Compute changes in hours per team, project and work week between consecutive weekly snapshots.

Deliveries and lookups are first deduplicated per id and week, so window partitions hold at most one row per week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.clock import local_week
from hourloom.operators.entries import flatten_entries
from hourloom.operators.joins import skew_join
from hourloom.operators.tasks import get_successful_lookups

BALANCE_KEY = ["team_id", "project", "work_week"]


def fetch_week(timezone: str) -> Column:
    """Return the Monday of the week in which a row was fetched."""
    return local_week(F.unix_millis("fetched_at"), timezone)


def _detect_changes(df: DataFrame, key: str, order_by: str, value: Column) -> DataFrame:
    """Return each `close_week` in which a key's latest `value` changed, with the `old` and `new` values."""
    weekly_latest = df.groupBy(key, "close_week").agg(
        F.max(F.struct(order_by, value.alias("content"))).alias("last")
    )
    window = Window.partitionBy(key).orderBy("close_week")
    snapshots = weekly_latest.select(
        key, "close_week", F.max("last").over(window)["content"].alias("new")
    )
    return snapshots.withColumn("old", F.lag("new").over(window)).filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


def _to_signed_rows(changes: DataFrame, value_col: str) -> DataFrame:
    """Unpivot each change into two rows: the old value with `sign` -1 and the new value with `sign` 1."""
    return changes.select(
        "*",
        F.stack(F.lit(2), F.lit(-1), "old", F.lit(1), "new").alias("sign", value_col),
    )


def compute_balance_changes(
    raw: DataFrame, docs: DataFrame, timezone: str
) -> DataFrame:
    """Return deltas (`posted_ms`) that sum to the balance change per `BALANCE_KEY` and `close_week`.

    Both inputs must have `close_week`. A task's time is first posted to a null project. Each change of the task's
    project then transfers it, in the first week in which both the time and the change have been fetched.
    """
    payload = F.struct(
        "team_id",
        "task_id",
        local_week("start_ms", timezone).alias("work_week"),
        "duration_ms",
    )
    entry_changes = _to_signed_rows(
        _detect_changes(flatten_entries(raw), "time_id", "entry_pos", payload),
        "booking",
    )
    valid_changes = entry_changes.select("close_week", "sign", "booking.*").dropna()
    delta_ms = F.sum(F.col("sign") * F.col("duration_ms")).alias("posted_ms")
    task_deltas = valid_changes.groupBy(
        "task_id", "close_week", "team_id", "work_week"
    ).agg(delta_ms)

    project_changes = _to_signed_rows(
        _detect_changes(
            get_successful_lookups(docs), "task_id", "doc_pos", F.col("list_name")
        ),
        "project",
    )
    transfers = skew_join(
        task_deltas,
        project_changes.withColumnRenamed("close_week", "move_week"),
        ["task_id"],
        "inner",
    ).select(
        F.greatest("close_week", "move_week").alias("close_week"),
        *BALANCE_KEY,
        (F.col("sign") * F.col("posted_ms")).alias("posted_ms"),
    )
    return transfers.unionByName(task_deltas.drop("task_id"), allowMissingColumns=True)
