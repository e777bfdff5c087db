"""Approximate distinct counts and quantiles using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.clock import local_date
from hourloom.operators.tasks import with_project

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def daily_sketches(entries: DataFrame, zone: str) -> DataFrame:
    """Compute the exact entry count and HyperLogLog sketches of users and tasks per local date."""
    # Hash the task id because sketches ignore empty strings, which are valid task ids.
    return entries.groupBy(local_date("start_ms", zone).alias("work_date")).agg(
        F.count("*").alias("entries"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("people"),
        F.hll_sketch_agg(F.xxhash64("task_id"), SKETCH_BITS).alias("tasks"),
    )


def merged_sketch_counts() -> list[Column]:
    """Return aggregate expressions that merge `daily_sketches` rows into `entries`, `people` and `tasks` counts."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("people", "tasks")
    ]
    return [F.sum("entries").alias("entries"), *estimates]


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Roll up `daily_sketches` into entry counts and estimated distinct users and tasks by day, month and overall."""
    periods = F.stack(
        F.lit(3),
        F.lit("day"),
        "work_date",
        F.lit("month"),
        F.trunc("work_date", "month"),
        F.lit("all"),
    ).alias("period_kind", "period_start")
    return (
        sketches.select("*", periods)
        .groupBy("period_kind", "period_start")
        .agg(*merged_sketch_counts())
    )


def estimate_duration_quantiles(entries: DataFrame, tasks: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of each project's positive durations."""
    project_entries = with_project(
        entries.filter(F.col("duration_ms") > 0), tasks
    ).filter(F.col("project").isNotNull())
    percentiles = (50, 90, 99)
    summary = project_entries.groupBy("project").agg(
        F.count("*").alias("entries"),
        F.percentile_approx(
            "duration_ms", [p / 100 for p in percentiles], QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return summary.select(
        "project",
        "entries",
        *[F.col("quantiles")[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)],
    )
