"""A resumable backfill of the weekly project report."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourloom.functions.clock import local_week
from hourloom.functions.numbers import parse_integer
from hourloom.operators.reports import compute_project_shares
from hourloom.period import Period
from hourloom.plans.inputs import Inputs
from hourloom.sinks.commit_table import CommitTable, TableSpec
from hourloom.sinks.output import Output

TABLE_NAME = "weekly_reports"
SCHEMA = (
    "week_start DATE, user_name STRING, project STRING, hours DOUBLE, fraction DOUBLE"
)
PROGRESS_TABLE = TableSpec(
    "weekly_reports_progress", "week_start DATE, is_finished BOOLEAN"
)
WEEKS_PER_STEP = 13


def _record_progress(
    progress_table: CommitTable, weeks: list[date], is_finished: bool
) -> None:
    weeks_df = progress_table.spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(weeks)).alias("week_start")
    )
    progress_table.append(weeks_df.withColumn("is_finished", F.lit(is_finished)))


def _batch_weeks(weeks: set[date]) -> list[list[date]]:
    """Sort the weeks and group them into batches that each span at most WEEKS_PER_STEP weeks."""
    batches: list[list[date]] = []
    for week in sorted(weeks):
        if not batches or week - batches[-1][0] >= timedelta(weeks=WEEKS_PER_STEP):
            batches.append([])
        batches[-1].append(week)
    return batches


def backfill_weekly_reports(
    inputs: Inputs, out: Output, zone: str, max_steps: int | None = None
) -> DataFrame:
    """Write members' project shares for pending weeks, oldest first, and return the rows of all finished weeks.

    A progress table tracks the weeks that have entries; new weeks are discovered only when none are pending.
    Each batch reads only its own start-time range and overwrites its weekly partitions before recording progress,
    so a restart skips finished weeks and overwrites any partial output. `max_steps` limits the batches per run,
    to spread a long backfill over several maintenance windows.
    """
    progress_table = out.commit_table(PROGRESS_TABLE)
    week_col = F.col("week_start")
    # Safe to collect to the driver: the size is bounded by the number of calendar weeks.
    progress = progress_table.read().collect()
    finished = {row.week_start for row in progress if row.is_finished}
    pending = {row.week_start for row in progress} - finished
    if not pending:
        weeks_df = inputs.raw_entries().select(
            local_week(parse_integer("time_start"), zone).alias("week_start")
        )
        pending = (
            {row.week_start for row in weeks_df.distinct().collect()}
            - finished
            - {None}
        )
        if pending:
            _record_progress(progress_table, sorted(pending), is_finished=False)

    for batch in _batch_weeks(pending)[:max_steps]:
        period = Period(batch[0], batch[-1] + timedelta(weeks=1), zone)
        time_df = inputs.member_time(
            period, local_week("start_ms", zone).alias("week_start")
        ).filter(week_col.isin(batch))
        out.replace_partitions(
            TABLE_NAME, compute_project_shares(time_df, "week_start"), "week_start"
        )
        _record_progress(progress_table, batch, is_finished=True)
        finished.update(batch)
    schema = StructType.fromDDL(SCHEMA)
    return (
        out.read_table(TABLE_NAME, schema).filter(week_col.isin(finished))
        if finished
        else out.spark.range(0).to(schema)
    )
