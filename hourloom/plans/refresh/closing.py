"""The weekly close ledger."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.numbers import hours
from hourloom.operators.ledger import BALANCE_KEY, compute_balance_changes, fetch_week
from hourloom.plans.inputs import Inputs
from hourloom.sinks.commit_table import TableSpec, partition_by_week
from hourloom.sinks.output import Output

# A marker row with only `close_week` set records that all weeks through it are closed, even those with no postings.
LEDGER = TableSpec(
    "close_ledger",
    "close_week DATE, team_id STRING, project STRING, work_week DATE, posted_ms BIGINT, balance_ms BIGINT",
    part=partition_by_week("close_week"),
)


def _compute_postings(
    inputs: Inputs,
    prior_postings: DataFrame,
    zone: str,
    last_closed_week: date | None,
    target_week: date,
) -> DataFrame:
    """Compute postings after `last_closed_week`. Late rows fetched in a closed week post to the first open week."""
    first_open_week = F.date_add(F.lit(last_closed_week).cast("date"), 7)
    close_week = F.greatest(fetch_week(zone), first_open_week)
    raw_entries, docs = (
        inputs.read(name)
        .withColumn("close_week", close_week)
        .filter(F.col("close_week") <= target_week)
        for name in ("time_entries", "task_docs")
    )
    opening_amounts = prior_postings.select(
        first_open_week.alias("close_week"),
        *BALANCE_KEY,
        F.col("posted_ms").alias("opening_ms"),
    )
    changes = (
        compute_balance_changes(raw_entries, docs, zone)
        .unionByName(opening_amounts, allowMissingColumns=True)
        .fillna(0)
    )
    weekly_totals = changes.groupBy("close_week", *BALANCE_KEY).agg(
        *[F.sum(col_name).alias(col_name) for col_name in ("posted_ms", "opening_ms")]
    )
    running_balance = F.sum("posted_ms").over(
        Window.partitionBy(*BALANCE_KEY).orderBy("close_week")
    )
    net_postings = weekly_totals.withColumns(
        {
            "balance_ms": running_balance,
            "posted_ms": F.col("posted_ms") - F.col("opening_ms"),
        }
    )
    return net_postings.filter(F.col("posted_ms") != 0)


def close_weeks(
    inputs: Inputs, out: Output, zone: str, through: date | None = None
) -> DataFrame:
    """Close all open weeks up to that of `through` (default: the latest fetch) in one commit, and return the ledger."""
    ledger = out.commit_table(LEDGER)
    if through is None:
        fetch_times = (
            inputs.raw_entries()
            .select("fetched_at")
            .union(inputs.read("task_docs").select("fetched_at"))
        )
        through = fetch_times.agg(F.max(fetch_week(zone))).first()[0]
    target_week = through and through - timedelta(days=through.weekday())
    last_closed_week = ledger.read().agg(F.max("close_week")).first()[0]
    if target_week and (last_closed_week is None or last_closed_week < target_week):
        close_marker = out.spark.range(1).select(F.lit(target_week).alias("close_week"))
        postings = _compute_postings(
            inputs, ledger.read(), zone, last_closed_week, target_week
        )
        ledger.append(postings.unionByName(close_marker, allowMissingColumns=True))
    amount_cols = [
        hours("posted_ms").alias("posted_hours"),
        hours("balance_ms").alias("balance_hours"),
    ]
    return (
        ledger.read()
        .dropna(subset=["posted_ms"])
        .select("close_week", *BALANCE_KEY, *amount_cols)
    )
