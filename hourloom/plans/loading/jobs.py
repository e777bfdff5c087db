"""Jobs that ingest, validate and store raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.operators import entries, members, refresh, tasks
from hourloom.period import Period
from hourloom.plans.defaults import BILLING_PERIOD, ZONE
from hourloom.plans.inputs import Inputs
from hourloom.session import run_concurrently
from hourloom.sinks.output import Output
from hourloom.sources import payloads

ENTRY_SNAPSHOT = "snapshots/time_entries"


def _load(
    out: Output,
    name: str,
    df: DataFrame,
    quarantine_table: str,
    validated_responses: DataFrame,
) -> DataFrame:
    rejected = payloads.filter_rejected(validated_responses)
    run_concurrently(
        out.spark,
        lambda: out.write_table(name, df),
        lambda: out.write_table(quarantine_table, rejected),
    )
    return out.read_table(name, df.schema)


def ingest_entry_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid entry responses into a typed table, one row per element, and quarantine invalid responses."""
    responses = payloads.materialize_responses(
        Inputs(spark, data_dir).entry_responses()
    )
    parsed_entries = payloads.response_entries(responses, "run_id", "team_id")
    key_cols = ("run_id", "item_pos")
    parsed_entries = parsed_entries.select(
        *key_cols, *parsed_entries.drop(*key_cols).columns
    )
    return _load(
        Output(spark, out_dir),
        "response_entries",
        parsed_entries,
        "rejected_entry_responses",
        responses,
    )


def ingest_task_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load task snapshots into a flat table, one row per requested task, and quarantine malformed snapshots."""
    snapshots = payloads.materialize_responses(Inputs(spark, data_dir).task_snapshots())
    docs = tasks.flatten_task_hierarchy(payloads.extract_task_docs(snapshots, "run_id"))
    docs = docs.select(*docs.drop("err").columns, "err")
    return _load(
        Output(spark, out_dir),
        "snapshot_tasks",
        docs,
        "rejected_task_snapshots",
        snapshots,
    )


def ingest_team_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load roster responses into a member table, preserving order, and quarantine invalid or teamless responses."""
    reason = F.coalesce("reason", F.when(F.array_size("items") == 0, "no_team"))
    responses = payloads.materialize_responses(
        Inputs(spark, data_dir).team_responses().withColumn("reason", reason)
    )
    lineage_cols = ("response_id", "account_id")
    response_members = members.flatten_members(
        payloads.extract_rosters(responses, *lineage_cols), *lineage_cols
    )
    return _load(
        Output(spark, out_dir),
        "response_members",
        response_members,
        "rejected_team_responses",
        responses,
    )


def failed_fetch_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed entry fetch with its failure reason and the later run that recovered it, if any."""
    return refresh.find_failed_fetches(Inputs(spark, data_dir).entry_responses())


def entry_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split raw entries into accepted and quarantined rows, write counts per reason, and return the quarantined rows.

    Both sets are written unchanged in one pass as partitions of one table, so together they always cover the input.
    """
    inputs = Inputs(spark, data_dir)
    out = Output(spark, out_dir)
    inputs.check_schema("time_entries")
    status = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    validated_entries = entries.with_rejection_reason(inputs.raw_entries()).withColumn(
        "status", status
    )
    stored_entries = out.write_table(
        "validated_entries", validated_entries, partition_by=["status"]
    )
    out.write_table(
        "validation_counts", stored_entries.groupBy("status", "reason").count()
    )
    return stored_entries.filter(F.col("status") == "quarantined").select(
        "entry_pos", "team_id", "time_id", "reason"
    )


def entry_facts_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, zone: str = ZONE
) -> DataFrame:
    """Write the entry fact table with local times, hours, space, folder and list, partitioned by day.

    The stored table also keeps the team ID and epoch timestamps, so operators can read it in place of raw entries
    and skip parsing.
    """
    inputs = Inputs(spark, data_dir)
    # Rebalance to write few files per day and to split any day that is too large for one Spark task.
    facts = tasks.entry_facts(inputs.entries(), inputs.tasks(), zone).hint(
        "rebalance", "work_date"
    )
    stored_facts = Output(spark, out_dir).write_table(
        "entry_facts", facts, partition_by=["work_date"]
    )
    return stored_facts.drop("team_id", "start_ms", "end_ms")


def period_entries(
    spark: SparkSession, data_dir: str, period: Period = BILLING_PERIOD
) -> DataFrame:
    """Return the entry-level detail for a period's reports: members' unblocked entries with their project."""
    return (
        Inputs(spark, data_dir)
        .member_entries(period)
        .select(
            "entry_pos",
            "team_id",
            "user_id",
            "user_name",
            "task_id",
            "task_name",
            "project",
            "start_ms",
            "duration_ms",
        )
    )


def snapshot_time_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the JSON Lines snapshot with all raw entries, and return its contents."""
    snapshot = Output(spark, out_dir).write_json(
        ENTRY_SNAPSHOT, Inputs(spark, data_dir).raw_entries()
    )
    user_cols = {
        "user_id": F.col("assignee.id"),
        "user_name": F.col("assignee.username"),
    }
    return snapshot.withColumns(user_cols).drop("fetched_at", "assignee")


def distinct_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tasks referenced by entries, each with its last seen name."""
    return entries.deduplicate_tasks(Inputs(spark, data_dir).raw_entries())


def referenced_task_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current space, folder and list of every task referenced by an entry."""
    inputs = Inputs(spark, data_dir)
    entries_with_task = entries.filter_entries_with_task(inputs.raw_entries())
    return tasks.filter_referenced_tasks(inputs.tasks(), entries_with_task).select(
        "task_id", *tasks.HIERARCHY_COLUMNS
    )


def extract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, blocked entries and distinct tasks per fetch."""
    return entries.extract_counts(Inputs(spark, data_dir).raw_entries())
